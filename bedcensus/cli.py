"""Command-line interface: ``python -m bedcensus <command> <warehouse> ...``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.analyses import ANALYSES, publish_analyses
from bedcensus.plans.feeds.export import EXPORT_DATASET, export_weeks
from bedcensus.plans.loading.from_files import (
    CsvFile,
    FileRejectedError,
    validate_files,
    load_cms_file,
    load_files,
)
from bedcensus.plans.loading.load import load_log
from bedcensus.plans.loading.rejects import reject_output_paths
from bedcensus.plans.loading.retry import retry_rejects
from bedcensus.plans.loading.summaries import describe_tables
from bedcensus.plans.reports.adhoc import run_sql
from bedcensus.plans.reports.publishing import publish_weekly_report
from bedcensus.schema import CMS, HHS
from bedcensus.session import build_session, create_literal_df
from bedcensus.sources.warehouse import Warehouse
from bedcensus.streaming.landing import start_landing_load

Command = Callable[[Warehouse, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its result. Return 1 if the warehouse does not exist or no file can be loaded."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(spark or build_session(), args.warehouse)
    if not warehouse.version and args.run is not _create_tables:
        print(
            f"There is no warehouse at {warehouse.root}; run 'create' first.",
            file=sys.stderr,
        )
        return 1
    try:
        args.run(warehouse, args).show(args.rows, truncate=False)
    except (FileRejectedError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _create_tables(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Create the three tables if they do not already exist."""
    return describe_tables(
        Warehouse.create(warehouse.spark, warehouse.root, args.adopt)
    )


def _check_files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Check CSV files for corruption and missing columns, and count their records, without loading them."""
    return validate_files(
        warehouse.spark, [CsvFile(args.feed, path) for path in args.files]
    )


def _load_hhs(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load weekly capacity CSV files in the given order."""
    return load_files(
        warehouse, [CsvFile(HHS, path) for path in args.files], args.today, args.strict
    )


def _load_cms(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load a ratings CSV file as of a date."""
    return load_cms_file(warehouse, args.date, args.file, args.today, args.strict)


def _retry_rejected(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Retry rows that were rejected for a future date or an unknown hospital."""
    outcomes_df = retry_rejects(warehouse, args.today)
    return (
        outcomes_df.groupBy("target", "outcome", "reason")
        .count()
        .orderBy("target", "outcome")
    )


def _watch_landing_folder(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load new CSV files from a landing folder, once or continuously."""
    start_landing_load(
        warehouse.spark, args.landing, warehouse.root, every=args.every
    ).awaitTermination()
    return _show_load_log(Warehouse(warehouse.spark, warehouse.root), args)


def _publish_report(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Publish the seven parts of the weekly report."""
    return publish_weekly_report(warehouse, args.as_of).contents()


def _run_analyses(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run additional analyses and store the results. Show a single result, or list output folders for several."""
    names = list(ANALYSES) if "all" in args.names else args.names
    datasets = publish_analyses(warehouse, names, args.as_of, args.buckets)
    return (
        warehouse.read(*datasets)
        if len(datasets) == 1
        else _list_dataset_folders(warehouse, datasets)
    )


def _export_weeks(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Write the stored weeks as weekly CSV files, and list their folders."""
    export_weeks(warehouse)
    return _list_dataset_folders(warehouse, [EXPORT_DATASET])


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the three tables."""
    return run_sql(warehouse.tables(), args.statement, dict(args.param))


def _show_load_log(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show the load outcome of each delivered file, newest first."""
    return load_log(warehouse).orderBy("file_id", "target", ascending=False)


def _show_dataset(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show a table, report or quarantine dataset. List all datasets and folders if the name is missing or unknown."""
    if args.name in warehouse:
        return warehouse.read(args.name)
    return _list_dataset_folders(
        warehouse,
        warehouse.names(),
        *(("errors", path) for path in reject_output_paths(warehouse)),
    )


def _list_stale_folders(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the folders that the latest version does not reference."""
    return create_literal_df(
        warehouse.spark,
        [(path,) for path in warehouse.stale_paths()],
        {"folder": "string"},
    )


def _list_dataset_folders(
    warehouse: Warehouse, names: Sequence[str], *extra_rows: tuple[str, str]
) -> DataFrame:
    rows = [(name, path) for name in names for path in warehouse.paths(name) or [None]]
    return create_literal_df(
        warehouse.spark, [*rows, *extra_rows], {"dataset": "string", "folder": "string"}
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to an integer, date or float if it round-trips exactly."""
    name, value = text.split("=", 1)
    for parse in (int, date.fromisoformat, float):
        with suppress(ValueError):
            if str(parse(value)) == value:
                return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bedcensus", description="Hospital capacity and quality data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows of the result to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create", _create_tables).add_argument(
        "--adopt", help="a folder of Parquet tables to start from, read in place"
    )
    hhs_parser = add_command("load-hhs", _load_hhs)
    cms_parser = add_command("load-cms", _load_cms)
    hhs_parser.add_argument(
        "files", nargs="+", help="each a CSV file, or a folder of its parts"
    )
    cms_parser.add_argument("date", help="the date of the ratings")
    cms_parser.add_argument("file", help="a CSV file, or a folder of its parts")
    for load_parser in (hhs_parser, cms_parser):
        load_parser.add_argument(
            "--today",
            type=date.fromisoformat,
            help="facts dated after this day are rejected",
        )
        load_parser.add_argument(
            "--strict",
            action="store_true",
            help="refuse the file if any row is unreadable",
        )
    check_parser = add_command("check", _check_files)
    check_parser.add_argument("feed", choices=[HHS, CMS])
    check_parser.add_argument(
        "files", nargs="+", help="each a CSV file, or a folder of its parts"
    )
    add_command("retry", _retry_rejected).add_argument(
        "--today", type=date.fromisoformat, help="facts dated after this day still wait"
    )
    watch_parser = add_command("watch", _watch_landing_folder)
    watch_parser.add_argument(
        "landing", help="a folder with hhs/*.csv and cms/*<date>*.csv"
    )
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    report_parser = add_command("report", _publish_report)
    analyse_parser = add_command("analyse", _run_analyses)
    analyse_parser.add_argument("names", nargs="+", choices=[*ANALYSES, "all"])
    analyse_parser.add_argument(
        "--buckets",
        type=int,
        help="first bucket the tables by hospital, to save later shuffles",
    )
    for as_of_parser in (report_parser, analyse_parser):
        as_of_parser.add_argument(
            "--as-of", type=date.fromisoformat, help="by default the newest stored week"
        )
    add_command("export", _export_weeks)
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        help="name=value, bound to :name",
    )
    add_command("log", _show_load_log)
    add_command("stale", _list_stale_folders)
    add_command("show", _show_dataset).add_argument("name", nargs="?")
    return parser
