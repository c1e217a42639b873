"""Load delivered files into the warehouse: the hospitals table first, then the fact tables.

Each table is committed atomically with its reject outputs, changed keys and load log entries. An
interrupted load therefore leaves every table consistent, and a restart uses the log to find the files
still pending for each table. Tables and date partitions that the files do not change are not rewritten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bedcensus.operators.merge import OUTCOMES
from bedcensus.plans.loading.deliveries import DeliveredFile, DeliveryBatch
from bedcensus.plans.loading.rejects import (
    StagedRejects,
    commit_with_rejects,
    stage_empty_rejects,
    draft_rejects,
    publish_staged_rejects,
    rejects_dataset_name,
)
from bedcensus.plans.loading.table_load import TableLoad, changes_dataset_name
from bedcensus.plans.loading.targets import find_target, materialize_ledger_rejects
from bedcensus.schema import HOSPITALS, QUALITY, WAREHOUSE_TABLES, Table
from bedcensus.session import create_literal_df, run_concurrently
from bedcensus.sources.scratch import temporary_folder
from bedcensus.sources.warehouse import Dataset, Warehouse

logger = logging.getLogger(__name__)

_FILE_COLUMNS = {
    "feed": "string",
    "file_id": "bigint",
    "status": "string",
    "file_date": "date",
    "target": "string",
}
_LOG_COLUMNS = {**_FILE_COLUMNS, **dict.fromkeys(OUTCOMES, "bigint")}


def load(
    warehouse: Warehouse,
    deliveries: Sequence[DeliveryBatch],
    today: date | None = None,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    keep_rejects: bool = False,
) -> None:
    """Load unprocessed files into the warehouse, in ascending ``file_id`` order across feeds.

    ``deliveries`` has at most one entry per feed. Facts dated after ``today`` are rejected. With
    ``tables=[HOSPITALS]`` the load ends after its first commit. The reject outputs replace those of
    the previous load, or are appended to them if ``keep_rejects`` is set.
    """
    publish_staged_rejects(warehouse)
    spark = warehouse.spark
    today = today or date.today()
    pending = _get_pending_files(warehouse, deliveries, tables)
    pending_batches = [
        batch.only(set().union(*pending[batch.feed].values()))
        for batch in deliveries
        if pending[batch.feed]
    ]

    with temporary_folder(spark) as folder:
        typed_batches = run_concurrently(
            spark, [partial(batch.staged, folder) for batch in pending_batches]
        )

        loads: dict[Table, TableLoad] = {}

        def get_hospital_rejects() -> DataFrame:
            """Return the hospital rejects for these files, from this load or an earlier interrupted one."""
            change_dfs = [loads[HOSPITALS].changes()] if HOSPITALS in loads else []
            if changes_dataset_name(HOSPITALS) in warehouse:
                change_dfs.append(
                    warehouse.read(changes_dataset_name(HOSPITALS)).drop("version")
                )
            return materialize_ledger_rejects(
                _filter_from_first_file(
                    reduce(DataFrame.unionByName, change_dfs), loads[QUALITY].drops
                ),
                folder,
            )

        for table in tables:
            if batches := [
                batch.only(pending[batch.feed][table])
                for batch in typed_batches
                if table in pending[batch.feed]
            ]:
                loads[table] = TableLoad(
                    warehouse, table, batches, today, folder, get_hospital_rejects
                )
        # Stage all tables concurrently. Only the commits need to be ordered.
        staged = dict(
            zip(
                loads,
                run_concurrently(
                    spark,
                    [
                        partial(_stage_table_load, table_load, keep_rejects)
                        for table_load in loads.values()
                    ],
                ),
            )
        )
        if HOSPITALS in staged:
            commit_with_rejects(warehouse, staged.pop(HOSPITALS))
        if staged:
            commit_with_rejects(warehouse, chain(*staged.values()))


def load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per file and target table, with the file's status, date and row count per outcome."""
    logs = [
        warehouse.read(name)
        for name in map(_log_dataset_name, WAREHOUSE_TABLES)
        if name in warehouse
    ]
    return (
        reduce(DataFrame.unionByName, logs)
        if logs
        else create_literal_df(warehouse.spark, [], _LOG_COLUMNS)
    )


def get_changed_keys(
    warehouse: Warehouse, table: Table, since_version: int
) -> DataFrame:
    """Return the keys upserted into a table after warehouse version ``since_version``; ``is_new`` marks inserts."""
    if changes_dataset_name(table) not in warehouse:
        return (
            warehouse.read(table.name)
            .selectExpr(*table.keys, "false AS is_new")
            .filter("false")
        )
    upserted_df = warehouse.read(changes_dataset_name(table)).filter(
        f"version > {since_version} AND inserted + updated > 0"
    )
    return upserted_df.selectExpr(*table.keys, "inserted > 0 AS is_new")


def _log_dataset_name(table: Table) -> str:
    return f"load_log/{table.name}"


def _filter_from_first_file(
    df: DataFrame, deliveries: Sequence[DeliveryBatch]
) -> DataFrame:
    """Filter out rows before the lowest delivered ``file_id``, so Parquet statistics can skip older history."""
    return df.filter(
        col("file_id")
        >= min(
            (file.file_id for batch in deliveries for file in batch.files), default=0
        )
    )


def _get_pending_files(
    warehouse: Warehouse, deliveries: Sequence[DeliveryBatch], tables: Sequence[Table]
) -> dict[str, dict[Table, list[DeliveredFile]]]:
    """Return the files that have not been loaded yet, keyed by feed and table."""
    pending = {batch.feed: {} for batch in deliveries}
    if len(pending) != len(deliveries) or HOSPITALS not in tables:
        raise ValueError(
            "A load takes each feed once, and always includes the hospitals table."
        )
    processed = set()
    if _log_dataset_name(HOSPITALS) in warehouse:
        processed = set(
            _filter_from_first_file(load_log(warehouse), deliveries)
            .select("feed", "file_id", "target")
            .collect()
        )
    for batch in deliveries:
        for table in tables:
            files = [
                file
                for file in batch.files
                if (batch.feed, file.file_id, table.name) not in processed
            ]
            if skipped_count := len(batch.files) - len(files):
                logger.warning(
                    "Skipping %d %s files that %s already has",
                    skipped_count,
                    batch.feed,
                    table.name,
                )
            target = find_target(batch.feed, table)
            # A target's first load runs even without files, so that its reject outputs exist.
            if target and (files or rejects_dataset_name(target) not in warehouse):
                pending[batch.feed][table] = files
    return pending


def _stage_table_load(
    part: TableLoad, keep_rejects: bool
) -> list[Dataset | StagedRejects]:
    """Stage a table together with its changed keys, load log entries and rejects."""
    reject_tasks = (
        partial(_stage_rejects, part, batch, keep_rejects) for batch in part.drops
    )
    return list(
        chain(
            *run_concurrently(
                part.warehouse.spark,
                [part.stage, partial(_stage_log, part), *reject_tasks],
            )
        )
    )


def _stage_log(part: TableLoad) -> list[Dataset]:
    log_rows = [
        (
            batch.feed,
            *file,
            part.table.name,
            *(part.count(outcome, batch.feed, file) for outcome in OUTCOMES),
        )
        for batch in part.drops
        for file in batch.files
    ]
    return [
        part.warehouse.stage_append(
            _log_dataset_name(part.table),
            create_literal_df(part.warehouse.spark, log_rows, _LOG_COLUMNS),
        )
    ]


def _stage_rejects(
    part: TableLoad, drop: DeliveryBatch, keep: bool
) -> list[Dataset | StagedRejects]:
    warehouse = part.warehouse
    target = find_target(drop.feed, part.table)
    rejects_df = part.rejects(drop)
    if not any(part.count("rejected", drop.feed, file) for file in drop.files):
        return [
            warehouse.declare(rejects_dataset_name(target), rejects_df),
            stage_empty_rejects(warehouse, target, rejects_df.columns, keep),
        ]
    stage_quarantine = partial(
        warehouse.stage_append,
        rejects_dataset_name(target),
        rejects_df.filter("reason IS NOT NULL"),
    )
    return run_concurrently(
        warehouse.spark,
        [stage_quarantine, partial(draft_rejects, warehouse, target, rejects_df, keep)],
    )
