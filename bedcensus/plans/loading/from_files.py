"""Main entry points for loading CSV files from storage."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bedcensus.plans.loading.deliveries import (
    LOADED,
    DeliveredFile,
    DeliveryBatch,
    validate_deliveries,
)
from bedcensus.plans.loading.load import load, load_log
from bedcensus.schema import CMS, FEED_HEADERS, HHS, RECORD_DATE
from bedcensus.session import create_literal_df
from bedcensus.sources.csv_files import CsvScan, CsvSource
from bedcensus.sources.files import Location
from bedcensus.sources.scratch import temporary_folder
from bedcensus.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

UNREADABLE_ROWS = "unreadable_rows"
_IN_PROGRESS_FILES = "files_being_loaded"


class CsvFile(NamedTuple):
    """A delivery: a single file or a folder of part files. ``record_date`` is the date of a ratings file."""

    feed: str
    path: str
    record_date: date | str | None = None


class FileRejectedError(ValueError):
    """No file passed validation, and nothing was written."""


def load_hhs_file(
    warehouse: Warehouse, path: str, today: date | None = None, strict: bool = False
) -> DataFrame:
    """Load a weekly capacity file. It is rejected if a column is missing or it does not cover exactly one week."""
    return load_files(warehouse, [CsvFile(HHS, path)], today, strict)


def load_cms_file(
    warehouse: Warehouse,
    record_date: date | str | None,
    path: str,
    today: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a ratings file as of ``record_date``. It is rejected if a column is missing or the date is malformed."""
    return load_files(warehouse, [CsvFile(CMS, path, record_date)], today, strict)


def load_files(
    warehouse: Warehouse,
    files: Sequence[CsvFile],
    today: date | None = None,
    strict: bool = False,
    keep_rejects: bool = False,
    progress: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load files from either feed in the given order, in a single pass, and return their load log entries.

    An invalid file (see ``validate_files``) is rejected without blocking the others; with ``strict``, so is a file
    with an unparseable row. Each call assigns new file ids unless it retries an unfinished load. The caller's
    ``progress`` is saved in the same commit that marks this load complete.
    """
    spark = warehouse.spark
    fingerprint = [
        [*map(str, file), Location(spark, file.path).modified_at()] for file in files
    ]
    unfinished = warehouse.progress.get(_IN_PROGRESS_FILES)
    if unfinished and unfinished["files"] == fingerprint:
        first_id = unfinished["first_id"]
    else:
        if unfinished:
            logger.warning(
                "An earlier load did not finish; its files must be loaded again: %s",
                unfinished["files"],
            )
        first_id = (load_log(warehouse).agg(F.max("file_id")).first()[0] or 0) + 1

    files_by_id = dict(enumerate(files, first_id))
    with temporary_folder(spark) as folder:
        scan = _scan_csv_files(spark, files_by_id, folder)
        deliveries = [
            _validate_feed_files(scan, feed, files_by_id, strict)
            for feed in {file.feed for file in files}
        ]
        results = sorted(file for batch in deliveries for file in batch.files)
        if all(result.status != LOADED for result in results):
            raise FileRejectedError(
                "; ".join(
                    f"{files_by_id[r.file_id].path} is refused: {r.status}"
                    for r in results
                )
            )
        warehouse.commit(
            progress={_IN_PROGRESS_FILES: {"files": fingerprint, "first_id": first_id}}
        )
        load(warehouse, deliveries, today, keep_rejects=keep_rejects)
        warehouse.commit(progress={_IN_PROGRESS_FILES: None, **(progress or {})})
    return load_log(warehouse).filter(col("file_id") >= first_id)


def validate_files(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Validate the encoding, quoting and feed headers of CSV files as a load would, without loading them.

    Returns one row per file with its 1-based ``number``, ``path`` and ``status``. The status is the first
    applicable of bad_encoding, unclosed_quote and missing_column (explained in ``detail``), otherwise ok. Valid files
    also get counts of ``records``, and of ``short_records`` and ``long_records`` (fewer or more fields than the header).
    """
    files_by_id = dict(enumerate(files, 1))
    with temporary_folder(spark) as folder:
        scan = _scan_csv_files(spark, files_by_id, folder)
        counts_by_file = {
            file_id: counts for file_id, *counts in scan.record_counts().collect()
        }
    rows = [
        (
            (number, file.path, error.status, None, None, None, str(error))
            if (error := scan.faults.get(number))
            else (number, file.path, "ok", *counts_by_file.get(number, (0, 0, 0)), None)
        )
        for number, file in files_by_id.items()
    ]
    count_schema = dict.fromkeys(("records", "short_records", "long_records"), "bigint")
    return create_literal_df(
        spark,
        rows,
        {
            "number": "bigint",
            "path": "string",
            "status": "string",
            **count_schema,
            "detail": "string",
        },
    )


def _scan_csv_files(
    spark: SparkSession, files: Mapping[int, CsvFile], folder: str
) -> CsvScan:
    sources = {
        file_id: CsvSource(file.path, FEED_HEADERS[file.feed])
        for file_id, file in files.items()
    }
    scan = CsvScan(spark, sources, folder)
    for error in scan.faults.values():
        logger.warning("%s", error)
    return scan


def _validate_feed_files(
    scan: CsvScan, feed: str, files: Mapping[int, CsvFile], strict: bool
) -> DeliveryBatch:
    """Validate the files that belong to ``feed``."""
    feed_files = {file_id: file for file_id, file in files.items() if file.feed == feed}
    rejected = [
        DeliveredFile(file_id, error.status)
        for file_id, error in scan.faults.items()
        if file_id in feed_files
    ]
    listing_rows = [
        (file_id, file.record_date)
        for file_id, file in feed_files.items()
        if file_id not in scan.faults
    ]
    listing = create_literal_df(
        scan.spark, listing_rows, {"file_id": "bigint", RECORD_DATE: "string"}
    )
    batch = validate_deliveries(
        feed, scan.fields(FEED_HEADERS[feed]), listing, listing.select("file_id")
    )
    results = {file.file_id: file for file in batch.files + rejected}
    if strict:
        for (file_id,) in (
            batch.only(batch.files)
            .rows.filter("is_bad")
            .select("file_id")
            .distinct()
            .collect()
        ):
            results[file_id] = DeliveredFile(file_id, UNREADABLE_ROWS)
    return batch.only(sorted(results.values()))
