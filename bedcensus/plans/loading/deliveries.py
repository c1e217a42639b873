"""Validate delivered files and parse their rows into typed columns for loading.

Per-file validation results are collected to the driver, because a load needs them as literals for partition
pruning. The rows stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from bedcensus.operators.key_filter import with_bloom_filter_flag
from bedcensus.plans.feeds.checks import check_single_week, scan_feed
from bedcensus.plans.feeds.cleaning import clean_cms, clean_hhs, with_record_date
from bedcensus.schema import CMS, HHS, PK
from bedcensus.session import create_literal_df
from bedcensus.sources.csv_files import MISSING_COLUMN
from bedcensus.sources.scratch import materialize

LOADED = "loaded"
NOT_ONE_WEEK = "not_one_week"
BAD_DATE = "bad_date"
# Flag column on staged rows: true if the same file may contain another row with the same id.
IS_REPEATED = "is_repeated"


class DeliveredFile(NamedTuple):
    """``status`` is ``LOADED`` or the file's rejection reason; ``file_date`` is its week or rating date."""

    file_id: int
    status: str
    file_date: date | None = None


@dataclass(frozen=True)
class DeliveryBatch:
    """A batch of files from one feed, with each file's validation result and the typed rows of all files.

    ``marked_rows`` returns the same rows with ``IS_REPEATED``. Its extra pass over the ids only pays off when staging.
    """

    feed: str
    files: list[DeliveredFile]
    rows: DataFrame
    marked_rows: Callable[[], DataFrame] | None = None

    def only(self, files: Iterable[DeliveredFile]) -> DeliveryBatch:
        """Return a batch restricted to ``files``, keeping only the rows of accepted files."""
        files = list(files)
        accepted_ids = ", ".join(
            str(file.file_id) for file in files if file.status == LOADED
        )
        return replace(
            self,
            files=files,
            rows=self.rows.filter(
                f"file_id IN ({accepted_ids})" if accepted_ids else "false"
            ),
        )

    def staged(self, folder: str | None = None) -> DeliveryBatch:
        """Return the batch with its accepted rows materialized, so that multiple passes parse them only once."""
        source = replace(self, rows=self.marked_rows()) if self.marked_rows else self
        return DeliveryBatch(
            self.feed,
            self.files,
            materialize(source.only(self.files).rows, folder, "zstd"),
        )

    @property
    def dates(self) -> set[date]:
        """The dates of the accepted files."""
        return {
            file.file_date
            for file in self.files
            if file.status == LOADED and file.file_date
        }


def hhs_deliveries(raw: DataFrame, expected: DataFrame | None = None) -> DeliveryBatch:
    """Validate and parse raw weekly files. ``expected`` lists ``file_id``s to validate even if they have no rows."""
    results = (
        check_single_week(raw, expected)
        .select("file_id", "accepted", "first_week")
        .collect()
    )
    files = [
        (
            DeliveredFile(file_id, LOADED, week)
            if accepted
            else DeliveredFile(file_id, NOT_ONE_WEEK)
        )
        for file_id, accepted, week in results
    ]
    return DeliveryBatch(
        HHS,
        sorted(files),
        clean_hhs(raw),
        lambda: clean_hhs(_flag_possible_duplicates(raw, PK), [IS_REPEATED]),
    )


def validate_cms_deliveries(
    raw: DataFrame, listing: DataFrame, expected: DataFrame | None = None
) -> DeliveryBatch:
    """Validate and parse raw ratings files, dated by ``listing``. ``expected`` lists all ``file_id``s, if known."""
    file_ids = raw.select("file_id").distinct() if expected is None else expected
    file_dates = with_record_date(file_ids, listing).collect()
    files = [
        DeliveredFile(file_id, LOADED if record_date else BAD_DATE, record_date)
        for file_id, record_date in file_dates
    ]

    def build_flagged_rows() -> DataFrame:
        return clean_cms(
            _flag_possible_duplicates(raw, "facility_id"), listing, [IS_REPEATED]
        )

    return DeliveryBatch(
        CMS, sorted(files), clean_cms(raw, listing), build_flagged_rows
    )


def validate_deliveries(
    feed: str, raw: DataFrame, listing: DataFrame, expected: DataFrame
) -> DeliveryBatch:
    """Validate and parse the ``expected`` files of either feed from their raw fields."""
    return (
        hhs_deliveries(raw, expected)
        if feed == HHS
        else validate_cms_deliveries(raw, listing, expected)
    )


def csv_deliveries(records: DataFrame, listing: DataFrame, feed: str) -> DeliveryBatch:
    """Build a batch from the CSV records of one feed's files that have a header in ``listing``."""
    scan = scan_feed(records, listing, feed)
    rejected = [
        DeliveredFile(file_id, MISSING_COLUMN)
        for file_id, missing in scan.lacking.items()
        if missing
    ]
    readable_ids = [
        (file_id,) for file_id, missing in scan.lacking.items() if not missing
    ]
    expected = create_literal_df(
        records.sparkSession, readable_ids, {"file_id": "bigint"}
    )
    batch = validate_deliveries(feed, scan.rows, listing, expected)
    return replace(batch, files=sorted(batch.files + rejected))


def _flag_possible_duplicates(raw: DataFrame, id_column: str) -> DataFrame:
    """Add ``IS_REPEATED``, false only if the id is definitely unique in its file. Only id hashes are shuffled."""
    num_partitions = raw.sparkSession.sparkContext.defaultParallelism
    # Repartition a small, single-partition delivery so that parsing does not run in a single task.
    partitioned = (
        raw.repartition(num_partitions, "row_id")
        if raw.rdd.getNumPartitions() == 1
        else raw
    )
    key = xxhash64("file_id", id_column).alias("id_in_file")
    duplicate_keys = raw.groupBy(key).count().filter("count > 1").drop("count")
    return with_bloom_filter_flag(
        partitioned.select("*", key), duplicate_keys, IS_REPEATED
    ).drop("id_in_file")
