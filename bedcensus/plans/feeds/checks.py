"""File-level validation. A file that fails a check is rejected before anything is written."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bedcensus.functions.parsing import parse_date
from bedcensus.schema import FEED_HEADERS, WEEK
from bedcensus.sources.csv_records import resolve_file_layouts, split_records

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedScan:
    """A feed's CSV records split into raw fields, and the missing header columns for each ``file_id``."""

    rows: DataFrame
    lacking: dict[int, list[str]]


def scan_feed(records_df: DataFrame, files_df: DataFrame, feed: str) -> FeedScan:
    """Split a feed's CSV records using each file's header, logging a warning for each file with missing columns."""
    headers = FEED_HEADERS[feed]
    layouts_df = resolve_file_layouts(
        files_df.filter((col("feed") == feed) & col("csv_header").isNotNull()), headers
    )
    missing_cols_by_file = dict(
        sorted(layouts_df.select("file_id", "lacking").collect())
    )
    for file_id, columns in missing_cols_by_file.items():
        if columns:
            logger.warning(
                "%s file %s lacks the columns: %s", feed, file_id, ", ".join(columns)
            )
    return FeedScan(
        split_records(records_df, layouts_df, headers), missing_cols_by_file
    )


def check_single_week(
    raw_df: DataFrame, expected_files_df: DataFrame | None = None
) -> DataFrame:
    """Count the rows and distinct weeks in each weekly file, marking it ``accepted`` if it has exactly one week.

    All unparseable weeks count as a single week. Files in ``expected_files_df`` are included even if empty.
    """
    # Each file has very few distinct week strings, so aggregate before parsing.
    week_counts_df = raw_df.groupBy("file_id", WEEK).agg(count("*").alias("row_count"))
    weeks_df = week_counts_df.withColumn(WEEK, parse_date(WEEK))
    if expected_files_df is not None:
        weeks_df = weeks_df.unionByName(
            expected_files_df.selectExpr("file_id", "0L AS row_count"),
            allowMissingColumns=True,
        )
    file_stats_df = weeks_df.groupBy("file_id").agg(
        F.sum("row_count").alias("row_count"),
        expr(
            f"size(collect_set({WEEK})) + bigint(bool_or({WEEK} IS NULL AND row_count > 0)) AS distinct_weeks"
        ),
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
    )
    return file_stats_df.withColumn("accepted", col("distinct_weeks") == 1)
