"""Dry-run diff of each weekly file, independently, against the stored beds table. No file is loaded or rejected."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, when

from bedcensus.functions.parsing import parse_date
from bedcensus.operators.changes import differs, with_stored_values
from bedcensus.operators.merge import INSERT, UNCHANGED, UPDATE
from bedcensus.operators.salted import with_group_aggregates
from bedcensus.operators.temporal import distinct_dates, on_dates
from bedcensus.plans.feeds.cleaning import is_valid_report
from bedcensus.schema import BEDS, MEASURES, WEEK
from bedcensus.sources.scratch import materialize

_FILE_KEY = ["file_id", *BEDS.keys]


def filter_beds_to_delivered_weeks(beds: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Filter ``beds`` to the weeks present in the raw feed, without scanning the rest of the history."""
    weeks_df = raw_df.select(WEEK).distinct().withColumn(WEEK, parse_date(WEEK))
    return on_dates(beds, WEEK, distinct_dates(weeks_df, WEEK))


def change_set(cleaned_df: DataFrame, beds: DataFrame) -> DataFrame:
    """Return the merge ``action`` for each cleaned row.

    If any row for a stored key is unparseable or changed, all rows with that key in the file are updates.
    """
    compared_df = materialize(
        with_stored_values(cleaned_df, beds, BEDS.keys, MEASURES, "left").select(
            "row_id",
            *_FILE_KEY,
            isnotnull("stored").alias("is_stored"),
            (col("is_bad") | differs(MEASURES)).alias("differs"),
        )
    )
    change_aggs = [bool_or(expr("is_stored AND differs")).alias("is_changed")]
    flagged_df = with_group_aggregates(
        compared_df,
        _FILE_KEY,
        change_aggs,
        spread_by="row_id",
        having="is_changed",
        how="left",
    )
    action = f"CASE WHEN NOT is_stored THEN '{INSERT}' WHEN is_changed THEN '{UPDATE}' ELSE '{UNCHANGED}' END AS action"
    return flagged_df.selectExpr("row_id", *_FILE_KEY, action)


def duplicate_keys(cleaned_df: DataFrame, beds: DataFrame, today: date) -> DataFrame:
    """Find duplicate hospital-week keys within each file.

    Reports the number of distinct ``versions`` among the valid rows and the row a load would keep.
    """
    keyed_df = cleaned_df.dropna(subset=list(BEDS.keys)).withColumn(
        "valid_id", when(is_valid_report(today), col("row_id"))
    )
    # Group by version first to distribute a skewed key across tasks.
    versions_df = keyed_df.groupBy(*_FILE_KEY, *MEASURES).agg(
        count("*").alias("row_count"),
        count("valid_id").alias("valid_rows"),
        F.min("valid_id").alias("first_id"),
        F.max("valid_id").alias("last_id"),
    )
    key_stats_df = versions_df.groupBy(*_FILE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("valid_rows").alias("valid_rows"),
        count("first_id").alias("versions"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    duplicates_df = key_stats_df.filter("row_count > 1").join(
        beds.selectExpr(*BEDS.keys, "true AS found"), list(BEDS.keys), "left"
    )
    return duplicates_df.selectExpr(
        *_FILE_KEY,
        "row_count",
        "valid_rows",
        "versions",
        "found IS NOT NULL AS is_stored",
        "IF(found, last_id, first_id) AS winner_row_id",
    )
