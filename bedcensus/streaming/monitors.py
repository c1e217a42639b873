"""Streaming monitors for the weekly feed. Rows may arrive out of order, and late data is never dropped."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from bedcensus.operators.constraints import has_null
from bedcensus.operators.temporal import latest_per_key
from bedcensus.plans.feeds.cleaning import clean_hhs, is_valid_report
from bedcensus.schema import ARRIVAL_ORDER, BEDS, PK, WEEK
from bedcensus.sources.warehouse import Dataset, Warehouse
from bedcensus.streaming.sink import commit_batches

FEED_HEALTH = "live/feed_health"
LAST_REPORTS = "live/last_reports"

LATE_AFTER_DAYS = 21
# Compact the appended reports back to one row per hospital after this many batches.
MERGE_AFTER_BATCHES = 32

_FEED_HEALTH_STATE = f"{FEED_HEALTH}_state"
_COUNT_COLUMNS = ("row_count", "bad_rows", "keyless_rows")
_RECENCY_ORDER = [WEEK, *ARRIVAL_ORDER]


def start_feed_health(
    raw_df: DataFrame,
    get_files: Callable[[], DataFrame],
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``FEED_HEALTH``: total, malformed, null-key and late row counts for listed files, by arrival week.

    ``get_files`` is called for every batch. Counts are stored per file, so rows that arrive before their file
    is listed are included from the first batch after it is listed.
    """
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS]

    def stage_batch(warehouse: Warehouse, batch_df: DataFrame) -> list[Dataset]:
        df = (
            batch_df.unionByName(warehouse.read(_FEED_HEALTH_STATE))
            if _FEED_HEALTH_STATE in warehouse
            else batch_df
        )
        staged_state = warehouse.stage_replace(
            _FEED_HEALTH_STATE, df.groupBy("file_id", WEEK).agg(*sum_exprs)
        )
        file_counts_df = warehouse.read_staged(staged_state).join(
            get_files().selectExpr("file_id", "date(received_at) AS arrived"), "file_id"
        )
        late_sum = expr(
            f"sum(IF(datediff(arrived, {WEEK}) > {LATE_AFTER_DAYS}, row_count, 0)) AS late_rows"
        )
        weekly_df = file_counts_df.groupBy(
            trunc("arrived", "week").alias("window_start")
        ).agg(*sum_exprs, late_sum)
        return [staged_state, warehouse.stage_replace(FEED_HEALTH, weekly_df)]

    flags = (lit(True), col("is_bad"), has_null(BEDS.keys))
    flagged_df = clean_hhs(raw_df).select(
        "file_id",
        WEEK,
        *(
            flag.cast("long").alias(col_name)
            for flag, col_name in zip(flags, _COUNT_COLUMNS)
        ),
    )
    return commit_batches(flagged_df, root, FEED_HEALTH, stage_batch, every)


def start_last_reports(
    raw_df: DataFrame, root: str, today: date | None = None, every: str | None = None
) -> StreamingQuery:
    """Track each hospital's latest valid report. A late-arriving report for an older week does not replace it.

    Each batch appends rows only for the hospitals it contains, so use ``last_reports`` to deduplicate ``LAST_REPORTS``.
    """

    def stage_batch(warehouse: Warehouse, batch_df: DataFrame) -> list[Dataset]:
        if (
            LAST_REPORTS not in warehouse
            or len(warehouse.paths(LAST_REPORTS)) < MERGE_AFTER_BATCHES
        ):
            return [
                warehouse.stage_append(
                    LAST_REPORTS, latest_per_key(batch_df, [PK], _RECENCY_ORDER)
                )
            ]
        compacted_df = latest_per_key(
            warehouse.read(LAST_REPORTS).unionByName(batch_df), [PK], _RECENCY_ORDER
        )
        return [warehouse.stage_replace(LAST_REPORTS, compacted_df)]

    reports_df = (
        clean_hhs(raw_df)
        .filter(is_valid_report(today))
        .select(PK, *_RECENCY_ORDER, "hospital_name")
    )
    return commit_batches(reports_df, root, LAST_REPORTS, stage_batch, every)


def last_reports(warehouse: Warehouse) -> DataFrame:
    """Return each hospital's latest report from the output of ``start_last_reports``."""
    return latest_per_key(warehouse.read(LAST_REPORTS), [PK], _RECENCY_ORDER)


def get_nonreporting_hospitals(warehouse: Warehouse) -> DataFrame:
    """Return the hospitals whose last report predates the latest week reported by any hospital."""
    latest_week = lit(warehouse.read(LAST_REPORTS).agg(F.max(WEEK)).first()[0])
    nonreporting_df = last_reports(warehouse).filter(col(WEEK) < latest_week)
    days_since_report = datediff(latest_week, WEEK).alias("days_silent")
    return nonreporting_df.select(
        PK, "hospital_name", col(WEEK).alias("last_reported"), days_since_report
    )
