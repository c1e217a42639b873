"""Entry points that run the loads against a directory of tables.

Each initialises a new warehouse in the shared checkpoint directory from the tables in ``data_dir`` and
applies the feeds pending there. ``data_dir`` itself is never modified.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bedcensus.operators.merge import OUTCOMES
from bedcensus.plans.dates import LOAD_DATE, RETRY_DATE
from bedcensus.plans.loading import dry_run, summaries
from bedcensus.plans.loading.deliveries import (
    LOADED,
    DeliveryBatch,
    validate_cms_deliveries,
    csv_deliveries,
    hhs_deliveries,
)
from bedcensus.plans.loading.load import load, load_log
from bedcensus.plans.loading.rejects import reject_outputs
from bedcensus.plans.loading.retry import retry_rejects
from bedcensus.plans.reports import publishing
from bedcensus.schema import (
    BEDS,
    CMS,
    CMS_FEED,
    FEED_FILES,
    FEED_LINES,
    HHS,
    HHS_FEED,
    HOSPITALS,
    PK,
    QUALITY,
    RATING,
    WAREHOUSE_TABLES,
)
from bedcensus.session import run_concurrently
from bedcensus.sources.tables import read_table, read_tables
from bedcensus.sources.warehouse import Warehouse


def waiting_deliveries(spark: SparkSession, data_dir: str, feed: str) -> DeliveryBatch:
    """Read one feed's pending files from ``data_dir``, already parsed into fields."""
    if feed == HHS:
        return hhs_deliveries(read_table(spark, data_dir, HHS_FEED))
    return validate_cms_deliveries(
        read_table(spark, data_dir, CMS_FEED), read_table(spark, data_dir, FEED_FILES)
    )


def _read_pending_deliveries(
    spark: SparkSession, data_dir: str, *feeds: str
) -> list[DeliveryBatch]:
    return run_concurrently(
        spark, [partial(waiting_deliveries, spark, data_dir, feed) for feed in feeds]
    )


def _load_warehouse(
    spark: SparkSession,
    data_dir: str,
    today: date,
    *feeds: str,
    tables=WAREHOUSE_TABLES,
) -> Warehouse:
    warehouse = Warehouse.create(spark, adopt=data_dir)
    load(warehouse, _read_pending_deliveries(spark, data_dir, *feeds), today, tables)
    return warehouse


def _get_load_counts(warehouse: Warehouse) -> DataFrame:
    return load_log(warehouse).selectExpr(
        "file_id", "target", f"status = '{LOADED}' AS accepted", *OUTCOMES
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three tables, copy in the existing rows, and return row and null counts per column."""
    warehouse = Warehouse.create(spark)
    copy_tasks = [
        partial(warehouse.stage_append, t.name, read_table(spark, data_dir, t))
        for t in WAREHOUSE_TABLES
    ]
    warehouse.commit(*run_concurrently(spark, copy_tasks))
    return summaries.describe_tables(Warehouse.create(spark, warehouse.root))


def load_hhs(spark: SparkSession, data_dir: str, today: date = LOAD_DATE) -> DataFrame:
    """Load the weekly HHS files and count each file's rows by table and outcome.

    ``from_files.load_hhs_file`` runs the same load for a CSV file in storage.
    """
    return _get_load_counts(_load_warehouse(spark, data_dir, today, HHS))


def load_cms(spark: SparkSession, data_dir: str, today: date = LOAD_DATE) -> DataFrame:
    """Load the CMS ratings files and count each file's rows by table and outcome.

    ``from_files.load_cms_file`` runs the same load for a date and a CSV file in storage.
    """
    return _get_load_counts(_load_warehouse(spark, data_dir, today, CMS))


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Load the raw CSV files of both feeds. An invalid file is rejected without blocking the others."""
    lines_df = read_table(spark, data_dir, FEED_LINES)
    manifest_df = read_table(spark, data_dir, FEED_FILES)
    warehouse = Warehouse.create(spark, adopt=data_dir)
    load(
        warehouse,
        run_concurrently(
            spark,
            [
                partial(csv_deliveries, lines_df, manifest_df, feed)
                for feed in (HHS, CMS)
            ],
        ),
        today,
    )
    return load_log(warehouse).select("file_id", "target", "status", *OUTCOMES)


def upsert_hospitals_hhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly files and return the hospitals table. Only the HHS feed's columns are written."""
    return _load_warehouse(spark, data_dir, LOAD_DATE, HHS, tables=[HOSPITALS]).read(
        HOSPITALS.name
    )


def upsert_hospitals_cms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ratings files and return the hospitals table. Only the CMS feed's columns are written."""
    return _load_warehouse(spark, data_dir, LOAD_DATE, CMS, tables=[HOSPITALS]).read(
        HOSPITALS.name
    )


def upsert_hospital_beds(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Upsert the weekly files and return the beds table. Reissued files update a week; late files backfill it."""
    return _load_warehouse(spark, data_dir, today, HHS).read(BEDS.name)


def upsert_hospital_quality(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Upsert the ratings files and return the rating history. Ratings of unknown hospitals are rejected."""
    return _load_warehouse(spark, data_dir, today, CMS).read(QUALITY.name)


def replay_both_feeds(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Replay both feeds in arrival order and return the hospitals table. Shared columns are last-write-wins."""
    return _load_warehouse(spark, data_dir, today, HHS, CMS).read(HOSPITALS.name)


def rebuild_warehouse(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Backfill an empty warehouse from the delivered files alone, and summarise each hospital."""
    warehouse = Warehouse.create(spark)
    load(warehouse, _read_pending_deliveries(spark, data_dir, HHS, CMS), today)
    return summaries.summarize_hospitals(warehouse)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Simulate a restart: stop the weekly load between its two tables, resume it, and summarise each week.

    Restarts rely only on persisted state. The first completes the load, and the second is a no-op.
    """
    root = Warehouse.create(spark, adopt=data_dir).root
    deliveries = _read_pending_deliveries(spark, data_dir, HHS)
    for tables in ([HOSPITALS], WAREHOUSE_TABLES, WAREHOUSE_TABLES):
        load(Warehouse(spark, root), deliveries, today, tables)
    return summaries.summarize_weeks(Warehouse(spark, root))


def load_then_report(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Run the weekly cycle: load both feeds, publish the latest week's reports, and return its bed use by rating."""
    warehouse = _load_warehouse(spark, data_dir, today, HHS, CMS)
    report = publishing.publish_weekly_report(warehouse)
    return (
        report.read("beds_by_quality")
        .join(warehouse.read(HOSPITALS.name), PK)
        .select(
            PK,
            lit(report.as_of).cast("date").alias("as_of"),
            "hospital_name",
            RATING,
            "beds_in_use",
        )
    )


def refresh_trend_after_load(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Store the trend, load the weekly files, refresh the affected weeks, and report which are new or restated."""
    warehouse = Warehouse.create(spark, adopt=data_dir)
    previous_trend_df = publishing.refresh_trend(warehouse)
    load(warehouse, _read_pending_deliveries(spark, data_dir, HHS), today)
    return publishing.compare_trends(
        previous_trend_df, publishing.refresh_trend(warehouse)
    )


def _quarantine_feed(
    spark: SparkSession, data_dir: str, today: date, feed: str
) -> DataFrame:
    rejects_df = dry_run.quarantine_rejects(
        Warehouse.create(spark, adopt=data_dir),
        waiting_deliveries(spark, data_dir, feed),
        today,
    )
    return rejects_df.select("row_id", "target", "file_id", PK, "action", "reason")


def quarantine_hhs_rows(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Return every rejected HHS row with its target table, attempted action and reject reason."""
    return _quarantine_feed(spark, data_dir, today, HHS)


def quarantine_cms_rows(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Return every rejected CMS row, including ratings whose new hospital was rejected."""
    return _quarantine_feed(spark, data_dir, today, CMS)


def write_reject_csv(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Validate each feed against the existing tables, write the eight reject CSV outputs, and read them back."""
    warehouse = Warehouse.create(spark, adopt=data_dir)
    dry_run.publish_rejects(
        warehouse, _read_pending_deliveries(spark, data_dir, HHS, CMS), today
    )
    return reject_outputs(warehouse).select(
        "reject_file", "row_id", "file_id", PK, "hospital_name", "address", "zip"
    )


def retry_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    today: date = LOAD_DATE,
    retry_date: date = RETRY_DATE,
) -> DataFrame:
    """Load both feeds, then retry rows rejected for a future date or unknown hospital as of ``retry_date``."""
    return retry_rejects(
        Warehouse(spark, _load_warehouse(spark, data_dir, today, HHS, CMS).root),
        retry_date,
    )


def weekly_total_vintages(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Return each week's totals after every delivery, to reproduce earlier reports and measure revisions."""
    beds, manifest_df = read_tables(spark, data_dir, BEDS, FEED_FILES)
    return dry_run.compute_weekly_total_vintages(
        beds, waiting_deliveries(spark, data_dir, HHS), manifest_df, today
    )


def hospital_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals audit trail: each attribute change with its source feed, file and previous value."""
    hospitals = read_table(spark, data_dir, HOSPITALS)
    return dry_run.get_hospital_changes(
        hospitals, _read_pending_deliveries(spark, data_dir, HHS, CMS), LOAD_DATE
    )
