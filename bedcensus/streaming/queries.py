"""Entry points that run the streaming jobs on a directory of tables.

Each job streams all available data from a feed in ``data_dir`` into a new warehouse and returns the
stored result. Pass the ``root`` of an earlier run to resume from its checkpoint and process only new files.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.dates import LOAD_DATE
from bedcensus.plans.loading.summaries import summarize_rating_history
from bedcensus.schema import (
    BEDS,
    CMS_FEED,
    FEED_FILES,
    HHS_FEED,
    HOSPITALS,
    MEASURES,
    PK,
)
from bedcensus.sources.scratch import new_scratch_path
from bedcensus.sources.tables import read_table, stream_feed
from bedcensus.sources.warehouse import Warehouse
from bedcensus.streaming import loads, monitors
from bedcensus.streaming.weekly_state import (
    BedRevisions,
    CovidByCity,
    StreamingMetric,
    RecordsLoaded,
)


def stream_load_hhs(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE, root: str | None = None
) -> DataFrame:
    """Incrementally load weekly files and return the bed table with each hospital's latest name."""
    root = Warehouse.create(spark, root, adopt=data_dir).root
    loads.start_hhs_load(
        stream_feed(spark, data_dir, HHS_FEED), root, today
    ).awaitTermination()
    hospitals_df, beds_df, _ = Warehouse(spark, root).tables()
    return beds_df.join(hospitals_df, PK, "left").select(
        *BEDS.keys, "hospital_name", *MEASURES
    )


def stream_load_cms(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE, root: str | None = None
) -> DataFrame:
    """Incrementally load ratings files and return every hospital with its current rating."""
    root = Warehouse.create(spark, root, adopt=data_dir).root
    get_files = partial(read_table, spark, data_dir, FEED_FILES)
    loads.start_cms_load(
        stream_feed(spark, data_dir, CMS_FEED), get_files, root, today
    ).awaitTermination()
    hospitals_df, _, quality_df = Warehouse(spark, root).tables()
    df = hospitals_df.select(PK, "hospital_name", "ems_provided").join(
        summarize_rating_history(quality_df), PK, "left"
    )
    return df.fillna(0, "rating_count")


def stream_feed_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count malformed, null-key and late rows in the weekly feed by arrival week."""
    root = root or new_scratch_path(spark, "live")
    get_files = partial(read_table, spark, data_dir, FEED_FILES)
    monitors.start_feed_health(
        stream_feed(spark, data_dir, HHS_FEED), get_files, root
    ).awaitTermination()
    return Warehouse(spark, root).read(monitors.FEED_HEALTH)


def stream_nonreporting(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE, root: str | None = None
) -> DataFrame:
    """Track each hospital's latest report and return the hospitals that have stopped reporting."""
    root = root or new_scratch_path(spark, "live")
    monitors.start_last_reports(
        stream_feed(spark, data_dir, HHS_FEED), root, today
    ).awaitTermination()
    return monitors.get_nonreporting_hospitals(Warehouse(spark, root))


def stream_records_loaded(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE, root: str | None = None
) -> DataFrame:
    """Count the distinct hospitals that reported each week."""
    return _run_streaming_metric(
        spark, data_dir, RecordsLoaded(root or new_scratch_path(spark, "live"), today)
    )


def stream_covid_by_city(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE, root: str | None = None
) -> DataFrame:
    """Aggregate COVID patients by city and week, with corrections replacing earlier values."""
    get_hospitals = partial(read_table, spark, data_dir, HOSPITALS)
    return _run_streaming_metric(
        spark,
        data_dir,
        CovidByCity(root or new_scratch_path(spark, "live"), get_hospitals, today),
    )


def stream_bed_revisions(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE, root: str | None = None
) -> DataFrame:
    """Log every incoming row that revises a hospital-week already seen in the stream."""
    return _run_streaming_metric(
        spark, data_dir, BedRevisions(root or new_scratch_path(spark, "live"), today)
    )


def _run_streaming_metric(
    spark: SparkSession, data_dir: str, metric: StreamingMetric
) -> DataFrame:
    metric.start(stream_feed(spark, data_dir, HHS_FEED)).awaitTermination()
    return Warehouse(spark, metric.root).read(metric.name)
