"""Intermediate steps of the weekly report: hospital-level rows and individual aggregations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from bedcensus.functions import formatting, measures
from bedcensus.operators import temporal
from bedcensus.plans.dates import REPORT_DATE
from bedcensus.plans.reports import weekly
from bedcensus.schema import (
    BEDS,
    COVID_USED,
    HOSPITALS,
    MEASURES,
    PK,
    QUALITY,
    RATING,
    RECORD_DATE,
    WEEK,
)
from bedcensus.sources.tables import read_table, read_tables


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed rows with a non-null COVID count, which are the rows shown on each week's COVID map."""
    return read_table(spark, data_dir, BEDS).filter(isnotnull(COVID_USED))


def filter_up_to_date(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return rating rows dated on or before ``as_of``."""
    return temporal.up_to(read_table(spark, data_dir, QUALITY), RECORD_DATE, as_of)


def filter_week(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return bed rows for the report week."""
    return temporal.on_date(read_table(spark, data_dir, BEDS), WEEK, as_of)


def filter_trailing_weeks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return bed rows within the bed summary's lookback window."""
    return temporal.trailing_weeks(
        read_table(spark, data_dir, BEDS), WEEK, as_of, weekly.SUMMARY_LOOKBACK_WEEKS
    )


def filter_has_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed rows with adult bed capacity, which are the rows included in utilization comparisons."""
    return read_table(spark, data_dir, BEDS).filter(measures.has_capacity())


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest collection week, which is the default report date."""
    return weekly.get_latest_week(read_table(spark, data_dir, BEDS))


def join_hospital_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join bed rows to the hospital table, keeping all hospital attributes."""
    hospitals, beds = read_tables(spark, data_dir, HOSPITALS, BEDS)
    return beds.join(hospitals, PK)


def join_rating_as_of(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Join the report week's hospitals to their ratings as of the report date, dropping unrated hospitals."""
    ratings = weekly.get_ratings_as_of(read_table(spark, data_dir, QUALITY), as_of)
    week_beds = temporal.on_date(join_hospital_beds(spark, data_dir), WEEK, as_of)
    return week_beds.join(ratings, PK).select(
        PK, "hospital_name", RECORD_DATE, RATING, *MEASURES
    )


def absent_in_week(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return hospitals missing from the report week with their addresses, including those that never reported."""
    return read_table(spark, data_dir, HOSPITALS).join(
        filter_week(spark, data_dir, as_of), PK, "left_anti"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of hospitals that have reported at least once."""
    return read_table(spark, data_dir, BEDS).select(PK).distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by week and state, to help diagnose drops in the number of records loaded."""
    return (
        join_hospital_beds(spark, data_dir)
        .groupBy(WEEK, "state")
        .agg(count("*").alias("records_loaded"))
    )


def group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sums of all eight measures by week and state."""
    sums = (measures.total(measure).alias(measure) for measure in MEASURES)
    return join_hospital_beds(spark, data_dir).groupBy(WEEK, "state").agg(*sums)


def round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals of all eight measures, rounded as in the bed summary."""
    return (
        read_table(spark, data_dir, BEDS)
        .groupBy(WEEK)
        .agg(*(measures.rounded_total(m).alias(m) for m in MEASURES))
    )


def group_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's centroid, which is its map position when all of its hospitals report."""
    return (
        read_table(spark, data_dir, HOSPITALS)
        .groupBy("state", "city")
        .agg(*weekly.centroid_aggregates())
    )


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported week for each known hospital that has reported."""
    hospitals, beds = read_tables(spark, data_dir, HOSPITALS, BEDS)
    latest_weeks = beds.groupBy(PK).agg(F.max(WEEK).alias("last_reported"))
    return latest_weeks.join(hospitals, PK).select(PK, "hospital_name", "last_reported")


def group_ratio_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly utilization by county, excluding counties where it is undefined."""
    county_keys = ("state", "county")
    totals = weekly.aggregate_by_place(
        *read_tables(spark, data_dir, HOSPITALS, BEDS), county_keys
    )
    return weekly.with_utilization(totals, county_keys).select(
        WEEK, *county_keys, "utilization"
    )


def sort_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort bed rows by week descending. The ID as secondary sort key lets Spark spread one week across tasks."""
    return read_table(spark, data_dir, BEDS).orderBy(desc(WEEK), PK)


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hospitals that have reported, in the sort order of the non-reporting hospitals list."""
    return weekly.sort_by_last_report(group_max(spark, data_dir))


def row_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of beds in use for each hospital and week."""
    return read_table(spark, data_dir, BEDS).select(
        *BEDS.keys, measures.beds_in_use().alias("beds_in_use")
    )


def place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the COVID and utilization map labels for each hospital and week."""
    labels = formatting.place_label().alias("addr"), formatting.cases_label(
        COVID_USED
    ).alias("label")
    return join_hospital_beds(spark, data_dir).select(*BEDS.keys, *labels)


def scaled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the COVID and utilization map marker sizes for each hospital and week."""
    return read_table(spark, data_dir, BEDS).select(
        *BEDS.keys,
        measures.cases_marker_size(col(COVID_USED)).alias("covid_size"),
        measures.utilization_marker_size(measures.beds_in_use()).alias(
            "utilization_size"
        ),
    )
