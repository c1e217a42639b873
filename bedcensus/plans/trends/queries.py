"""Entry points that run the trend analyses against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.feeds.queries import clean_hhs_feed
from bedcensus.plans.trends import capacity, hospital_history, ratings, reporting
from bedcensus.schema import BEDS, HOSPITALS, QUALITY, WAREHOUSE_TABLES
from bedcensus.sources.tables import read_table, read_tables
from bedcensus.sources.warehouse import Warehouse


def unpivot_bed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the bed table to long format: one row per hospital, week and measure."""
    return capacity.unpivot_measures(read_table(spark, data_dir, BEDS))


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly bed totals at city, state and national level."""
    return capacity.capacity_rollup(*read_tables(spark, data_dir, HOSPITALS, BEDS))


def icu_load_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ICU occupancy, ICUs at capacity and COVID patients by state and week."""
    return capacity.icu_load_by_state(*read_tables(spark, data_dir, HOSPITALS, BEDS))


def utilization_by_hospital_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly utilization separately by hospital type, owner and emergency services."""
    return capacity.utilization_by_kind(*read_tables(spark, data_dir, HOSPITALS, BEDS))


def top_utilized_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hospitals by utilization for each state and week."""
    return capacity.top_utilized(*read_tables(spark, data_dir, HOSPITALS, BEDS))


def approx_use_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly bed utilization quartiles at state and national level."""
    return capacity.use_quartile_estimates(
        *read_tables(spark, data_dir, HOSPITALS, BEDS)
    )


def hospital_week_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized fact table for dashboards: location, bed utilization and rating per hospital and week."""
    return ratings.publish_week_facts(Warehouse.create(spark, adopt=data_dir))


def quality_use_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly bed utilization by rating, using the ratings in effect each week."""
    return ratings.use_by_rating(*read_tables(spark, data_dir, *WAREHOUSE_TABLES))


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by rating date, previous rating and new rating."""
    return ratings.rating_transitions(read_table(spark, data_dir, QUALITY))


def nonreporting_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals per week and state by status: reported, not started, skipped or stopped."""
    return reporting.reporting_status_by_state(
        *read_tables(spark, data_dir, HOSPITALS, BEDS)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's runs of consecutive missed weeks and when reporting resumed."""
    return reporting.reporting_gaps(read_table(spark, data_dir, BEDS))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes and four-week rolling means of each hospital's adult and COVID beds in use."""
    return hospital_history.week_over_week(read_table(spark, data_dir, BEDS))


def unusual_bed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each hospital's stored history, such as values with a misplaced decimal point."""
    return hospital_history.unusual_reports(read_table(spark, data_dir, BEDS))


def hospital_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the history of hospital names and addresses from the weekly files."""
    return hospital_history.build_attribute_history(clean_hhs_feed(spark, data_dir))
