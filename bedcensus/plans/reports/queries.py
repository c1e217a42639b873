"""Entry points that run the weekly report and its individual queries on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from bedcensus.plans.dates import REPORT_DATE
from bedcensus.plans.reports import adhoc, publishing, weekly
from bedcensus.schema import BEDS, HOSPITALS, QUALITY, RECORD_DATE, WAREHOUSE_TABLES
from bedcensus.sources.tables import read_table, read_tables
from bedcensus.sources.warehouse import Warehouse


def weekly_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Publish all seven reports for ``as_of`` (default: the latest week) and return their row counts."""
    return publishing.publish_weekly_report(
        Warehouse.create(spark, adopt=data_dir), as_of
    ).contents()


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available report weeks, newest first."""
    return weekly.report_dates(read_table(spark, data_dir, BEDS))


def records_loaded(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count hospital records per week, up to and including the report week."""
    return weekly.records_loaded(read_table(spark, data_dir, BEDS), as_of)


def bed_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return available, used and COVID bed totals for the report week and the three preceding weeks."""
    return weekly.bed_summary(read_table(spark, data_dir, BEDS), as_of)


def latest_rating_as_of(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each hospital's latest rating as of the report date, with the rating's age in days."""
    ratings_df = weekly.get_ratings_as_of(read_table(spark, data_dir, QUALITY), as_of)
    return ratings_df.withColumn("age_days", datediff(lit(as_of), RECORD_DATE))


def beds_by_quality(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each rated hospital's occupancy rate and rating as of the report week."""
    return weekly.beds_by_quality(
        *read_tables(spark, data_dir, *WAREHOUSE_TABLES), as_of
    )


def box_stats_by_rating(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the quartiles, whiskers and outlier count of the report week's occupancy rates for each rating."""
    return weekly.box_stats(*read_tables(spark, data_dir, *WAREHOUSE_TABLES), as_of)


def beds_used_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and COVID beds in use per week over the full history."""
    return weekly.beds_used_trend(
        weekly.aggregate_by_place(
            *read_tables(spark, data_dir, HOSPITALS, BEDS), place=()
        )
    )


def covid_by_city(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the report week's COVID patient totals by city, for the COVID map."""
    return weekly.covid_by_city(*read_tables(spark, data_dir, HOSPITALS, BEDS), as_of)


def nonreporting_hospitals(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the hospitals with no record for the report week, with the last week that each reported."""
    return weekly.nonreporting_hospitals(
        *read_tables(spark, data_dir, HOSPITALS, BEDS), as_of
    )


def utilization_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly utilization by city, for the utilization map."""
    return weekly.utilization_over_time(
        weekly.aggregate_by_place(*read_tables(spark, data_dir, HOSPITALS, BEDS))
    )


def utilization_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly utilization by state."""
    return weekly.utilization_by_state(*read_tables(spark, data_dir, HOSPITALS, BEDS))


def sql_with_params(
    spark: SparkSession,
    data_dir: str,
    statement: str = adhoc.COVID_BY_STATE_AND_RATING,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Run SQL with the report date bound to ``:as_of``. The default query sums COVID patients by state and rating."""
    return adhoc.run_sql(
        read_tables(spark, data_dir, *WAREHOUSE_TABLES), statement, {"as_of": as_of}
    )
