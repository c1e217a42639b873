"""Weekly report metrics, built as lazy DataFrames over the three warehouse tables.

``as_of`` is the report date. Reports that take ``hospitals`` exclude bed rows with no matching hospital.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    when,
)

from bedcensus.functions import measures
from bedcensus.functions.formatting import cases_label, place_label
from bedcensus.operators.quantiles import exact_quantiles
from bedcensus.operators.salted import salted_join
from bedcensus.operators.temporal import on_date, trailing_weeks, up_to
from bedcensus.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_USED,
    PED_BEDS,
    PED_USED,
    PK,
    RATING,
    RECORD_DATE,
    WEEK,
)
from bedcensus.sources.scratch import materialize

CITY = ("state", "city")
SUMMARY_LOOKBACK_WEEKS = 3
SUMMARY_MEASURES = {
    "adult_beds_available": ADULT_BEDS,
    "pediatric_beds_available": PED_BEDS,
    "adult_beds_used": ADULT_USED,
    "pediatric_beds_used": PED_USED,
    "confirmed_covid": COVID_USED,
}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def centroid_aggregates() -> list[Column]:
    """Return aggregate expressions for the unweighted mean ``lat`` and ``long`` of a group's hospitals."""
    return [
        measures.mean(coordinate).alias(coordinate) for coordinate in ("lat", "long")
    ]


def get_latest_week(beds: DataFrame) -> DataFrame:
    """Return a single row with the latest stored week, which is the default report date."""
    return beds.agg(F.max(WEEK).alias(WEEK))


def report_dates(beds: DataFrame) -> DataFrame:
    """Return the available report weeks, newest first, with the latest flagged as ``is_default``."""
    # The collected list is bounded by the number of distinct weeks, regardless of row count.
    weeks_df = (
        beds.select(WEEK)
        .distinct()
        .agg(sort_array(collect_list(WEEK), asc=False).alias("weeks"))
    )
    return weeks_df.select(posexplode("weeks").alias("place", WEEK)).selectExpr(
        WEEK, "place = 0 AS is_default"
    )


def records_loaded(beds: DataFrame, as_of: date | None) -> DataFrame:
    """Count rows per week up to the report date, oldest first."""
    return (
        up_to(beds, WEEK, as_of)
        .groupBy(WEEK)
        .agg(count("*").alias("records_loaded"))
        .orderBy(WEEK)
    )


def bed_summary(beds: DataFrame, as_of: date | None) -> DataFrame:
    """Return rounded available, used and COVID bed totals for the report week and the previous three, newest first."""
    totals = (
        measures.rounded_total(measure).alias(name)
        for name, measure in SUMMARY_MEASURES.items()
    )
    return (
        trailing_weeks(beds, WEEK, as_of, SUMMARY_LOOKBACK_WEEKS)
        .groupBy(WEEK)
        .agg(*totals)
        .orderBy(desc(WEEK))
    )


def get_ratings_as_of(quality: DataFrame, as_of: date | None) -> DataFrame:
    """Return each hospital's latest rating record as of the report date, even if its rating is null."""
    latest_aggs = F.max(RECORD_DATE).alias(RECORD_DATE), max_by(
        RATING, RECORD_DATE
    ).alias(RATING)
    return up_to(quality, RECORD_DATE, as_of).groupBy(PK).agg(*latest_aggs)


def beds_by_quality(
    hospitals: DataFrame, beds: DataFrame, quality: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the occupancy rate and rating as of the report week for each rated hospital with adult beds that week."""
    occupancy_df = (
        on_date(beds, WEEK, as_of)
        .filter(measures.has_capacity())
        .withColumn("beds_in_use", measures.beds_in_use())
    )
    rated_df = occupancy_df.join(hospitals, PK, "left_semi").join(
        get_ratings_as_of(quality, as_of), PK
    )
    return rated_df.select("beds_in_use", RATING, PK)


def box_stats(
    hospitals: DataFrame, beds: DataFrame, quality: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute box plot statistics of ``beds_by_quality`` per rating: quartiles, whiskers and outlier count."""
    occupancy_df = materialize(
        beds_by_quality(hospitals, beds, quality, as_of).drop(PK).dropna()
    )
    quartiles_df = exact_quantiles(occupancy_df, [RATING], "beds_in_use", QUARTILES)
    iqr_margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    inlier_value = when(
        col("beds_in_use").between(col("q1") - iqr_margin, col("q3") + iqr_margin),
        col("beds_in_use"),
    )
    return (
        salted_join(occupancy_df, quartiles_df, [RATING], spread_by="beds_in_use")
        .groupBy(RATING, col("value_count").alias("hospital_count"), *QUARTILES)
        .agg(
            F.min(inlier_value).alias("lower_whisker"),
            F.max(inlier_value).alias("upper_whisker"),
            count_if(inlier_value.isNull()).alias("outliers"),
        )
    )


def aggregate_by_place(
    hospitals: DataFrame, beds: DataFrame, place: Sequence[str] = CITY
) -> DataFrame:
    """Return ``hospital_count``, the centroid and exact measure sums per week and place. Measures keep their names."""
    aggregates = (
        count("*").alias("hospital_count"),
        *centroid_aggregates(),
        *measures.sum_columns(*SUMMARY_MEASURES.values()),
    )
    return beds.join(hospitals, PK).groupBy(WEEK, *place).agg(*aggregates)


def aggregate_weekly_bed_use(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_place`` output to total and COVID beds in use per week, as exact decimals."""
    weekly_df = totals.groupBy(WEEK).agg(
        *measures.sum_columns(ADULT_USED, PED_USED, COVID_USED)
    )
    return weekly_df.select(
        WEEK,
        measures.beds_used().alias("beds_used"),
        col(COVID_USED).alias("covid_beds_used"),
    )


def beds_used_trend(totals: DataFrame) -> DataFrame:
    """Return ``aggregate_weekly_bed_use`` over the full history as doubles, oldest week first."""
    cast_exprs = (
        f"double({measure}) AS {measure}"
        for measure in ("beds_used", "covid_beds_used")
    )
    return aggregate_weekly_bed_use(totals).selectExpr(WEEK, *cast_exprs).orderBy(WEEK)


def covid_by_city(
    hospitals: DataFrame, beds: DataFrame, as_of: date | None
) -> DataFrame:
    """Sum the week's COVID patients by city, with label, marker size and the centroid of hospitals reporting a count."""
    reported_df = (
        on_date(beds, WEEK, as_of).filter(isnotnull(COVID_USED)).join(hospitals, PK)
    )
    city_cases_df = reported_df.groupBy(*CITY).agg(
        *centroid_aggregates(), F.sum(COVID_USED).alias("cases")
    )
    cases = col("cases").cast("double")
    return city_cases_df.select(
        "lat",
        "long",
        "city",
        "state",
        cases.alias("covid_cases"),
        cases_label("cases").alias("label"),
        measures.cases_marker_size(cases).alias("size"),
    )


def nonreporting_hospitals(
    hospitals: DataFrame, beds: DataFrame, as_of: date | None
) -> DataFrame:
    """Return hospitals that have reports but none for ``as_of``, with their latest week (possibly after ``as_of``)."""
    history_df = beds.groupBy(PK).agg(
        F.max(WEEK).alias("last_reported"),
        bool_or(col(WEEK) == lit(as_of)).alias("reported"),
    )
    nonreporting_df = history_df.filter(~col("reported")).join(hospitals, PK)
    return sort_by_last_report(nonreporting_df).select("hospital_name", "last_reported")


def sort_by_last_report(hospitals: DataFrame) -> DataFrame:
    """Sort by ``last_reported`` descending, then name (nulls last). The ID tiebreaker avoids skew on common names."""
    return hospitals.orderBy(desc("last_reported"), asc_nulls_last("hospital_name"), PK)


def with_utilization(totals: DataFrame, place: Sequence[str]) -> DataFrame:
    """Add ``utilization`` to ``aggregate_by_place`` output, drop rows where it is null, and sort oldest week first."""
    utilization_df = totals.withColumn("utilization", measures.utilization()).dropna(
        subset="utilization"
    )
    return utilization_df.orderBy(WEEK, *map(asc_nulls_last, place))


def utilization_over_time(city_totals: DataFrame) -> DataFrame:
    """Return weekly utilization by city, with coordinates, label and marker size."""
    marker_columns = place_label().alias("addr"), measures.utilization_marker_size(
        col("utilization")
    ).alias("size")
    return with_utilization(city_totals, CITY).select(
        WEEK, *CITY, "lat", "long", "utilization", *marker_columns
    )


def utilization_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Return weekly utilization by state, with the underlying totals of used and available beds."""
    return with_utilization(
        aggregate_by_place(hospitals, beds, ["state"]), ["state"]
    ).select(
        WEEK,
        "state",
        "hospital_count",
        measures.beds_used().cast("double").alias("beds_used"),
        measures.beds_available().cast("double").alias("beds_available"),
        "utilization",
    )
