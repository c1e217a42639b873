"""Weekly bed capacity and utilization by geography and hospital category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    row_number,
)

from bedcensus.functions import measures
from bedcensus.functions.formatting import format_yes_no
from bedcensus.plans.reports.weekly import QUARTILES, aggregate_by_place
from bedcensus.schema import (
    ADULT_BEDS,
    ADULT_USED,
    BEDS,
    COVID_ICU,
    COVID_USED,
    ICU_BEDS,
    ICU_USED,
    MEASURES,
    PED_BEDS,
    PED_USED,
    PK,
    WEEK,
)

ROLLUP_MEASURES = {
    "adult_beds": ADULT_BEDS,
    "ped_beds": PED_BEDS,
    "adult_used": ADULT_USED,
    "ped_used": PED_USED,
    "covid_used": COVID_USED,
}
HOSPITAL_DIMENSIONS = ("hospital_type", "hospital_owner", "ems_provided")
# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 400


def unpivot_measures(beds: DataFrame) -> DataFrame:
    """Unpivot the bed table to one row per hospital, week and measure, keeping null values."""
    return beds.unpivot(list(BEDS.keys), list(MEASURES), "variable", "value")


def capacity_rollup(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Roll up weekly bed totals by city, state and nation. ``geo_level`` distinguishes subtotals from null keys."""
    # Roll up from the city totals so that the bed rows are aggregated only once.
    cities = aggregate_by_place(hospitals, beds)
    rollup = cities.groupingSets(
        [[WEEK, "state", "city"], [WEEK, "state"], [WEEK]], WEEK, "state", "city"
    ).agg(
        expr(
            "IF(grouping(state) = 1, 'nation', IF(grouping(city) = 1, 'state', 'city')) AS geo_level"
        ),
        F.sum("hospital_count").alias("hospital_count"),
        *(
            measures.total(measure).alias(name)
            for name, measure in ROLLUP_MEASURES.items()
        ),
    )
    return rollup.select(
        WEEK, "geo_level", "state", "city", "hospital_count", *ROLLUP_MEASURES
    )


def icu_load_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Aggregate ICU metrics by week and state. The ICU bed count is total capacity, so occupancy is used / beds."""
    icu_reports = beds.filter(f"{ICU_BEDS} > 0 AND {ICU_USED} IS NOT NULL").join(
        hospitals, PK
    )
    return icu_reports.groupBy(WEEK, "state").agg(
        count("*").alias("hospital_count"),
        count_if(col(ICU_USED) >= col(ICU_BEDS)).alias("full_hospitals"),
        measures.total(ICU_BEDS).alias("icu_beds"),
        measures.total(ICU_USED).alias("icu_used"),
        measures.ratio(F.sum(ICU_USED), F.sum(ICU_BEDS)).alias("icu_occupancy"),
        measures.total(COVID_ICU).alias("covid_icu"),
    )


def utilization_by_kind(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Compute weekly utilization separately by hospital type, owner and emergency services."""
    metric_columns = ["hospital_count", *measures.UTILIZATION_MEASURES]
    return (
        aggregate_by_place(hospitals, beds, HOSPITAL_DIMENSIONS)
        .withColumn("ems_provided", format_yes_no(col("ems_provided")))
        .unpivot([WEEK, *metric_columns], list(HOSPITAL_DIMENSIONS), "variable", "kind")
        .groupBy(WEEK, "variable", "kind")
        .agg(*measures.sum_columns(*metric_columns))
        .select(
            WEEK,
            "variable",
            "kind",
            "hospital_count",
            measures.utilization().alias("utilization"),
        )
    )


def _get_hospital_bed_use(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    utilization = beds.filter(measures.has_capacity()).select(
        PK, WEEK, measures.beds_in_use().alias("beds_in_use")
    )
    return utilization.dropna(subset="beds_in_use").join(hospitals, PK)


def top_utilized(hospitals: DataFrame, beds: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` hospitals by utilization for each state and week.

    Ratios are compared to nine decimal places, with ties broken by ascending hospital ID.
    """
    rank_window = Window.partitionBy(WEEK, "state").orderBy(
        F.round("beds_in_use", 9).desc(), PK
    )
    ranked = _get_hospital_bed_use(hospitals, beds).withColumn(
        "place", row_number().over(rank_window)
    )
    # Spark applies this limit in each task before the shuffle, so only the top rows of a large state are shuffled.
    top_hospitals = ranked.filter(col("place") <= places)
    return top_hospitals.select(
        WEEK, "state", "place", PK, "hospital_name", "beds_in_use"
    )


def use_quartile_estimates(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Estimate weekly bed utilization quartiles at state and national level using mergeable sketches."""
    grouped = _get_hospital_bed_use(hospitals, beds).groupingSets(
        [[WEEK, "state"], [WEEK]], WEEK, "state"
    )
    estimates = grouped.agg(
        expr("IF(grouping(state) = 1, 'nation', 'state') AS geo_level"),
        count("*").alias("hospital_count"),
        percentile_approx(
            "beds_in_use", list(QUARTILES.values()), QUARTILE_ACCURACY
        ).alias("quartiles"),
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return estimates.selectExpr(
        WEEK, "geo_level", "state", "hospital_count", *quartile_exprs
    )
