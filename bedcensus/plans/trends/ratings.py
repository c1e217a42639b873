"""Rating changes over time, and bed utilization by the rating in effect each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lag

from bedcensus.functions import measures
from bedcensus.operators.quantiles import exact_quantiles
from bedcensus.operators.temporal import join_as_of
from bedcensus.schema import COVID_USED, PK, RATING, RECORD_DATE, WEEK
from bedcensus.sources.scratch import materialize
from bedcensus.sources.warehouse import Warehouse

WEEK_FACTS = "hospital_week_facts"


def week_facts(hospitals: DataFrame, beds: DataFrame, quality: DataFrame) -> DataFrame:
    """Build weekly facts for known hospitals: location, bed utilization and the rating in effect, if any."""
    usage = beds.select(
        PK,
        WEEK,
        measures.beds_in_use().alias("beds_in_use"),
        col(COVID_USED).alias("covid_used"),
    )
    return join_as_of(
        usage.join(hospitals, PK), quality, PK, at=WEEK, since=RECORD_DATE
    ).selectExpr(
        PK,
        WEEK,
        "state",
        "city",
        "hospital_type",
        f"{RECORD_DATE} AS rating_date",
        RATING,
        "beds_in_use",
        "covid_used",
    )


def publish_week_facts(warehouse: Warehouse) -> DataFrame:
    """Publish ``week_facts`` for dashboards, partitioned by week, and return the published table."""
    return warehouse.publish(WEEK_FACTS, week_facts(*warehouse.tables()), WEEK)


def use_by_rating(
    hospitals: DataFrame, beds: DataFrame, quality: DataFrame
) -> DataFrame:
    """Compute the mean and exact median bed utilization by week and rating for hospitals with adult beds."""
    keys = [WEEK, RATING]
    facts = week_facts(hospitals, beds.filter(measures.has_capacity()), quality)
    rated = materialize(facts.filter(isnotnull(RATING)).select(*keys, "beds_in_use"))
    means = rated.groupBy(*keys).agg(
        count("*").alias("hospital_count"),
        count("beds_in_use").alias("with_ratio"),
        avg("beds_in_use").alias("mean_use"),
    )
    medians = exact_quantiles(rated, keys, "beds_in_use", {"median_use": 0.5})
    return means.join(medians.drop("value_count"), keys, "left")


def rating_transitions(quality: DataFrame) -> DataFrame:
    """Count hospitals by rating date, previous rating and new rating, ignoring null ratings."""
    previous_rating = lag(RATING).over(Window.partitionBy(PK).orderBy(RECORD_DATE))
    transitions = (
        quality.filter(isnotnull(RATING))
        .select(
            RECORD_DATE,
            previous_rating.alias("from_rating"),
            col(RATING).alias("to_rating"),
        )
        .groupBy(RECORD_DATE, "from_rating", "to_rating")
        .agg(count("*").alias("hospital_count"))
    )
    from_rating_total = F.sum("hospital_count").over(
        Window.partitionBy(RECORD_DATE, "from_rating")
    )
    return transitions.withColumn("share", col("hospital_count") / from_rating_total)
