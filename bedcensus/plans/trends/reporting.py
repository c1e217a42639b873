"""Hospital reporting gaps and weekly reporting status.

A *report week* is a week in which at least one hospital reported. Weeks with no reports at all do not
count as missed for any hospital.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    lead,
    lit,
    map_from_entries,
    struct,
)

from bedcensus.operators.temporal import distinct_dates, with_week_number
from bedcensus.schema import PK, WEEK


def reporting_gaps(beds: DataFrame) -> DataFrame:
    """Find each run of consecutive report weeks that a hospital missed after its first report."""
    weeks = distinct_dates(beds, WEEK)
    numbered = with_week_number(beds, WEEK, weeks)
    calendar = lit(weeks).cast("array<date>")
    next_reported = lead("week_number", default=len(weeks)).over(
        Window.partitionBy(PK).orderBy("week_number")
    )
    gaps = numbered.withColumn("following", next_reported).filter(
        "following > week_number + 1"
    )
    return gaps.select(
        PK,
        get(calendar, expr("week_number + 1")).alias("gap_start"),
        get(calendar, expr("following - 1")).alias("gap_end"),
        expr("bigint(following - week_number - 1) AS weeks_missed"),
        get(calendar, "following").alias("resumed_week"),
    )


def reporting_status_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Count hospitals per report week and state by status: reported, not started, skipped or stopped.

    To avoid a cross join of hospitals and weeks, only reports, first reports and last reports are counted
    per state and week. The other statuses are derived from cumulative sums of those counts.
    """
    pk_window = Window.partitionBy(PK)
    reports = beds.select(PK, WEEK).join(hospitals.select(PK, "state"), PK)
    event_counts = (
        reports.withColumns(
            {
                "first_week": F.min(WEEK).over(pk_window),
                "last_week": F.max(WEEK).over(pk_window),
            }
        )
        .groupBy("state", WEEK)
        .agg(
            expr(
                f"""struct(count(*) AS reported, count_if({WEEK} = first_week) AS starting,
                              count_if({WEEK} = last_week) AS ending) AS events"""
            )
        )
    )
    calendar = lit(distinct_dates(beds, WEEK)).cast("array<date>")
    dense_counts = (
        event_counts.groupBy("state")
        .agg(map_from_entries(collect_list(struct(WEEK, "events"))).alias("by_week"))
        .withColumn(WEEK, explode(calendar))
        .selectExpr(WEEK, "state", f"by_week[{WEEK}] AS events")
        .select(WEEK, "state", "events.*")
        .fillna(0)
    )
    state_window = Window.partitionBy("state")
    started = F.sum("starting").over(state_window.orderBy(WEEK))
    stopped = F.sum("ending").over(state_window.orderBy(WEEK)) - col("ending")
    return dense_counts.select(
        WEEK,
        "state",
        "reported",
        (F.sum("starting").over(state_window) - started).alias("not_started"),
        (started - stopped - col("reported")).alias("skipped"),
        stopped.alias("stopped"),
    )
