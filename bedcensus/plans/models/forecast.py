"""Forecast each hospital's adult beds in use one week ahead.

A hospital's level is its rolling median, which is robust to outliers such as a misplaced decimal point.
A pooled regression over all hospitals estimates how much of a recent deviation from the level persists into
the next week. Values are log-transformed so that small and large hospitals contribute equally.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    isnotnull,
    lead,
    lit,
    reverse,
    row_number,
)

from bedcensus.operators.reshape import with_columns_no_pushdown
from bedcensus.operators.temporal import up_to
from bedcensus.schema import ADULT_USED, PK, WEEK
from bedcensus.sources.scratch import materialize

LEVEL_WINDOW_SIZE = 12
# Each feature is the mean deviation over this many of the most recent observations.
DEVIATION_WINDOWS = (1, 2, 4, LEVEL_WINDOW_SIZE)
# Clip log-scale deviations from the level to this bound; larger ones are more likely typos than real changes.
MAX_DEVIATION = 0.3


def forecast_beds_used(beds: DataFrame, as_of: date) -> DataFrame:
    """Return the observation count, latest value and ``forecast`` for each hospital with data up to ``as_of``."""
    history_df = materialize(_build_history_features(up_to(beds, WEEK, as_of)))
    history_df = history_df.withColumn("features", array_to_vector(col("departures")))
    train_df = history_df.filter("label IS NOT NULL")
    latest_df = history_df.filter("is_newest")
    if train_df.isEmpty():
        scored_df = latest_df.withColumn("prediction", lit(0.0))
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(latest_df)
        )
    return scored_df.selectExpr(
        PK,
        "weeks_observed",
        "last_used",
        "greatest(expm1(level + prediction), 0D) AS forecast",
    )


def _build_history_features(beds: DataFrame) -> DataFrame:
    """Build point-in-time features per observation. ``label`` is the next week's deviation, if reported."""

    def clipped_deviation_sql(value: str) -> str:
        return f"greatest(-{MAX_DEVIATION}D, least({MAX_DEVIATION}D, {value} - level))"

    hospital_window = Window.partitionBy(PK).orderBy(WEEK)
    observations_df = beds.filter(isnotnull(ADULT_USED)).selectExpr(
        PK,
        WEEK,
        f"double({ADULT_USED}) AS last_used",
        "log1p(greatest(last_used, 0)) AS log_used",
    )
    df = observations_df.withColumns(
        {
            "recent": reverse(
                collect_list("log_used").over(
                    hospital_window.rowsBetween(1 - LEVEL_WINDOW_SIZE, 0)
                )
            ),
            "weeks_observed": row_number().over(hospital_window).cast("bigint"),
            "next_used": lead("log_used").over(hospital_window),
            "days_to_next": datediff(lead(WEEK).over(hospital_window), WEEK),
        }
    )
    median_sql = "(sort_array(recent)[(size(recent) - 1) div 2] + sort_array(recent)[size(recent) div 2]) / 2"
    df = with_columns_no_pushdown(df, {"level": expr(median_sql)})
    df = df.withColumn(
        "recent", expr(f"transform(recent, value -> {clipped_deviation_sql('value')})")
    )
    mean_exprs = (
        f"({' + '.join(f'coalesce(get(recent, {i}), 0)' for i in range(window_size))}) / least({window_size}, size(recent))"
        for window_size in DEVIATION_WINDOWS
    )
    return df.selectExpr(
        PK,
        "weeks_observed",
        "last_used",
        "level",
        f"array({', '.join(mean_exprs)}) AS departures",
        f"IF(days_to_next = 7, {clipped_deviation_sql('next_used')}, NULL) AS label",
        "days_to_next IS NULL AS is_newest",
    )
