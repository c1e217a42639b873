"""Compute exact quantiles for groups of any size.

Spark's ``percentile`` holds an entire group in one task's memory. This module first uses a quantile
sketch to find lower and upper bounds for each quantile. Only the distinct values within those bounds
are ranked; values outside them are bucketed and counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from bedcensus.operators.salted import with_group_aggregates

ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Return ``value_count`` and each named quantile of ``column`` per group, ignoring nulls and all-null groups.

    Quantile p is the value at position p * (n - 1) of the sorted values, interpolated linearly. The
    result does not depend on ``accuracy``; about 4 / ``accuracy`` of a group is ranked per quantile.
    ``df`` is evaluated twice, so it should be cheap to compute.
    """
    values_df = df.selectExpr(
        f"struct({', '.join(keys)}) AS key", f"double({column}) AS value"
    ).dropna(subset="value")

    # The sketch's rank error is at most n / accuracy, so twice that margin is guaranteed to contain the true rank.
    bounds = [
        min(1.0, max(0.0, p + sign * 2 / accuracy))
        for p in quantiles.values()
        for sign in (-1, 1)
    ]
    bounds_agg = percentile_approx("value", bounds, accuracy).alias("edges")
    in_bounds_sql = " OR ".join(
        f"value BETWEEN edges[{i}] AND edges[{i + 1}]" for i in range(0, len(bounds), 2)
    )
    bucket_sql = " + ".join(f"int(value > edges[{i}])" for i in range(len(bounds)))
    buckets_df = (
        with_group_aggregates(values_df, ["key"], [bounds_agg], spread_by="value")
        .groupBy(
            "key",
            expr(f"{bucket_sql} AS stretch"),
            expr(f"IF({in_bounds_sql}, value, NULL) AS bracketed"),
        )
        .agg(
            count("*").alias("length"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    window = Window.partitionBy("key")
    ranked_df = buckets_df.withColumns(
        {
            "start": F.sum("length").over(window.orderBy("lowest")) - col("length"),
            "n": F.sum("length").over(window),
        }
    )

    def value_at_rank(rank: str) -> str:
        # A neighbour needed for interpolation may lie just outside the bounds, at the edge of an adjacent bucket.
        return f"max(IF({rank} = start, lowest, highest)) FILTER (WHERE {rank} >= start AND {rank} < start + length)"

    def interpolate_quantile(p: float) -> Column:
        position = f"{p!r}D * (n - 1)"
        lower = value_at_rank(f"floor({position})")
        upper = value_at_rank(f"ceil({position})")
        return expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    aggregates = [
        F.max("n").alias("value_count"),
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
    ]
    return (
        ranked_df.groupBy("key")
        .agg(*aggregates)
        .select("key.*", "value_count", *quantiles)
    )
