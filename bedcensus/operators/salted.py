"""Salted joins that distribute the rows of a hot key across many tasks.

Adaptive query execution splits a skewed join of two tables automatically, but not a join with an aggregate
over the same key. These operators salt the rows by hashing ``spread_by``, a column that varies within a
key, and replicate the other side only to the salts that occur for that key. A key with a single row
therefore still needs only one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, collect_set, count, explode, expr

from bedcensus.sources.scratch import materialize

NUM_SALTS = 256
ROWS_PER_LANE = 256


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join per-group ``aggregates`` to each row, like a window function. Only groups that satisfy ``having`` match."""
    salted_df = _with_salt(df, spread_by)
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregates, collect_set("salt").alias("salt"))
        .filter(having)
    )
    return _join_replicated(salted_df, aggregated_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using salted keys. ``lookup_df`` must have at most one row per key."""
    salted_df = _with_salt(df, spread_by)
    salts_df = salted_df.groupBy(*keys).agg(collect_set("salt").alias("salt"))
    return _join_replicated(salted_df, lookup_df.join(salts_df, list(keys)), keys, how)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark chooses broadcast joins by file size, but repetitive or nested data can be many times larger in memory.
    """
    return df.hint("merge")


def salt_many_to_many(
    left_df: DataFrame, right_df: DataFrame, key: str, spread_by: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join, ready to join on ``key`` and ``lane``. Unmatched keys are dropped.

    Each key gets one salt bucket (``lane``) per ``ROWS_PER_LANE`` rows in ``left_df``, and its ``right_df`` rows are
    replicated to every bucket. With a fixed number of salts, most keys would have about as many copies as pairs.
    """
    counts_df = left_df.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_LANE).alias("lanes")
    )
    buckets_df = with_shuffle_hint(
        materialize(
            counts_df.join(with_shuffle_hint(right_df), key, "left_semi"), folder
        )
    )
    return (
        left_df.join(buckets_df, key).selectExpr(
            *left_df.columns, f"pmod(hash({spread_by}), lanes) AS lane"
        ),
        right_df.join(buckets_df, key).selectExpr(
            *right_df.columns, "explode(sequence(0L, lanes - 1)) AS lane"
        ),
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("salt", expr(f"pmod(hash({spread_by}), {NUM_SALTS})"))


def _join_replicated(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return salted_df.join(
        lookup_df.withColumn("salt", explode("salt")), [*keys, "salt"], how
    ).drop("salt")
