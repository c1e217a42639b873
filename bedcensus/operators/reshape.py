"""Operators that transform a DataFrame's columns without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive new columns behind a predicate pushdown barrier, so each is evaluated once per row.

    Spark pushes a downstream filter or join condition below a projection by inlining the projected
    expressions into it. It does not do so across a generator, so the values are passed through one.
    """
    computed_df = df.withColumns(dict(columns))
    return computed_df.selectExpr(
        *df.columns, f"inline(array(struct({', '.join(columns)})))"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since NaN passes sign checks and propagates through sums."""
    return df.selectExpr(
        *(
            (
                f"IF(isnan(`{name}`), NULL, `{name}`) AS `{name}`"
                if data_type in ("float", "double")
                else f"`{name}`"
            )
            for name, data_type in df.dtypes
        )
    )
