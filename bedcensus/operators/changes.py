"""Detect changes between incoming rows and a stored table by key, and apply inserts, updates and upserts.

Value comparisons are null-safe: two nulls are equal, and null differs from any other value. Join keys
containing a null never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, expr, inline, lit, struct

from bedcensus.functions.formatting import as_text
from bedcensus.operators.salted import with_group_aggregates
from bedcensus.sources.scratch import materialize


def with_stored_values(
    df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the stored values of ``columns`` to each row as the struct ``stored``."""
    return df.join(
        stored_df.selectExpr(*keys, f"struct({', '.join(columns)}) AS stored"),
        list(keys),
        how,
    )


def differs(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when a row from ``with_stored_values`` differs from its stored values."""
    return expr(" OR ".join(f"NOT {column} <=> stored.{column}" for column in columns))


def new_rows(df: DataFrame, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``stored_df``."""
    return df.join(stored_df.select(*keys), list(keys), "left_anti")


def changed_rows(
    df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    group_columns: Sequence[str] = (),
    is_unreadable: str = "false",
) -> DataFrame:
    """Return all rows for each existing key with at least one changed row, evaluated per ``group_columns`` group.

    Rows matching the SQL predicate ``is_unreadable`` always count as changed, since their nulls are unknown values.
    """
    joined_df = with_stored_values(df, stored_df, keys, columns)
    compared_df = materialize(
        joined_df.withColumn("differs", expr(is_unreadable) | differs(columns)).drop(
            "stored"
        )
    )
    aggregates = [bool_or("differs").alias("is_changed")]
    changed_df = with_group_aggregates(
        compared_df,
        [*group_columns, *keys],
        aggregates,
        spread_by="row_id",
        having="is_changed",
    )
    return changed_df.drop("differs", "is_changed")


def changed_cells(
    joined_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the output of ``with_stored_values`` into one row per changed cell.

    The result has the ``keep`` columns, ``variable``, ``old_val`` and ``new_val``. Values retain their data type
    if all columns share one, and are converted to strings otherwise.
    """
    dtypes = dict(joined_df.dtypes)
    has_common_type = len({dtypes[column] for column in columns}) == 1

    def build_cell_struct(column: str) -> Column:
        old = col(f"stored.{column}")
        new = col(column)
        if not has_common_type:
            old = as_text(old, dtypes[column])
            new = as_text(new, dtypes[column])
        return struct(
            lit(column).alias("variable"), old.alias("old_val"), new.alias("new_val")
        )

    # Most rows are unchanged, so filter them out before unpivoting.
    cells_df = joined_df.filter(differs(columns)).select(
        *keep, inline(array(*map(build_cell_struct, columns)))
    )
    return cells_df.filter("NOT old_val <=> new_val")


def insert_rows(stored_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return ``stored_df`` with ``df`` appended. Missing columns are filled with null."""
    return stored_df.unionByName(df, allowMissingColumns=True)


def update_rows(
    stored_df: DataFrame, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``stored_df`` with ``columns`` overwritten by the matching rows of ``df``, including nulls.

    ``df`` must have at most one row per key.
    """
    joined_df = stored_df.join(
        df.selectExpr(*keys, f"struct({', '.join(columns)}) AS new"), list(keys), "left"
    )
    return joined_df.selectExpr(
        *(
            f"IF(new IS NULL, {c}, new.{c}) AS {c}" if c in columns else c
            for c in stored_df.columns
        )
    )


def upsert_rows(stored_df: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``stored_df`` with ``df`` upserted. Stored rows with matching keys are replaced in full."""
    return insert_rows(new_rows(stored_df, df, keys), df)
