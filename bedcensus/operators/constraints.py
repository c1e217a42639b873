"""Warehouse constraints expressed as predicates, since Parquet enforces none. Each is true on a violation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from bedcensus.schema import BEDS, MEASURES, PK, Table

BAD_VALUE = "bad_value"
NULL_KEY = "null_key"
FUTURE_DATE = "future_date"
NEGATIVE_MEASURE = "negative_measure"
UNKNOWN_HOSPITAL = "unknown_hospital"
DUPLICATE_KEY = "duplicate_key"


def has_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def has_negative(columns: Sequence[str] = MEASURES) -> Column:
    """Check whether any of ``columns`` is negative. Nulls are ignored."""
    return expr(f"least(0, {', '.join(columns)}) < 0")


def is_future(column: str, today: date | None) -> Column:
    """Check whether ``column`` is later than ``today``. A null date is not a violation.

    If ``today`` is None, ``current_date()`` is used, which a streaming query re-evaluates for each micro-batch.
    """
    cutoff_sql = f"DATE '{today.isoformat()}'" if today else "current_date()"
    return expr(f"({column} > {cutoff_sql}) IS TRUE")


def row_rules(table: Table, today: date | None) -> dict[str, Column]:
    """Return the table's row-level validation rules in reporting order."""
    rules = {NULL_KEY: has_null(table.keys)}
    if table.date_column:
        rules[FUTURE_DATE] = is_future(table.date_column, today)
    if table is BEDS:
        rules[NEGATIVE_MEASURE] = has_negative()
    return rules


def first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all of them."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def with_unknown_hospital(df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add an ``unknown_hospital`` flag that is true when a non-null hospital key has no match in ``hospitals``."""
    joined_df = df.join(hospitals.selectExpr(PK, "true AS is_known"), PK, "left")
    return joined_df.withColumn(
        UNKNOWN_HOSPITAL, expr(f"{PK} IS NOT NULL AND is_known IS NULL")
    ).drop("is_known")
