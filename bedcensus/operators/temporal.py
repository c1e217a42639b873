"""Temporal operators: date filters, latest record per key, as-of joins and a skew-resistant lag."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lag, lead, lit, when

from bedcensus.schema import ARRIVAL_ORDER
from bedcensus.session import create_literal_df

# Number of consecutive row IDs per slice when ``with_previous`` splits a key's rows for sorting.
SLICE_ROWS = 4096


def on_date(df: DataFrame, column: str, target_date: date | None) -> DataFrame:
    """Filter to rows dated ``target_date``. As with the other date filters, ``None`` matches no rows."""
    return df.filter(col(column) == lit(target_date))


def up_to(df: DataFrame, column: str, end_date: date | None) -> DataFrame:
    """Filter to rows dated on or before ``end_date``."""
    return df.filter(col(column) <= lit(end_date))


def trailing_weeks(
    df: DataFrame, column: str, end_date: date | None, weeks_back: int
) -> DataFrame:
    """Filter to rows from ``weeks_back`` weeks before ``end_date`` through ``end_date``, inclusive."""
    return df.filter(
        col(column).between(
            lit(end_date and end_date - timedelta(weeks=weeks_back)), lit(end_date)
        )
    )


def on_dates(df: DataFrame, column: str, dates: Collection[date]) -> DataFrame:
    """Filter to the given dates, using a literal predicate to enable partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return df.filter(f"{column} IN ({date_literals})" if dates else "false")


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct non-null dates in ascending order. Dates are low-cardinality, so collecting is safe."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def with_week_number(df: DataFrame, column: str, weeks: Sequence[date]) -> DataFrame:
    """Add ``week_number``, the zero-based index of each row's date in ``weeks``, via a small broadcast lookup."""
    calendar_df = create_literal_df(
        df.sparkSession, enumerate(weeks), {"week_number": "int", column: "date"}
    )
    return df.join(broadcast(calendar_df), column)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces skewed keys before the shuffle."""
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    at: str,
    since: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to the latest ``history_df`` row with the same key and ``since`` on or before ``at``.

    ``history_df`` must be unique by key and date. Each row is valid until the next, so at most one matches.
    """
    period_end = lead(since).over(Window.partitionBy(key).orderBy(since))
    periods_df = history_df.withColumn("period_end", period_end).withColumnRenamed(
        key, "period_key"
    )
    join_condition = expr(
        f"{key} = period_key AND {since} <= {at} AND ({at} < period_end OR period_end IS NULL)"
    )
    return df.join(periods_df, join_condition, how).drop("period_key", "period_end")


def with_previous(
    df: DataFrame, keys: Sequence[str], column: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add ``previous``, the lag of ``column`` per key in arrival order, and an ``is_last`` flag.

    A window partitioned only by key would sort a skewed key in a single task. Instead, each slice of
    row IDs is sorted independently, and a second window links the slices by their first and last rows.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy("row_id")
    sliced_df = df.withColumn(
        "slice", expr(f"struct(file_id, row_id div {slice_rows})")
    ).withColumns(
        {
            "previous": lag(column).over(slice_window),
            "opens_slice": lag("row_id").over(slice_window).isNull(),
            "closes_slice": lead("row_id").over(slice_window).isNull(),
        }
    )
    boundary_window = Window.partitionBy(
        *keys, expr("IF(opens_slice OR closes_slice, NULL, slice)")
    ).orderBy(*ARRIVAL_ORDER)
    linked_df = sliced_df.withColumns(
        {
            "previous": when(
                col("opens_slice"), lag(column).over(boundary_window)
            ).otherwise(col("previous")),
            "is_last": col("closes_slice")
            & lead("row_id").over(boundary_window).isNull(),
        }
    )
    return linked_df.drop("slice", "opens_slice", "closes_slice")
