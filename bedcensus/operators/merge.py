"""Merge a sequence of files into a keyed table in a single pass.

The result is equivalent to loading the files sequentially, processing each file's rows in order:

* A key that does not exist before a file is an *insert*. The file's first valid row for that key is
  stored, and its other rows for the key are rejected.
* An existing key is *unchanged* if all the file's rows for it are readable and equal to the stored row.
  Otherwise they are all *updates*: invalid rows are rejected and the last valid row is stored.

A file's effect on a key therefore depends only on a fixed-size summary of its rows for that key. The
summaries are partially aggregated before the shuffle, so a hot key costs no more than any other, and a
window then runs over the few summaries per key. Rows whose key is known to be unique within their file
skip the aggregation and go directly to that window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bedcensus.schema import Table

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
OUTCOMES = ("inserted", "updated", "unchanged", "rejected")


@dataclass(frozen=True)
class MergeSource:
    """One feed's rows for a table, and the columns that the feed may write.

    In addition to the key and those columns, ``rows`` has ``file_id``, ``row_id``, ``is_unreadable`` and a
    rejection ``reason`` that is null for valid rows. A row with a null in its key must have a reason.
    ``is_single`` is a SQL predicate that is true only for rows whose key is unique within their file.
    """

    feed: str
    rows: DataFrame
    columns: Sequence[str]
    is_single: str = "false"


def build_merge_ledger(
    table: Table, stored_df: DataFrame, sources: Sequence[MergeSource]
) -> DataFrame:
    """Build a ledger of each file's effect on its keys, with one row per key, ``feed`` and ``file_id``.

    Files are applied by ascending ``file_id``, with ties broken by the order of ``sources``. Each row has
    the ``action``, a row count for each of ``OUTCOMES``, the ``winner_row_id``, and the key's values
    ``before`` and ``after`` the file (null if the key does not exist). On a key's last row, ``final``
    holds the values to upsert, if they differ from those in ``stored_df``.
    """
    entries_df = stored_df.selectExpr(
        *table.keys, f"struct({', '.join(table.values)}) AS first_valid"
    )
    for source_index, source in enumerate(sources):
        entries_df = entries_df.unionByName(
            _summarise_by_key_and_file(table, source, source_index),
            allowMissingColumns=True,
        )

    def build_update_sql(record_sql: str) -> str:
        """Build SQL that overlays ``before`` with the values in ``record_sql`` for the columns the feed writes."""
        when_clauses = (
            f"WHEN '{source.feed}' THEN "
            + _struct_sql(
                {
                    c: f"{record_sql if c in source.columns else 'before'}.{c}"
                    for c in table.values
                }
            )
            for source in sources
        )
        return f"CASE feed {' '.join(when_clauses)} END"

    classified_df = _with_previous_values(table, entries_df, sources).selectExpr(
        "*",
        f"""CASE WHEN NOT is_present THEN '{INSERT}'
                 WHEN is_unanimous AND {build_update_sql("coalesce(first_valid, any_invalid)")} = before THEN '{UNCHANGED}'
                 ELSE '{UPDATE}' END AS action""",
        f"IF(winner IS NULL OR action = '{UNCHANGED}', before, {build_update_sql('winner')}) AS after",
    )
    return classified_df.selectExpr(
        *table.keys,
        "feed",
        "file_id",
        "action",
        f"IF(action = '{INSERT}', least(valid_rows, 1), 0) AS inserted",
        f"IF(action = '{UPDATE}', valid_rows, 0) AS updated",
        f"IF(action = '{UNCHANGED}', row_count, 0) AS unchanged",
        "row_count - inserted - updated - unchanged AS rejected",
        "IF(is_present, last_row_id, first_row_id) AS winner_row_id",
        "before",
        "after",
        "IF(is_last AND NOT after <=> stored, after, NULL) AS final",
    )


def get_rows_to_upsert(table: Table, ledger_df: DataFrame) -> DataFrame:
    """Return the table rows that are new or changed after all files are applied."""
    return ledger_df.filter("final IS NOT NULL").selectExpr(*table.keys, "final.*")


def outcome_counts(ledger_df: DataFrame) -> DataFrame:
    """Count the rows for each of ``OUTCOMES`` and the rows to upsert (``written``), per ``feed`` and ``file_id``."""
    sums = (F.sum(outcome).alias(outcome) for outcome in OUTCOMES)
    return ledger_df.groupBy("feed", "file_id").agg(
        *sums, count("final").alias("written")
    )


def _summarise_by_key_and_file(
    table: Table, source: MergeSource, source_index: int
) -> DataFrame:
    """Aggregate to one entry per key and file. ``is_unanimous`` is true if all its rows are readable and equal.

    Most keys occur only once, so values other than the first valid row's are kept only when needed.
    """
    record_sql = _struct_sql(
        {
            c: c if c in source.columns else f"cast(NULL AS {table.columns[c]})"
            for c in table.values
        }
    )
    # Map each summary column to its aggregate expression and the single-row equivalent.
    summary_exprs = {
        "row_count": ("count(*)", "1L"),
        "valid_rows": ("count(valid_id)", "bigint(valid_id IS NOT NULL)"),
        "first_row_id": ("min(valid_id)", "valid_id"),
        "last_row_id": ("max(valid_id)", "valid_id"),
        "first_valid": (
            "min_by(record, valid_id)",
            "IF(valid_id IS NULL, NULL, record)",
        ),
        "later_valid": (
            "IF(count(valid_id) > 1, max_by(record, valid_id), NULL)",
            "NULL",
        ),
        "any_invalid": (
            "IF(count(valid_id) = 0, min(record), NULL)",
            "IF(valid_id IS NULL, record, NULL)",
        ),
        "is_unanimous": (
            "NOT bool_or(is_unreadable) AND min(record) = max(record)",
            "NOT is_unreadable",
        ),
    }
    group_keys = [*table.keys, "file_id"]
    input_exprs = (
        "is_unreadable",
        f"{record_sql} AS record",
        "IF(reason IS NULL, row_id, NULL) AS valid_id",
    )
    df = source.rows.selectExpr(
        *group_keys, *input_exprs, f"{source.is_single} AS is_single"
    )
    aggregates = (
        F.expr(f"{aggregate} AS {name}")
        for name, (aggregate, _) in summary_exprs.items()
    )
    aggregated_df = df.filter("NOT is_single").groupBy(*group_keys).agg(*aggregates)
    unique_df = df.filter("is_single").selectExpr(
        *group_keys, *(f"{expr} AS {name}" for name, (_, expr) in summary_exprs.items())
    )
    return aggregated_df.union(unique_df).selectExpr(
        "*", f"'{source.feed}' AS feed", f"{source_index} AS turn"
    )


def _with_previous_values(
    table: Table, entries_df: DataFrame, sources: Sequence[MergeSource]
) -> DataFrame:
    """Add ``is_present``, the file's selected record (``winner``) and the ``before`` values using a window per key."""
    # The stored row has a null file_id, so it sorts first and acts as the key's original insert.
    key_window = (
        f"PARTITION BY {', '.join(table.keys)} ORDER BY file_id NULLS FIRST, turn"
    )
    preceding_window = (
        f"({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    resolved_df = entries_df.selectExpr(
        "*",
        f"count(first_valid) OVER {preceding_window} > 0 AS is_present",
        f"lead(turn) OVER ({key_window}) IS NULL AS is_last",
    ).selectExpr(
        "*", "IF(is_present, coalesce(later_valid, first_valid), first_valid) AS winner"
    )

    # Take each column from the latest selected record of a feed that writes it, falling back to the stored row.
    column_feeds = {
        column: tuple(source.feed for source in sources if column in source.columns)
        for column in table.values
    }
    aliases = {
        feeds: "_or_".join(("stored", *feeds)) for feeds in [(), *column_feeds.values()]
    }
    latest_exprs = (
        f"last(IF(feed IS NULL OR {_feed_predicate(feeds)}, winner, NULL), true) OVER {preceding_window} AS {alias}"
        for feeds, alias in aliases.items()
    )
    before_sql = _struct_sql(
        {column: f"{aliases[feeds]}.{column}" for column, feeds in column_feeds.items()}
    )
    incoming_df = resolved_df.selectExpr("*", *latest_exprs).filter("feed IS NOT NULL")
    return incoming_df.selectExpr("*", f"IF(is_present, {before_sql}, NULL) AS before")


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _feed_predicate(feeds: Sequence[str]) -> str:
    return f"feed IN ({', '.join(map(repr, feeds))})" if feeds else "false"
