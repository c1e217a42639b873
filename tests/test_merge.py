"""Tests for the single-pass merge against a reference implementation that loads each file and row sequentially."""

from collections import Counter
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from bedcensus.operators.changes import upsert_rows
from bedcensus.operators.merge import (
    OUTCOMES,
    MergeSource,
    get_rows_to_upsert,
    build_merge_ledger,
)
from bedcensus.schema import Table
from bedcensus.session import create_literal_df
from tests.support import assert_rows

TABLE = Table(
    "things",
    {"key": "string", "shared": "int", "lefts": "int", "rights": "string"},
    keys=("key",),
)
COLUMNS_BY_FEED = {"left": ("shared", "lefts"), "right": ("shared", "rights")}
POSITION = {"row_id": "bigint", "file_id": "bigint"}
VERDICT = {"is_unreadable": "boolean", "reason": "string"}
SOURCE_COLUMNS = {**POSITION, **TABLE.columns, **VERDICT}


def load_row_by_row(target_rows, source_rows):
    table = {row["key"]: dict(row) for row in target_rows}
    counts = Counter()
    sorted_rows = sorted(
        source_rows, key=lambda row: (row["file_id"], row["feed"], row["row_id"])
    )
    for (file_id, feed), file_rows in groupby(
        sorted_rows, lambda row: (row["file_id"], row["feed"])
    ):
        file_rows, existing_keys = list(file_rows), set(table)
        changed_keys = {
            row["key"]
            for row in file_rows
            if row["key"] in existing_keys
            and (
                row["is_unreadable"]
                or any(row[c] != table[row["key"]][c] for c in COLUMNS_BY_FEED[feed])
            )
        }
        for row in file_rows:
            key = row["key"]
            if key in existing_keys - changed_keys:
                outcome = "unchanged"
            elif row["reason"] or (key in table and key not in existing_keys):
                outcome = "rejected"
            else:
                outcome = "updated" if key in existing_keys else "inserted"
                table.setdefault(key, dict.fromkeys(TABLE.columns)).update(
                    {c: row[c] for c in ("key", *COLUMNS_BY_FEED[feed])}
                )
            counts[key, feed, file_id, outcome] += 1
    return [tuple(row.values()) for row in table.values()], counts


def random_history(rng):
    """Generate target and source rows with many keys and few values, to cover every mix of duplicates, nulls and errors."""

    def random_row(key):
        choices = {
            "key": [key],
            "shared": [1, 1, 1, 2, None],
            "lefts": [None, None, 1],
            "rights": [None, None, ""],
        }
        return {column: rng.choice(options) for column, options in choices.items()}

    keys = [f"k{i}" for i in range(150)]
    source_rows = []
    for row_id in rng.sample(range(-600, 600), 1200):
        key = rng.choice([*keys, None, *["flood"] * 30])
        reject_reason = rng.choice([None] * 5 + ["unreadable", "invalid"]) or (
            None if key else "invalid"
        )
        position = {
            "row_id": row_id,
            "file_id": rng.randrange(-1, 3),
            "feed": rng.choice(list(COLUMNS_BY_FEED)),
        }
        source_rows.append(
            {
                **position,
                **random_row(key),
                "is_unreadable": reject_reason == "unreadable",
                "reason": reject_reason,
            }
        )
    return [random_row(key) for key in [*keys[::2], "untouched"]], source_rows


def run_merge(spark, target_rows, source_rows, partitions):
    target_df = create_literal_df(
        spark, [row.values() for row in target_rows], TABLE.columns
    )
    sources = []
    key_counts = Counter(
        (row["key"], row["feed"], row["file_id"]) for row in source_rows
    )
    unique_key_row_ids = [
        row["row_id"]
        for row in source_rows
        if key_counts[row["key"], row["feed"], row["file_id"]] == 1
    ]
    has_unique_key = f"row_id IN {tuple(unique_key_row_ids[::2])}"
    for feed, columns in COLUMNS_BY_FEED.items():
        feed_rows = [
            [row[column] for column in SOURCE_COLUMNS]
            for row in source_rows
            if row["feed"] == feed
        ]
        source_df = create_literal_df(spark, feed_rows, SOURCE_COLUMNS).repartition(
            partitions
        )
        sources.append(MergeSource(feed, source_df, columns, has_unique_key))
    ledger = build_merge_ledger(TABLE, target_df, sources)
    counts = Counter(
        {
            (row.key, row.feed, row.file_id, o): row[o]
            for row in ledger.collect()
            for o in OUTCOMES
        }
    )
    return (
        upsert_rows(target_df, get_rows_to_upsert(TABLE, ledger), TABLE.keys).collect(),
        counts,
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rng=st.randoms(use_true_random=True), partitions=st.integers(1, 9))
def test_single_pass_merge_matches_row_by_row_load(spark, rng, partitions):
    target_rows, source_rows = random_history(rng)
    table, counts = run_merge(spark, target_rows, source_rows, partitions)
    expected_table, expected_counts = load_row_by_row(target_rows, source_rows)
    assert_rows(table, expected_table)
    assert counts == expected_counts and counts.total() == len(source_rows)
