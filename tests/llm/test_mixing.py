"""Tests for source mixing targets against hand-computed values, and for the guarantees of pivotal rounding."""

import random

import pytest

from bedcensus.llm.mixing import apply_mix, cyclic_weights, plan_mix
from bedcensus.llm.queries import source_mix
from bedcensus.session import create_literal_df
from tests.llm.support import documents, read_sample_table, with_conflicting_columns
from tests.support import assert_rows, settings, to_tuples


def weights(spark, weight_by_source):
    return create_literal_df(
        spark, weight_by_source.items(), {"source": "string", "weight": "double"}
    )


def make_sized_documents(spark, rows, partitions=3):
    return documents(
        spark,
        [(doc_id, "w " * size, None, source) for doc_id, size, source in rows],
        partitions,
    )


def assert_rounded_to_targets(plan_pdf):
    for _, group in plan_pdf.groupby("source", dropna=False):
        target = group.target.iloc[0]
        total = group["size"].sum()
        assert (group.source_size == total).all() and abs(
            group.taken.sum() - target
        ) <= group["size"].max() / 2 + 1e-6
        assert ((group.copies - target / total).abs() < 1)[group["size"] > 0].all()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [
        *sorted(
            ["Z", "a", "é", "￿", "😀", "", *(f"s{number}" for number in range(30))]
        ),
        None,
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        weights_df = cyclic_weights(
            make_sized_documents(spark, [(1, 1, source) for source in sources * 2]),
            (5, 2, 1),
        )
    assert dict(weights_df.collect()) == {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Of 100 words, "a" is allocated 50, capped at 6. Then "b" is allocated 47, capped at 45. The null source gets 49.
    rows = [
        (1, 2, "a"),
        (2, 15, "b"),
        (2, 15, "b"),
        (None, 80, None),
        (4, 0, "empty"),
        (5, 3, "unlisted"),
    ]
    docs_df = with_conflicting_columns(
        make_sized_documents(spark, rows).union(
            documents(spark, [(6, None, None, "a")])
        ),
        "size",
        "copies",
        "row",
    )
    plan_df = plan_mix(docs_df, weights(spark, {"a": 5, "b": 2, None: 2, "empty": 1}))
    expected = [
        (1, 6.0, 3),
        (2, 45.0, 3),
        (None, 49.0, 1),
        (4, 0.0, 0),
        (5, 0.0, 0),
        (6, 6.0, 0),
    ]
    assert_rows(plan_df.select("doc_id", "target", "copies"), expected)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df.groupBy("doc_id", "copies").count(),
        [(1, "theirs", 3), (2, "theirs", 6), (None, "theirs", 1)],
    )


def test_deep_tree_meets_targets_without_size_bias_or_partition_dependence(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([1, 20]), "hot" if doc_id % 4 else None)
        for doc_id in range(4000)
    ]
    weights_df = weights(spark, {"hot": 1, None: 2})
    plan_df, repartitioned_plan_df = (
        plan_mix(make_sized_documents(spark, rows, partitions), weights_df, fan_in=16)
        for partitions in (1, 5)
    )
    assert_rows(plan_df, repartitioned_plan_df)
    plan_pdf = plan_df.toPandas()
    assert_rounded_to_targets(plan_pdf)
    for _, group in plan_pdf.groupby(["source", "size"], dropna=False):
        assert group.copies.mean() == pytest.approx(
            (group.target / group.source_size).mean(), abs=0.06
        )


def test_sample_source_targets_sum_to_total_word_count(spark, data_root):
    plan_pdf = source_mix(spark, data_root / "sf0.001").toPandas()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_table(data_root, "documents")
    }
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == word_counts
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        sum(word_counts.values())
    )
    assert plan_pdf.copies.max() <= 3
    assert_rounded_to_targets(plan_pdf)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        to_tuples(
            apply_mix(empty_df, plan_mix(empty_df, cyclic_weights(empty_df, (5, 2, 1))))
        )
        == []
    )
