"""Tests for top-k search with the threshold algorithm against brute-force scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from bedcensus.llm.queries import nearest_embeddings
from bedcensus.llm.top_k import quantize, threshold_search, top_inner_products
from bedcensus.session import create_literal_df
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import assert_rows, to_tuples


def brute_force_top_k(queries, vectors, k, skip_own_id=True):
    rows = []
    for query_id, query in queries.items():
        candidates = (
            item for item in vectors.items() if item[0] != query_id or not skip_own_id
        )
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def make_vector_df(spark, rows):
    return create_literal_df(spark, rows, {"vec_id": "long", "vector": "array<long>"})


@pytest.mark.parametrize("largest", [1, 3, 10**8, 10**9])
def test_single_shard_search_is_exact_with_ties_and_large_values(largest):
    rng = np.random.default_rng(largest)
    for _ in range(150):
        dim, num_vectors, k = rng.integers(1, [5, 60, 9])
        queries, vectors = (
            rng.integers(-largest, largest + 1, (rows, dim))
            for rows in (rng.integers(1, 4), num_vectors)
        )
        rows, scores, _ = threshold_search(queries, vectors, int(k))
        expected = brute_force_top_k(
            dict(enumerate(queries.tolist())),
            dict(enumerate(vectors.tolist())),
            k,
            False,
        )
        actual = {
            (query, row, score)
            for query in range(len(queries))
            for row, score in zip(rows[query], scores[query])
        }
        assert actual == {(query, row, score) for query, _, row, score in expected}


def test_search_terminates_early():
    rng = np.random.default_rng(0)
    queries, vectors = (
        rng.normal(0, 1000, (rows, 3)).astype(np.int64) for rows in (10, 20_000)
    )
    assert threshold_search(queries, vectors, 5)[2] < 0.25 * len(queries) * len(vectors)


@pytest.mark.parametrize("k, skip_own_id", [(4, True), (500, False)])
def test_merged_shard_and_block_results_match_brute_force(spark, k, skip_own_id):
    rng = random.Random(k)
    valid_vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 3, 3]))]
        for vec_id in range(-20, 70)
    }
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [9, 9, 9]),
        (100, None),
        (105, [9, None, 9]),
    ]
    vectors_df = with_conflicting_columns(
        make_vector_df(spark, rows), "shard", "block", "score"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k,
        skip_own_id,
        shard_rows=20,
        block_rows=8,
    )
    queries = {
        vec_id: vector for vec_id, vector in valid_vectors.items() if vec_id % 5 == 0
    }
    assert_rows(result_df, brute_force_top_k(queries, valid_vectors, k, skip_own_id))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [1.0, None], None]
    result_df = spark.range(1).select(
        *(quantize(lit(vector).cast("array<float>"), 64) for vector in vectors)
    )
    assert to_tuples(result_df) == [([32, -1], None, None, None, None)]


def test_sample_nearest_neighbours_match_brute_force(spark, data_root):
    vectors = {
        r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]]
        for r in read_sample_table(data_root, "embeddings")
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert_rows(
        nearest_embeddings(spark, data_root / "sf0.001"),
        brute_force_top_k(queries, vectors, 20),
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_vector_df(spark, [])
    single_row_df = make_vector_df(spark, [(1, [1])])
    assert all(
        top_inner_products(*inputs, k=3).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )
