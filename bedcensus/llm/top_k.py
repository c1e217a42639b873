"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each (block, shard)
pair is processed in one task. The task sorts the shard once per dimension and scans each sorted list from the
end that maximizes the query's score. The values at the current depth give an upper bound on the score of any
unseen vector, so a query stops once that bound falls below its k-th score. Spark then merges the per-shard results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

_SCORES_PER_BATCH = 1 << 21


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` vectors per query (all, if there are fewer) as query_id, rank, vec_id and score.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Ties are broken by the smaller ID.
    ``exclude_self`` drops matches with the query's own ID. Rows with a null ID, vector or component are ignored,
    shorter vectors are zero-padded, and rows are deduplicated by ID. Scores are exact; a result that overflows
    64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k + exclude_self)

    blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    matches = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    candidates = matches.filter("query_id <> vec_id") if exclude_self else matches
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
) -> DataFrame:
    """Assign each valid row a hash bucket in ``bucket_col`` and replicate it for every value of ``replica_col``."""
    typed = df.select(
        col("vec_id").cast("long").alias("id"),
        col("vector").cast("array<long>").alias("values"),
    )
    valid = typed.filter(
        col("id").isNotNull() & forall("values", lambda x: x.isNotNull())
    )
    replica_id = explode(sequence(lit(0), lit(replicas - 1)))
    return valid.withColumn(
        bucket_col, pmod(xxhash64("id"), buckets).cast("int")
    ).withColumn(replica_col, replica_id)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not block.num_rows or not shard.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, column_names)
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["values"])).as_py()
            for table in (block, shard)
        ),
    )
    (query_ids, queries), (vector_ids, vectors) = _to_matrix(
        block, num_dims
    ), _to_matrix(shard, num_dims)
    top_indices, scores, _ = threshold_search(queries, vectors, k)
    return pa.table(
        [
            query_ids.repeat(top_indices.shape[1]),
            vector_ids[top_indices].ravel(),
            scores.ravel(),
        ],
        column_names,
    )


def _to_matrix(table: pa.Table, num_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in ascending order and a matrix of their zero-padded vectors."""
    matrix = np.zeros((table.num_rows, num_dims), np.int64)
    lengths = pc.list_value_length(table["values"]).to_numpy()
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(
        table["values"]
    ).to_numpy()
    ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
    return ids, matrix[first_indices]


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's unordered top-k row indices in ``vectors``, their scores, and the number of scores computed.

    All queries scan the sorted lists in lockstep, doubling the depth, so each step is one matrix multiplication.
    """
    num_vectors = len(vectors)
    k = min(k, len(vectors))
    sort_indices = np.argsort(vectors, axis=0)
    dtype = _select_exact_dtype(queries, vectors)
    queries, vectors = queries.astype(dtype), vectors.astype(dtype)
    values = np.take_along_axis(vectors, sort_indices, axis=0)

    def compute_rank_keys(query_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Pack score and row index into one key that ranks by score, breaking ties by the smaller index."""
        return queries[query_rows] @ vectors[rows].T * num_vectors + (
            num_vectors - 1 - rows
        ).astype(dtype)

    active = np.arange(len(queries))
    seen = np.arange(num_vectors) < k
    top_keys = compute_rank_keys(active, np.arange(k))
    depth, num_scored = 0, top_keys.size
    while len(active) and not seen.all():
        step = slice(depth, depth := min(2 * depth + 1, num_vectors))
        from_top = sort_indices[::-1][step][:, (queries[active] >= 0).any(axis=0)]
        from_bottom = sort_indices[step][:, (queries[active] < 0).any(axis=0)]
        candidates = np.concatenate([from_top.ravel(), from_bottom.ravel()])
        new_rows = np.unique(candidates[~seen[candidates]])
        seen[new_rows] = True
        num_scored += len(active) * len(new_rows)
        for batch in np.array_split(
            active, 1 + len(active) * len(new_rows) // _SCORES_PER_BATCH
        ):
            top_keys[batch] = np.partition(
                np.hstack([top_keys[batch], compute_rank_keys(batch, new_rows)]),
                -k,
                axis=1,
            )[:, -k:]
        bound = np.maximum(
            queries[active] * values[-depth], queries[active] * values[depth - 1]
        ).sum(axis=1)
        # An unseen vector that ties the k-th score still ranks higher if its row index is smaller.
        active = active[
            bound * num_vectors + (num_vectors - 1 - int(seen.argmin()))
            > top_keys[active].min(axis=1)
        ]
    return (
        (num_vectors - 1 - top_keys % num_vectors).astype(np.int64),
        (top_keys // num_vectors).astype(np.int64),
        num_scored,
    )


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that holds every packed (score, row index) key without rounding or overflow."""
    score_bound = np.abs(queries.astype(float)).max(axis=0) @ np.abs(
        vectors.astype(float)
    ).max(axis=0)
    key_bound = (score_bound + 1) * len(vectors)
    return (
        np.float64
        if key_bound < 2.0**52
        else np.int64 if key_bound < 2.0**62 else object
    )
