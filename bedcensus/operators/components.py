"""Compute the connected components of a graph of any size and shape.

Each task first contracts its local edges, which resolves most components immediately. Components that
span partitions are resolved by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). This takes about log2(n) iterations for a chain of n nodes,
never increases the edge count, and never collects a component into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from bedcensus.operators.salted import salted_join, with_group_aggregates
from bedcensus.sources.scratch import materialize, temporary_folder

# Number of Arrow batches a task holds in memory at a time: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(
    df: DataFrame, src_column: str, dst_column: str, near: str
) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the result. Edges are partitioned by the ``near`` column,
    with oversized partitions split; this affects only performance.
    """
    rebalanced_df = df.filter(f"{src_column} <> {dst_column}").hint(
        "rebalance", col(near)
    )
    edges_df = _contract_local_components(
        rebalanced_df.select(src_column, dst_column).toDF("high", "low")
    )
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                edges_df = materialize(
                    edges_df,
                    current_stack.enter_context(temporary_folder(df.sparkSession)),
                )
                previous_stack.close()
                if _is_star_forest(edges_df):
                    return materialize(edges_df.toDF("node", "root"))
                previous_stack.push(current_stack.pop_all())
            edges_df = _small_star(_large_star(edges_df))


def _contract_local_components(edges_df: DataFrame) -> DataFrame:
    """Replace each chunk of edges with one edge from each non-root node to the smallest node in its local component."""

    def contract(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
        edge_table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(edge_table["high"].chunks + edge_table["low"].chunks)
        ).sort()
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in edge_table.columns]
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], schema=edge_table.schema
        )

    return edges_df.mapInArrow(
        lambda batches: map(contract, batched(batches, _BATCHES_PER_CHUNK)),
        edges_df.schema,
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = salted_join(
        edges_df, min_neighbours_df, ["low"], spread_by="high", how="left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    joined_df = with_group_aggregates(
        edges_df, ["high"], [F.min("low").alias("lowest")], spread_by="low"
    )
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
