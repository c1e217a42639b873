"""SparkSession setup, with helpers for concurrent actions and literal DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

T = TypeVar("T")

# These settings only affect performance and resource usage, never results.
RECOMMENDED_SETTINGS = {
    # Split join partitions skewed by a hot hospital ID, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs more plans than the default codegen cache holds, and isolation would give each stream its own cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("bedcensus").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small metadata DataFrame. Unlike with ``createDataFrame``, reading it starts no Python workers."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in columns.items())
    parsed = from_json(lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
