"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bedcensus.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bedcensus-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a temporary directory for intermediate results, which must not be read after the ``with`` block."""
    return TemporaryFolder(spark, get_shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Make ``materialize`` default to a temporary directory that is deleted when the ``with`` block exits."""
    with temporary_folder(spark) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    rows: DataFrame, output_dir: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet under ``output_dir`` (default: the current scratch directory) and read it back.

    This truncates lineage like ``checkpoint``, and also gives downstream plans column pruning and accurate size stats.
    """
    spark = rows.sparkSession
    path = f"{output_dir or _scope.get() or get_shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed_copy(rows: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Yield a copy of ``rows`` as a table bucketed by ``key``, and drop it when the ``with`` block exits.

    Writing it costs one shuffle. Windows and aggregations on the key then need no shuffle, nor do joins
    with other copies that have the same number of buckets.
    """
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    with temporary_folder(spark) as temp_dir:
        rows.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=temp_dir
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
