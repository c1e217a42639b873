"""Readers for a directory of Parquet tables, each stored as a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcensus.schema import Table
from bedcensus.sources.files import Location


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw feed table as a stream that picks up new Parquet files, oldest first."""
    reader = spark.readStream.schema(feed.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, feed)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path
        if Location(spark, path).is_folder()
        else path.removesuffix("parquet") + "{parquet}"
    )
