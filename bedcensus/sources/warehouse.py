"""A versioned warehouse of Spark output directories, with a manifest that tracks the current ones.

Plain Parquet cannot be updated in place, and an interrupted overwrite leaves a directory corrupt.
Jobs therefore *stage* their output in a new directory and then *commit* a manifest that references it::

    <root>/_commits/0000000007.json
    <root>/hospitals/write=v6-1f0c.../part-....parquet
    <root>/hospital_beds/write=v7-93ab.../collection_week=2022-10-07/part-....parquet

Commits are atomic, revising a week rewrites only one partition, and earlier versions
remain readable. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from bedcensus.schema import WAREHOUSE_TABLES
from bedcensus.session import create_literal_df
from bedcensus.sources.files import Location
from bedcensus.sources.scratch import new_scratch_path
from bedcensus.sources.tables import table_path

# The feeds' CSV dialect: doubled quotes, no trimming. An explicit line separator preserves carriage returns in fields.
_CSV = {"header": True, "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, and the reader would drop NUL characters from the text.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": True, "charToEscapeQuoteEscaping": '"'},
}
# Writes to at most this many partitions skip the shuffle; each task writes one file per partition.
_FILES_PER_TASK = 2


class ConcurrentCommitError(RuntimeError):
    """Another writer has committed since this warehouse was opened."""


@dataclass(frozen=True)
class Dataset:
    """A manifest entry describing a table, log or report and the location of its data.

    ``adopted`` is an external Parquet table that supplies all partitions except the ``superseded`` ones. Files are
    unordered, so ``sort_by`` sets the read order by mapping each sort column to an ascending flag. Nulls sort last.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    file_format: str = "parquet"
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    superseded: list[str] = field(default_factory=list)
    sort_by: Mapping[str, bool] = field(default_factory=dict)

    def is_in(self, partitions: Collection) -> str:
        """Return a SQL predicate that matches rows in the given partitions."""
        values = (
            f"cast({str(value)!r} AS {self.columns[self.partition_by]})"
            for value in sorted(partitions)
        )
        return (
            f"({self.partition_by} IN ({', '.join(values)}))" if partitions else "false"
        )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Warehouse:
    """A snapshot of the warehouse at ``root``, by default the latest. Only its own commits advance its version."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self._datasets = {
            entry["name"]: Dataset(**entry) for entry in manifest.get("datasets", ())
        }
        self.progress: dict[str, Any] = manifest.get("progress", {})

    @classmethod
    def create(
        cls, spark: SparkSession, root: str | None = None, adopt: str | None = None
    ) -> Warehouse:
        """Open a warehouse and create any of its three tables that are missing. Existing data is preserved.

        New tables are empty, or backed by the external tables in the ``adopt`` directory, which are read in place
        and never modified. If ``root`` is omitted, a new warehouse is created in the shared checkpoint directory.
        """
        warehouse = cls(spark, root or new_scratch_path(spark, "warehouse"))
        adopt = adopt and Location(spark, str(adopt)).uri()
        missing_datasets = [
            Dataset(
                table.name,
                table.columns,
                table.date_column,
                adopted=adopt and table_path(adopt, table),
            )
            for table in WAREHOUSE_TABLES
            if table.name not in warehouse
        ]
        if missing_datasets:
            warehouse.commit(*missing_datasets)
        return warehouse

    def __contains__(self, name: str) -> bool:
        return name in self._datasets

    def names(self) -> list[str]:
        """Return the sorted names of all datasets."""
        return sorted(self._datasets)

    def paths(self, name: str) -> list[str]:
        """Return a dataset's current directories, for tools that read the files directly."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._datasets[name].folders
        ]

    def stale_paths(self) -> list[str]:
        """List the directories this version does not reference, including in-progress writes. Nothing is deleted."""
        stale = []
        for name, dataset in sorted(self._datasets.items()):
            base_path = f"{self.root}/{name}"
            for write_dir in Location(self.spark, base_path).names():
                if not any(folder.startswith(write_dir) for folder in dataset.folders):
                    stale.append(f"{base_path}/{write_dir}")
                elif dataset.partition_by:
                    subdirs = (
                        f"{write_dir}/{part}"
                        for part in self._partition_folders(f"{base_path}/{write_dir}")
                    )
                    stale += [
                        f"{base_path}/{subdir}"
                        for subdir in subdirs
                        if subdir not in dataset.folders
                    ]
        return stale

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a committed dataset, or only the given ``partitions``. The others are pruned before file listing."""
        if name not in self:
            raise LookupError(f"{self.root} has no dataset {name}")
        return self.read_staged(self._datasets[name], partitions)

    def tables(self) -> list[DataFrame]:
        """Read the ``hospitals``, ``hospital_beds`` and ``hospital_quality`` tables."""
        return [self.read(table.name) for table in WAREHOUSE_TABLES]

    def read_staged(
        self, dataset: Dataset, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a staged dataset as it will appear once committed."""
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in dataset.columns.items()
        )
        dfs = []
        if dataset.adopted:
            df = self.spark.read.schema(schema).parquet(dataset.adopted)
            df = df.filter(f"NOT {dataset.is_in(dataset.superseded)}")
            dfs.append(
                df if partitions is None else df.filter(dataset.is_in(partitions))
            )

        base_path = f"{self.root}/{dataset.name}"
        selected = set(map(str, partitions or ()))
        folders = [
            path
            for path in dataset.folders
            if partitions is None or _parse_partition_value(path) in selected
        ]
        if folders:
            reader = self.spark.read.options(
                basePath=base_path, **READ_OPTIONS[dataset.file_format]
            )
            df = reader.load(
                [f"{base_path}/{folder}" for folder in folders],
                dataset.file_format,
                schema,
            )
            dfs.append(df.selectExpr(*dataset.columns))
        df = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_literal_df(self.spark, [], dataset.columns)
        )
        sort_cols = [
            (asc_nulls_last if asc else desc_nulls_last)(key)
            for key, asc in dataset.sort_by.items()
        ]
        return df.orderBy(*sort_cols) if sort_cols else df

    def newest_date(self, name: str) -> date | None:
        """Return the latest date of a date-partitioned dataset. Only an adopted external table requires a scan."""
        dataset = self._datasets[name]
        dates = [
            date.fromisoformat(_parse_partition_value(folder))
            for folder in dataset.folders
        ]
        if dataset.adopted:
            dates += (
                self.read_staged(replace(dataset, folders=[]))
                .agg(F.max(dataset.partition_by))
                .first()
            )
        return max(filter(None, dates), default=None)

    def stage_replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> Dataset:
        """Stage ``df`` as a full overwrite of the dataset."""
        dataset = self._layout(name, df, partition_by, file_format)
        return replace(
            dataset, folders=self._write(dataset, df), adopted=None, superseded=[]
        )

    def stage_append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        partitions: Collection = (),
    ) -> Dataset:
        """Stage ``df`` as an append to the dataset. Passing its ``partitions`` avoids a shuffle if there are few."""
        dataset = self._layout(name, df, partition_by)
        return replace(
            dataset, folders=dataset.folders + self._write(dataset, df, partitions)
        )

    def stage_partitions(
        self, name: str, df: DataFrame, partition_by: str, *, partitions: Collection
    ) -> Dataset:
        """Stage ``df`` as an overwrite of the given partitions. Other partitions are neither read nor written."""
        dataset = self._layout(name, df, partition_by)
        overwritten = {str(value) for value in partitions}
        unchanged_dirs = [
            folder
            for folder in dataset.folders
            if _parse_partition_value(folder) not in overwritten
        ]
        superseded = (
            sorted({*dataset.superseded, *overwritten}) if dataset.adopted else []
        )
        return replace(
            dataset,
            folders=unchanged_dirs + self._write(dataset, df, partitions),
            superseded=superseded,
        )

    def declare(self, name: str, template_df: DataFrame) -> Dataset:
        """Return the existing dataset, or an empty one with the schema of ``template_df``. Nothing is written."""
        return self._layout(name, template_df, None)

    def commit(
        self, *staged: Dataset, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged datasets along with any ``progress`` metadata a job needs on restart."""
        datasets = {**self._datasets, **{dataset.name: dataset for dataset in staged}}
        progress = {**self.progress, **(progress or {})}
        manifest = {
            "datasets": [asdict(dataset) for dataset in datasets.values()],
            "progress": progress,
        }
        try:
            self._manifest(self.version + 1).create_text(json.dumps(manifest, indent=1))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} is no longer at version {self.version}"
            ) from error
        self.version, self._datasets, self.progress = (
            self.version + 1,
            datasets,
            progress,
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite and commit a single dataset, then read it back."""
        self.commit(self.stage_replace(name, df, partition_by, file_format))
        return self.read(name)

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _newest_version(self) -> int:
        names = Location(self.spark, f"{self.root}/_commits").names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _partition_folders(self, path: str) -> list[str]:
        return [name for name in Location(self.spark, path).names() if "=" in name]

    def _layout(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        file_format: str = "parquet",
    ) -> Dataset:
        """Return the manifest entry after validating ``df``. The first write sets schema, partitioning and format."""
        columns = dict(df.dtypes)
        dataset = self._datasets.get(name) or Dataset(
            name, columns, partition_by, file_format
        )
        if columns != dataset.columns:
            raise ValueError(f"{name} has the columns {dataset.columns}, not {columns}")
        return dataset

    def _write(
        self, dataset: Dataset, df: DataFrame, partitions: Collection = ()
    ) -> list[str]:
        write_dir = f"write=v{self.version + 1}-{uuid.uuid4().hex}"
        path = f"{self.root}/{dataset.name}/{write_dir}"
        options = WRITE_OPTIONS[dataset.file_format]
        partition_col = dataset.partition_by
        if partition_col is None:
            df.write.save(path, dataset.file_format, **options)
            return [write_dir]

        if not 0 < len(partitions) <= _FILES_PER_TASK:
            # Rebalancing avoids small files and, unlike repartition, splits a skewed partition across tasks.
            df = df.hint("rebalance", col(partition_col))
        df.write.save(path, dataset.file_format, partitionBy=partition_col, **options)
        return [f"{write_dir}/{name}" for name in self._partition_folders(path)]
