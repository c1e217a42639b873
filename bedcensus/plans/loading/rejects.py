"""Persist rejected rows to quarantine datasets in the warehouse and to CSV outputs for external tools.

The quarantine ``rejects/<target>`` accumulates the rejected rows of all loads, with their reasons. The eight CSV
outputs have fixed paths, ``<warehouse>/errors/<target>_<action>_errors``, and hold the latest run's rejects.
They are written to a staging path, recorded in the commit and then renamed into place, so the next load can
finish an interrupted publish. Outputs of earlier runs are archived under ``errors/_earlier``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bedcensus.operators.merge import INSERT, UPDATE
from bedcensus.plans.loading.targets import TARGETS, Target
from bedcensus.sources.files import Location
from bedcensus.sources.warehouse import READ_OPTIONS, WRITE_OPTIONS, Dataset, Warehouse

_ACTIONS = (INSERT, UPDATE)
_STAGED_REJECTS = "reject_drafts"
_HEADER_FILE_NAME = "part-00000.csv"


class StagedRejects(NamedTuple):
    """A target's insert and update reject outputs, staged but not yet published."""

    target: str
    name: str
    keep_earlier: bool


def rejects_dataset_name(target: Target) -> str:
    """Return the name of a target's quarantine dataset."""
    return f"rejects/{target.name}"


def reject_output_path(warehouse: Warehouse, target: str, action: str) -> str:
    return f"{warehouse.root}/errors/{target}_{action}_errors"


def get_loaded_targets(warehouse: Warehouse) -> list[Target]:
    """Return the targets that have been loaded and therefore have a quarantine dataset and reject outputs."""
    return [target for target in TARGETS if rejects_dataset_name(target) in warehouse]


def reject_output_paths(warehouse: Warehouse) -> list[str]:
    return [
        reject_output_path(warehouse, target.name, action)
        for target in get_loaded_targets(warehouse)
        for action in _ACTIONS
    ]


def draft_rejects(
    warehouse: Warehouse, target: Target, rows: DataFrame, keep_earlier: bool = False
) -> StagedRejects:
    """Stage a target's insert and update reject outputs from the result of ``Target.rejects``."""
    staged_rejects = _create_staged_rejects(warehouse, target, keep_earlier)
    rows.write.save(
        _staging_path(warehouse, staged_rejects),
        "csv",
        partitionBy="action",
        **WRITE_OPTIONS["csv"],
    )
    return _ensure_header_files(warehouse, staged_rejects, rows.columns)


def stage_empty_rejects(
    warehouse: Warehouse, target: Target, columns: list[str], keep_earlier: bool = False
) -> StagedRejects:
    """Stage header-only reject outputs for a target without running a Spark job."""
    return _ensure_header_files(
        warehouse, _create_staged_rejects(warehouse, target, keep_earlier), columns
    )


def commit_with_rejects(
    warehouse: Warehouse, staged: Iterable[Dataset | StagedRejects]
) -> None:
    """Commit staged datasets and reject outputs atomically, then publish the reject outputs."""
    staged = list(staged)
    publish_staged_rejects(warehouse)
    staged_rejects = [item for item in staged if isinstance(item, StagedRejects)]
    warehouse.commit(
        *(item for item in staged if isinstance(item, Dataset)),
        progress={_STAGED_REJECTS: staged_rejects},
    )
    publish_staged_rejects(warehouse)


def publish_staged_rejects(warehouse: Warehouse) -> None:
    """Move committed reject outputs from staging to their fixed paths, skipping any already published."""
    for staged_rejects in map(
        StagedRejects._make, warehouse.progress.get(_STAGED_REJECTS, ())
    ):
        for action in _ACTIONS:
            source_path = f"{_staging_path(warehouse, staged_rejects)}/action={action}"
            output_path = reject_output_path(warehouse, staged_rejects.target, action)
            file_names = Location(warehouse.spark, source_path).names()
            output_dir = Location(warehouse.spark, output_path)
            if staged_rejects.keep_earlier and output_dir.is_folder():
                for name in set(file_names) - {_HEADER_FILE_NAME}:
                    Location(warehouse.spark, f"{source_path}/{name}").move_to(
                        f"{output_path}/{name}"
                    )
            elif file_names:
                if output_dir.is_folder():
                    output_dir.move_to(
                        f"{warehouse.root}/errors/_earlier/until-{staged_rejects.name}/{output_path.rpartition('/')[2]}"
                    )
                Location(warehouse.spark, source_path).move_to(output_path)


def reject_outputs(warehouse: Warehouse) -> DataFrame:
    """Read all published rejects, with the output name in ``reject_file``. Columns of the other feed are null."""
    output_dfs = []
    for target in get_loaded_targets(warehouse):
        schema = warehouse.read(rejects_dataset_name(target)).drop("action").schema
        for path in (
            reject_output_path(warehouse, target.name, action) for action in _ACTIONS
        ):
            df = warehouse.spark.read.load(path, "csv", schema, **READ_OPTIONS["csv"])
            output_dfs.append(
                df.withColumn("reject_file", lit(path.rpartition("/")[2]))
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs)


def _create_staged_rejects(
    warehouse: Warehouse, target: Target, keep_earlier: bool
) -> StagedRejects:
    return StagedRejects(
        target.name, f"v{warehouse.version}-{uuid.uuid4().hex}", keep_earlier
    )


def _staging_path(warehouse: Warehouse, staged_rejects: StagedRejects) -> str:
    return f"{warehouse.root}/errors/_drafts/{staged_rejects.name}"


def _ensure_header_files(
    warehouse: Warehouse, staged_rejects: StagedRejects, columns: list[str]
) -> StagedRejects:
    """Write a header-only CSV file for each empty output."""
    header = ",".join(column for column in columns if column != "action")
    for folder in (
        f"{_staging_path(warehouse, staged_rejects)}/action={action}"
        for action in _ACTIONS
    ):
        if not Location(warehouse.spark, folder).is_folder():
            Location(warehouse.spark, f"{folder}/{_HEADER_FILE_NAME}").create_text(
                f"{header}\n"
            )
    return staged_rejects
