"""Retry quarantined fact rows that were rejected for a transient reason: a future date or an unknown hospital."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bedcensus.operators.constraints import FUTURE_DATE, UNKNOWN_HOSPITAL
from bedcensus.operators.merge import INSERT, UNCHANGED
from bedcensus.plans.loading.deliveries import LOADED, DeliveredFile, DeliveryBatch
from bedcensus.plans.loading.rejects import (
    StagedRejects,
    commit_with_rejects,
    stage_empty_rejects,
    draft_rejects,
    get_loaded_targets,
    rejects_dataset_name,
)
from bedcensus.plans.loading.table_load import TableLoad
from bedcensus.plans.loading.targets import Target
from bedcensus.schema import HOSPITALS, PK
from bedcensus.session import create_literal_df, run_concurrently
from bedcensus.sources.scratch import materialize, temporary_folder
from bedcensus.sources.warehouse import Dataset, Warehouse

LAST_RETRY = "last_retry"

_IS_RETRYABLE = f"reason IN ('{FUTURE_DATE}', '{UNKNOWN_HOSPITAL}')"
_OUTCOME_COLUMNS = {
    "target": "string",
    "row_id": "bigint",
    "file_id": "bigint",
    PK: "string",
    "outcome": "string",
    "reason": "string",
    "key_stored": "boolean",
}


def retry_rejects(warehouse: Warehouse, today: date | None = None) -> DataFrame:
    """Merge retryable quarantined rows into their tables and return each row's ``outcome``.

    Rows are replayed file by file in ascending ``file_id`` order, so they may overwrite values loaded from a
    later file. Rows that fail again stay quarantined with their new ``reason`` and replace the contents of
    the reject outputs. ``key_stored`` indicates whether a row's key exists in its table after the retry.
    All writes share one commit, which also stores the result as ``LAST_RETRY``.
    """
    spark = warehouse.spark
    today = today or date.today()
    staged = []
    retry_tasks = []
    outcomes_df = create_literal_df(spark, [], _OUTCOME_COLUMNS)
    with temporary_folder(spark) as folder:
        for target in get_loaded_targets(warehouse):
            if target.table is HOSPITALS:
                staged.append(
                    stage_empty_rejects(
                        warehouse,
                        target,
                        warehouse.read(rejects_dataset_name(target)).columns,
                    )
                )
            else:
                retry_tasks.append(
                    partial(_retry_target, warehouse, target, today, folder)
                )
        for target_staged, target_outcomes_df in run_concurrently(spark, retry_tasks):
            staged += target_staged
            outcomes_df = outcomes_df.union(target_outcomes_df)
        commit_with_rejects(
            warehouse, [*staged, warehouse.stage_replace(LAST_RETRY, outcomes_df)]
        )
    return warehouse.read(LAST_RETRY)


def _retry_target(
    warehouse: Warehouse, target: Target, today: date, folder: str
) -> tuple[list[Dataset | StagedRejects], DataFrame]:
    quarantine_df = warehouse.read(rejects_dataset_name(target))
    retryable_df = materialize(
        quarantine_df.filter(_IS_RETRYABLE).drop("action", "reason"), folder
    )
    files = sorted(
        retryable_df.select("file_id", target.table.date_column).distinct().collect()
    )
    batch = DeliveryBatch(
        target.feed,
        [DeliveredFile(file_id, LOADED, file_date) for file_id, file_date in files],
        retryable_df,
    )

    def get_unknown_hospitals() -> DataFrame:
        """Return hospitals missing from the warehouse as failed inserts, since hospital rows are not retried."""
        unknown_df = (
            retryable_df.select("file_id", PK)
            .distinct()
            .join(warehouse.read(HOSPITALS.name), PK, "left_anti")
        )
        failed_inserts_df = unknown_df.selectExpr(
            "*",
            f"'{target.feed}' AS feed",
            f"'{INSERT}' AS action",
            "bigint(NULL) AS winner_row_id",
        )
        return materialize(failed_inserts_df, folder)

    table_load = TableLoad(
        warehouse, target.table, [batch], today, folder, get_unknown_hospitals
    )
    rejects_df = table_load.rejects(batch)
    remaining_df = quarantine_df.filter(f"NOT {_IS_RETRYABLE}").unionByName(
        rejects_df.filter("reason IS NOT NULL")
    )
    write_tasks = [
        partial(warehouse.stage_replace, rejects_dataset_name(target), remaining_df),
        partial(draft_rejects, warehouse, target, rejects_df),
    ]
    staged_tables, *staged_rejects = run_concurrently(
        warehouse.spark, [table_load.stage, *write_tasks]
    )
    return staged_tables + staged_rejects, _get_retry_outcomes(
        table_load, target, retryable_df
    )


def _get_retry_outcomes(
    table_load: TableLoad, target: Target, retried_df: DataFrame
) -> DataFrame:
    """Return the outcome of each retried row, with columns in ``_OUTCOME_COLUMNS`` order."""
    ledger_df = table_load.ledger()
    keys = list(target.table.keys)
    actions_df = ledger_df.select("feed", "file_id", PK, "action", "winner_row_id")
    present_df = ledger_df.filter(f"action <> '{INSERT}' OR inserted > 0")
    stored_keys_df = present_df.select(*keys, lit(True).alias("is_stored")).distinct()
    validated_df = target.rejects(
        retried_df, actions_df, table_load.today, table_load.hospital_trouble()
    )
    return validated_df.join(
        materialize(stored_keys_df, table_load.folder), keys, "left"
    ).selectExpr(
        f"'{target.table.name}'",
        "row_id",
        "file_id",
        PK,
        f"""CASE WHEN action = '{UNCHANGED}' THEN 'unchanged' WHEN reason IS NOT NULL THEN 'rejected'
                 WHEN action = '{INSERT}' THEN 'inserted' ELSE 'updated' END""",
        f"IF(action = '{UNCHANGED}', NULL, reason)",
        "is_stored IS NOT NULL",
    )
