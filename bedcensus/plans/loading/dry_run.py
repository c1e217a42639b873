"""Dry-run a load: report the rejected rows and each file's changes without modifying any table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count, expr, lit

from bedcensus.operators.changes import changed_cells
from bedcensus.operators.temporal import on_dates
from bedcensus.plans.loading.deliveries import DeliveryBatch
from bedcensus.plans.loading.rejects import (
    commit_with_rejects,
    draft_rejects,
    rejects_dataset_name,
)
from bedcensus.plans.loading.targets import (
    Target,
    plan_merge,
    find_target,
    materialize_ledger_rejects,
)
from bedcensus.schema import (
    ADULT_USED,
    BEDS,
    COVID_USED,
    HHS,
    HOSPITALS,
    PK,
    QUALITY,
    WEEK,
    Table,
)
from bedcensus.session import run_concurrently
from bedcensus.sources.scratch import temporary_folder
from bedcensus.sources.warehouse import Warehouse


def quarantine_rejects(
    warehouse: Warehouse, deliveries: DeliveryBatch, today: date
) -> DataFrame:
    """Store and return each full row that a load would reject, with its ``target``, ``action`` and ``reason``."""
    with temporary_folder(warehouse.spark) as folder:
        hospital_rejects, fact_rejects = (
            rows.filter("reason IS NOT NULL").withColumn(
                "target", lit(target.table.name)
            )
            for target, rows in _get_rejects_by_target(
                warehouse, deliveries, today, folder
            ).items()
        )
        return warehouse.publish(
            f"quarantine/{deliveries.feed}", hospital_rejects.union(fact_rejects)
        )


def publish_rejects(
    warehouse: Warehouse, deliveries: Sequence[DeliveryBatch], today: date
) -> None:
    """Write the reject CSVs that each feed would produce if it were loaded on its own."""
    spark = warehouse.spark
    with temporary_folder(spark) as folder:
        rejects_by_feed = run_concurrently(
            spark,
            [
                partial(_get_rejects_by_target, warehouse, batch, today, folder)
                for batch in deliveries
            ],
        )
        outputs = [output for rejects in rejects_by_feed for output in rejects.items()]
        drafts = run_concurrently(
            spark,
            [
                partial(draft_rejects, warehouse, target, rows)
                for target, rows in outputs
            ],
        )
        declared = [
            warehouse.declare(rejects_dataset_name(target), rows)
            for target, rows in outputs
        ]
        commit_with_rejects(warehouse, declared + drafts)


def _get_rejects_by_target(
    warehouse: Warehouse, deliveries: DeliveryBatch, today: date, folder: str
) -> dict[Target, DataFrame]:
    staged = deliveries.staged(folder)

    def find_rejects(
        table: Table, hospital_rejects: DataFrame | None = None
    ) -> DataFrame:
        return materialize_ledger_rejects(
            plan_merge(
                table, warehouse.read(table.name), [staged], today, hospital_rejects
            ),
            folder,
        )

    if staged.feed == HHS:
        tables = (HOSPITALS, BEDS)
        rejects_by_table = dict(
            zip(
                tables,
                run_concurrently(
                    warehouse.spark, [partial(find_rejects, table) for table in tables]
                ),
            )
        )
    else:
        rejects_by_table = {HOSPITALS: find_rejects(HOSPITALS)}
        rejects_by_table[QUALITY] = find_rejects(QUALITY, rejects_by_table[HOSPITALS])
    targets = (find_target(staged.feed, table) for table in rejects_by_table)
    return {
        target: target.rejects(
            staged.rows,
            rejects_by_table[target.table],
            today,
            rejects_by_table[HOSPITALS],
        )
        for target in targets
    }


def get_hospital_changes(
    hospitals: DataFrame, deliveries: Sequence[DeliveryBatch], today: date
) -> DataFrame:
    """Return each attribute that a file changes on an existing hospital, with its value just before that file."""
    updates = plan_merge(HOSPITALS, hospitals, deliveries, today).filter("updated > 0")
    id_columns = [PK, "feed", "file_id"]
    return changed_cells(
        updates.selectExpr(*id_columns, "after.*", "before AS stored"),
        HOSPITALS.values,
        id_columns,
    )


def compute_weekly_total_vintages(
    beds: DataFrame, deliveries: DeliveryBatch, listing: DataFrame, today: date
) -> DataFrame:
    """Return each week's totals immediately after each of its files is applied.

    Totals are computed incrementally. The merge ledger provides each file's delta, and a running sum over a
    week's files starts from that week's stored rows.
    """
    measures = {"adult_used": ADULT_USED, "covid_used": COVID_USED}
    eligible = deliveries.only(
        file for file in deliveries.files if file.file_date and file.file_date <= today
    )
    baseline = on_dates(beds, WEEK, eligible.dates).selectExpr(
        WEEK, "1L AS inserted", f"struct({', '.join(BEDS.values)}) AS after"
    )
    ledger = plan_merge(BEDS, beds, [eligible], today).unionByName(
        baseline, allowMissingColumns=True
    )

    # A sum is null when all of its inputs are null, so track the non-null count alongside it.
    deltas = {"records": F.sum("inserted")}
    for name, measure in measures.items():
        deltas[name] = expr(
            f"sum(coalesce(after.{measure}, 0) - coalesce(before.{measure}, 0))"
        )
        deltas[f"{name}_values"] = expr(
            f"count(after.{measure}) - count(before.{measure})"
        )
    per_file = ledger.groupBy(WEEK, "file_id").agg(
        *(delta.alias(name) for name, delta in deltas.items())
    )

    running_window = Window.partitionBy(WEEK).orderBy(asc_nulls_first("file_id"))
    running_totals = {name: F.sum(name).over(running_window) for name in deltas}
    vintages = per_file.withColumns(
        {**running_totals, "issue": count("file_id").over(running_window).cast("int")}
    )
    return (
        vintages.filter("file_id IS NOT NULL")
        .join(listing.select("file_id", "received_at"), "file_id", "left")
        .selectExpr(
            "file_id",
            WEEK,
            "issue",
            f"datediff(date(received_at), {WEEK}) AS lag_days",
            "records",
            *(
                f"IF({name}_values > 0, double({name}), NULL) AS {name}"
                for name in measures
            ),
        )
    )
