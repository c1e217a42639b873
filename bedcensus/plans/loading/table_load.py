"""Load a single table: build its merge ledger and stage the resulting writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from bedcensus.operators.changes import upsert_rows
from bedcensus.operators.merge import UNCHANGED, get_rows_to_upsert, outcome_counts
from bedcensus.plans.loading.deliveries import DeliveredFile, DeliveryBatch
from bedcensus.plans.loading.targets import (
    filter_to_delivered_hospitals,
    plan_merge,
    find_target,
    materialize_ledger_rejects,
)
from bedcensus.schema import QUALITY, Table
from bedcensus.session import run_concurrently
from bedcensus.sources.scratch import materialize
from bedcensus.sources.warehouse import Dataset, Warehouse


def changes_dataset_name(table: Table) -> str:
    """Return the name of the dataset that records which keys of a table each file attempted to write."""
    return f"changes/{table.name}"


def _memoize[T](method: Callable[[TableLoad], T]) -> Callable[[TableLoad], T]:
    """Cache a method's result on the first call. Concurrent callers block until it is available."""

    @wraps(method)
    def wrapper(self: TableLoad) -> T:
        lock, result = self.results.setdefault(method, (Lock(), []))
        with lock:
            if not result:
                result.append(method(self))
        return result[0]

    return wrapper


@dataclass
class TableLoad:
    """Merge the typed batches in ``drops`` into one table.

    ``find_hospital_trouble`` returns the hospital rejects that ``Target.judge`` needs to validate ratings.
    """

    warehouse: Warehouse
    table: Table
    drops: list[DeliveryBatch]
    today: date
    folder: str
    find_hospital_trouble: Callable[[], DataFrame]
    results: dict = field(default_factory=dict, init=False, repr=False)

    @_memoize
    def hospital_trouble(self) -> DataFrame | None:
        return self.find_hospital_trouble() if self.table is QUALITY else None

    @_memoize
    def ledger(self) -> DataFrame:
        """Build the merge ledger, using only the existing rows for the delivered hospitals and dates."""
        dates = (
            {file_date for batch in self.drops for file_date in batch.dates}
            if self.table.date_column
            else None
        )
        existing_df = filter_to_delivered_hospitals(
            self.warehouse.read(self.table.name, dates), self.drops
        )
        ledger_df = plan_merge(
            self.table, existing_df, self.drops, self.today, self.hospital_trouble()
        )
        return materialize(ledger_df.drop("before", "after"), self.folder, "zstd")

    def changes(self) -> DataFrame:
        """Return the ledger entries to persist: the keys each file attempted to write, without the values."""
        return self.ledger().filter(f"action <> '{UNCHANGED}'").drop("final")

    def count(self, metric: str, feed: str, file: DeliveredFile) -> int:
        """Return one ``outcome_counts`` metric for a file."""
        counts = self._counts().get((feed, file.file_id))
        return counts[metric] if counts else 0

    def rejects(self, batch: DeliveryBatch) -> DataFrame:
        """Return the result of ``Target.rejects`` for one batch."""
        ledger_rejects_df = materialize_ledger_rejects(
            self.ledger().filter(f"feed = '{batch.feed}'"), self.folder
        )
        return find_target(batch.feed, self.table).rejects(
            batch.rows, ledger_rejects_df, self.today, self.hospital_trouble()
        )

    def stage(self) -> list[Dataset]:
        """Stage the changes dataset, and the table or its changed date partitions."""
        return list(
            filter(
                None,
                run_concurrently(
                    self.warehouse.spark, [self._stage_changes, self._stage_table]
                ),
            )
        )

    @_memoize
    def _counts(self) -> dict[tuple[str, int], Row]:
        return {
            (row.feed, row.file_id): row
            for row in outcome_counts(self.ledger()).collect()
        }

    def _stage_changes(self) -> Dataset:
        version = self.warehouse.version + 1
        versioned_df = self.changes().withColumn("version", lit(version))
        return self.warehouse.stage_append(
            changes_dataset_name(self.table),
            versioned_df,
            "version",
            partitions=[version],
        )

    def _stage_table(self) -> Dataset | None:
        warehouse = self.warehouse
        table = self.table
        upserts_df = get_rows_to_upsert(self.table, self.ledger())
        changed_dates = {
            file.file_date
            for batch in self.drops
            for file in batch.files
            if self.count("written", batch.feed, file)
        }
        if not changed_dates:
            return None
        if not table.date_column:
            return warehouse.stage_replace(
                table.name,
                upsert_rows(warehouse.read(table.name), upserts_df, table.keys),
            )
        merged_df = upsert_rows(
            warehouse.read(table.name, changed_dates), upserts_df, table.keys
        )
        return warehouse.stage_partitions(
            table.name, merged_df, table.date_column, partitions=changed_dates
        )
