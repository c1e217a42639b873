"""Streaming metrics that keep state for every hospital-week, since any of them may be corrected later.

This state cannot be bounded by a watermark and grows as large as the bed table, so it is stored in a
warehouse dataset partitioned by week instead of Spark's state store. Each micro-batch reads and rewrites
only the affected partitions, and commits them atomically with the metrics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from bedcensus.functions.measures import total
from bedcensus.operators.constraints import is_future
from bedcensus.operators.temporal import distinct_dates, latest_per_key, with_previous
from bedcensus.plans.feeds.cleaning import clean_hhs, is_valid_report
from bedcensus.schema import ARRIVAL_ORDER, BEDS, COVID_USED, MEASURES, PK, WEEK
from bedcensus.session import run_concurrently
from bedcensus.sources.scratch import materialize, temporary_folder
from bedcensus.sources.warehouse import Dataset, Warehouse
from bedcensus.streaming.sink import commit_batches


class StreamingMetric(ABC):
    """Maintains the dataset ``name`` from a stream of raw weekly rows. Weeks after ``today`` are ignored."""

    name: str

    def __init__(self, root: str, today: date | None = None):
        self.root = root
        self.today = today
        self.state_name = f"{self.name}_state"

    def start(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        return commit_batches(
            self.entries(clean_hhs(raw_df)),
            self.root,
            self.name,
            self._stage_batch,
            every,
        )

    @abstractmethod
    def entries(self, cleaned_df: DataFrame) -> DataFrame:
        """Filter the cleaned rows for this metric and project them to the state schema."""

    @abstractmethod
    def stage(
        self,
        warehouse: Warehouse,
        entries_df: DataFrame,
        weeks: list[date],
        temp_dir: str,
    ) -> list[Dataset]:
        """Stage the state and metrics for ``weeks``, given the union of their existing state and new entries."""

    def _stage_batch(self, warehouse: Warehouse, batch_df: DataFrame) -> list[Dataset]:
        with temporary_folder(warehouse.spark) as temp_dir:
            entries_df = materialize(batch_df, temp_dir)
            weeks = distinct_dates(entries_df, WEEK)
            if self.state_name in warehouse:
                entries_df = warehouse.read(self.state_name, weeks).unionByName(
                    entries_df
                )
            return self.stage(warehouse, entries_df, weeks, temp_dir)


class StreamingTotals(StreamingMetric):
    """Totals recomputed from the state of each affected week, so that corrections replace earlier rows."""

    @abstractmethod
    def combine(self, entries_df: DataFrame) -> DataFrame:
        """Reduce the entries to one row per hospital and week."""

    @abstractmethod
    def totals(self, state_df: DataFrame) -> DataFrame:
        """Compute the totals for the weeks in ``state_df``."""

    def stage(
        self,
        warehouse: Warehouse,
        entries_df: DataFrame,
        weeks: list[date],
        temp_dir: str,
    ) -> list[Dataset]:
        staged_state = warehouse.stage_partitions(
            self.state_name, self.combine(entries_df), WEEK, partitions=weeks
        )
        totals_df = self.totals(warehouse.read_staged(staged_state, weeks))
        return [
            staged_state,
            warehouse.stage_partitions(self.name, totals_df, WEEK, partitions=weeks),
        ]


class RecordsLoaded(StreamingTotals):
    """Weekly counts of rows seen and hospitals with a valid report. Duplicate files only increase the row count."""

    name = "live/records_loaded"

    def entries(self, cleaned_df: DataFrame) -> DataFrame:
        dated_df = cleaned_df.filter(isnotnull(WEEK) & ~is_future(WEEK, self.today))
        return dated_df.select(
            *BEDS.keys,
            expr("1L AS rows_seen"),
            is_valid_report(self.today).alias("is_loaded"),
        )

    def combine(self, entries_df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("rows_seen").alias("rows_seen"), bool_or("is_loaded").alias(
            "is_loaded"
        )
        return entries_df.groupBy(*BEDS.keys).agg(*agg_exprs)

    def totals(self, state_df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("rows_seen").alias("rows_seen"), count_if("is_loaded").alias(
            "records_loaded"
        )
        return state_df.groupBy(WEEK).agg(*agg_exprs)


class CovidByCity(StreamingTotals):
    """COVID patients at known hospitals by week and city. Uses the latest row; a null retracts the earlier value."""

    name = "live/covid_by_city"

    def __init__(
        self, root: str, hospitals: Callable[[], DataFrame], today: date | None = None
    ):
        """``hospitals`` is called for every batch, so it can pick up changes from ongoing warehouse loads."""
        super().__init__(root, today)
        self.hospitals = hospitals

    def entries(self, cleaned_df: DataFrame) -> DataFrame:
        return cleaned_df.filter(is_valid_report(self.today)).select(
            *BEDS.keys, *ARRIVAL_ORDER, COVID_USED
        )

    def combine(self, entries_df: DataFrame) -> DataFrame:
        return latest_per_key(entries_df, BEDS.keys)

    def totals(self, state_df: DataFrame) -> DataFrame:
        joined_df = state_df.filter(isnotnull(COVID_USED)).join(self.hospitals(), PK)
        agg_exprs = count("*").alias("hospital_count"), total(COVID_USED).alias(
            "covid_cases"
        )
        return joined_df.groupBy(WEEK, "state", "city").agg(*agg_exprs)


class BedRevisions(StreamingMetric):
    """A change log of rows that revise a hospital-week already seen in the stream. Rows must arrive in order."""

    name = "live/bed_revisions"

    def entries(self, cleaned_df: DataFrame) -> DataFrame:
        valid_df = cleaned_df.filter(is_valid_report(self.today))
        return valid_df.select(
            "row_id", "file_id", *BEDS.keys, struct(*MEASURES).alias("measures")
        )

    def stage(
        self,
        warehouse: Warehouse,
        entries_df: DataFrame,
        weeks: list[date],
        temp_dir: str,
    ) -> list[Dataset]:
        change_count_sql = " + ".join(
            f"int(NOT measures.{measure} <=> previous.{measure})"
            for measure in MEASURES
        )
        diff_df = with_previous(entries_df, BEDS.keys, "measures").selectExpr(
            *entries_df.columns,
            "is_last",
            f"IF(previous IS NULL, 0, {change_count_sql}) AS changed_measures",
            f"previous.{COVID_USED} AS old_covid_used",
            f"measures.{COVID_USED} AS new_covid_used",
        )
        diff_df = materialize(
            diff_df.filter("is_last OR changed_measures > 0"), temp_dir
        )
        state_df = diff_df.filter("is_last").select(*entries_df.columns)
        revisions_df = diff_df.filter("changed_measures > 0").drop(
            "measures", "is_last"
        )
        writes = (
            partial(
                warehouse.stage_partitions,
                self.state_name,
                state_df,
                WEEK,
                partitions=weeks,
            ),
            partial(warehouse.stage_append, self.name, revisions_df),
        )
        return run_concurrently(warehouse.spark, writes)
