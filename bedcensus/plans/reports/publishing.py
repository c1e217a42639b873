"""Publish the weekly report to the warehouse and incrementally refresh the stored trend."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from bedcensus.operators.temporal import distinct_dates
from bedcensus.plans.loading.load import get_changed_keys
from bedcensus.plans.reports import weekly
from bedcensus.schema import BEDS, HOSPITALS, PK, WEEK
from bedcensus.session import run_concurrently
from bedcensus.sources.scratch import materialize, temporary_folder
from bedcensus.sources.warehouse import Dataset, Warehouse

TREND = "reports/trend"
_TREND_MEASURES = ("beds_used", "covid_beds_used")
# Keys of bed rows excluded from the trend until their hospital is loaded.
_TREND_EXCLUSIONS = "reports/trend_left_out"

# Sort keys of the ordered reports, as {column: ascending}.
_SORT_KEYS = {
    "records_loaded": {WEEK: True},
    "bed_summary": {WEEK: False},
    "beds_used_trend": {WEEK: True},
    "nonreporting_hospitals": {"last_reported": False, "hospital_name": True},
    "utilization_over_time": dict.fromkeys((WEEK, *weekly.CITY), True),
}


@dataclass(frozen=True)
class PublishedReports:
    """The reports published for one report date. ``as_of`` is None if the warehouse has no weekly data."""

    warehouse: Warehouse
    as_of: date | None
    reports: tuple[str, ...]

    def dataset_name(self, report: str) -> str:
        return f"reports/{self.as_of or 'undated'}/{report}"

    def read(self, report: str) -> DataFrame:
        """Read a report, applying its sort order if it has one."""
        return self.warehouse.read(self.dataset_name(report))

    def contents(self) -> DataFrame:
        """Return one row per report with its stored row count."""
        as_of = lit(self.as_of).cast("date").alias("as_of")
        row_count = count("*").alias("row_count")
        count_dfs = (
            self.read(report).agg(lit(report).alias("report"), as_of, row_count)
            for report in self.reports
        )
        return reduce(DataFrame.union, count_dfs)


def publish_weekly_report(
    warehouse: Warehouse, as_of: date | None = None
) -> PublishedReports:
    """Write the seven reports for ``as_of`` (default: the latest week), overwriting existing reports for that date."""
    hospitals, beds, quality = warehouse.tables()
    as_of = as_of or warehouse.newest_date(BEDS.name)
    with temporary_folder(warehouse.spark) as temp_dir:
        # Materialize so that the two full-history reports share a single join of the entire bed table.
        city_totals = materialize(weekly.aggregate_by_place(hospitals, beds), temp_dir)
        report_builders = {
            "records_loaded": partial(weekly.records_loaded, beds, as_of),
            "bed_summary": partial(weekly.bed_summary, beds, as_of),
            "beds_by_quality": partial(
                weekly.beds_by_quality, hospitals, beds, quality, as_of
            ),
            "beds_used_trend": partial(weekly.beds_used_trend, city_totals),
            "covid_by_city": partial(weekly.covid_by_city, hospitals, beds, as_of),
            "nonreporting_hospitals": partial(
                weekly.nonreporting_hospitals, hospitals, beds, as_of
            ),
            "utilization_over_time": partial(weekly.utilization_over_time, city_totals),
        }
        published_reports = PublishedReports(warehouse, as_of, tuple(report_builders))

        def stage_report(report: str) -> Dataset:
            staged = warehouse.stage_replace(
                published_reports.dataset_name(report), report_builders[report]()
            )
            return replace(staged, sort_by=_SORT_KEYS.get(report, {}))

        warehouse.commit(
            *run_concurrently(
                warehouse.spark,
                [partial(stage_report, report) for report in report_builders],
            )
        )
    return published_reports


def compute_exact_trend(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Compute the trend for storage, using exact decimals so that even small restatements are detected."""
    return weekly.aggregate_weekly_bed_use(
        weekly.aggregate_by_place(hospitals, beds, place=())
    )


def refresh_trend(warehouse: Warehouse) -> DataFrame:
    """Refresh the stored trend and return it.

    The first call is a full refresh. Later calls read and overwrite only the week partitions affected by new loads.
    """
    weeks = (
        _get_affected_weeks(warehouse, warehouse.progress[TREND])
        if _TREND_EXCLUSIONS in warehouse
        else None
    )
    hospitals = warehouse.read(HOSPITALS.name)
    beds = warehouse.read(BEDS.name, weeks)
    outputs = {
        TREND: compute_exact_trend(hospitals, beds),
        _TREND_EXCLUSIONS: beds.select(*BEDS.keys).join(hospitals, PK, "left_anti"),
    }
    stage_fn = (
        warehouse.stage_replace
        if weeks is None
        else partial(warehouse.stage_partitions, partitions=weeks)
    )
    staged = run_concurrently(
        warehouse.spark,
        [partial(stage_fn, name, df, WEEK) for name, df in outputs.items()],
    )
    warehouse.commit(*staged, progress={TREND: warehouse.version})
    return warehouse.read(TREND)


def compare_trends(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each week of the new trend with its previous values and a ``status`` of new, restated or same."""
    joined_df = new_df.join(
        old_df.select(WEEK, struct(*_TREND_MEASURES).alias("old")), WEEK, "left"
    )
    is_unchanged = " AND ".join(
        f"{measure} <=> old.{measure}" for measure in _TREND_MEASURES
    )
    measure_pairs = [
        [f"double(old.{name}) AS old_{name}", f"double({name}) AS {name}"]
        for name in _TREND_MEASURES
    ]
    status = f"CASE WHEN old IS NULL THEN 'new' WHEN {is_unchanged} THEN 'same' ELSE 'restated' END AS status"
    return joined_df.selectExpr(
        WEEK, status, *(column for pair in measure_pairs for column in pair)
    )


def _get_affected_weeks(warehouse: Warehouse, since_version: int) -> list[date]:
    """Return the weeks with changed bed rows, or with previously excluded rows whose hospital has since been loaded."""
    changed_keys_df = get_changed_keys(warehouse, BEDS, since_version)
    new_hospitals_df = get_changed_keys(warehouse, HOSPITALS, since_version).filter(
        "is_new"
    )
    newly_matched_df = warehouse.read(_TREND_EXCLUSIONS).join(
        new_hospitals_df, PK, "left_semi"
    )
    return distinct_dates(
        changed_keys_df.select(WEEK).union(newly_matched_df.select(WEEK)), WEEK
    )
