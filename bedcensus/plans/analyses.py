"""Registry of named analyses and a runner that executes them against a live warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from bedcensus.plans.identity import sites
from bedcensus.plans.models import forecast, peers, rating, silence, unreported
from bedcensus.plans.places import hotspots, transfers
from bedcensus.plans.reports import weekly
from bedcensus.plans.trends import capacity, hospital_history, ratings, reporting
from bedcensus.schema import BEDS, PK
from bedcensus.session import run_concurrently
from bedcensus.sources.scratch import bucketed_copy, scratch_scope
from bedcensus.sources.warehouse import Dataset, Warehouse

# Inputs are injected by parameter name: hospitals, beds, quality and as_of.
ANALYSES = {
    "report_dates": weekly.report_dates,
    "box_stats_by_rating": weekly.box_stats,
    "utilization_by_state": weekly.utilization_by_state,
    "capacity_rollup": capacity.capacity_rollup,
    "icu_load_by_state": capacity.icu_load_by_state,
    "utilization_by_hospital_kind": capacity.utilization_by_kind,
    "top_utilized_hospitals": capacity.top_utilized,
    "approx_use_quartiles": capacity.use_quartile_estimates,
    "hospital_week_facts": ratings.week_facts,
    "quality_use_all_weeks": ratings.use_by_rating,
    "rating_transitions": ratings.rating_transitions,
    "reporting_gaps": reporting.reporting_gaps,
    "nonreporting_all_weeks": reporting.reporting_status_by_state,
    "week_over_week_change": hospital_history.week_over_week,
    "unusual_bed_reports": hospital_history.unusual_reports,
    "nearest_free_icu": transfers.nearest_free_icu,
    "covid_hotspot_regions": hotspots.hotspot_regions,
    "link_hospital_ids": sites.link_sites,
    "nonreporting_sites": sites.silent_sites,
    "estimate_unreported_beds": unreported.estimate_unreported,
    "forecast_beds_used": forecast.forecast_beds_used,
    "predict_nonreporting": silence.predict_nonreporting,
    "predict_quality_rating": rating.predict_rating,
    "cluster_hospital_peers": peers.peer_groups,
}


def publish_analyses(
    warehouse: Warehouse,
    names: Sequence[str],
    as_of: date | None = None,
    num_buckets: int | None = None,
) -> list[str]:
    """Run the named analyses, write their results in a single commit and return the dataset names.

    ``as_of`` defaults to the latest week. Nearly every analysis joins or groups by hospital, so set
    ``num_buckets`` when running many analyses on large tables to shuffle by hospital only once.
    """
    as_of = as_of or warehouse.newest_date(BEDS.name)
    with scratch_scope(warehouse.spark), ExitStack() as stack:
        tables = warehouse.tables()
        if num_buckets:
            tables = [
                stack.enter_context(bucketed_copy(table, PK, num_buckets))
                for table in tables
            ]
        inputs = dict(zip(("hospitals", "beds", "quality"), tables), as_of=as_of)

        def stage_analysis(name: str) -> Dataset:
            params = inputs.keys() & inspect.signature(ANALYSES[name]).parameters
            return warehouse.stage_replace(
                f"analyses/{name}",
                ANALYSES[name](**{key: inputs[key] for key in params}),
            )

        staged = run_concurrently(
            warehouse.spark, [partial(stage_analysis, name) for name in names]
        )
    warehouse.commit(*staged)
    return [dataset.name for dataset in staged]
