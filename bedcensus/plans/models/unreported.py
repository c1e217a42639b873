"""Impute beds in use for hospitals that missed a week, so that reporting gaps do not look like drops in demand.

The model multiplies a hospital factor by a week factor and uses iterative proportional fitting to
match the observed totals per hospital and per week. Hospital factors are derived from the week
factors, so only the week factors (one value per week) are held on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from bedcensus.functions.measures import total
from bedcensus.operators.temporal import distinct_dates, with_week_number
from bedcensus.schema import ADULT_USED, PK, WEEK
from bedcensus.sources.scratch import materialize

TOLERANCE = 1e-11
MAX_ITERATIONS = 1000


def estimate_unreported(beds: DataFrame) -> DataFrame:
    """Return weekly hospital counts and adult beds in use, both observed and estimated for reporting gaps.

    A hospital has a gap in a week if it reported a positive value before and after that week, but not in it.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    observations_df = beds.filter(col(ADULT_USED) > 0)
    aggregates = count("*").alias("observed_hospitals"), total(ADULT_USED).alias(
        "observed_beds"
    )
    weekly_observed_df = materialize(observations_df.groupBy(WEEK).agg(*aggregates))
    weeks = distinct_dates(weekly_observed_df, WEEK)
    # Hospitals observed in the same set of weeks can be fitted as a single cohort.
    cohorts_df = materialize(
        with_week_number(observations_df, WEEK, weeks)
        .groupBy(PK)
        .agg(
            sort_array(collect_list("week_number")).alias("seen"),
            F.sum(ADULT_USED).alias("beds"),
        )
        .groupBy("seen")
        .agg(count("*").alias("hospitals"), total("beds").alias("beds"))
    )
    weekly_totals = _collect_weekly_values(
        weekly_observed_df.select(WEEK, "observed_beds")
    )

    def update_log_factors(log_factors: np.ndarray) -> np.ndarray:
        cohort_weeks_df = _with_factors(cohorts_df, log_factors).selectExpr(
            "factor", "explode(seen) AS week_number"
        )
        return np.log(
            weekly_totals
            / _collect_weekly_values(
                cohort_weeks_df.groupBy("week_number").sum("factor")
            )
        )

    fitted_log_factors = (
        _solve_fixed_point(update_log_factors, np.zeros(len(weeks)))
        if weeks
        else np.zeros(0)
    )
    gaps_df = (
        _with_factors(cohorts_df, fitted_log_factors)
        .selectExpr(
            "*",
            "explode(array_except(sequence(array_min(seen), array_max(seen)), seen)) AS week_number",
        )
        .groupBy("week_number")
        .agg(
            F.sum("hospitals").alias("gap_hospitals"),
            expr("sum(factor * week_factors[week_number]) AS estimated_beds"),
        )
    )
    return (
        with_week_number(weekly_observed_df, WEEK, weeks)
        .join(gaps_df, "week_number", "left")
        .drop("week_number")
        .fillna(0)
    )


def _collect_weekly_values(weekly_df: DataFrame) -> np.ndarray:
    return np.array([value for _, value in sorted(weekly_df.collect())])


def _with_factors(cohorts_df: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Add ``week_factors`` and the cohort ``factor`` that scales them to match the cohort's observed bed total."""
    week_factors = ", ".join(f"{factor!r}D" for factor in np.exp(log_factors).tolist())
    return cohorts_df.selectExpr(
        "*", f"cast(array({week_factors}) AS array<double>) AS week_factors"
    ).selectExpr(
        "*",
        "beds / aggregate(seen, 0D, (sum, week) -> sum + week_factors[week]) AS factor",
    )


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> np.ndarray:
    """Find a fixed point using Anderson acceleration, which combines earlier updates to minimize the residual.

    Unaccelerated iteration needs thousands of passes when weeks have few hospitals in common.
    """
    updates, residuals = [], []
    for _ in range(MAX_ITERATIONS):
        updated = update_fn(point)
        residual = updated - point
        if np.abs(residual).max() < TOLERANCE:
            return updated
        if len(residuals) > 1 and np.linalg.norm(residual) > 2 * np.linalg.norm(
            residuals[-1]
        ):
            # The accelerated step overshot, so restart from the last unaccelerated update.
            point, updates, residuals = updates[-1], [], []
            continue
        updates = [*updates[-len(point) :], updated]
        residuals = [*residuals[-len(point) :], residual]
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=None)[0]
        correction = np.diff(updates, axis=0).T @ weights
        point = updated - correction / max(1.0, np.abs(correction).max())
    raise ArithmeticError(
        f"The week factors did not settle in {MAX_ITERATIONS} passes."
    )
