"""Aggregates and derived metrics for the bed measures.

Sums use decimal arithmetic, so they do not depend on the order in which Spark adds rows. Only the final
division of a ratio or mean uses floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide, when

from bedcensus.schema import ADULT_BEDS, ADULT_USED, PED_BEDS, PED_USED

UTILIZATION_MEASURES = (ADULT_BEDS, PED_BEDS, ADULT_USED, PED_USED)

# Marker sizes: the COVID map scales the square root of the cases; the utilization map raises the ratio to a power.
CASES_MARKER_SCALE = 1.5
UTILIZATION_MARKER_POWER = 3


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def total(column: str) -> Column:
    """Return the column's exact sum cast to double, or null if it has no non-null values."""
    return expr(f"cast(sum(`{column}`) AS double)")


def rounded_total(column: str) -> Column:
    """Return the column's exact sum as an integer, rounding half away from zero."""
    return expr(f"cast(round(sum(`{column}`)) AS bigint)")


def mean(column: str) -> Column:
    """Return the column's mean in full double precision. A decimal ``avg`` would keep only ten decimal places."""
    return expr(f"try_divide(cast(sum(`{column}`) AS double), count(`{column}`))")


def has_capacity() -> Column:
    """Check whether a hospital's weekly record reports any adult beds."""
    return col(ADULT_BEDS) > 0


def sum_columns(*columns: str) -> list[Column]:
    """Return an exact sum aggregate for each column, aliased to its original name.

    This lets the expressions below work on both group totals and individual hospital rows. Measures are
    summed independently, so a row with a null in one measure still contributes to the others.
    """
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def beds_used() -> Column:
    """Return adult plus pediatric beds in use, or null if either is null."""
    return expr(f"{ADULT_USED} + {PED_USED}")


def beds_available() -> Column:
    """Return adult plus pediatric beds available, or null if either is null."""
    return expr(f"{ADULT_BEDS} + {PED_BEDS}")


def beds_in_use() -> Column:
    """Return the fraction of beds in use, ``used / (used + available)``, or null if the denominator is zero."""
    return ratio(beds_used(), beds_used() + beds_available())


def utilization() -> Column:
    """Return ``beds_in_use`` for a group's totals, or null unless used plus available beds is positive."""
    return when(beds_used() + beds_available() > 0, beds_in_use())


def cases_marker_size(cases: Column) -> Column:
    """Return a city's marker size on the COVID map, or null for a negative count."""
    return when(cases >= 0, sqrt(cases) * CASES_MARKER_SCALE)


def utilization_marker_size(fraction: Column) -> Column:
    """Return a location's marker size on the utilization map."""
    return F.pow(fraction, UTILIZATION_MARKER_POWER)
