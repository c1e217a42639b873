"""Column expressions that format typed values as strings for exports, labels and change lists."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, translate, trim, when

# The weekly feed's placeholder for a missing point, and the caption between a map label's location and case count.
MISSING_POINT_MARKER = "NA"
CASES_CAPTION = "<br>COVID Cases: "


def format_decimal(column: str) -> Column:
    """Format a scale-6 decimal, trimming trailing zeros but keeping one decimal place: ``12.0``, ``-80.25``."""
    return expr(f"regexp_replace(cast(`{column}` AS string), '0{{1,5}}$', '')")


def format_point(long: str, lat: str) -> Column:
    """Return ``POINT (long lat)``, or the feed's missing-value marker if either coordinate is null."""
    point = concat(
        lit("POINT ("), format_decimal(long), lit(" "), format_decimal(lat), lit(")")
    )
    return coalesce(point, lit(MISSING_POINT_MARKER))


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as ``Yes`` or ``No`` to match the ratings feed, preserving nulls."""
    return when(flag, "Yes").when(~flag, "No")


def as_text(value: Column, data_type: str) -> Column:
    """Convert a value to a string so that values of different types can share one column."""
    return format_yes_no(value) if data_type == "boolean" else value.cast("string")


def place_label(city: str = "city", state: str = "state") -> Column:
    """Return a ``city, state`` label, or null if either is null."""
    return concat(city, lit(", "), state)


def cases_label(cases: str) -> Column:
    """Return a city's hover text for the COVID map, or null if the city or state is null."""
    return concat(place_label(), lit(CASES_CAPTION), format_decimal(cases))


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
