"""Column expressions that parse raw feed fields into typed values.

Each function takes the name of a string column. Parsers never raise: they return null for input that is
malformed or overflows the target type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr

from bedcensus.schema import DECIMAL

# Strings treated as null in any field of either feed. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Additional feed-specific sentinels for suppressed values.
SUPPRESSED_VALUE = -999999
SUPPRESSED_MARKERS = ("-999999", "-999999.0")
HHS_MARKERS = (*MISSING_MARKERS, *SUPPRESSED_MARKERS)
CMS_MARKERS = (*MISSING_MARKERS, "Not Available")

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("yes", "y", "true", "t", "on", "1")
FALSE_VALUES = ("no", "n", "false", "f", "off", "0")

_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Spark's cast fully validates strings of only these characters. Java matches a character list faster than a range.
_PLAIN_CHARACTERS = r"[0123456789.+ -]++"
_ZIP = r"[0-9]{1,9}"
_DATE = r"(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}"
_POINT = r"POINT \(([^ ]++ [^ )]++)\)"


def _full_match_pattern(pattern: str) -> str:
    """Build a SQL regex literal that matches ``pattern`` against a whole field, allowing surrounding spaces."""
    return rf"r'\A *+(?:{pattern}) *+\z'"


def _is_marker(column: str, markers: Sequence[str]) -> str:
    return f"`{column}` IN ({', '.join(map(repr, markers))})"


def _parse_number(text: str, data_type: str) -> Column:
    # A decimal cast expands the exponent digit by digit, so screen for extreme magnitudes as doubles first.
    magnitude = f"abs(try_cast({text} AS double))"
    return expr(f"""try_cast(CASE
            WHEN {text} RLIKE {_full_match_pattern(_PLAIN_CHARACTERS)} THEN {text}
            WHEN {text} RLIKE {_full_match_pattern(_NUMBER)} THEN
                CASE WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e40 THEN {text} END
        END AS {data_type})""")


def is_missing(column: str, markers: Sequence[str]) -> Column:
    """Check whether the value is null or exactly matches one of ``markers``. Never returns null."""
    return expr(f"`{column}` IS NULL OR {_is_marker(column, markers)}")


def missing_to_null(column: str, markers: Sequence[str]) -> Column:
    """Replace values that match one of ``markers`` with null."""
    return expr(f"IF({_is_marker(column, markers)}, NULL, `{column}`)")


def parse_number(column: str) -> Column:
    """Parse a decimal such as ``12``, ``+12.50``, ``.5`` or ``1.25E1``, rounding half away from zero."""
    return _parse_number(f"`{column}`", DECIMAL)


def parse_rating(column: str) -> Column:
    """Parse a number as an integer, rounding half to even: ``2.5`` becomes 2 and ``3.5`` becomes 4."""
    return bround(_parse_number(f"`{column}`", "decimal(38,27)")).try_cast("int")


def parse_zip(column: str) -> Column:
    """Parse a ZIP code of one to nine digits as an integer, dropping leading zeros."""
    return expr(
        f"IF(`{column}` RLIKE {_full_match_pattern(_ZIP)}, try_cast(`{column}` AS int), NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date formatted as ``2022-10-07`` or ``2022/10/07``."""
    return expr(
        f"IF(`{column}` RLIKE {_full_match_pattern(_DATE)}, try_cast(replace(`{column}`, '/', '-') AS date), NULL)"
    )


def parse_flag(column: str) -> Column:
    """Parse any of ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean, ignoring case."""
    true_pattern, false_pattern = (
        _full_match_pattern(f"(?i){'|'.join(values)}")
        for values in (TRUE_VALUES, FALSE_VALUES)
    )
    return expr(
        f"CASE WHEN `{column}` RLIKE {true_pattern} THEN true WHEN `{column}` RLIKE {false_pattern} THEN false END"
    )


def parse_point(column: str) -> tuple[Column, Column]:
    """Parse ``POINT (long lat)`` into a (longitude, latitude) pair of columns."""
    coords = f"regexp_extract(`{column}`, {_full_match_pattern(_POINT)}, 1)"
    return _parse_number(f"substring_index({coords}, ' ', 1)", DECIMAL), _parse_number(
        f"substring_index({coords}, ' ', -1)", DECIMAL
    )
