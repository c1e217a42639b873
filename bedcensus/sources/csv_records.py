"""Parse CSV records into fields using each file's own header.

Double-quoted fields may contain commas, line breaks and quotes escaped by doubling. Backslashes are
treated as literal characters, and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Matches one field and its leading comma. A field with malformed quoting extends to the next comma.
_FIELD_PATTERN = r""",("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)"""


def _split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and skip the field regex."""
    inner = "substring(field, 2, length(field) - 2)"
    unquoted = f"""IF(startswith(field, '"'), replace({inner}, '""', '"'), field)"""
    regex_split = f"transform(regexp_extract_all(concat(',', {record}), r'{_FIELD_PATTERN}', 1), field -> {unquoted})"
    return f"""IF(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def field_count(record: str) -> Column:
    return expr(f"size({_split_fields_sql(record)})")


def resolve_file_layouts(
    files: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Locate the required ``headers`` (by default, those in the ``wanted`` column) in each file's ``csv_header``.

    Returns ``file_id``, ``positions`` (1-based, in the requested order), ``lacking`` (the missing headers) and
    ``width`` (the header's field count). If a header is duplicated, the first occurrence is used.
    """
    required = (
        f"array({', '.join(map(repr, headers.values()))})" if headers else "wanted"
    )
    parsed_headers = files.selectExpr(
        "*", f"{_split_fields_sql('csv_header')} AS names"
    )
    return parsed_headers.selectExpr(
        "file_id",
        f"transform({required}, header -> int(array_position(names, header))) AS positions",
        f"filter({required}, header -> array_position(names, header) = 0) AS lacking",
        "size(names) AS width",
    )


def split_records(
    records: DataFrame, layouts: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Parse each ``csv_text`` into the required string columns using its file's layout.

    Empty records and records from files missing a required header are dropped. Empty fields and missing
    trailing fields become null; extra fields are ignored.
    """
    valid_layouts = layouts.filter("size(lacking) = 0").select("file_id", "positions")
    parsed = (
        records.filter("csv_text <> ''")
        .join(valid_layouts, "file_id")
        .selectExpr(
            "row_id",
            "file_id",
            "positions",
            f"{_split_fields_sql('csv_text')} AS fields",
        )
    )
    field_exprs = [
        f"nullif(get(fields, positions[{index}] - 1), '') AS {field}"
        for index, field in enumerate(headers)
    ]
    return parsed.selectExpr("row_id", "file_id", *field_exprs)
