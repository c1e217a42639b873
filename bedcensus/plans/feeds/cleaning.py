"""Parse raw HHS and CMS feed fields into typed columns. No rows are dropped and malformed input never raises."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from bedcensus.functions import parsing
from bedcensus.functions.parsing import (
    CMS_MARKERS,
    HHS_MARKERS,
    SUPPRESSED_VALUE,
    is_missing,
    missing_to_null,
)
from bedcensus.operators.constraints import first_violation, row_rules
from bedcensus.operators.reshape import with_columns_no_pushdown
from bedcensus.schema import (
    BEDS,
    CMS_ATTRIBUTES,
    CMS_COLUMN_NAMES,
    MEASURES,
    PK,
    POINT,
    RATING,
    RECORD_DATE,
    WEEK,
)

HHS_TYPED_FIELDS = (WEEK, "zip", POINT, *MEASURES)


def parse_hhs_fields(raw_df: DataFrame) -> DataFrame:
    """Add a ``parsed_<field>`` column alongside each typed field's raw text, null where parsing fails."""
    long, lat = parsing.parse_point(POINT)
    parsed_cols = {
        WEEK: parsing.parse_date(WEEK),
        "zip": parsing.parse_zip("zip"),
        "long": long,
        "lat": lat,
    }
    parsed_cols.update({measure: parsing.parse_number(measure) for measure in MEASURES})
    point_sql = "IF(parsed_lat IS NULL OR parsed_long IS NULL, NULL, struct(parsed_lat AS lat, parsed_long AS long))"
    parsed_df = with_columns_no_pushdown(
        raw_df, {f"parsed_{field}": expr for field, expr in parsed_cols.items()}
    )
    return parsed_df.withColumn(f"parsed_{POINT}", F.expr(point_sql))


def clean_hhs(raw_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Parse weekly capacity rows into typed columns. Missing, suppressed and malformed values become null.

    ``is_bad`` flags rows that cannot be loaded because the ZIP code is missing or a field is malformed.
    ``malformed_text`` preserves the raw malformed values. ``passthrough_cols`` are included unchanged.
    """
    malformed_flags = _malformed_flags(HHS_TYPED_FIELDS, HHS_MARKERS)

    def clean_text(field: str) -> Column:
        return missing_to_null(field, HHS_MARKERS).alias(field)

    return parse_hhs_fields(raw_df).select(
        "row_id",
        "file_id",
        clean_text(PK),
        F.expr(f"parsed_{WEEK} AS {WEEK}"),
        *map(clean_text, ("state", "hospital_name", "address", "city")),
        F.expr("parsed_zip AS zip"),
        clean_text("fips_code"),
        f"parsed_{POINT}.*",
        *(
            F.expr(f"IF(parsed_{m} = {SUPPRESSED_VALUE}, NULL, parsed_{m}) AS {m}")
            for m in MEASURES
        ),
        reduce(or_, malformed_flags.values(), isnull("parsed_zip")).alias("is_bad"),
        _malformed_text(malformed_flags),
        *passthrough_cols,
    )


def is_valid_report(today: date | None) -> Column:
    """Return a predicate for cleaned weekly rows that parsed successfully and violate no beds table row constraint."""
    return ~col("is_bad") & first_violation(row_rules(BEDS, today)).isNull()


def cast_cms_fields(
    raw_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast ratings fields and rename them to match the warehouse. Missing and malformed values become null.

    ``is_bad`` marks a missing or malformed ZIP code or a malformed rating, and ``bad_flag`` a malformed
    emergency services flag. ``has_rating`` is false when the rating is missing, as opposed to malformed.
    ``malformed_text`` preserves the raw malformed values. ``passthrough_cols`` are included unchanged.
    """
    parsers = {
        "zip": parsing.parse_zip,
        "ems_provided": parsing.parse_flag,
        RATING: parsing.parse_rating,
    }
    parsed_cols = {
        f"parsed_{column}": parse(column) for column, parse in parsers.items()
    }
    malformed_flags = _malformed_flags(parsers, CMS_MARKERS)

    def clean_column(column: str) -> Column:
        return (
            col(f"parsed_{column}")
            if column in parsers
            else missing_to_null(column, CMS_MARKERS)
        ).alias(column)

    return with_columns_no_pushdown(
        raw_df.withColumnsRenamed(CMS_COLUMN_NAMES), parsed_cols
    ).select(
        "row_id",
        "file_id",
        *map(clean_column, (PK, *CMS_ATTRIBUTES, RATING)),
        (isnull("parsed_zip") | malformed_flags[RATING]).alias("is_bad"),
        malformed_flags["ems_provided"].alias("bad_flag"),
        (~is_missing(RATING, CMS_MARKERS)).alias("has_rating"),
        _malformed_text(malformed_flags),
        *passthrough_cols,
    )


def record_dates(files_df: DataFrame) -> DataFrame:
    """Return each file's record date, or null if it is missing or malformed."""
    return files_df.select(
        "file_id", parsing.parse_date(RECORD_DATE).alias(RECORD_DATE)
    )


def with_record_date(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the source file's ``record_date`` to ratings rows, which have no date of their own."""
    return df.join(record_dates(files_df), "file_id", "left").selectExpr(
        *df.columns, RECORD_DATE
    )


def clean_cms(
    raw_df: DataFrame, files_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ratings rows into typed columns and add the source file's record date."""
    typed_df = cast_cms_fields(raw_df, passthrough_cols)
    trailing_cols = [
        "is_bad",
        "bad_flag",
        "has_rating",
        "malformed_text",
        *passthrough_cols,
    ]
    data_cols = [column for column in typed_df.columns if column not in trailing_cols]
    return with_record_date(typed_df, files_df).selectExpr(
        *data_cols, RECORD_DATE, *trailing_cols
    )


def _malformed_flags(
    fields: Iterable[str], markers: Sequence[str]
) -> dict[str, Column]:
    return {
        field: isnull(f"parsed_{field}") & isnotnull(missing_to_null(field, markers))
        for field in fields
    }


def _malformed_text(flags: Mapping[str, Column]) -> Column:
    entries = (
        when(is_malformed, F.expr(f"'{field}=' || {field}"))
        for field, is_malformed in flags.items()
    )
    return concat_ws("; ", *entries).alias("malformed_text")
