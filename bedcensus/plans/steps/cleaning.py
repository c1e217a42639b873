"""Cleaning steps from raw strings to typed rows. Conversion steps list each distinct raw value and its parsed value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bedcensus.functions import formatting, parsing
from bedcensus.operators import reshape
from bedcensus.plans.feeds import cleaning
from bedcensus.schema import (
    CMS_COLUMN_NAMES,
    CMS_FEED,
    FEED_FILES,
    HHS_ATTRIBUTES,
    HHS_FEED,
    HHS_FIELDS,
    HOSPITALS,
    MEASURES,
    PK,
    POINT,
    WEEK,
    Table,
)
from bedcensus.sources.tables import read_table, read_tables


def _spellings(
    spark: SparkSession, data_dir: str, feed: Table, field: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, feed)
        .groupBy(field)
        .count()
        .toDF("spelling", "row_count")
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in the raw HHS feed with null, without casting."""
    fields = {
        field: parsing.missing_to_null(field, parsing.HHS_MARKERS)
        for field in HHS_FIELDS
    }
    return read_table(spark, data_dir, HHS_FEED).withColumns(fields)


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the HHS measures directly to double, ensuring that the string ``NaN`` becomes null."""
    cast_exprs = (f"try_cast({measure} AS double) AS {measure}" for measure in MEASURES)
    return reshape.nan_to_null(
        read_table(spark, data_dir, HHS_FEED).selectExpr("row_id", *cast_exprs)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw CMS columns to match the warehouse schema, without casting."""
    return read_table(spark, data_dir, CMS_FEED).withColumnsRenamed(CMS_COLUMN_NAMES)


def stamp_record_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source file's date to each raw CMS row."""
    return cleaning.with_record_date(
        *read_tables(spark, data_dir, CMS_FEED, FEED_FILES)
    )


def split_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned HHS columns used to load the hospital table."""
    return cleaning.clean_hhs(read_table(spark, data_dir, HHS_FEED)).select(
        "row_id", "file_id", PK, *HHS_ATTRIBUTES
    )


def date_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw week value with its parsed date and the ISO string used in exports."""
    weeks_df = _spellings(spark, data_dir, HHS_FEED, WEEK).withColumn(
        WEEK, parsing.parse_date("spelling")
    )
    return weeks_df.withColumn("iso_text", col(WEEK).cast("string"))


def integer_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ZIP code and rating in the CMS feed with its parsed integer value."""
    zips_df, ratings_df = (
        _spellings(spark, data_dir, CMS_FEED, field).select(
            lit(field).alias("field"), "*", value.alias("value")
        )
        for field, value in (
            ("zip_code", parsing.parse_zip("spelling")),
            ("hospital_overall_rating", parsing.parse_rating("spelling")),
        )
    )
    return zips_df.union(ratings_df)


def yes_no_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw emergency flag with its parsed boolean and the display text used in change lists."""
    flag = parsing.parse_flag("spelling")
    raw_flags_df = _spellings(spark, data_dir, CMS_FEED, "emergency_services")
    return raw_flags_df.withColumns(
        {"ems_provided": flag, "shown_as": formatting.format_yes_no(flag)}
    )


def parse_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct point string in the HHS feed into longitude and latitude."""
    long, lat = parsing.parse_point("spelling")
    return _spellings(spark, data_dir, HHS_FEED, POINT).withColumns(
        {"long": long, "lat": lat}
    )


def format_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored hospital's coordinates as an HHS feed point string."""
    return read_table(spark, data_dir, HOSPITALS).select(
        PK, formatting.format_point("long", "lat").alias(POINT)
    )
