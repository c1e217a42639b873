"""Audit and load preview queries that run on a directory of tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from bedcensus.functions.parsing import CMS_MARKERS, HHS_MARKERS, missing_to_null
from bedcensus.operators.changes import changed_cells, with_stored_values
from bedcensus.plans.audits import preview, quality
from bedcensus.plans.dates import AUDIT_DATE, LOAD_DATE
from bedcensus.plans.feeds.cleaning import cast_cms_fields
from bedcensus.plans.feeds.queries import clean_cms_feed, clean_hhs_feed
from bedcensus.schema import (
    BEDS,
    CMS_ATTRIBUTES,
    CMS_FEED,
    HHS_FEED,
    HOSPITALS,
    MEASURES,
    PK,
    QUALITY,
    WAREHOUSE_TABLES,
)
from bedcensus.sources.tables import read_table, read_tables


def audit_constraints(
    spark: SparkSession, data_dir: str, today: date = AUDIT_DATE
) -> DataFrame:
    """Count key, date and sign constraint violations in the stored tables and pending feeds."""
    audit = partial(
        quality.count_violations,
        hospitals=read_table(spark, data_dir, HOSPITALS),
        today=today,
    )
    table_audits = [
        audit(table.name, read_table(spark, data_dir, table), table)
        for table in WAREHOUSE_TABLES
    ]
    feed_audits = [
        audit(HHS_FEED.name, clean_hhs_feed(spark, data_dir), BEDS, within=["file_id"]),
        audit(
            CMS_FEED.name, clean_cms_feed(spark, data_dir), QUALITY, within=["file_id"]
        ),
    ]
    return reduce(DataFrame.union, table_audits + feed_audits)


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppressed, missing, malformed and usable values per weekly file and field."""
    return quality.profile_fields(read_table(spark, data_dir, HHS_FEED))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by the tables and feeds they appear in, to show how many are new, unrated or never report."""
    sources = {
        table.name: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES
    }
    for feed, id_col, markers in (
        (HHS_FEED, PK, HHS_MARKERS),
        (CMS_FEED, "facility_id", CMS_MARKERS),
    ):
        sources[feed.name] = read_table(spark, data_dir, feed).select(
            missing_to_null(id_col, markers).alias(PK)
        )
    return quality.id_coverage(sources)


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital attributes that conflict between the two feeds and so are overwritten on every load."""
    return quality.feed_disagreements(
        clean_hhs_feed(spark, data_dir),
        cast_cms_fields(read_table(spark, data_dir, CMS_FEED)),
    )


def approx_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs, names and cities in the weekly feed: all above 1% of their field, none below 0.5%."""
    return quality.find_heavy_hitters(
        read_table(spark, data_dir, HHS_FEED), [PK, "hospital_name", "city"]
    )


def approx_reporting_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting hospitals by state and month, with totals."""
    return quality.estimate_reporting_hospitals(read_table(spark, data_dir, HHS_FEED))


def _read_baseline_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview.filter_beds_to_delivered_weeks(
        *read_tables(spark, data_dir, BEDS, HHS_FEED)
    )


def bed_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each weekly row as an insert, an update or unchanged relative to the stored beds table."""
    return preview.change_set(
        clean_hhs_feed(spark, data_dir), _read_baseline_beds(spark, data_dir)
    )


def resolve_duplicate_keys(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Report duplicate hospital-week keys in each file, whether they conflict, and which row a load would keep."""
    return preview.duplicate_keys(
        clean_hhs_feed(spark, data_dir), _read_baseline_beds(spark, data_dir), today
    )


def changed_bed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each stored bed measure that a parseable weekly row would change."""
    hhs_df = clean_hhs_feed(spark, data_dir).filter("NOT is_bad")
    joined_df = with_stored_values(
        hhs_df, _read_baseline_beds(spark, data_dir), BEDS.keys, MEASURES
    )
    diff_df = changed_cells(joined_df, MEASURES, keep=["row_id", "file_id", *BEDS.keys])
    return diff_df.select(
        "row_id", "variable", "file_id", *BEDS.keys, "old_val", "new_val"
    )


def changed_hospital_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each stored hospital attribute that a parseable ratings row would change."""
    cms_df = cast_cms_fields(read_table(spark, data_dir, CMS_FEED)).filter(
        "NOT (is_bad OR bad_flag)"
    )
    joined_df = with_stored_values(
        cms_df, read_table(spark, data_dir, HOSPITALS), [PK], CMS_ATTRIBUTES
    )
    diff_df = changed_cells(joined_df, CMS_ATTRIBUTES, keep=["row_id", "file_id", PK])
    return diff_df.select("row_id", "variable", "file_id", PK, "old_val", "new_val")
