"""Load steps: audit rule violations, change detection, and the insert and update phases of an upsert."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, struct

from bedcensus.operators import changes, constraints
from bedcensus.operators.constraints import DUPLICATE_KEY, NULL_KEY, UNKNOWN_HOSPITAL
from bedcensus.operators.salted import with_group_aggregates
from bedcensus.operators.temporal import latest_per_key
from bedcensus.plans.audits.preview import filter_beds_to_delivered_weeks
from bedcensus.plans.dates import LOAD_DATE
from bedcensus.plans.feeds.cleaning import is_valid_report
from bedcensus.plans.feeds.queries import clean_cms_feed, clean_hhs_feed
from bedcensus.schema import (
    ARRIVAL_ORDER,
    BEDS,
    CMS_ATTRIBUTES,
    HHS_ATTRIBUTES,
    HHS_FEED,
    HOSPITALS,
    MEASURES,
    PK,
    QUALITY,
    WEEK,
)
from bedcensus.sources.scratch import materialize
from bedcensus.sources.tables import read_table, read_tables


def _read_feed_bed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_hhs_feed(spark, data_dir).select(*BEDS.keys, *ARRIVAL_ORDER, *MEASURES)


def _read_baseline_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_beds_to_delivered_weeks(*read_tables(spark, data_dir, BEDS, HHS_FEED))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bed table with its declared schema. This is the baseline for change detection."""
    return read_table(spark, data_dir, BEDS)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HHS rows with a negative measure."""
    return _read_feed_bed_rows(spark, data_dir).filter(constraints.has_negative())


def check_not_future(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Return the HHS rows whose week is after ``today``."""
    return _read_feed_bed_rows(spark, data_dir).filter(
        constraints.is_future(WEEK, today)
    )


def check_primary_key(
    spark: SparkSession, data_dir: str, today: date = LOAD_DATE
) -> DataFrame:
    """Return HHS rows with a null key column, and otherwise valid inserts that duplicate an earlier key in their file.

    ``rule`` names the violation. Invalid rows do not count towards duplicates, and rows with existing keys are updates.
    """
    cleaned_df = clean_hhs_feed(spark, data_dir).select(
        *BEDS.keys, *ARRIVAL_ORDER, is_valid_report(today).alias("is_valid")
    )
    inserts_df = materialize(
        changes.new_rows(cleaned_df, _read_baseline_beds(spark, data_dir), BEDS.keys)
    )
    aggregates = [F.min("row_id").alias("first_id"), count("*").alias("uses")]
    duplicate_groups_df = with_group_aggregates(
        inserts_df.filter("is_valid"),
        ["file_id", *BEDS.keys],
        aggregates,
        "row_id",
        having="uses > 1",
    )
    violations = {
        NULL_KEY: inserts_df.filter(constraints.has_null(BEDS.keys)),
        DUPLICATE_KEY: duplicate_groups_df.filter("row_id > first_id"),
    }
    null_key_df, duplicate_key_df = (
        df.select(*BEDS.keys, *ARRIVAL_ORDER, lit(rule).alias("rule"))
        for rule, df in violations.items()
    )
    return null_key_df.union(duplicate_key_df)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with no matching stored hospital. They load only if the same file can insert the hospital."""
    ratings_df = clean_cms_feed(spark, data_dir).filter("has_rating")
    flagged_df = constraints.with_unknown_hospital(
        ratings_df, read_table(spark, data_dir, HOSPITALS)
    )
    return flagged_df.filter(UNKNOWN_HOSPITAL).select(*ARRIVAL_ORDER, *QUALITY.columns)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HHS rows whose (hospital, week) key is not in the bed table."""
    return changes.new_rows(
        _read_feed_bed_rows(spark, data_dir),
        _read_baseline_beds(spark, data_dir),
        BEDS.keys,
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's updates: all its rows for an existing (hospital, week) key if any is changed or malformed."""
    incoming_df = clean_hhs_feed(spark, data_dir).select(
        *BEDS.keys, *ARRIVAL_ORDER, *MEASURES, "is_bad"
    )
    updates_df = changes.changed_rows(
        incoming_df,
        _read_baseline_beds(spark, data_dir),
        BEDS.keys,
        MEASURES,
        ["file_id"],
        "is_bad",
    )
    return updates_df.drop("is_bad")


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital table with new hospitals inserted, each from its first parseable HHS row."""
    hospitals = read_table(spark, data_dir, HOSPITALS)
    parseable_df = clean_hhs_feed(spark, data_dir).filter(
        f"NOT is_bad AND {PK} IS NOT NULL"
    )
    earliest_df = parseable_df.groupBy(PK).agg(
        min_by(struct(*HHS_ATTRIBUTES), struct(*ARRIVAL_ORDER)).alias("first")
    )
    return changes.insert_rows(
        hospitals, changes.new_rows(earliest_df.select(PK, "first.*"), hospitals, [PK])
    )


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital table with CMS attributes updated from each hospital's latest parseable CMS row."""
    parseable_df = clean_cms_feed(spark, data_dir).filter("NOT (is_bad OR bad_flag)")
    latest_df = latest_per_key(
        parseable_df.select(PK, *ARRIVAL_ORDER, *CMS_ATTRIBUTES), [PK]
    )
    return changes.update_rows(
        read_table(spark, data_dir, HOSPITALS), latest_df, [PK], CMS_ATTRIBUTES
    )
