"""Feed scanning, validation, cleaning and export queries that run on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.feeds import checks, cleaning, export
from bedcensus.schema import CMS, CMS_FEED, FEED_FILES, FEED_LINES, HHS, HHS_FEED
from bedcensus.sources.tables import read_table, read_tables
from bedcensus.sources.warehouse import Warehouse


def scan_hhs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 17 required fields from the unparsed weekly CSV files, using each file's header."""
    return checks.scan_feed(
        read_table(spark, data_dir, FEED_LINES),
        read_table(spark, data_dir, FEED_FILES),
        HHS,
    ).rows


def scan_cms_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 11 required fields from the unparsed ratings CSV files, using each file's header."""
    return checks.scan_feed(
        read_table(spark, data_dir, FEED_LINES),
        read_table(spark, data_dir, FEED_FILES),
        CMS,
    ).rows


def check_single_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each weekly file contains exactly one week. Listed files with no rows fail the check."""
    raw_df, files_df = read_tables(spark, data_dir, HHS_FEED, FEED_FILES)
    return checks.check_single_week(
        raw_df, files_df.filter(f"feed = '{HHS}' AND csv_header IS NULL")
    )


def clean_hhs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weekly feed into typed columns and flag unparseable rows."""
    return cleaning.clean_hhs(read_table(spark, data_dir, HHS_FEED)).drop(
        "malformed_text"
    )


def clean_cms_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ratings feed into typed columns, add record dates and flag unparseable rows."""
    files_df = read_table(spark, data_dir, FEED_FILES)
    return cleaning.clean_cms(read_table(spark, data_dir, CMS_FEED), files_df).drop(
        "has_rating", "malformed_text"
    )


def export_hhs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored weeks as weekly CSV files and read the records back."""
    return export.export_weeks(Warehouse.create(spark, adopt=data_dir))
