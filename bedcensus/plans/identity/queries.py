"""Entry points for linking and matching hospital ids over a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.dates import REPORT_DATE
from bedcensus.plans.identity import matching, sites
from bedcensus.schema import BEDS, CMS_FEED, FACILITY_FORMS, HHS_FEED, HOSPITALS, PK
from bedcensus.sources.tables import read_table, read_tables


def link_hospital_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored ids into sites, so that a renamed or relocated hospital is not counted twice."""
    return sites.link_sites(read_table(spark, data_dir, HOSPITALS))


def nonreporting_sites(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the sites missing from the report week, excluding hospitals that now report under another id."""
    return sites.silent_sites(*read_tables(spark, data_dir, HOSPITALS, BEDS), as_of)


def match_hospitals_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every facility in the feeds that lacks a known id, with its best-matching stored hospital, if any."""
    hhs, cms, hospitals = read_tables(spark, data_dir, HHS_FEED, CMS_FEED, HOSPITALS)
    return matching.match_facilities(
        matching.unidentified_facilities(hhs, cms, hospitals), hospitals
    )


def match_facility_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manually entered facility form with its best-matching stored hospital, if any."""
    forms, hospitals = read_tables(spark, data_dir, FACILITY_FORMS, HOSPITALS)
    return matching.match_facilities(
        forms.withColumnRenamed(PK, "reported_id"), hospitals
    )
