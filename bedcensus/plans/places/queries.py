"""Entry points that run the geospatial analyses on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.dates import REPORT_DATE
from bedcensus.plans.places import hotspots, transfers
from bedcensus.schema import BEDS, HOSPITALS
from bedcensus.sources.tables import read_tables


def nearest_free_icu(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the nearest free ICU bed within 100 km for each hospital whose ICU is full in the report week."""
    return transfers.nearest_free_icu(
        *read_tables(spark, data_dir, HOSPITALS, BEDS), as_of
    )


def covid_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent COVID hotspot cells into regions for each week."""
    return hotspots.hotspot_regions(*read_tables(spark, data_dir, HOSPITALS, BEDS))
