"""Entry points that run the models against a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bedcensus.plans.dates import TRAINING_CUTOFF
from bedcensus.plans.models import forecast, peers, rating, silence, unreported
from bedcensus.schema import BEDS, WAREHOUSE_TABLES
from bedcensus.sources.tables import read_table, read_tables


def estimate_unreported_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's observed adult beds in use, with an estimate for non-reporting hospitals."""
    return unreported.estimate_unreported(read_table(spark, data_dir, BEDS))


def forecast_beds_used(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each hospital's adult beds in use for the week after ``as_of``, using data up to that date."""
    return forecast.forecast_beds_used(read_table(spark, data_dir, BEDS), as_of)


def predict_nonreporting(
    spark: SparkSession, data_dir: str, as_of: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each hospital's likelihood of not reporting the week after ``as_of``, using data up to that date."""
    return silence.predict_nonreporting(read_table(spark, data_dir, BEDS), as_of)


def predict_quality_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every hospital, including the unrated ones that the quality report excludes."""
    return rating.predict_rating(*read_tables(spark, data_dir, *WAREHOUSE_TABLES))


def cluster_hospital_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into six peer groups by size and utilisation."""
    return peers.peer_groups(read_table(spark, data_dir, BEDS))
