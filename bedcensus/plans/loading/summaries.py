"""Warehouse summaries for verifying a migration, backfill or restart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, max_by

from bedcensus.functions.measures import total
from bedcensus.operators.constraints import UNKNOWN_HOSPITAL, with_unknown_hospital
from bedcensus.plans.loading.load import load_log
from bedcensus.schema import (
    ADULT_USED,
    BEDS,
    COVID_USED,
    PK,
    RATING,
    RECORD_DATE,
    WAREHOUSE_TABLES,
    WEEK,
    Table,
)
from bedcensus.sources.warehouse import Warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the three tables, with its data type, key flag, row count and null count."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table.name)
        column_stats_sql = ", ".join(
            f"""struct('{table.name}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
                       {name in table.keys} AS is_key, count(*) AS row_count, count(*) - count({name}) AS null_count)"""
            for name, data_type in df.dtypes
        )
        return df.selectExpr(f"array({column_stats_sql}) AS columns").select(
            inline("columns")
        )

    return reduce(DataFrame.unionByName, map(describe_table, WAREHOUSE_TABLES))


def summarize_rating_history(quality: DataFrame) -> DataFrame:
    """Return each rated hospital's ``rating_count`` and the date and rating of its latest record."""
    return quality.groupBy(PK).agg(
        count("*").alias("rating_count"),
        F.max(RECORD_DATE).alias(RECORD_DATE),
        max_by(RATING, RECORD_DATE).alias(RATING),
    )


def summarize_hospitals(warehouse: Warehouse) -> DataFrame:
    """Return each hospital's reporting period, COVID bed-weeks, rating count and latest rating."""
    hospitals, beds, quality = warehouse.tables()
    bed_stats_df = beds.groupBy(PK).agg(
        count("*").alias("weeks_reported"),
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        total(COVID_USED).alias("covid_bed_weeks"),
    )
    ratings_df = summarize_rating_history(quality).selectExpr(
        PK, "rating_count", f"{RATING} AS latest_rating"
    )
    summary_df = (
        hospitals.select(PK, "hospital_name")
        .join(bed_stats_df, PK, "left")
        .join(ratings_df, PK, "left")
    )
    return summary_df.fillna(0, ["weeks_reported", "rating_count"])


def summarize_weeks(warehouse: Warehouse) -> DataFrame:
    """Return row counts and totals per stored week, alongside the insert and update counts from the load log."""
    hospitals, beds, _ = warehouse.tables()
    weekly_totals_df = (
        with_unknown_hospital(beds, hospitals)
        .groupBy(WEEK)
        .agg(
            count("*").alias("records"),
            count_if(~col(UNKNOWN_HOSPITAL)).alias("with_hospital"),
            total(ADULT_USED).alias("adult_used"),
            total(COVID_USED).alias("covid_used"),
        )
    )
    log_counts_df = (
        load_log(warehouse)
        .filter(col("target") == BEDS.name)
        .groupBy(col("file_date").alias(WEEK))
        .agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))
    )
    return weekly_totals_df.join(log_counts_df, WEEK, "left").fillna(
        0, ["inserted", "updated"]
    )
