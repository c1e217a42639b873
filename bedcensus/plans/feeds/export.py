"""Write the stored weeks out in the weekly feed's own layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bedcensus.functions.formatting import format_point, format_decimal
from bedcensus.schema import BEDS, HHS_FIELDS, HOSPITALS, MEASURES, PK, POINT, WEEK
from bedcensus.sources.warehouse import Warehouse

EXPORT_DATASET = "hhs_export"


def to_hhs_records(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """The text fields of a weekly file for every bed row of a known hospital."""
    formatted = {
        POINT: format_point("long", "lat"),
        **{measure: format_decimal(measure) for measure in MEASURES},
    }
    return (
        beds.join(hospitals, PK)
        .withColumns(formatted)
        .selectExpr(*(f"string({f}) AS {f}" for f in HHS_FIELDS))
    )


def export_weeks(warehouse: Warehouse) -> DataFrame:
    """Write one CSV folder per week, each loadable as a weekly file, and return the records as read back."""
    records = to_hhs_records(warehouse.read(HOSPITALS.name), warehouse.read(BEDS.name))
    # The folders are named by a copy of the week, because a partition column is left out of the files.
    return warehouse.publish(
        EXPORT_DATASET, records.withColumn("week", col(WEEK)), "week", "csv"
    ).drop("week")
