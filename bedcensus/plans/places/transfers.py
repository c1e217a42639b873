"""Find transfer destinations for intensive care units (ICUs) at capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from bedcensus.functions.geo import is_valid_coordinate
from bedcensus.operators.nearest import nearest_site
from bedcensus.operators.temporal import on_date
from bedcensus.schema import ICU_BEDS, ICU_USED, PK, WEEK
from bedcensus.sources.scratch import materialize

TRANSFER_RADIUS_KM = 100.0


def nearest_free_icu(
    hospitals: DataFrame,
    beds: DataFrame,
    as_of: date,
    radius_km: float = TRANSFER_RADIUS_KM,
) -> DataFrame:
    """For each full ICU in week ``as_of``, find the nearest ICU within ``radius_km`` with at least one free bed."""
    icu_df = materialize(
        on_date(beds, WEEK, as_of)
        .join(hospitals.filter(is_valid_coordinate()), PK)
        .selectExpr(PK, "lat", "long", ICU_BEDS, f"{ICU_BEDS} - {ICU_USED} AS free")
    )
    at_capacity_df = icu_df.filter(f"{ICU_BEDS} > 0 AND free <= 0")
    available_df = icu_df.filter("free >= 1").selectExpr(
        "lat", "long", f"struct({PK}, free) AS site_id"
    )
    return nearest_site(at_capacity_df, available_df, radius_km).selectExpr(
        PK,
        f"site_id.{PK} AS nearest_pk",
        "distance_km",
        "double(site_id.free) AS free_icu_beds",
    )
