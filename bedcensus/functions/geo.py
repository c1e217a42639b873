"""Column expressions for coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str = "lat", long: str = "long") -> Column:
    """Check that latitude and longitude are both non-null and in range."""
    return expr(f"`{lat}` BETWEEN -90 AND 90 AND `{long}` BETWEEN -180 AND 180")


def distance_km(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""
    haversine = (
        f"pow(sin(radians(`{other_lat}` - `{lat}`) / 2), 2) + cos(radians(`{lat}`)) * cos(radians(`{other_lat}`))"
        f" * pow(sin(radians(`{other_long}` - `{long}`) / 2), 2)"
    )
    # Rounding error can push the haversine of antipodal points just above 1, where asin returns NaN.
    return expr(f"2 * {EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def cartesian_km(lat: str = "lat", long: str = "long") -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``. A grid on these is continuous at the poles and the antimeridian."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians(`{lat}`))"
    return {
        "x": expr(f"{xy_radius} * cos(radians(`{long}`))"),
        "y": expr(f"{xy_radius} * sin(radians(`{long}`))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(`{lat}`))"),
    }
