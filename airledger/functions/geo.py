"""Geospatial expressions for coordinates in degrees, assuming a spherical earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6_371.0


def has_valid_coordinates() -> Column:
    """Check whether the ``lat`` and ``long`` columns are within their valid ranges."""
    return F.col("lat").between(-90, 90) & F.col("long").between(-180, 180)


def unit_vector() -> tuple[Column, Column, Column]:
    """Convert the ``lat`` and ``long`` columns to x, y and z on the unit sphere."""
    lat, long = F.radians("lat"), F.radians("long")
    return F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)


def distance_km(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Compute the great-circle distance between two pairs of coordinate columns using the haversine formula."""
    haversine = F.expr(
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_long} - {long}) / 2), 2)"
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine))))
    )
