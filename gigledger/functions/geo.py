"""Geospatial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.settings import BoundingBox

EARTH_RADIUS_M = 6_371_000.0


def inside(
    bbox: BoundingBox,
    latitude: Column | str = "latitude",
    longitude: Column | str = "longitude",
) -> Column:
    """Check whether the point is within the bounding box. Never true for null or NaN."""
    lat, lon = (
        F.col(coord) if isinstance(coord, str) else coord
        for coord in (latitude, longitude)
    )
    return lat.between(bbox.south, bbox.north) & lon.between(bbox.west, bbox.east)


def haversine_distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the great-circle distance in metres between two points using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(F.col(latitude_b) - F.col(latitude_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(longitude_b) - F.col(longitude_a)) / 2)
    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
