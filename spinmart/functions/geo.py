"""Coordinate conversion and distance calculations using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000


def great_circle_metres(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(latitude)) * cos(radians(other_latitude))
    hav_central_angle = haversine(
        other_latitude - latitude
    ) + cos_lat_product * haversine(other_longitude - longitude)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(hav_central_angle, lit(1.0))))


def cartesian_metres(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z``, which avoid special cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }
