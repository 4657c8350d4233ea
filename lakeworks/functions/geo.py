"""Geospatial expressions for a spherical Earth model. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_METRES = 6_371_000


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Return whether the latitude and longitude columns are within their valid ranges."""
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def grid_index(degrees: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a coordinate, rounding towards negative infinity."""
    return floor(col(degrees) * cells_per_degree).cast("int")


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance between two points using the haversine formula."""
    sin_lat = sin(radians(lat_b - lat_a) / 2)
    sin_lon = sin(radians(lon_b - lon_a) / 2)
    hav = (
        sin_lat * sin_lat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_lon * sin_lon
    )
    clamped = when(hav > 1, 1.0).otherwise(hav)
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(clamped))


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres.

    Unlike degrees, these are continuous across the antimeridian and undistorted near the poles.
    """
    xy_radius = EARTH_RADIUS_METRES * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_METRES * sin(radians(lat)),
    }


def chord_to_arc_metres(chord: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance."""
    return 2 * EARTH_RADIUS_METRES * asin(chord / (2 * EARTH_RADIUS_METRES))


def arc_to_chord_metres(arc: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc / (2 * EARTH_RADIUS_METRES))
