"""Coordinate parsing and distance calculations on a spherical Earth.

A position is a struct of ``longitude`` and ``latitude`` in degrees. Spatial searches use 3D
Cartesian coordinates instead, so the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    endswith,
    get,
    lit,
    radians,
    regexp_extract,
    sin,
    size,
    split,
    struct,
    when,
)

from landfall.functions.text import ColumnOrName, as_column, number

EARTH_RADIUS_KM = 6371.0


def coordinate_position(coordinates: ColumnOrName) -> Column:
    """Parse a ``longitude, latitude`` string; null unless it is exactly two in-range numbers."""
    parts = split(coordinates, ",")
    position = _make_position(number(get(parts, 0)), number(get(parts, 1)))
    return when(size(parts) == 2, position)


def parse_compass_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Parse coordinates such as ``41.62N`` and ``88.47W``; null unless both are in range."""
    return _make_position(
        _parse_compass_degrees(longitude, "E", "W"),
        _parse_compass_degrees(latitude, "N", "S"),
    )


def _parse_compass_degrees(
    text: ColumnOrName, positive_suffix: str, negative_suffix: str
) -> Column:
    degrees = number(
        regexp_extract(text, rf"\A([^-]*)[{positive_suffix}{negative_suffix}]\z", 1)
    )
    return when(endswith(text, lit(negative_suffix)), -1).otherwise(1) * degrees


def _make_position(longitude: Column, latitude: Column) -> Column:
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return when(
        in_range, struct(longitude.alias("longitude"), latitude.alias("latitude"))
    )


def to_cartesian(position: ColumnOrName) -> Column:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres.

    Longitude is normalized at the poles and the antimeridian so equivalent positions match exactly.
    """
    position = as_column(position)
    longitude = radians(
        when(F.abs(position["latitude"]) == 90, 0.0)
        .when(position["longitude"] == -180, 180.0)
        .otherwise(position["longitude"])
    )
    latitude = radians(position["latitude"])
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return struct(
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length, in kilometres."""
    half_angle = min(distance_km / EARTH_RADIUS_KM, math.pi) / 2
    return 2 * EARTH_RADIUS_KM * math.sin(half_angle)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance, in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(chord_km / (2 * EARTH_RADIUS_KM))
