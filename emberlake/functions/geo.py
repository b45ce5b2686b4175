"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def is_located() -> Column:
    """Check whether ``latitude`` and ``longitude`` are valid. Staging stores missing coordinates as (0, 0)."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance in metres between two structs with ``latitude`` and ``longitude``.

    Uses the haversine formula, which stays accurate down to millimetres. Returns null if either point is null.
    """
    lat_term, lon_term = (
        sin(radians(point_b[axis] - point_a[axis]) / 2) ** 2
        for axis in ("latitude", "longitude")
    )
    haversine = (
        lat_term
        + cos(radians(point_a["latitude"]))
        * cos(radians(point_b["latitude"]))
        * lon_term
    )
    distance = 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
    return when(point_a.isNotNull() & point_b.isNotNull(), distance)


def cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, so grids avoid pole and antimeridian edge cases."""
    xy_radius = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }
