"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column

# The Earth's radius in miles, and the length of a mile in each supported unit.
EARTH_RADIUS_MI = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, got {unit!r}")
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    hav_angle = _haversine(lat2 - lat1) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * _haversine(lon2 - lon1)
    # Clamp to [0, 1]: floating-point error can push antipodal or identical points outside the valid domain.
    hav_angle = F.when(hav_angle > 1, 1.0).when(hav_angle < 0, 0.0).otherwise(hav_angle)
    return F.asin(F.sqrt(hav_angle)) * (2 * EARTH_RADIUS_MI) * UNITS_PER_MILE[unit]


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees / 2)), 2)
