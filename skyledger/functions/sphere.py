"""Distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two positions in degrees (haversine, exact for short distances)."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across + along)))


# The same in DuckDB SQL, for positions (la, lo) and (lb, lp).
GREAT_CIRCLE_SQL = """2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians({lb} - {la}) / 2), 2)
        + cos(radians({la})) * cos(radians({lb})) * pow(sin(radians({lp} - {lo}) / 2), 2))))"""
