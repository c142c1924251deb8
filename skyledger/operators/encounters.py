"""Close encounters: pairs of airborne aircraft below the separation minimum in one snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sphere import EARTH_RADIUS_KM, GREAT_CIRCLE_SQL, great_circle_km
from skyledger.operators.alerts import airborne

MAX_KM = 9.26
MAX_ALTITUDE_GAP_M = 300.0


def close_encounters(staged: DataFrame, max_km: float = MAX_KM, max_altitude_gap_m: float = MAX_ALTITUDE_GAP_M) -> DataFrame:
    """One row per snapshot and pair of aircraft that met, with the smallest distance and altitude gap.

    Positions are points in space, and space is cut into cubes: an aircraft is looked up in
    its own cube and the other listed in every cube within reach.  So each meeting is found
    once, whether at a pole or across the 180th meridian, and only neighbours are compared.
    """
    seen = airborne(staged).filter(F.col("baro_altitude").isNotNull())
    seen = seen.select("extracted_at", "icao24", "latitude", "longitude", "baro_altitude").distinct()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
    reach, edge = max_km * 1.001, max_km * 3  # a straight line is never longer than the way around

    def cube(c: Column) -> Column:
        return F.floor(c / edge)

    a = seen.select("extracted_at", *[cube(c).alias(f"c{n}") for n, c in spots.items()], *_named("a"))
    b = seen.select("extracted_at", *[F.sequence(cube(c - reach), cube(c + reach)).alias(f"c{n}") for n, c in spots.items()], *_named("b"))
    for axis in spots:
        b = b.withColumn(f"c{axis}", F.explode(f"c{axis}"))
    distance = great_circle_km(F.col("latitude_a"), F.col("longitude_a"), F.col("latitude_b"), F.col("longitude_b"))
    gap = F.abs(F.col("baro_altitude_a") - F.col("baro_altitude_b"))
    met = a.join(b, ["extracted_at", *[f"c{n}" for n in spots]]).where((F.col("icao24_a") < F.col("icao24_b")) & (gap < max_altitude_gap_m))
    met = met.select("extracted_at", "icao24_a", "icao24_b", distance.alias("km"), gap.alias("gap")).where(F.col("km") < max_km)
    return met.groupBy("extracted_at", "icao24_a", "icao24_b").agg(F.min("km").alias("distance_km"), F.min("gap").alias("altitude_gap_m"))


def _named(side: str) -> list[Column]:
    return [F.col(c).alias(f"{c}_{side}") for c in ("icao24", "latitude", "longitude", "baro_altitude")]


def _sql() -> str:
    from skyledger.operators.staging import STAGED_CTE

    return STAGED_CTE + f""",
seen as (
    select distinct extracted_at, icao24, latitude, longitude, baro_altitude
    from staged where on_ground = false and baro_altitude is not null
),
met as (
    select a.extracted_at, a.icao24 as icao24_a, b.icao24 as icao24_b, abs(a.baro_altitude - b.baro_altitude) as gap,
        {GREAT_CIRCLE_SQL.format(la="a.latitude", lo="a.longitude", lb="b.latitude", lp="b.longitude")} as km
    from seen a join seen b on a.extracted_at = b.extracted_at and a.icao24 < b.icao24
        and abs(a.baro_altitude - b.baro_altitude) < 300
)
select extracted_at, icao24_a, icao24_b, min(km) as distance_km, min(gap) as altitude_gap_m
from met where km < 9.26 group by all
"""


# DuckDB SQL stating the same pairs by comparing all aircraft of a snapshot.
CLOSE_ENCOUNTERS_SQL = _sql()
