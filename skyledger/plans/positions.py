"""The table of every aircraft's newest known position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.staging import STAGED_CTE, with_speed_kmh
from skyledger.plans.cycle_sql import STREAM_CURATED_SQL
from skyledger.sources.store import Warehouse

TIES = ("callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity_kmh", "true_track", "on_ground")


def newest_positions(rows: DataFrame) -> DataFrame:
    """Each aircraft's row with the newest position time, then the newest snapshot; rows without a time are left out."""
    newest = Window.partitionBy("icao24").orderBy(F.desc("time_position"), F.desc("extracted_at"), *[F.asc_nulls_last(c) for c in TIES])
    ranked = rows.filter(F.col("time_position").isNotNull()).withColumn("_rank", F.row_number().over(newest))
    return ranked.filter(F.col("_rank") == 1).select(*schemas.POSITIONS.fieldNames())


def update_positions(wh: Warehouse, curated: DataFrame) -> None:
    """Bring the table in step with new curated rows; the first time, it is filled from all of them.

    The table has one row per aircraft, so it is small and written anew.  The newest of
    several rows doesn't depend on their order, so late files and repeated batches are harmless.
    """
    if wh.exists("positions"):
        rows = with_speed_kmh(curated).select(*schemas.POSITIONS.fieldNames()).union(wh.read("positions"))
    else:
        rows = with_speed_kmh(wh.read("curated"))
    wh.overwrite("positions", newest_positions(rows))


# DuckDB SQL stating the table after the archive and all landed files.
STREAM_POSITIONS_SQL = f"""
with archive as ({STAGED_CTE} select * from curated),
landed as ({STREAM_CURATED_SQL}),
every_row as (select * from archive union all select * from landed)
select icao24, callsign, origin_country, time_position, latitude, longitude, baro_altitude,
    velocity * 3.6 as velocity_kmh, true_track, on_ground, extracted_at
from every_row where time_position is not null
qualify row_number() over (partition by icao24 order by time_position desc, extracted_at desc, callsign nulls last,
    origin_country nulls last, latitude, longitude, baro_altitude nulls last, velocity nulls last, true_track nulls last,
    on_ground nulls last) = 1
"""
