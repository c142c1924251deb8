"""Single flights within the stored trajectories, since callsigns and aircraft recur over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import nan_to_null
from skyledger.functions.sphere import GREAT_CIRCLE_SQL, great_circle_km
from skyledger.operators.tracks import POINTS_CTE

MAX_GAP_SECONDS = 1800


def flight_points(tracks: DataFrame, max_gap_s: int = MAX_GAP_SECONDS) -> DataFrame:
    """The points of all flights: number of the flight, seconds and km since its point before.

    A flight ends where an aircraft with a callsign is silent for more than `max_gap_s` seconds.
    Rows of one second are one point, the smallest by latitude, longitude and altitude
    (NULLs last).  They are combined on the map side first, so the ordered pass over an
    aircraft and callsign has at most one row for each second, however often rows repeat.
    """
    order = [f(c) for c in ("latitude", "longitude", "baro_altitude") for f in (lambda c: F.col(c).isNull().alias(f"no_{c}"), F.col)]
    points = (
        tracks.filter(F.col("time_position").isNotNull())
        .groupBy("icao24", "callsign", "time_position")
        .agg(F.min(F.struct(*order)).alias("p"))
        .select("icao24", "callsign", "time_position", "p.latitude", "p.longitude", "p.baro_altitude")
    )
    track = Window.partitionBy("icao24", "callsign").orderBy("time_position")
    before = {c: F.lag(c).over(track) for c in ("time_position", "latitude", "longitude")}
    silent = F.col("time_position") - before["time_position"]
    starts = F.coalesce(silent > max_gap_s, F.lit(True))
    flown = great_circle_km(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude"))
    steps = points.withColumns({"starts": starts, "seconds": silent, "flown": flown}).withColumn("flight", F.count_if("starts").over(track))
    return steps.withColumns({c: F.when(~F.col("starts"), F.col(c)) for c in ("seconds", "flown")})


def flight_legs(tracks: DataFrame, max_gap_s: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per flight (see `flight_points`): its ends, points, greatest altitude and distance flown."""
    steps = flight_points(tracks, max_gap_s).withColumn("altitude", nan_to_null(F.col("baro_altitude")))
    place = F.struct("time_position", "latitude", "longitude")
    flights = steps.groupBy("icao24", "callsign", "flight").agg(
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.count(F.lit(1)).alias("points"),
        F.max("altitude").alias("max_altitude"),
        F.coalesce(F.sum("flown"), F.lit(0.0)).alias("distance_km"),
    )
    return flights.select(
        "icao24",
        "callsign",
        F.col("first.time_position").alias("start_time"),
        F.col("last.time_position").alias("end_time"),
        "points",
        F.col("first.latitude").alias("start_latitude"),
        F.col("first.longitude").alias("start_longitude"),
        F.col("last.latitude").alias("end_latitude"),
        F.col("last.longitude").alias("end_longitude"),
        "max_altitude",
        "distance_km",
    )


# DuckDB SQL stating the points of all flights, each with the number of its flight.
FLIGHT_SECONDS_CTE = POINTS_CTE + f""",
seconds as (
    select * from tracks where time_position is not null
    qualify row_number() over (partition by icao24, callsign, time_position
        order by latitude asc nulls last, longitude asc nulls last, baro_altitude asc nulls last) = 1
),
steps as (
    select *, lag(time_position) over w as t, lag(latitude) over w as la, lag(longitude) over w as lo
    from seconds window w as (partition by icao24, callsign order by time_position)
),
marked as (
    select *, coalesce(time_position - t > 1800, true) as starts,
        {GREAT_CIRCLE_SQL.format(la="la", lo="lo", lb="latitude", lp="longitude")} as flown
    from steps
),
numbered as (
    select *, count_if(starts) over (partition by icao24, callsign order by time_position) as flight from marked
)
"""

# DuckDB SQL stating the same flights.
FLIGHT_LEGS_SQL = FLIGHT_SECONDS_CTE + """
select icao24, callsign, min(time_position) as start_time, max(time_position) as end_time, count(*) as points,
    arg_min_null(latitude, time_position) as start_latitude, arg_min_null(longitude, time_position) as start_longitude,
    arg_max_null(latitude, time_position) as end_latitude, arg_max_null(longitude, time_position) as end_longitude,
    max(baro_altitude) filter (where not isnan(baro_altitude)) as max_altitude,
    coalesce(sum(flown) filter (where not starts), 0.0) as distance_km
from numbered group by icao24, callsign, flight
"""
