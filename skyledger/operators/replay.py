"""Past traffic at common instants, for replay on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import nan_to_null
from skyledger.operators.flights import FLIGHT_SECONDS_CTE, MAX_GAP_SECONDS, flight_points

STEP_SECONDS = 600


def traffic_replay(tracks: DataFrame, step_s: int = STEP_SECONDS, max_gap_s: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per flight and frame, the epoch seconds divisible by `step_s` from its start to its end.

    Each point answers for the frames up to the next point of its flight, so a row's work is
    bounded by the longest silence within a flight, not by the flight's length.  Between two
    points, position and altitude change in proportion to time, the longitude the shorter way round.
    """
    flight = Window.partitionBy("icao24", "callsign", "flight").orderBy("time_position")
    points = flight_points(tracks, max_gap_s)
    after = {f"next_{c}": F.lead(c).over(flight) for c in ("time_position", "latitude", "longitude", "baro_altitude")}
    begin = F.ceil(F.col("time_position") / step_s) * step_s
    end = F.coalesce(F.col("next_time_position") - 1, F.col("time_position"))
    spans = points.withColumns(after).withColumns({"begin": begin, "end": end}).filter("begin <= end")
    frames = spans.withColumn("frame_time", F.explode(F.sequence("begin", "end", F.lit(step_s).cast("bigint"))))
    exact = F.col("frame_time") == F.col("time_position")
    share = (F.col("frame_time") - F.col("time_position")) / (F.col("next_time_position") - F.col("time_position"))

    def between(a: Column, b: Column) -> Column:
        return a + share * (b - a)

    turn = F.col("next_longitude") - F.col("longitude")
    turn = F.when(turn > 180, turn - 360).when(turn < -180, turn + 360).otherwise(turn)
    longitude = F.col("longitude") + share * turn
    longitude = F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude)
    altitude = between(nan_to_null(F.col("baro_altitude")), nan_to_null(F.col("next_baro_altitude")))
    return frames.select(
        "frame_time",
        "icao24",
        "callsign",
        F.when(exact, F.col("latitude")).otherwise(between(F.col("latitude"), F.col("next_latitude"))).alias("latitude"),
        F.when(exact, F.col("longitude")).otherwise(longitude).alias("longitude"),
        F.when(exact, F.col("baro_altitude")).otherwise(altitude).alias("baro_altitude"),
    )


# DuckDB SQL stating the same frames: every flight's frames, each with the points around it.
TRAFFIC_REPLAY_SQL = FLIGHT_SECONDS_CTE + """,
spots as (select icao24, callsign, flight, time_position as moment, latitude as y, longitude as x, baro_altitude as h from numbered),
legs as (select icao24, callsign, flight, min(moment) as t0, max(moment) as t1 from spots group by all),
frames as (
    select icao24, callsign, flight, unnest(range(cast(ceil(t0 / 600.0) as bigint) * 600, t1 + 1, 600)) as frame_time from legs
),
placed as (
    select f.frame_time, f.icao24, f.callsign, a.x as x, a.y as y, a.h as h, b.y - a.y as dy, b.h - a.h as dh, a.moment = b.moment as met,
        case when b.x - a.x > 180 then b.x - a.x - 360 when b.x - a.x < -180 then b.x - a.x + 360 else b.x - a.x end as dx,
        case when a.moment = b.moment then 0 else (f.frame_time - a.moment) / (b.moment - a.moment) end as share
    from frames f
    asof join spots a on f.icao24 = a.icao24 and f.callsign = a.callsign and f.flight = a.flight and f.frame_time >= a.moment
    asof join spots b on f.icao24 = b.icao24 and f.callsign = b.callsign and f.flight = b.flight and f.frame_time <= b.moment
)
select frame_time, icao24, callsign, y + share * dy as latitude,
    case when met then x when x + share * dx >= 180 then x + share * dx - 360 when x + share * dx < -180 then x + share * dx + 360
        else x + share * dx end as longitude,
    h + share * dh as baro_altitude
from placed
"""
