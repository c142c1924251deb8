"""Position errors within flights: points that the aircraft cannot have reached from the others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sphere import EARTH_RADIUS_KM

MAX_KMH = 1500.0
MARKED = "icao24 string, callsign string, time_position bigint, latitude double, longitude double, is_error boolean"


def with_jumps(points: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Mark all points of the flights (see `flight_points`) that some step could not have been flown at `max_kmh`."""
    reached = F.coalesce(F.col("flown") <= F.col("seconds") * max_kmh / 3600, F.col("starts"))
    flight = Window.partitionBy("icao24", "callsign", "flight")
    return points.withColumn("jumps", F.max(~reached).over(flight))


def mark_errors(points: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Every point of `with_jumps`, with is_error false for the largest set of each flight's points that agree.

    If each step of a flight can be flown, so can every way between its points, and all are
    sound; only flights with a jump are searched.  Among equally large sets the one with the
    earliest times is sound.
    """
    columns = ["icao24", "callsign", "time_position", "latitude", "longitude"]
    smooth = points.filter(~F.col("jumps")).select(*columns, F.lit(False).alias("is_error"))

    def search(flight: pa.Table) -> pa.Table:
        flight = flight.sort_by("time_position").select(columns)
        sound = agreeing_points(*(flight.column(c).to_numpy() for c in columns[2:]), max_kmh)
        return flight.append_column("is_error", pa.array(~sound))

    rough = points.filter("jumps").groupBy("icao24", "callsign", "flight").applyInArrow(search, MARKED)
    return smooth.union(rough)


def agreeing_points(times: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray, max_kmh: float) -> np.ndarray:
    """The largest set of points, given in order of time, of which any two can be flown between.

    A point that can be reached from one that was reached can be reached from all before it,
    so the set is the longest chain of points.  Chains are built from the end; points that
    begin chains of one length are kept together, and the longest chains are tried first.
    """
    lat, lon = np.radians(latitudes.astype(float)), np.radians(longitudes.astype(float))
    begins: list[list[int]] = []
    then, length = np.full(len(times), -1), np.zeros(len(times), np.int64)
    for k in range(len(times) - 1, -1, -1):
        for size in range(len(begins), 0, -1):
            others = np.array(begins[size - 1][::-1])
            across, along = np.sin((lat[others] - lat[k]) / 2) ** 2, np.sin((lon[others] - lon[k]) / 2) ** 2
            km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(across + np.cos(lat[k]) * np.cos(lat[others]) * along)))
            reached = np.flatnonzero(km <= (times[others] - times[k]) * max_kmh / 3600)
            if len(reached):
                then[k], length[k] = others[reached[0]], size
                break
        if length[k] == len(begins):
            begins.append([])
        begins[length[k]].append(k)
    sound = np.zeros(len(times), bool)
    k = begins[-1][-1] if begins else -1
    while k >= 0:
        sound[k] = True
        k = then[k]
    return sound
