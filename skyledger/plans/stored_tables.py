"""Work on the tables that a refresh stored: data tests, the live board and the repair of trajectory keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import track_key
from skyledger.operators import serving
from skyledger.operators.alerts import active_alerts
from skyledger.operators.cleaning import ALTITUDE_CEILING_M
from skyledger.sources.store import Warehouse


def check_models(wh: Warehouse) -> DataFrame:
    """Nine tests of the stored tables with their numbers of failures; only single figures reach the caller's process."""
    staged, tracks = wh.read("staged"), wh.read("tracks")
    altitude, grounded = F.col("baro_altitude"), F.col("on_ground") == F.lit(True)
    rows = staged.agg(
        F.count_if(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("no_position"),
        F.count_if((altitude < 0) | (altitude > ALTITUDE_CEILING_M)).alias("bad_altitude"),
        F.count_if(grounded & ((altitude != 0) | (F.col("velocity") != 0))).alias("moving_ground"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        F.count_if((F.col("on_ground") == F.lit(False)) & F.col("is_latest")).alias("airborne_latest"),
        F.count(F.lit(1)).alias("all"),
        F.count("baro_altitude").alias("with_altitude"),
    ).first()
    copies = tracks.filter(F.col("track_id").isNotNull()).groupBy("track_id").count().filter(F.col("count") > 1)
    alerts = wh.read("flight_alerts").agg(F.count(F.lit(1)), F.count_if("is_latest")).first()

    def total(table: str, column: str | Column) -> int:
        return wh.read(table).agg(F.sum(column)).first()[0] or 0

    results = [
        ("tracks", "key_not_null", tracks.filter(F.col("track_id").isNull()).count()),
        ("tracks", "key_unique", copies.agg(F.sum("count")).first()[0] or 0),
        ("staged", "position_not_null", rows["no_position"]),
        ("staged", "altitude_range", rows["bad_altitude"]),
        ("staged", "grounded_is_zero", rows["moving_ground"]),
        ("flight_alerts", "row_count", abs(alerts[0] - rows["airborne"])),
        ("flight_alerts", "latest_count", abs(alerts[1] - rows["airborne_latest"])),
        ("country_traffic", "total", abs(total("country_traffic", "num_flights") - rows["all"])),
        ("altitude_buckets", "total", abs(total("altitude_buckets", "aircraft_count") - rows["with_altitude"])),
    ]
    return wh.spark.createDataFrame(results, "model string, test string, failures bigint")


def live_board(wh: Warehouse, countries: Iterable[str] | None = None) -> DataFrame:
    """All panels of the live view from the stored tables: panel, position, callsign, label, value."""
    current = serving.current_flights(wh.read("staged", columns=True), countries)
    kpis = serving.fleet_kpis(current).withColumn("last_position_at", F.unix_seconds("last_position_at"))
    figures = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in kpis.columns])
    alerts = active_alerts(wh.read("flight_alerts"), countries)

    def panel(name: str, rows: DataFrame, position, label, value, callsign=None) -> DataFrame:
        columns = {"position": (position, "int"), "callsign": (callsign, "string"), "label": (label, "string"), "value": (value, "double")}
        return rows.select(F.lit(name).alias("panel"), *[(F.lit(None) if c is None else c).cast(t).alias(n) for n, (c, t) in columns.items()])

    def place(*order: Column) -> Column:
        return F.row_number().over(Window.orderBy(*order))  # over a panel's few rows

    ranking, chart = serving.top_current_countries(current), serving.altitude_profile(current)
    return (
        panel("figures", kpis.select(F.posexplode(figures)), F.col("pos") + 1, F.col("col.label"), F.col("col.value"))
        .union(panel("countries", ranking, place(F.desc("flights"), F.asc("origin_country")), F.col("origin_country"), F.col("flights")))
        .union(panel("altitude", chart, place(F.desc("alt_low")), F.col("band_label"), F.col("aircraft")))
        .union(panel("alerts", alerts, None, F.col("alert_level"), F.col("velocity_kmh"), F.col("callsign")))
    )


def keyed_once(tracks: DataFrame) -> DataFrame:
    """One row for each aircraft and second, under its valid key; rows without a time have none and are left out."""
    keyed = tracks.filter(F.col("time_position").isNotNull()).withColumn("track_id", track_key(F.col("icao24"), F.col("time_position")))
    order = ("callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity_kmh")
    first = Window.partitionBy("track_id").orderBy(*[F.asc_nulls_last(c) for c in order])
    return keyed.withColumn("_rank", F.row_number().over(first)).filter(F.col("_rank") == 1).select(*schemas.TRACK_COLUMNS)


def repair_tracks(wh: Warehouse) -> DataFrame:
    """Replace the stored trajectory table by its rows under valid keys, each once; returns the new table.

    Rows without a position time go to `unkeyed_tracks`.  The repaired table is complete
    before it takes the old one's place, so a repair cut off in between changes nothing.  A
    history read in place is part of the new table, and no longer counts from then on.
    """
    stored = wh.read("tracks", columns=True)
    lost = stored.filter(F.col("time_position").isNull()).exceptAll(wh.read("unkeyed_tracks", columns=True))
    wh.append("unkeyed_tracks", wh.spool(lost, "unkeyed-tracks"), "repair", replace=False)
    wh.overwrite("tracks", keyed_once(stored), "repaired")
    return wh.read("tracks", columns=True)


# DuckDB SQL stating the repaired trajectory table.
REPAIR_TRACKS_SQL = """
select icao24 || '_' || cast(time_position as varchar) as track_id, * exclude (track_id)
from track_history where time_position is not null
qualify row_number() over (partition by icao24, time_position
    order by callsign asc nulls last, origin_country asc nulls last, latitude asc nulls last, longitude asc nulls last,
        baro_altitude asc nulls last, velocity_kmh asc nulls last) = 1
"""
