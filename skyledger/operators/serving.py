"""Live-view queries over the rows at the newest position second."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import band
from skyledger.operators.alerts import filter_countries

PROFILE_WIDTH_M = 1000
PROFILE_BANDS = 16
DEFAULT_CENTER = (40.0, -3.0)  # latitude, longitude shown when nothing is current
GROUND_COLOUR = (255, 120, 0)
AIR_COLOUR = (0, 100, 255)


def current_flights(staged: DataFrame, countries: Iterable[str] | None = None) -> DataFrame:
    """Staged rows flagged is_latest, then optionally limited to selected countries.

    The flag comes from all staged rows; the country filter is applied afterwards.
    """
    return filter_countries(staged.filter(F.col("is_latest")), countries)


def map_points(current: DataFrame) -> DataFrame:
    """Map markers: position, callsign, country and a ground/air colour."""
    grounded = F.col("on_ground") == F.lit(True)
    colour = [
        F.when(grounded, F.lit(g)).otherwise(F.lit(a)).cast("int").alias(name)
        for name, g, a in zip(("colour_r", "colour_g", "colour_b"), GROUND_COLOUR, AIR_COLOUR)
    ]
    return current.select("longitude", "latitude", "callsign", "origin_country", *colour)


def country_options(staged: DataFrame) -> DataFrame:
    """Every distinct non-NULL country over all history, in code-point order."""
    return (
        staged.filter(F.col("origin_country").isNotNull())
        .select("origin_country")
        .distinct()
        .orderBy("origin_country")
    )


def _fleet_columns():
    return [
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
        F.count_if(F.col("on_ground") == F.lit(True)).alias("on_ground"),
    ]


def _mean_kmh():
    airborne_kmh = F.when(F.col("on_ground") == F.lit(False), F.col("velocity_kmh"))
    return (
        F.when(F.count(F.lit(1)) == 0, F.lit(0.0))
        .otherwise(F.round(F.avg(airborne_kmh), 1))
        .alias("mean_kmh")
    )


def _last_position_at():
    return F.timestamp_seconds(F.max("time_position")).alias("last_position_at")


def fleet_counts(current: DataFrame) -> DataFrame:
    """Current, airborne and grounded counts; a NULL ground flag counts only as current."""
    return current.agg(*_fleet_columns())


def mean_airborne_speed(current: DataFrame) -> DataFrame:
    """Mean km/h of airborne current rows, 1 decimal; 0.0 without current rows."""
    return current.agg(_mean_kmh())


def last_snapshot_time(current: DataFrame) -> DataFrame:
    """Newest position time among current rows, as a timestamp; NULL when none."""
    return current.agg(_last_position_at())


def fleet_kpis(current: DataFrame) -> DataFrame:
    """The live headline figures in one row, from one pass over the current rows."""
    return current.agg(*_fleet_columns(), _mean_kmh(), _last_position_at())


def map_center(current: DataFrame) -> DataFrame:
    """Plain mean position of current rows; the default centre when there are none."""
    empty = F.count(F.lit(1)) == 0
    return current.agg(
        F.when(empty, F.lit(DEFAULT_CENTER[0])).otherwise(F.avg("latitude")).alias("center_latitude"),
        F.when(empty, F.lit(DEFAULT_CENTER[1])).otherwise(F.avg("longitude")).alias("center_longitude"),
    )


def altitude_counts(current: DataFrame, width: int = PROFILE_WIDTH_M) -> DataFrame:
    """Current rows per altitude band that occurs; NULL altitude left out."""
    return (
        current.filter(F.col("baro_altitude").isNotNull())
        .groupBy(band(F.col("baro_altitude"), width).alias("alt_low"))
        .agg(F.count(F.lit(1)).alias("aircraft"))
        .orderBy("alt_low")
    )


def profile_bands(spark, width: int = PROFILE_WIDTH_M, bands: int = PROFILE_BANDS) -> DataFrame:
    """The fixed chart bands 0, width, ..., (bands - 1) * width."""
    return spark.range(bands).select((F.col("id") * width).alias("alt_low"))


def band_label(width: int = PROFILE_WIDTH_M):
    return F.format_string("%dm - %dm", F.col("alt_low"), F.col("alt_low") + width)


def altitude_profile(
    current: DataFrame, width: int = PROFILE_WIDTH_M, bands: int = PROFILE_BANDS
) -> DataFrame:
    """The live altitude chart: every fixed band with its count, empty bands as 0.

    Bands at or above bands * width are not shown.  Both join sides are bounded
    by the band count, so the join is a broadcast of at most `bands` rows.
    """
    counts = altitude_counts(current, width)
    return (
        profile_bands(current.sparkSession, width, bands)
        .join(F.broadcast(counts), "alt_low", "left")
        .select(
            "alt_low",
            band_label(width).alias("band_label"),
            F.coalesce(F.col("aircraft"), F.lit(0)).cast("bigint").alias("aircraft"),
        )
        .orderBy(F.desc("alt_low"))
    )


def top_current_countries(current: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most current rows; NULL country left out."""
    return (
        current.filter(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.desc("flights"), F.asc("origin_country"))
        .limit(k)
    )


def _sql(body: str) -> str:
    from skyledger.operators.staging import STAGED_CTE

    return STAGED_CTE + ", current_rows as (select * from staged where is_latest)\n" + body


# DuckDB SQL stating the results of the live-view queries, with no country filter.
CURRENT_FLIGHTS_SQL = _sql("select * from current_rows")
MAP_POINTS_SQL = _sql("""
select longitude, latitude, callsign, origin_country,
    cast(case when on_ground then 255 else 0 end as integer) as colour_r,
    cast(case when on_ground then 120 else 100 end as integer) as colour_g,
    cast(case when on_ground then 0 else 255 end as integer) as colour_b
from current_rows
""")
COUNTRY_OPTIONS_SQL = _sql(
    "select distinct origin_country from staged where origin_country is not null order by 1"
)
FLEET_COUNTS_SQL = _sql("""
select count(*) as active, cast(coalesce(count_if(on_ground = false), 0) as bigint) as airborne,
    cast(coalesce(count_if(on_ground = true), 0) as bigint) as on_ground
from current_rows
""")
MEAN_AIRBORNE_SPEED_SQL = _sql("""
select case when count(*) = 0 then 0.0
    else round(avg(case when on_ground = false then velocity_kmh end), 1) end as mean_kmh
from current_rows
""")
LAST_SNAPSHOT_TIME_SQL = _sql(
    "select make_timestamp(max(time_position) * 1000000) as last_position_at from current_rows"
)
FLEET_KPIS_SQL = _sql("""
select count(*) as active, cast(coalesce(count_if(on_ground = false), 0) as bigint) as airborne,
    cast(coalesce(count_if(on_ground = true), 0) as bigint) as on_ground,
    case when count(*) = 0 then 0.0
        else round(avg(case when on_ground = false then velocity_kmh end), 1) end as mean_kmh,
    make_timestamp(max(time_position) * 1000000) as last_position_at
from current_rows
""")
MAP_CENTER_SQL = _sql("""
select case when count(*) = 0 then 40.0 else avg(latitude) end as center_latitude,
    case when count(*) = 0 then -3.0 else avg(longitude) end as center_longitude
from current_rows
""")
ALTITUDE_COUNTS_SQL = _sql("""
select cast(floor(baro_altitude / 1000) * 1000 as bigint) as alt_low, count(*) as aircraft
from current_rows where baro_altitude is not null group by 1 order by 1
""")
ALTITUDE_PROFILE_SQL = _sql("""
, counts as (
    select cast(floor(baro_altitude / 1000) * 1000 as bigint) as alt_low, count(*) as aircraft
    from current_rows where baro_altitude is not null group by 1
)
select b.alt_low, cast(b.alt_low as varchar) || 'm - ' || cast(b.alt_low + 1000 as varchar) || 'm' as band_label,
    coalesce(c.aircraft, 0) as aircraft
from (select cast(range * 1000 as bigint) as alt_low from range(16)) b
left join counts c using (alt_low)
order by b.alt_low desc
""")
TOP_CURRENT_COUNTRIES_SQL = _sql("""
select origin_country, count(*) as flights from current_rows
where origin_country is not null
group by 1 order by flights desc, origin_country asc limit 10
""")
