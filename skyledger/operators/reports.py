"""Check reports over all staged history: samples, top countries, altitude density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import band
from skyledger.operators.alerts import NORMAL_LABEL
from skyledger.operators.staging import KMH_PER_MS

DENSITY_WIDTH_M = 5000


def _first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first n rows in ascending order of all columns, NULLs last (a distributed top-n)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in df.columns]).limit(n)


def speed_sample(staged: DataFrame, n: int = 5) -> DataFrame:
    """n rows checking the m/s -> km/h conversion on rows that have a speed."""
    rows = staged.filter(F.col("velocity").isNotNull()).select(
        "callsign", "origin_country", "velocity", (F.col("velocity") * KMH_PER_MS).alias("kmh")
    )
    return _first_rows(rows, n)


def top_countries(staged: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the most staged rows over all history, NULL country included."""
    return (
        staged.groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("origin_country"))
        .limit(k)
    )


def alert_sample(alerts: DataFrame, n: int = 5) -> DataFrame:
    """n non-Normal alert rows from all history: callsign and label."""
    rows = alerts.filter(F.col("alert_level") != F.lit(NORMAL_LABEL)).select("callsign", "alert_level")
    return _first_rows(rows, n)


def altitude_density(staged: DataFrame, width: int = DENSITY_WIDTH_M) -> DataFrame:
    """Staged rows per altitude band over all history, with a NULL band for missing altitude."""
    return (
        staged.groupBy(band(F.col("baro_altitude"), width).alias("piso"))
        .agg(F.count(F.lit(1)).alias("n_aviones"))
        .orderBy(F.asc_nulls_last("piso"))
    )


def _sql(body: str) -> str:
    from skyledger.operators.alerts import ALERTS_CTE

    return ALERTS_CTE + body


# DuckDB SQL stating the results of the check reports.
SPEED_SAMPLE_SQL = _sql("""
select callsign, origin_country, velocity, velocity * 3.6 as kmh from staged
where velocity is not null
order by callsign asc nulls last, origin_country asc nulls last, velocity asc nulls last, kmh asc nulls last
limit 5
""")
TOP_COUNTRIES_SQL = _sql("""
select origin_country, count(*) as total from staged
group by 1 order by total desc, origin_country asc nulls last limit 5
""")
ALERT_SAMPLE_SQL = _sql("""
select callsign, alert_level from alerts where alert_level <> 'Normal'
order by callsign asc nulls last, alert_level asc nulls last limit 5
""")
ALTITUDE_DENSITY_SQL = _sql("""
select cast(floor(baro_altitude / 5000) * 5000 as bigint) as piso, count(*) as n_aviones
from staged group by 1 order by 1 asc nulls last
""")


def aircraft_activity(staged: DataFrame) -> DataFrame:
    """Per aircraft over all history: first and last position time, observations,
    and how many distinct non-empty callsigns and countries it was seen with.

    A transponder seen under many callsigns or countries is shared or reused.
    The distinct counts are planned as a partial de-duplication on
    (icao24, value) before the shuffle, so a busy aircraft is combined map-side.
    """
    named = F.when(F.col("callsign") != F.lit(""), F.col("callsign"))
    return (
        staged.groupBy("icao24")
        .agg(
            F.timestamp_seconds(F.min("time_position")).alias("first_position_at"),
            F.timestamp_seconds(F.max("time_position")).alias("last_position_at"),
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct(named).alias("callsigns"),
            F.count_distinct("origin_country").alias("countries"),
        )
        .orderBy("icao24")
    )


def hourly_country_traffic(staged: DataFrame) -> DataFrame:
    """Staged observations per country and UTC snapshot hour, split by ground flag.

    NULL country is a group of its own; a NULL ground flag counts only in the total.
    """
    # The UTC hour from epoch seconds, so the buckets do not depend on the session zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("extracted_at") / 3600) * 3600).alias("snapshot_hour")
    return (
        staged.groupBy("origin_country", hour)
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_if(F.col("on_ground") == F.lit(False)).alias("airborne"),
            F.count_if(F.col("on_ground") == F.lit(True)).alias("on_ground"),
        )
        .orderBy(F.asc_nulls_last("origin_country"), "snapshot_hour")
    )


AIRCRAFT_ACTIVITY_SQL = _sql("""
select icao24,
    make_timestamp(min(time_position) * 1000000) as first_position_at,
    make_timestamp(max(time_position) * 1000000) as last_position_at,
    count(*) as observations,
    count(distinct case when callsign <> '' then callsign end) as callsigns,
    count(distinct origin_country) as countries
from staged group by icao24 order by icao24
""")
HOURLY_COUNTRY_TRAFFIC_SQL = _sql("""
select origin_country, date_trunc('hour', extracted_at) as snapshot_hour, count(*) as observations,
    cast(coalesce(count_if(on_ground = false), 0) as bigint) as airborne, cast(coalesce(count_if(on_ground = true), 0) as bigint) as on_ground
from staged group by 1, 2 order by origin_country asc nulls last, snapshot_hour
""")
