"""Alert incidents: each aircraft's alert observations joined into lasting anomalies for the safety log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.alerts import NORMAL_LABEL, airborne, alert_level

MAX_GAP_SECONDS = 1800


def alert_incidents(staged: DataFrame, max_gap_s: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per aircraft, kind of alert and run of observations at most `max_gap_s` seconds apart.

    Observations are first combined per second, on the map side as well, so that repeated
    rows and crowded seconds are gone before the incidents are put together.
    """
    named = F.when(F.col("callsign") != F.lit(""), F.col("callsign"))
    labelled = airborne(staged).filter(F.col("time_position").isNotNull()).withColumn("_level", alert_level())
    seconds = (
        labelled.filter(F.col("_level") != F.lit(NORMAL_LABEL))
        .withColumn("alert", F.rtrim(F.regexp_extract("_level", r"^[^0-9]*", 0)))  # the label's text, without its figures
        .groupBy("icao24", "alert", "time_position")
        .agg(
            F.collect_set(named).alias("names"),
            F.max("velocity_kmh").alias("max_kmh"),
            F.min("baro_altitude").alias("low"),
            F.max("baro_altitude").alias("high"),
            F.max("is_latest").alias("latest"),
        )
    )
    # A session ends before its last moment plus the gap; times are whole seconds, so half a second more includes the gap itself.
    session = F.session_window(F.timestamp_seconds("time_position"), f"{max_gap_s * 1000 + 500} milliseconds")
    return (
        seconds.groupBy("icao24", "alert", session)
        .agg(
            F.min("time_position").alias("start_time"),
            F.max("time_position").alias("end_time"),
            F.count(F.lit(1)).alias("observations"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("callsigns"),
            F.max("max_kmh").alias("max_velocity_kmh"),
            F.min("low").alias("min_altitude"),
            F.max("high").alias("max_altitude"),
            F.max("latest").alias("is_active"),
        )
        .drop("session_window")
    )


def _sql() -> str:
    from skyledger.operators.staging import STAGED_CTE

    return STAGED_CTE + """,
labelled as (
    select *, case
        when velocity_kmh > 1500 then 'Posible Error de sensor'
        when velocity_kmh > 1200 then 'Velocidad inusual'
        when baro_altitude > 13000 then 'Altitud técnica extrema'
        when baro_altitude < 500 and velocity_kmh > 450 then 'Descenso a alta velocidad'
    end as alert
    from staged where on_ground = false and time_position is not null
),
marked as (
    select *, case when time_position - lag(time_position) over (partition by icao24, alert order by time_position) > 1800
        then 1 else 0 end as is_new
    from labelled where alert is not null
),
numbered as (select *, sum(is_new) over (partition by icao24, alert order by time_position) as n from marked)
select icao24, alert, min(time_position) as start_time, max(time_position) as end_time,
    count(distinct time_position) as observations,
    coalesce(list_sort(list(distinct callsign) filter (where callsign <> '')), []) as callsigns,
    max(velocity_kmh) as max_velocity_kmh, min(baro_altitude) as min_altitude, max(baro_altitude) as max_altitude,
    bool_or(is_latest) as is_active
from numbered group by icao24, alert, n
"""


# DuckDB SQL stating the same incidents.
ALERT_INCIDENTS_SQL = _sql()
