"""Speed and altitude alerts on airborne staged rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import label_number

# Rule thresholds: km/h for speed, metres for altitude.
SENSOR_ERROR_KMH = 1500.0
UNUSUAL_SPEED_KMH = 1200.0
EXTREME_ALTITUDE_M = 13000.0
LOW_ALTITUDE_M = 500.0
FAST_DESCENT_KMH = 450.0

# Alert label texts, kept verbatim (downstream readers match 'Normal' exactly).
SENSOR_ERROR_LABEL = "Posible Error de sensor "
UNUSUAL_SPEED_LABEL = "Velocidad inusual "
EXTREME_ALTITUDE_LABEL = "Altitud técnica extrema "
FAST_DESCENT_LABEL = "Descenso a alta velocidad "
NORMAL_LABEL = "Normal"


def alert_level(v: Column | None = None, a: Column | None = None) -> Column:
    """The first matching rule's label for speed v (km/h) and altitude a (m).

    Comparisons are strict and use unrounded values; a NULL operand makes only
    its own rule false.  Labels show v to 1 decimal and a to 0 decimals.
    """
    v = F.col("velocity_kmh") if v is None else v
    a = F.col("baro_altitude") if a is None else a
    v_text = label_number(v, 1)
    a_text = label_number(a, 0)
    return (
        F.when(v > SENSOR_ERROR_KMH, F.concat(F.lit(SENSOR_ERROR_LABEL), v_text, F.lit(" km/h")))
        .when(v > UNUSUAL_SPEED_KMH, F.concat(F.lit(UNUSUAL_SPEED_LABEL), v_text, F.lit(" km/h")))
        .when(a > EXTREME_ALTITUDE_M, F.concat(F.lit(EXTREME_ALTITUDE_LABEL), a_text, F.lit(" m")))
        .when(
            (a < LOW_ALTITUDE_M) & (v > FAST_DESCENT_KMH),
            F.concat(F.lit(FAST_DESCENT_LABEL), a_text, F.lit(" m - "), v_text, F.lit(" km/h")),
        )
        .otherwise(F.lit(NORMAL_LABEL))
    )


def airborne(df: DataFrame) -> DataFrame:
    """Rows reported in the air; a NULL ground flag is left out."""
    return df.filter(F.col("on_ground") == F.lit(False))


def flight_alerts(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The alerts mart: every airborne staged row with its alert label (plus `keep` columns)."""
    return airborne(staged).select(
        *keep,
        "callsign",
        "origin_country",
        "velocity_kmh",
        "baro_altitude",
        "is_latest",
        alert_level().alias("alert_level"),
    )


def filter_countries(df: DataFrame, countries: Iterable[str] | None) -> DataFrame:
    """Keep rows whose origin_country is one of `countries`, compared exactly.

    An empty or missing list keeps every row; a non-empty list never keeps a NULL
    country.  Entries are bound as literals, so quotes are plain text.
    """
    selected = sorted({c for c in (countries or ()) if c is not None})
    if not countries:
        return df
    if not selected:
        return df.filter(F.lit(False))
    return df.filter(F.col("origin_country").isin(selected))


def active_alerts(alerts: DataFrame, countries: Iterable[str] | None = None) -> DataFrame:
    """Alerts raised right now: newest-second rows whose label is not Normal."""
    live = alerts.filter(F.col("is_latest") & (F.col("alert_level") != F.lit(NORMAL_LABEL)))
    return filter_countries(live, countries).select(
        "callsign", "origin_country", "alert_level", "velocity_kmh"
    )


# The alert rules as a DuckDB SQL column.
ALERT_LEVEL_SQL = """case
            when velocity_kmh > 1500
                then 'Posible Error de sensor ' || printf('%.1f', round(velocity_kmh, 1)) || ' km/h'
            when velocity_kmh > 1200
                then 'Velocidad inusual ' || printf('%.1f', round(velocity_kmh, 1)) || ' km/h'
            when baro_altitude > 13000
                then 'Altitud técnica extrema ' || printf('%.1f', round(baro_altitude, 0)) || ' m'
            when baro_altitude < 500 and velocity_kmh > 450
                then 'Descenso a alta velocidad ' || printf('%.1f', round(baro_altitude, 0)) || ' m - '
                     || printf('%.1f', round(velocity_kmh, 1)) || ' km/h'
            else 'Normal'
        end as alert_level"""


def _alerts_cte() -> str:
    from skyledger.operators.staging import STAGED_CTE

    return STAGED_CTE + f""",
alerts as (
    select callsign, origin_country, velocity_kmh, baro_altitude, is_latest,
        {ALERT_LEVEL_SQL}
    from staged
    where on_ground = false
)
"""


# DuckDB SQL stating the same results: the alerts mart, and the alerts raised at the newest second.
ALERTS_CTE = _alerts_cte()
FLIGHT_ALERTS_SQL = ALERTS_CTE + "select * from alerts"
ACTIVE_ALERTS_SQL = ALERTS_CTE + """
select callsign, origin_country, alert_level, velocity_kmh from alerts
where is_latest and alert_level <> 'Normal'
"""
