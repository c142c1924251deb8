"""Staging: curated rows plus speed in km/h and the global newest-second flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMH_PER_MS = 3.6


def with_speed_kmh(df: DataFrame) -> DataFrame:
    """velocity_kmh = velocity * 3.6, unrounded; NULL stays NULL."""
    return df.withColumn("velocity_kmh", F.col("velocity") * KMH_PER_MS)


def flag_latest(df: DataFrame, newest: Column | None = None) -> DataFrame:
    """is_latest: time_position equals the single largest time_position of all rows.

    The maximum is a scalar subquery (a partial max per task, one tiny final
    aggregate) rather than a window over all rows, which would pull every row
    into one partition.  A NULL time gives false.  `newest` may be passed when the
    caller can compute the same maximum more cheaply.
    """
    if newest is None:
        newest = df.agg(F.max("time_position")).scalar()
    return df.withColumn("is_latest", F.coalesce(F.col("time_position") == newest, F.lit(False)))


def stage(curated: DataFrame, newest: Column | None = None) -> DataFrame:
    """Curated rows (`schemas.CURATED`) -> staged rows (`schemas.STAGED`)."""
    return flag_latest(with_speed_kmh(curated), newest)


def _staged_cte() -> str:
    from skyledger.operators.cleaning import CURATED_CTE

    return CURATED_CTE + """,
staged as (
    select *,
        velocity * 3.6 as velocity_kmh,
        coalesce(time_position = (select max(time_position) from curated), false) as is_latest
    from curated
)
"""


# DuckDB SQL for the staged rows; the later statements extend it.
STAGED_CTE = _staged_cte()

STAGE_FLIGHTS_SQL = STAGED_CTE + "select * from staged"
