"""The country-traffic and altitude-bucket marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import band

BUCKET_WIDTH_M = 2000


TRAFFIC_KEYS = ["origin_country", "on_ground", "is_latest"]


def country_traffic(staged: DataFrame) -> DataFrame:
    """Staged rows per (country, ground flag, newest flag) and the group count per country.

    country_total_weight counts groups, not flights: the window runs over the
    grouped rows (at most six per country), so it never sees the raw volume.
    """
    return _weighted(staged.groupBy(*TRAFFIC_KEYS).agg(F.count(F.lit(1)).alias("num_flights")))


def ground_counts(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows per (country, ground flag) and extra keys, whatever second is the newest."""
    return staged.groupBy(*by, "origin_country", "on_ground").agg(F.count(F.lit(1)).alias("num_flights"))


def country_traffic_from_counts(counts: DataFrame, latest: DataFrame) -> DataFrame:
    """country_traffic from the counts of all rows and those of the newest second's rows.

    The newest second's rows are taken off the other rows of their country and ground flag,
    so the counts of older dates never change when a newer second arrives.
    """
    def flagged(rows: DataFrame, newest: bool, sign: int) -> DataFrame:
        return rows.select("origin_country", "on_ground", F.lit(newest).alias("is_latest"), (F.col("num_flights") * sign).alias("n"))

    parts = flagged(counts, False, 1).union(flagged(latest, False, -1)).union(flagged(latest, True, 1))
    total = parts.groupBy(*TRAFFIC_KEYS).agg(F.sum("n").cast("bigint").alias("num_flights"))
    return _weighted(total.filter(F.col("num_flights") > 0))


def _weighted(grouped: DataFrame) -> DataFrame:
    per_country = Window.partitionBy("origin_country")
    return in_traffic_order(grouped.withColumn("country_total_weight", F.count(F.lit(1)).over(per_country)))


def in_traffic_order(traffic: DataFrame) -> DataFrame:
    """Countries with most groups first."""
    return traffic.orderBy(
        F.desc_nulls_last("country_total_weight"),
        F.asc_nulls_last("origin_country"),
        F.desc_nulls_last("on_ground"),
        F.asc_nulls_last("is_latest"),
    )


def bucket_sums(staged: DataFrame, width: int = BUCKET_WIDTH_M, by: tuple[str, ...] = ()) -> DataFrame:
    """Per altitude band (and extra keys): rows, and sum and count of non-NULL km/h."""
    return (
        staged.filter(F.col("baro_altitude").isNotNull())
        .groupBy(*by, band(F.col("baro_altitude"), width).alias("altitude_range"))
        .agg(
            F.count(F.lit(1)).alias("aircraft_count"),
            F.sum("velocity_kmh").alias("kmh_sum"),
            F.count("velocity_kmh").alias("kmh_count"),
        )
    )


def altitude_buckets_from_sums(sums: DataFrame) -> DataFrame:
    """altitude_buckets from partial sums (e.g. per day); the mean is sum over count."""
    total = sums.groupBy("altitude_range").agg(
        F.sum("aircraft_count").cast("bigint").alias("aircraft_count"),
        F.sum("kmh_sum").alias("kmh_sum"),
        F.sum("kmh_count").alias("kmh_count"),
    )
    return total.select(
        "altitude_range",
        "aircraft_count",
        F.when(F.col("kmh_count") > 0, F.col("kmh_sum") / F.col("kmh_count")).alias("avg_velocity_in_range"),
    ).orderBy("altitude_range")


def altitude_buckets(staged: DataFrame, width: int = BUCKET_WIDTH_M) -> DataFrame:
    """Observations and mean km/h per altitude band over all history; NULL altitude left out."""
    return (
        staged.filter(F.col("baro_altitude").isNotNull())
        .groupBy(band(F.col("baro_altitude"), width).alias("altitude_range"))
        .agg(
            F.count(F.lit(1)).alias("aircraft_count"),
            F.avg("velocity_kmh").alias("avg_velocity_in_range"),
        )
        .orderBy("altitude_range")
    )


def _sql(body: str) -> str:
    from skyledger.operators.staging import STAGED_CTE

    return STAGED_CTE + body


# DuckDB SQL stating the results of the two marts.
COUNTRY_TRAFFIC_SQL = _sql("""
select origin_country, on_ground, is_latest, count(*) as num_flights,
    count(*) over (partition by origin_country) as country_total_weight
from staged
group by origin_country, on_ground, is_latest
order by country_total_weight desc nulls last, origin_country asc nulls last,
    on_ground desc nulls last, is_latest asc nulls last
""")

ALTITUDE_BUCKETS_SQL = _sql("""
select cast(floor(baro_altitude / 2000) * 2000 as bigint) as altitude_range,
    count(*) as aircraft_count, avg(velocity_kmh) as avg_velocity_in_range
from staged where baro_altitude is not null
group by 1 order by 1
""")
