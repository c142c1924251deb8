"""Expose the input tables and the marts by fixed names for callers' own SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.alerts import flight_alerts
from skyledger.operators.marts import altitude_buckets, country_traffic
from skyledger.operators.serving import current_flights
from skyledger.sources.store import Warehouse


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name; returns the names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def warehouse_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored tables of a warehouse under their view names."""
    staged = wh.read("staged", columns=True)
    return {
        "curated_flights": wh.read("curated", columns=True),
        "stg_flights": staged,
        "fct_flight_alerts": wh.read("flight_alerts", columns=True),
        "fct_country_traffic": wh.read("country_traffic", columns=True),
        "fct_altitude_buckets": wh.read("altitude_buckets", columns=True),
        "fct_flight_tracks": wh.read("tracks", columns=True),
        "current_flights": current_flights(staged),
    }


def derived_views(staged: DataFrame, tracks: DataFrame) -> dict[str, DataFrame]:
    """Staging, marts and trajectories worked out from staged rows, without a warehouse, under the same view names."""
    return {
        "stg_flights": staged,
        "fct_flight_alerts": flight_alerts(staged),
        "fct_country_traffic": country_traffic(staged),
        "fct_altitude_buckets": altitude_buckets(staged),
        "fct_flight_tracks": tracks,
        "current_flights": current_flights(staged),
    }


def run_sql(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run caller SQL over the registered views; values are bound as named parameters."""
    return spark.sql(query, args=params or None)
