"""Read the input tables of a data folder with explicit schemas.

A data folder holds one Parquet dataset per table, named `<table>.parquet`:
`state_vectors` (the raw archive), `landed_payloads` (JSON snapshots as landed),
`track_history` (stored trajectory points) and `track_requests` (dashboard lookups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_state_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The raw archive: one row per aircraft per snapshot, before cleaning."""
    return spark.read.schema(schemas.RAW).parquet(table_path(folder, "state_vectors"))


def read_landed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed JSON snapshot files, one row per landed copy."""
    return spark.read.schema(schemas.LANDED).parquet(table_path(folder, "landed_payloads"))


def read_track_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trajectory points stored by earlier incremental loads."""
    return spark.read.schema(schemas.TRACKS).parquet(table_path(folder, "track_history"))


def read_track_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard lookups: a typed callsign and a country selection."""
    return spark.read.schema(schemas.REQUESTS).parquet(table_path(folder, "track_requests"))
