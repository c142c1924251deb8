"""Intermediate tables on the cluster's shared storage, which outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.session import scratch_folder


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table once under spark.checkpoint.dir and go on from the written copy."""
    folder = scratch_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
