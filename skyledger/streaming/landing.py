"""The landing folder as a streaming source.

Each landed file is one JSON payload, read whole (`wholetext`), so a file is
always processed inside one micro-batch.  Files are picked up oldest first by
modification time, i.e. in landing order, and however late they are.  A path
already processed is never read again, so a file landed twice counts once, across
restarts too (the source's log lives in the query checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _landed_columns(df: DataFrame, landing: str) -> DataFrame:
    root = landing.rstrip("/").rsplit("/", 1)[-1]
    return df.select(
        F.substring_index(F.col("_metadata.file_path"), f"/{root}/", -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


# By default the source skips files a week older than the newest one, and forgets their paths.
MAX_FILE_AGE = "36500d"


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed files: file_name (relative to `landing`), received_at, body."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _landed_columns(reader.load(landing), landing)


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder read once in batch, in the same shape as the stream."""
    reader = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    return _landed_columns(reader.load(landing), landing)
