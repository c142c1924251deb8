"""Maintenance of the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import epoch_date
from skyledger.plans.refresh import pending_raw
from skyledger.session import new_load_id
from skyledger.sources.store import Warehouse


def compact_archive(wh: Warehouse) -> DataFrame:
    """Replace the raw archive by its distinct rows in few files; returns one row per snapshot date.

    A poll every ten minutes leaves many small files, and some snapshots are archived twice.
    The new archive is complete before it takes the old one's place, so a failed run loses
    nothing; an archive read in place no longer counts afterwards.  If every load had been
    through a refresh cycle, the new one needs none.
    """
    load = f"compacted-{new_load_id()}"
    before = wh.read("raw")
    finished = not pending_raw(wh)[0]
    if finished:
        wh.append("cycle_log", wh.spark.createDataFrame([(load,)], schemas.CYCLE_LOG), load)
    wh.overwrite("raw", before.select(*schemas.RAW_COLUMNS).distinct(), load)
    date = epoch_date(F.col("snapshot_time")).alias("snapshot_date")
    old = before.groupBy(date).agg(F.count_distinct("snapshot_time").alias("snapshots"), F.count(F.lit(1)).alias("rows_before"))
    new = wh.read("raw").withColumn("_file", F.input_file_name()).groupBy(date)
    new = new.agg(F.count(F.lit(1)).alias("rows_after"), F.count_distinct("_file").alias("files_after")).withColumnRenamed("snapshot_date", "_date")
    return old.join(new, F.col("snapshot_date").eqNullSafe(F.col("_date"))).drop("_date")


# DuckDB SQL stating the same dates, but for the number of files.
COMPACT_ARCHIVE_SQL = """
with dated as (select *, cast(make_timestamp(snapshot_time * 1000000) as date) as snapshot_date from state_vectors)
select snapshot_date, count(distinct snapshot_time) as snapshots, count(*) as rows_before,
    (select count(*) from (select distinct * from dated) as d where d.snapshot_date = dated.snapshot_date) as rows_after
from dated group by snapshot_date
"""
