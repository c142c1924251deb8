"""Jobs over many rows move them between tasks no more often than they need to."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import curation, refresh, track_loads
from skyledger.session import scratch_folder
from skyledger.sources import store
from skyledger.sources.store import Warehouse
from tests.fixtures import raw_frame
from tests.test_plans import plan


@pytest.fixture(scope="module")
def moves(spark):
    """How often a first refresh cycle moves rows for each table that it writes."""
    found, write = {}, DataFrameWriter.parquet

    def counted(self, path, *args, **kwargs):
        tree = plan(self._df).split("\n\n")[0].split("Subqueries")[0]
        found[re.sub(r"/version=.*", "", path).rsplit("/", 1)[-1]] = len(re.findall(r"Exchange \(", tree)) - tree.count("BroadcastExchange (")
        return write(self, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", counted)
        wh = Warehouse(spark, scratch_folder(spark, "t-moves"), {"raw": raw_frame(spark)})
        refresh.refresh_cycle(wh, spark.createDataFrame([], schemas.LANDED))
    return found


def test_curated_rows_are_moved_once(moves):
    assert moves["curated"] == 1


def test_staged_rows_and_alerts_are_written_where_they_are_read(moves):
    assert moves["staged"] == moves["flight_alerts"] == 0


def test_new_points_are_not_stored_twice(moves):
    assert "points" not in moves and moves["tracks"] <= 3


def test_new_points_are_moved_once(moves):
    assert moves["tracks"] == 1


def test_rows_are_sorted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(store, "PART_ROWS", 100)
    raw = spark.range(2000).selectExpr("cast(id as string) as icao24", "1.0D as longitude", "2.0D as latitude", "1778025600 + id as snapshot_time")
    raw = raw.select(*[c if c in raw.columns else F.lit(None).cast(schemas.RAW[c].dataType).alias(c) for c in schemas.RAW_COLUMNS])
    sizes = curation.curated_by_time(raw).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2000 and max(r["count"] for r in sizes) <= 200


def test_tables_are_written_from_small_parts(spark, monkeypatch):
    name, seen, write = "spark.sql.files.maxPartitionBytes", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(name)), write(self, *a, **k))[1])
    wh = Warehouse(spark, scratch_folder(spark, "t-parts"), {"raw": raw_frame(spark)})
    curation.curate_dates(wh)
    curation.refresh_staging(wh)
    assert store.SCAN_BYTES in seen and spark.conf.get(name) == before


def test_points_of_staged_rows_leave_out_stored_keys_only(spark):
    """Made-up rows: a stored key, the same key as a decimal number, an aircraft with '_' in its name, rows without aircraft."""
    stored = [("a_1", "a"), ("b_2.0", "b"), ("x_y_3", "x_y"), (None, "c")]
    history = spark.createDataFrame(stored, "track_id string, icao24 string")
    history = history.select(*[c if c in history.columns else F.lit(None).cast(schemas.TRACKS[c].dataType).alias(c) for c in schemas.TRACK_COLUMNS])
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 2), ("x_y", 3), ("c", 4), (None, 5), (None, 6), ("d", None)]
    staged = spark.createDataFrame(rows, "icao24 string, time_position bigint").withColumn("callsign", F.lit("IBE1"))
    staged = staged.select(*[c if c in staged.columns else F.lit(None).cast(schemas.STAGED[c].dataType).alias(c) for c in schemas.STAGED_COLUMNS])
    wh = Warehouse(spark, scratch_folder(spark, "t-keys"), {"tracks": history})
    track_loads.append_staged(wh, staged, "one", {date(1970, 1, 1)})
    assert sorted(str(r.track_id) for r in wh.load("tracks", "one").collect()) == ["None", "a_2", "b_2", "c_4"]
    track_loads.append_staged(wh, staged, "one", {date(1970, 1, 1)})
    assert wh.load("tracks", "one").count() == 4
