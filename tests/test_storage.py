"""Storage jobs: reruns add nothing, loads read back whole, replays equal one batch load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators.cleaning import curate
from skyledger.operators.staging import stage
from skyledger.operators.tracks import NEW_TRACK_POINTS_SQL, track_points
from skyledger.plans import curation, ingest, refresh, track_loads
from skyledger.session import scratch_folder
from skyledger.sources import tables
from skyledger.sources.store import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_folder, duck
from tests.fixtures import GOLDEN, raw_frame

FOLDER = "sf0.001"


def fresh(spark, purpose):
    return Warehouse(spark, scratch_folder(spark, purpose))


def test_append_tracks_equals_anti_join_and_is_idempotent(spark):
    where = data_folder(FOLDER)
    wh = fresh(spark, "t-tracks")
    history = tables.read_track_history(spark, where)
    track_loads.import_tracks(wh, history)
    points = track_points(jobs.staged_rows(spark, where))
    appended = track_loads.append_tracks(wh, points)
    expected = duck(where).execute(NEW_TRACK_POINTS_SQL).fetchall()
    assert_same_rows(appended.collect(), expected)
    assert_same_rows(
        wh.read("tracks", columns=True).filter(F.col("track_id").isNull() | F.lit(True)).collect(),
        history.collect() + appended.collect(),
    )
    assert track_loads.append_tracks(wh, points).count() == 0
    assert wh.read("tracks").count() == history.count() + len(expected)


def test_first_load_stores_all_points(spark):
    wh = fresh(spark, "t-first")
    points = track_points(stage(curate(raw_frame(spark))))
    assert track_loads.append_tracks(wh, points).count() == points.count() == 7


def test_replay_equals_one_batch_load(spark):
    staged = stage(curate(raw_frame(spark)))
    batch = fresh(spark, "t-batch")
    replay = fresh(spark, "t-replay")
    expected = track_loads.append_tracks(batch, track_points(staged)).collect()
    got = track_loads.replay_track_loads(replay, staged)
    assert_same_rows(got.collect(), expected)
    files = replay.spark.read.parquet(replay.path("tracks")).select(F.input_file_name()).distinct().count()
    assert files >= 2
    # The later snapshot repeats a key of the first; the first snapshot's row is kept.
    dlh = [r for r in got.collect() if r.icao24 == "a00003"]
    assert len(dlh) == 1 and dlh[0].baro_altitude == 400.0
    assert track_loads.replay_track_loads(replay, staged).count() == 0


def test_curation_replaces_only_the_dates_it_rewrites(spark):
    wh = fresh(spark, "t-curate")
    day1 = [r for r in GOLDEN]
    later = [(s + 86400, i, c, k, None if t is None else t + 86400, lo, la, a, g, v)
             for s, i, c, k, t, lo, la, a, g, v in GOLDEN[:3]]
    ingest.import_raw(wh, raw_frame(spark, day1 + later))
    curation.curate_dates(wh)
    assert wh.read("curated").count() == 10 + 3
    (first_day,) = {r[0] for r in wh.read("curated").filter(F.col("snapshot_date") < "2024-01-02")
                    .select("snapshot_date").distinct().collect()}
    curation.curate_dates(wh, {first_day})
    assert wh.read("curated").count() == 13
    assert wh.dates("curated") == wh.dates("raw")


@pytest.mark.parametrize("name", ["curate_flights", "stage_flights"])
def test_stored_curation_equals_lazy(spark, name):
    where = data_folder(FOLDER)
    lazy = curate(tables.read_state_vectors(spark, where))
    if name == "stage_flights":
        lazy = stage(lazy)
    stored = getattr(jobs, name)(spark, where)
    assert stored.columns == lazy.columns
    assert_same_rows(stored.collect(), lazy.collect())


def test_incremental_refresh_equals_full_rebuild(spark):
    """A later load that moves the newest second re-flags old rows; marts follow."""
    from skyledger import schemas as sc
    from skyledger.operators import alerts, marts

    wh = fresh(spark, "t-incremental")
    first = [r for r in GOLDEN if r[0] == GOLDEN[0][0]]
    second = [r for r in GOLDEN if r[0] != GOLDEN[0][0]]
    later_day = [(s + 86400, i, c, k, None if t is None else t + 86400, lo, la, a, g, v)
                 for s, i, c, k, t, lo, la, a, g, v in second[:2]]
    no_files = spark.createDataFrame([], sc.LANDED)
    for load, rows in (("a", first), ("b", second), ("c", later_day)):
        ingest.import_raw(wh, raw_frame(spark, rows), load)
        refresh.refresh_cycle(wh, no_files)
        everything = stage(curate(raw_frame(spark, [r for ld, rs in (("a", first), ("b", second), ("c", later_day))
                                                    if ld <= load for r in rs])))
        assert_same_rows(wh.read("staged", columns=True).collect(), everything.collect())
        assert_same_rows(wh.read("flight_alerts", columns=True).collect(), alerts.flight_alerts(everything).collect())
        assert_same_rows(wh.read("country_traffic", columns=True).collect(),
                         marts.country_traffic(everything).collect())
        assert_same_rows(wh.read("altitude_buckets", columns=True).collect(),
                         marts.altitude_buckets(everything).collect())
    expected_points = track_points(everything)
    assert_same_rows(wh.read("tracks", columns=True).collect(), expected_points.collect())
