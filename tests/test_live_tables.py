"""Tables that are rewritten while others read them, and loads that read only what they need."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import epoch_date
from skyledger.operators.cleaning import curate
from skyledger.operators.staging import stage, with_speed_kmh
from skyledger.operators.tracks import track_points
from skyledger.plans import archive, ingest, refresh, sql_reports, track_loads
from skyledger.session import scratch_folder
from skyledger.sources.store import Warehouse
from skyledger.streaming.curated import BatchWriter
from tests.compare import assert_same_rows
from tests.fixtures import GOLDEN, T1, raw_frame
from tests.test_plans import plan

DAY = 86400


def warehouse(spark, purpose, bases=None):
    return Warehouse(spark, scratch_folder(spark, purpose), bases)


def days_later(rows, days):
    return [(s + days * DAY, i, c, k, None if t is None else t + days * DAY, *rest) for s, i, c, k, t, *rest in rows]


def body(time, states):
    return f'{{"time": {time}, "states": {states}}}'


def landed(spark, *files):
    return spark.createDataFrame([(name, dt.datetime.fromtimestamp(at), text) for name, at, text in files], schemas.LANDED)


def test_readers_see_the_old_tables_until_all_new_ones_are_written(spark, monkeypatch):
    no_files = spark.createDataFrame([], schemas.LANDED)
    wh = warehouse(spark, "t-live")
    ingest.import_raw(wh, raw_frame(spark, GOLDEN), "a")
    refresh.refresh_cycle(wh, no_files)
    reader = Warehouse(spark, wh.root)
    before = {n: reader.read(n, columns=True).collect() for n in ("curated", "staged", "country_traffic")}
    ingest.import_raw(wh, raw_frame(spark, days_later(GOLDEN, 1)), "b")
    monkeypatch.setattr(refresh, "altitude_buckets_from_sums", lambda sums: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_cycle(wh, no_files)
    monkeypatch.undo()
    fresh_reader = Warehouse(spark, wh.root)
    for name, rows in before.items():
        assert_same_rows(fresh_reader.read(name, columns=True).collect(), rows)
    old_day = wh.versions("staged")
    refresh.refresh_cycle(wh, no_files)
    assert_same_rows(reader.read("staged", columns=True).collect(), before["staged"])
    reader.reload()
    assert reader.read("staged").count() == 2 * len(before["staged"])
    # The newest second moved to the second day, and the first day's files are still the old ones.
    assert reader.read("staged").filter("is_latest").select("snapshot_date").distinct().count() == 1
    assert old_day.items() <= wh.versions("staged").items()
    # One version was replaced, and one was written by the refresh that failed.
    assert wh.stale_versions("latest").count() == 2


def test_second_refresh_parses_nothing(spark):
    wh = warehouse(spark, "t-manifest")
    files = landed(spark, ("a.json", T1, body(T1, "[]")), ("b.json", T1, "{"), ("b.json", T1, "{"))
    ingest.ingest_payloads(wh, files)
    assert wh.read("ingest_log").count() == 2 and wh.read("quarantine").count() == 1
    assert ingest.unhandled_files(wh, files).isEmpty()
    assert ingest.unhandled_files(wh, files.union(landed(spark, ("c.json", T1, "{}")))).count() == 1


def test_a_load_reads_the_keys_of_its_own_days(spark):
    days = [track_points(with_speed_kmh(curate(raw_frame(spark, days_later(GOLDEN, k))))) for k in range(3)]
    history = warehouse(spark, "t-history").spool(days[0].union(days[1]), "history")
    wh = warehouse(spark, "t-keys", {"tracks": history})
    assert track_loads.append_tracks(wh, days[1].union(days[2])).count() == days[2].count()
    dates = {r[0] for r in days[2].select(epoch_date(F.col("time_position"))).distinct().collect()}
    assert "_spool/history" not in plan(track_loads.stored_keys(wh, dates))
    assert wh.versions("track_keys") and track_loads.stored_keys(wh, dates).count() == days[2].count()


@pytest.mark.parametrize("first", ["a.json", "b.json"])
def test_a_point_comes_from_the_file_received_first(spark, first):
    """Both files land at the same second, and reach the stream in either order; "a.json" goes first by name."""
    def state(speed):
        return f'["abc123", "IBE1", "Spain", {T1}, {T1}, 1.0, 2.0, 900.0, false, {speed}, 0, 0, null, 900.0, "1", false, 0]'

    files = {"a.json": ("a.json", T1, body(T1, f"[{state(10.0)}]")), "b.json": ("b.json", T1, body(T1 + 600, f"[{state(20.0)}]"))}
    wh = warehouse(spark, "t-ties")
    write = BatchWriter(wh, tracks=wh)
    order = [first, *sorted(set(files) - {first})]
    for epoch, name in [*enumerate(order), (1, order[1])]:
        write(landed(spark, files[name]), epoch)
    assert [r.velocity_kmh for r in wh.read("tracks").collect()] == [36.0]
    assert wh.read("curated").count() == 2


def test_compaction_keeps_every_distinct_row_and_needs_no_new_cycle(spark):
    no_files = spark.createDataFrame([], schemas.LANDED)
    wh = warehouse(spark, "t-compact")
    for load, rows in enumerate((GOLDEN, GOLDEN[:4], days_later(GOLDEN, 1))):
        ingest.import_raw(wh, raw_frame(spark, rows), f"load{load}")
    refresh.refresh_cycle(wh, no_files)
    curated = wh.read("curated", columns=True).collect()
    first = sorted(archive.compact_archive(wh).collect())
    assert [tuple(r)[1:] for r in first] == [(2, 15, 11, 1), (2, 11, 11, 1)]
    assert [(r.rows_before, r.rows_after) for r in archive.compact_archive(wh).collect()] == [(11, 11)] * 2
    assert refresh.pending_raw(wh) == (set(), set())
    refresh.refresh_cycle(wh, no_files)
    assert_same_rows(wh.read("curated", columns=True).collect(), curated)


def test_a_failing_report_stops_no_other(spark):
    wh = warehouse(spark, "t-reports")
    ingest.import_raw(wh, raw_frame(spark, GOLDEN))
    refresh.refresh_cycle(wh, spark.createDataFrame([], schemas.LANDED))
    asked = {
        "typo": "select nothing from stg_flights",
        "late": "select raise_error(callsign) from stg_flights",
        "none": "select * from stg_flights where false",
        "fine": "select icao24 as a, count(*) as a, max(on_ground) as g from stg_flights group by 1 order by 1 desc limit 2",
    }
    got = {}
    for report, *cell in sql_reports.sql_reports(wh, asked).collect():
        got.setdefault(report, []).append(tuple(cell))
    assert [c[:2] for c in got["typo"] + got["late"]] == [(0, "error")] * 2 and all(c[2] for c in got["typo"] + got["late"])
    assert got["none"] == [(0, "empty", None, None)]
    assert got["fine"] == [(1, "a", "a00008", None), (1, "a", None, 1.0), (1, "g", "false", None), (2, "a", "a00007", None), (2, "a", None, 1.0), (2, "g", "false", None)]


def test_a_step_of_a_replay_reads_the_stored_keys_of_its_own_minutes_only(spark, monkeypatch):
    history = spark.createDataFrame([(f"a{i}_{T1 + i * 600}",) for i in range(100)] + [(f"f_{T1 + 600}.0",), (None,), ("old",)], "track_id string")
    wh = Warehouse(spark, scratch_folder(spark, "t-minutes"), {"tracks": history})
    read, stored_keys = [], track_loads.stored_keys

    def counted(*args):
        keys = stored_keys(*args)
        read.append(keys.count())
        return keys

    monkeypatch.setattr(track_loads, "stored_keys", counted)
    staged = stage(curate(raw_frame(spark)))
    assert track_loads.replay_track_loads(wh, staged).count() == track_points(staged).count()
    # The first step finds one old key of its second; the next one finds two more, and the three points of the first step.
    assert read == [1, 6]
    assert track_loads.replay_track_loads(wh, staged).isEmpty()
