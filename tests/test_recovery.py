"""Refreshes that fail halfway, files that land late, and options of the live jobs."""

from __future__ import annotations

import os

import pytest

from skyledger import jobs
from skyledger.operators.tracks import track_key_audit
from skyledger.plans import ingest, refresh, stored_tables
from skyledger.sources import tables
from skyledger.sources.store import Warehouse
from skyledger.streaming.curated import start_landing_stream
from skyledger.streaming.landing import landed_files, landed_stream
from tests.conftest import data_folder

MARTS = ("staged", "flight_alerts", "country_traffic", "altitude_buckets", "quarantine")


def contents(wh) -> dict:
    return {name: sorted(map(str, wh.read(name, columns=True).collect())) for name in MARTS}


def fail_once(monkeypatch, module, name):
    """Let a step of the refresh fail when it is first reached."""
    real = getattr(module, name)

    def failing(*args, **kwargs):
        monkeypatch.setattr(module, name, real)
        raise OSError("lost")

    monkeypatch.setattr(module, name, failing)


@pytest.fixture(scope="module")
def complete(spark):
    folder = data_folder("sf0.001")
    wh = jobs.seeded_warehouse(spark, folder, "complete")
    refresh.refresh_cycle(wh, tables.read_landed_payloads(spark, folder))
    return contents(wh)


@pytest.mark.parametrize("module, step", [(ingest, "decode_states"), (refresh, "refresh_staging"), (refresh, "refresh_marts"), (refresh, "remember_latest")])
@pytest.mark.parametrize("archive_first", [False, True])
def test_a_repeated_cycle_repairs_a_failed_one(spark, monkeypatch, complete, module, step, archive_first):
    folder = data_folder("sf0.001")
    landed = tables.read_landed_payloads(spark, folder)
    wh = jobs.seeded_warehouse(spark, folder, "recovery")
    if archive_first:
        refresh.refresh_cycle(wh, landed.limit(0))
    fail_once(monkeypatch, module, step)
    with pytest.raises(OSError):
        refresh.refresh_cycle(wh, landed)
    refresh.refresh_cycle(wh, landed)
    assert contents(wh) == complete


def test_files_landed_weeks_late_are_read(spark, tmp_path):
    landing, seen = tmp_path / "landing", str(tmp_path / "seen")
    landing.mkdir()

    def land(name: str, days_old: int) -> None:
        (landing / name).write_text("{}")
        modified = 1_800_000_000 - 86_400 * days_old
        os.utime(landing / name, (modified, modified))

    for name, days_old in (("new.json", 0), ("late.json", 40)):
        land(name, days_old)
        query = landed_stream(spark, str(landing)).writeStream.format("parquet").option("path", seen)
        query.option("checkpointLocation", str(tmp_path / "log")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.file_name for r in spark.read.parquet(seen).collect()) == ["late.json", "new.json"]


@pytest.mark.parametrize("order", [("refresh", "stream"), ("stream", "refresh"), ("stream", "refresh", "stream")])
def test_refresh_and_stream_share_a_warehouse(spark, tmp_path, order):
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = spark.read.parquet(f"{data_folder('sf0.001')}/landed_payloads.parquet").dropDuplicates(["file_name"]).collect()
    for row in rows[:12]:
        (landing / row.file_name.replace("/", "-")).write_text(row.body)
    tables_ = ("curated", "staged", "flight_alerts", "country_traffic", "quarantine")

    def counts(wh) -> dict:
        return {name: wh.read(name).count() for name in tables_}

    alone = Warehouse(spark, str(tmp_path / "alone"))
    refresh.refresh_cycle(alone, landed_files(spark, str(landing)))
    shared = Warehouse(spark, str(tmp_path / "shared"))
    for n, step in enumerate(order):
        if step == "refresh":
            refresh.refresh_cycle(shared, landed_files(spark, str(landing)))
        else:
            stream = landed_stream(spark, str(landing))
            start_landing_stream(stream, shared, str(tmp_path / f"log{n}"), marts=True, trigger={"availableNow": True}).awaitTermination()
        assert counts(shared) == counts(alone)


def test_live_jobs_take_countries(spark):
    folder = data_folder("sf0.001")
    country = jobs.current_flights(spark, folder).where("origin_country is not null").first().origin_country
    chosen = jobs.current_flights(spark, folder, [country])
    assert {r.origin_country for r in chosen.collect()} == {country}
    assert jobs.fleet_counts(spark, folder, [country]).first()[0] == chosen.count()


def test_a_repair_of_track_keys_is_final_and_survives_a_failure(spark, monkeypatch):
    folder = data_folder("odd")
    wh = jobs.seeded_warehouse(spark, folder, "repair", raw=False)
    stored = wh.read("tracks", columns=True)
    timeless = stored.where("time_position is null").count()
    points = stored.where("time_position is not null").select("icao24", "time_position").distinct().count()
    real = wh.overwrite

    def failing(name, *args):
        if name == "tracks":
            raise OSError("lost")
        real(name, *args)

    monkeypatch.setattr(wh, "overwrite", failing)
    with pytest.raises(OSError):
        stored_tables.repair_tracks(wh)
    monkeypatch.setattr(wh, "overwrite", real)
    repaired = sorted(map(str, stored_tables.repair_tracks(wh).collect()))
    assert len(repaired) == points
    assert track_key_audit(wh.read("tracks")).isEmpty()
    assert sorted(map(str, stored_tables.repair_tracks(wh).collect())) == repaired
    assert wh.read("unkeyed_tracks").count() == timeless
