"""Operators on the hand-built two-snapshot archive, against hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators import alerts, marts, reports, serving, tracks
from skyledger.operators.cleaning import curate
from skyledger.operators.staging import stage
from tests.compare import assert_same_rows
from tests.fixtures import raw_frame


@pytest.fixture(scope="module")
def staged(spark):
    return stage(curate(raw_frame(spark))).cache()


def by_icao(df):
    return {r["icao24"]: r for r in df.collect()}


def test_curate(spark):
    rows = by_icao(curate(raw_frame(spark)))
    got = curate(raw_frame(spark)).collect()
    assert len(got) == 10 and "a00004" not in rows
    alt = {(r.icao24, r.extracted_at.minute): r.baro_altitude for r in got}
    vel = {(r.icao24, r.extracted_at.minute): r.velocity for r in got}
    assert alt[("a00002", 0)] == 0.0 and alt[("a00002", 10)] == 0.0
    assert alt[("a00005", 10)] == 22000.0 and alt[("a00006", 10)] is None
    assert vel[("a00002", 0)] == 0.0 and vel[("a00002", 10)] == 5.0
    assert {r.callsign for r in got if r.icao24 == "a00006"} == {""}
    assert {r.callsign for r in got if r.icao24 == "a00005"} == {None}


def test_exact_repeats_count_once(spark):
    raw = raw_frame(spark)
    assert curate(raw.unionByName(raw)).count() == 10


def test_latest_flag(staged):
    latest = {(r.icao24, r.time_position) for r in staged.filter("is_latest").collect()}
    assert {i for i, _ in latest} == {"a00001", "a00002", "a00005", "a00006"}


def test_alert_labels(staged):
    got = {(r.callsign, r.alert_level) for r in alerts.flight_alerts(staged).collect()}
    assert ("DLH3", "Descenso a alta velocidad 400.0 m - 540.0 km/h") in got
    assert ("IBE1", "Altitud técnica extrema 13001.0 m") in got
    assert (None, "Posible Error de sensor 1620.0 km/h") in got
    assert ("", "Velocidad inusual 1260.0 km/h") in got
    normal = [c for c, lvl in got if lvl == "Normal"]
    assert sorted(normal) == ["BAW7", "DLH3", "IBE1", "IBE8"]


def test_active_alerts(staged):
    got = alerts.active_alerts(alerts.flight_alerts(staged)).collect()
    assert sorted(str(r.callsign) for r in got) == ["", "IBE1", "None"]
    assert alerts.active_alerts(alerts.flight_alerts(staged), ["Spain"]).count() == 2
    assert alerts.active_alerts(alerts.flight_alerts(staged), ["spain", "O'Brien"]).count() == 0


def test_country_traffic(staged):
    expected = [
        ("France", True, False, 1, 2), ("France", True, True, 1, 2), ("Spain", False, False, 2, 2),
        ("Spain", False, True, 2, 2), ("Germany", False, False, 2, 1), ("United Kingdom", False, False, 1, 1),
        (None, False, True, 1, 1),
    ]
    assert_same_rows(marts.country_traffic(staged).collect(), expected, ordered=True)


def test_altitude_buckets(staged):
    expected = [(0, 4, 252.0), (2000, 1, 360.0), (10000, 1, 900.0), (12000, 2, 900.0), (22000, 1, 1620.0)]
    assert_same_rows(marts.altitude_buckets(staged).collect(), expected, ordered=True)


def test_serving(staged):
    current = serving.current_flights(staged)
    assert [r.origin_country for r in serving.country_options(staged).collect()] == [
        "France", "Germany", "Spain", "United Kingdom"
    ]
    kpis = serving.fleet_kpis(current).collect()[0]
    assert (kpis.active, kpis.airborne, kpis.on_ground, kpis.mean_kmh) == (4, 3, 1, 1260.0)
    assert kpis.last_position_at == dt.datetime(2024, 1, 1, 0, 10)
    center = serving.map_center(current).collect()[0]
    assert (center.center_latitude, center.center_longitude) == (43.125, 0.25)
    profile = {r.alt_low: r.aircraft for r in serving.altitude_profile(current).collect()}
    assert len(profile) == 16 and profile[0] == 1 and profile[13000] == 1 and sum(profile.values()) == 2
    assert [tuple(r) for r in serving.top_current_countries(current).collect()] == [("Spain", 2), ("France", 1)]


def test_empty_live_view(staged):
    empty = serving.current_flights(staged, ["Atlantis"])
    kpis = serving.fleet_kpis(empty).collect()[0]
    assert tuple(kpis) == (0, 0, 0, 0.0, None)
    assert tuple(serving.map_center(empty).collect()[0]) == (40.0, -3.0)
    assert [r.aircraft for r in serving.altitude_profile(empty).collect()] == [0] * 16


def test_reports(staged):
    expected = [(0, 5), (10000, 3), (20000, 1), (None, 1)]
    assert_same_rows(reports.altitude_density(staged).collect(), expected, ordered=True)
    expected = [("Spain", 4), ("France", 2), ("Germany", 2), ("United Kingdom", 1), (None, 1)]
    assert_same_rows(reports.top_countries(staged).collect(), expected, ordered=True)


def test_track_points_and_views(spark, staged):
    points = tracks.track_points(staged)
    keys = {r.track_id for r in points.collect()}
    assert len(keys) == 7 and all("_" in k and "." not in k for k in keys)
    stored = tracks.with_new_points(spark.createDataFrame([], points.schema), points)
    summary = {r.callsign: r for r in tracks.track_summary(stored).collect()}
    assert (summary["IBE1"].points, summary["IBE1"].last_altitude, summary["IBE1"].last_speed_kmh) == (2, 13000, 900.0)
    center = {r.callsign: r for r in tracks.track_center(stored).collect()}["IBE1"]
    assert (center.center_latitude, center.center_longitude) == (41.0, -3.0)
    path = {r.callsign: r.path for r in tracks.track_paths(stored).collect()}["IBE1"]
    assert path == [[-3.5, 40.5], [-2.5, 41.5]]
    last = {r.callsign: r for r in tracks.track_last_position(stored).collect()}["IBE1"]
    assert last.latitude == 41.5 and last.baro_altitude == 13000.5
    assert "" not in summary
    assert tracks.trajectory(stored, "ibe1").count() == 2
    assert tracks.trajectory(stored, " ibe1").count() == 0
    assert tracks.trajectory(stored, "").count() == 0
