"""Per-request answers on hand-built requests, against filtering the live rows one request at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import alerts, selection, serving, tracks
from skyledger.operators.cleaning import curate
from skyledger.operators.staging import stage
from skyledger.plans import views
from tests.compare import assert_same_rows
from tests.fixtures import raw_frame

# Made-up dashboard requests: selections of every kind, and typed callsigns with
# case, spaces, quotes and empty text.
REQUESTS = [
    (1, None, None),
    (2, [], "ibe1"),
    (3, ["Spain"], " IBE1"),
    (4, ["Spain", "Spain", "France"], "IBE1 "),
    (5, [None], ""),
    (6, ["spain"], "afr2"),
    (7, ["O'Brien"], "x' or '1'='1"),
    (8, ["United Kingdom", None], "BAW7"),
]


@pytest.fixture(scope="module")
def frames(spark):
    staged = stage(curate(raw_frame(spark))).cache()
    when = dt.datetime(2024, 1, 1, 0, 5)
    requests = spark.createDataFrame([(i, when, cs, c) for i, c, cs in REQUESTS], schemas.REQUESTS)
    return staged, requests


def test_dashboard_matches_one_request_at_a_time(frames):
    staged, requests = frames
    got = {r.request_id: tuple(r)[1:] for r in selection.dashboard_by_selection(requests, serving.current_flights(staged)).collect()}
    assert sorted(got) == [i for i, _, _ in REQUESTS]
    alert_rows = alerts.flight_alerts(staged)
    for rid, countries, _ in REQUESTS:
        current = serving.current_flights(staged, countries)
        counts = tuple(serving.fleet_counts(current).collect()[0])
        mean = serving.mean_airborne_speed(current).collect()[0][0]
        center = tuple(serving.map_center(current).collect()[0])
        n_alerts = alerts.active_alerts(alert_rows, countries).count()
        assert got[rid] == counts + (mean,) + center + (n_alerts,), rid


def test_alerts_profile_and_top_match_one_request_at_a_time(frames):
    staged, requests = frames
    current = serving.current_flights(staged)
    alert_rows = alerts.flight_alerts(staged)
    got_alerts = selection.active_alerts_by_selection(requests, alert_rows).collect()
    got_profile = selection.altitude_profile_by_selection(requests, current).collect()
    got_top = selection.top_countries_by_selection(requests, current).collect()
    exp_alerts, exp_profile, exp_top = [], [], []
    for rid, countries, _ in REQUESTS:
        exp_alerts += [(rid, *r) for r in alerts.active_alerts(alert_rows, countries).collect()]
        exp_profile += [(rid, *r) for r in serving.altitude_profile(serving.current_flights(staged, countries)).collect()]
        top = serving.top_current_countries(serving.current_flights(staged, countries)).collect()
        exp_top += [(rid, k + 1, *r) for k, r in enumerate(top)]
    assert_same_rows(got_alerts, exp_alerts)
    assert_same_rows(got_profile, exp_profile)
    assert_same_rows(got_top, exp_top)
    assert len(got_profile) == 16 * len(REQUESTS)


def test_lookups_match_one_request_at_a_time(frames):
    staged, requests = frames
    stored = tracks.track_points(staged)
    got = selection.trajectory_lookups(requests, stored).collect()
    expected = []
    for rid, _, typed in REQUESTS:
        if typed is not None:
            expected += [(rid, *r) for r in tracks.trajectory(stored, typed).collect()]
    assert_same_rows(got, expected)
    summary = {r.request_id: r.callsign for r in selection.track_summary_lookups(requests, stored).collect()}
    assert summary == {2: "IBE1", 6: "AFR2", 8: "BAW7"}


def test_views_take_bound_parameters(spark, frames):
    staged, _ = frames
    views.register_views(spark, views.derived_views(staged, tracks.track_points(staged)))
    rows = views.run_sql(
        spark, "select count(*) from current_flights where origin_country = :country", country="Spain"
    ).collect()
    assert rows[0][0] == 2
    rows = views.run_sql(spark, "select count(*) from stg_flights where origin_country = :c", c="x' or '1'='1").collect()
    assert rows[0][0] == 0


def test_answers_to_requests_without_countries_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(selection, "REQUESTS_PER_PART", 10)
    requests = spark.range(100).select(F.col("id").alias("request_id"), F.lit(None).cast("array<string>").alias("countries"))
    columns = "callsign string, origin_country string, alert_level string, velocity_kmh double, is_latest boolean"
    alerts = spark.createDataFrame([(f"C{i}", "Spain", "Velocidad inusual", 1300.0, True) for i in range(20)], columns)
    answers = selection.active_alerts_by_selection(requests, alerts)
    sizes = [r["count"] for r in answers.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) > 5 and max(sizes) <= 600
