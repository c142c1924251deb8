"""Physical plans: built-in expressions only, pushed-down filters, no single-partition windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from skyledger import jobs
from skyledger.operators import tracks
from skyledger.sources import tables
from tests.conftest import data_folder

FOLDER = "sf0.001"


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_newest_second_is_a_pruned_subquery(spark):
    text = plan(jobs.staged_rows(spark, data_folder(FOLDER)))
    assert "Window" not in text
    assert "Subquery" in text
    assert re.search(r"ReadSchema: struct<time_position:bigint,longitude:double,latitude:double>", text)


def test_callsign_filter_reaches_the_scan(spark):
    history = tables.read_track_history(spark, data_folder(FOLDER))
    text = plan(tracks.trajectory(history, "ibe1"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(callsign,IBE1\)", text)


def test_first_point_per_key_limits_before_the_shuffle(spark):
    text = plan(jobs.track_points(spark, data_folder(FOLDER)))
    assert text.count("WindowGroupLimit") >= 2
