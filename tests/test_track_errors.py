"""Position errors: the largest agreeing set of points, against a search of all subsets.  Positions are made up."""

from __future__ import annotations

from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from skyledger import schemas
from skyledger.operators.track_errors import agreeing_points
from skyledger.plans.track_loads import clean_tracks
from skyledger.session import scratch_folder
from skyledger.sources.store import Warehouse


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(radians, p)) for p in (a, b)]
    return 2 * 6371 * asin(min(1, sqrt(sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((lp - lo) / 2) ** 2)))


def plain(times, places, max_kmh):
    for size in range(len(times), 0, -1):
        for chosen in combinations(range(len(times)), size):
            if all(km(places[i], places[j]) <= (times[j] - times[i]) * max_kmh / 3600 for i, j in combinations(chosen, 2)):
                return [k in chosen for k in range(len(times))]
    return []


@pytest.mark.parametrize("seed", range(40))
def test_equals_search_of_all_subsets(seed):
    draw = np.random.RandomState(seed)
    times = np.cumsum(draw.randint(1, 900, 9))
    places = np.cumsum(draw.normal(0, 0.6, (9, 2)), axis=0) + draw.choice([0, 3, 9], (9, 1), p=[0.7, 0.15, 0.15])
    assert agreeing_points(times, places[:, 0], places[:, 1], 900.0).tolist() == plain(times, places.tolist(), 900.0)


def test_long_flight_and_stored_tables(spark):
    rows = [(f"a_{k}", "a", "IBE1", None, 40 + k / 100 + 30 * (k % 97 == 5), 2.0, 1000.0, 800.0, 60 * k) for k in range(5000)]
    rows += [("b_0", "b", "", None, float("nan"), 2.0, None, None, 0), (None, "b", "", None, 1.0, 2.0, None, None, None)]
    tracks = spark.createDataFrame(rows, schemas.TRACKS).repartition(4)
    wh = Warehouse(spark, scratch_folder(spark, "t-errors"))
    marked = clean_tracks(wh, tracks)
    assert sorted(r.time_position // 60 for r in marked.where("is_error").collect()) == [k for k in range(5000) if k % 97 == 5]
    assert wh.read("track_errors").count() == 52 and wh.read("clean_tracks").count() == 5001 - 52
