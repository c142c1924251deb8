"""Traffic per map tile."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from skyledger.operators.tiles import traffic_tiles
from tests.compare import assert_same_rows
from tests.test_plans import plan


def test_tiles_count_each_aircraft_once_without_a_row_for_every_zoom(spark):
    places = [("a", 2.5, 49.0, True), ("a", 2.5, 49.0, False), ("a", -70.0, -33.0, False), ("a", 2.6, 48.0, False), ("b", 2.5, 49.0, None)]
    staged = spark.createDataFrame(places, "icao24 string, longitude double, latitude double, on_ground boolean")
    tiles = traffic_tiles(staged, 3)
    exploded = re.search(r"Generate\nInput \[\d+\]: \[([^]]*)\]", plan(tiles))
    assert "icao24" not in (exploded[1] if exploded else re.search(r"Generate\nArguments: (.*)", plan(tiles))[1])
    assert_same_rows(
        tiles.orderBy("zoom", "x", "y").collect(),
        [(0, 0, 0, 5, 3, 2), (1, 0, 1, 1, 1, 1), (1, 1, 0, 4, 2, 2), (2, 1, 2, 1, 1, 1), (2, 2, 1, 4, 2, 2), (3, 2, 4, 1, 1, 1), (3, 4, 2, 4, 2, 2)],
    )
    assert tiles.filter("zoom = 0").select(F.sum("aircraft")).first()[0] == 2
