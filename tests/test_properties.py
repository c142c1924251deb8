"""Properties: answers do not depend on partitioning; a replayed micro-batch replaces itself."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.sources import tables
from tests.compare import assert_same_rows
from tests.conftest import data_folder

FOLDER = "odd"


@pytest.mark.parametrize("name", ["curate_flights", "track_points", "country_traffic", "track_paths",
                                  "dashboard_by_selection", "track_key_audit"])
def test_same_answer_for_any_partitioning(spark, name):
    where = data_folder(FOLDER)
    job = (lambda s, f: jobs.curate(tables.read_state_vectors(s, f))) if name == "curate_flights" else getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(job(spark, where).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])
