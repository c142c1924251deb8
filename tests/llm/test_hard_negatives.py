"""Hard negatives against a plain search over all pairs; vectors and labels are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def plain(rows, every, positives=5, negatives=3):
    """All pairs, one by one."""
    table = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        ints = [math.floor(256 * float(np.float32(x))) for x in vector]
        table[vec_id] = min(table.get(vec_id, (label, ints)), (label, ints))
    out = set()
    for a, (label, vector) in table.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in table.items())
        same = [(i, -s) for s, i in scored if table[i][0] == label and i != a][:positives]
        for p, ps in same:
            near = [(i, -s) for s, i in scored if table[i][0] != label and 50 * ps <= -100 * s <= 95 * ps][:negatives]
            out |= {(a, p, rank, i, ps, s) for rank, (i, s) in enumerate(near, 1)}
    return out


def made_up(count, seed=5):
    draw = np.random.RandomState(seed)
    rows = [(i, draw.normal(0, 0.3, 12).tolist(), int(draw.randint(3)), "x", None) for i in range(count)]
    rows[7] = (7, None, 1, None, None)
    rows[8] = (8, [0.5, None, 0.1], 1, None, None)
    rows[9] = (9, [float("nan")] * 12, 1, None, None)
    rows[10] = (10, [0.5] * 12, None, None, None)
    rows[11] = (11, [0.25, -0.5], 2, None, None)
    rows[12] = (12, [], 2, None, None)
    rows += [rows[20], rows[21], (None, [0.1] * 12, 1, None, None)]
    return rows + [(1000 + i, rows[0][1], i % 3, "copy", None) for i in range(40)]


def test_equals_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", 20)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 70)
    rows = made_up(200)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert {tuple(r) for r in found} == plain(rows, 5)


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_lookups_are_inner_products():
    draw = np.random.RandomState(1)
    anchors, rows = draw.randint(-900, 900, (30, 24)), draw.randint(0, 3000, (50, 24))
    assert (hard_negatives.inner_products(hard_negatives.bit_planes(rows), hard_negatives.subset_sums(anchors)) == rows @ anchors.T).all()
