"""Repeated passages against a search for every string of the given length; texts are made up."""

from collections import Counter

import numpy as np
import pytest

from skyledger.llm import repeated_passages

SCHEMA = "doc_id long, text string, kept string, spans string"
LENGTH = 64


def words(seed, count):
    draw = np.random.RandomState(seed)
    return " ".join("".join(draw.choice(list("abcdeéñ日"), draw.randint(2, 7))) for _ in range(count))


def plain(rows, keep_first):
    """What is left of each text, by counting all strings of LENGTH bytes."""
    texts = sorted({(-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows})
    copies = Counter(((-1 if i is None else i), (t or "").encode()) for i, t, *_ in rows)
    every = Counter()
    for key in texts:
        for k in range(len(key[1]) - LENGTH + 1):
            every[key[1][k : k + LENGTH]] += 1 if keep_first else copies[key]
    out, seen = {}, set()
    for key in texts:
        gone = np.zeros(len(key[1]), bool)
        for k in range(len(key[1]) - LENGTH + 1):
            string = key[1][k : k + LENGTH]
            if string in seen if keep_first else every[string] > 1:
                gone[k : k + LENGTH] = True
            seen.add(string)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[key] = (len(gone), int(gone.sum()), runs, bytes(b for b, g in zip(key[1], gone) if not g))
    return sorted((max(i, -1), *out[i, t]) for (i, t), n in copies.items() for _ in range(n))


def made_up():
    passage, other = words(1, 40), words(2, 30)
    rows = [(k, words(10 + k, 30) + passage[k % 7 :] + words(50 + k, 5 * k), None, "x") for k in range(12)]
    rows += [(20 + k, words(7, 60), None, None) for k in range(5)]
    rows += [(30, "ab" * 200, None, None), (31, "x" + "ab" * 90 + other, None, None), (32, other + " and " + other, None, None)]
    rows += [(33, "a" * 500, None, None), (34, words(3, 15) * 6, None, None), (35, None, None, None), (36, "", None, None), (37, "Short.", None, None)]
    rows += [(None, words(4, 50), None, None), (38, words(4, 50)[5:], None, None), (39, words(5, 50), None, None), (39, words(5, 50), None, None)]
    return rows + [(39, words(6, 50) + passage, None, None), (40, other[:70], None, None), (41, words(9, 3000) + other, None, None)]


@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_search_for_every_string(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 4000)
    docs = spark.createDataFrame(made_up(), SCHEMA).repartition(3)
    got = repeated_passages.drop_repeated_passages(docs, LENGTH, keep_first).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(made_up(), keep_first)


def test_empty_table(spark):
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_suffix_order_and_neighbours(seed):
    draw = np.random.RandomState(seed)
    text = draw.randint(0, 2, 300).astype(np.uint8)
    order, strings = repeated_passages.suffix_order(text, np.arange(200), 20)
    found = [text[k : k + 20].tobytes() for k in order]
    assert found == sorted(found) and [a == b for a, b in zip(found, found[1:])] == (strings[1:] == strings[:-1]).tolist()
    values = draw.permutation(50)
    nearest = [max((j for j in range(k) if values[j] < values[k]), default=-1) for k in range(50)]
    assert repeated_passages.smaller_neighbours(values).tolist() == nearest
