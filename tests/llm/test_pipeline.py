"""The corpus pipeline on a small made-up corpus whose documents have columns named like its helpers."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

EXTRA = {"_id": "i", "_source": "s", "size": "z", "target": "t", "source_size": "o", "epochs": "e", "hits": "h", "n_words": "w", "row": "r", "id": "d"}
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in EXTRA)


def prose(seed: int, words: int) -> str:
    draw = np.random.RandomState(seed)
    return " ".join("".join(draw.choice(list("abcdeilnrst"), draw.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(999, 30)
    texts = {k: prose(k, 80) if k % 4 else " ".join([prose(k, 2) + "!!##"] * 30) for k in range(200)}
    texts |= {201: texts[1], 202: texts[2] + " end", 203: f"{prose(203, 40)} {passage} {prose(204, 40)}", 204: None, 205: ""}
    rows = [(k, text, "ab"[k % 2], *(v + str(k) for v in EXTRA.values())) for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_the_rows_it_lets_pass_as_they_were(spark, folder):
    given = docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage-of-test")
        assert docs.columns == given.columns and docs.distinct().subtract(given).count() == 0
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, apart, clean, mixed = kept
    assert {1, 2, 3, 201, 202, 203} <= good and not {4, 8, 160, 196} & good
    assert {1, 2} <= apart and not {201, 202} & apart and 203 in apart
    assert apart - clean == {203} and mixed <= clean


def test_the_last_stage_lists_every_document_of_the_mix(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and sorted(r.start for r in found)[0] == 0
    assert sum(r.n_tokens for r in found) == max(r.start + r.n_tokens for r in found)


def test_an_empty_corpus_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage-of-test")
    assert docs.count() == 0
