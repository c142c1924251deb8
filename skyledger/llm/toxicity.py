"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most texts carry no label, and a missing label says nothing.  Non-negative
positive-unlabelled learning (Kiryo and others, 2017) corrects for that: from the risk of
calling unlabelled texts clean it takes away the share that stems from toxic ones among
them, known from the class prior, and never lets the rest fall below zero.

A text is the set of its words and word beginnings.  The features that set confirmed texts
apart from unlabelled ones enter a linear classifier, trained in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.textscan import Words, find_words, slices

SLOT_BITS = 18
PREFIXES = (4, 5, 6, 7)
SELECTED, LEAST_SELECTED = 1024, 50
CLEAR = 5.0
MOST_CONFIRMED, MOST_UNLABELLED = 6_000, 12_000
STEPS, RATE, DECAY = 300, 0.05, 1e-4


def word_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all words and word beginnings, and the text of each."""
    found = [(words.hashes, words.text_of()), *map(words.prefixes, PREFIXES)]
    return np.concatenate([h >> np.uint64(64 - SLOT_BITS) for h, _ in found]).astype(np.int64), np.concatenate([t for _, t in found])


def _slot_sets(texts: pa.Array, chosen: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts its first row, and the distinct (text, slot) pairs, of chosen slots if given."""
    for row, _, data, offsets in slices(texts):
        slots, of = word_slots(find_words(data, offsets))
        if chosen is not None:
            hit = np.flatnonzero(chosen[slots])
            slots, of = slots[hit], of[hit]
        pairs = np.unique(of << SLOT_BITS | slots)
        yield row, pairs >> SLOT_BITS, pairs & (1 << SLOT_BITS) - 1


def _counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many confirmed and unlabelled texts of the sample have each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            confirmed = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
            for row, of, slots in _slot_sets(batch.column(0)):
                np.add.at(totals, (confirmed[row + of], slots), 1)
        full = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(full), *map(pa.array, totals[:, full])], names=["slot", "unlabelled", "confirmed"])

    found = sample.select("text", "confirmed").mapInArrow(count, "slot bigint, unlabelled bigint, confirmed bigint")
    rows = found.groupBy("slot").agg(F.sum("unlabelled").alias("u"), F.sum("confirmed").alias("p")).toPandas()
    totals = np.zeros((2, 1 << SLOT_BITS))
    totals[:, rows["slot"].to_numpy(np.int64)] = rows[["u", "p"]].to_numpy(float).T
    return totals[1], totals[0]


def fit(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_confirmed: int | None = MOST_CONFIRMED,
    most_unlabelled: int | None = MOST_UNLABELLED,
) -> np.ndarray | None:
    """Weights by slot, the last one the constant; None without confirmed texts.

    `confirmed` holds the ids of texts known to be toxic, `docs` the texts that may be learned
    from, and `prior` is the share of toxic ones among these.  At most about `most_confirmed` and
    `most_unlabelled` texts are used, drawn by a hash of their ids; that bounds the driver's
    work.  None uses all of them.
    """
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    toxic = confirmed.select(F.col(confirmed.columns[0]).alias("id")).distinct().withColumn("confirmed", F.lit(True))

    def drawn(rows: DataFrame, most: int | None, seed: int) -> DataFrame:
        if most is None:
            return rows
        share = min(1.0, most / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    sampled = drawn(toxic, most_confirmed, 1).union(drawn(ids, most_unlabelled, 2).withColumn("confirmed", F.lit(False)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(sampled if None in (most_confirmed, most_unlabelled) else F.broadcast(sampled), "id").select("text", "confirmed"), "toxicity-sample")
    sizes = {c: n for c, n in sample.groupBy("confirmed").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return None
    p, u = _counts(sample)
    p, u = p / sizes[True], u / sizes[False]
    # How many standard deviations a slot's count among confirmed texts lies above what chance would give.
    apart = (p - u) * sizes[True] / np.sqrt(u * sizes[True] + 1)
    ranked = np.argsort(-apart, kind="stable")[:SELECTED]
    chosen = np.full(1 << SLOT_BITS, False)
    chosen[ranked[(apart[ranked] > CLEAR) | (np.arange(SELECTED) < LEAST_SELECTED)]] = True
    chosen &= p > u

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list = [[] for _ in range(batch.num_rows)]
            for row, of, slots in _slot_sets(batch.column(0), chosen):
                for k, slot in zip(of.tolist(), slots.tolist()):
                    rows[row + k].append(slot)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.int32()))], names=["confirmed", "slots"])

    place = np.cumsum(chosen) - 1
    matrices: dict[bool, list] = {True: [], False: []}
    for is_confirmed, slots in sample.mapInArrow(features, "confirmed boolean, slots array<int>").collect():
        matrices[is_confirmed].append(place[slots] if slots else [])
    weights = train(_dense(matrices[True], int(chosen.sum())), _dense(matrices[False], int(chosen.sum())), prior)
    table = np.zeros((1 << SLOT_BITS) + 1, np.float32)
    table[np.flatnonzero(chosen)], table[-1] = weights[:-1], weights[-1]
    return table


def _dense(rows: list, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width + 1), np.float32)
    matrix[:, -1] = 1
    for k, places in enumerate(rows):
        matrix[k, places] = 1
    return matrix


def train(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss with Adam."""
    prior = min(max(prior, 1e-3), 0.999)
    weights = np.zeros(confirmed.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p, u = confirmed @ weights, unlabelled @ weights
        chance_p, chance_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        of_clean = chance_u @ unlabelled / len(u) - prior * (chance_p @ confirmed) / len(p)
        of_toxic = prior * ((chance_p - 1) @ confirmed) / len(p)
        # Below zero the clean part only reflects overfitting: step back from it.
        gradient = of_toxic + of_clean if clean_risk >= 0 else -of_clean
        gradient = gradient + DECAY * weights * (np.arange(len(weights)) < len(weights) - 1)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document, its probability of being toxic; NULL reads as empty, and without weights all score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if table is not None:
                scores += table[-1]
                for row, of, slots in _slot_sets(batch.column(1), table[:-1] != 0):
                    np.add.at(scores, row + of, table[slots])
                scores = 1 / (1 + np.exp(-scores))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
