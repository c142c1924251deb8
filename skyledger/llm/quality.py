"""A quality classifier over document statistics.

Every text is described by about twenty statistics of its characters, words and
repetitions.  Random Fourier features approximate a Gaussian kernel over them (Rahimi and
Recht), and ridge regression on these features needs only sums over the labelled documents,
which every partition adds up for itself.  Isotonic regression on labelled documents that
the ridge did not see turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.textscan import find_words, slices

FEATURES = 384
BANDWIDTH = 5.0
RIDGE = 1e-4
CALIBRATION_FOLDS = 5
SCORE_STEPS = 400

#: Classes of bytes: other, capital, small letter, digit, blank, line end, sentence mark, exclamation mark, symbol, non-ASCII.
_CLASS = np.zeros(256, np.uint8)
for _code, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n", b".,;:'\"()?-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _CLASS[list(_members)] = _code
_CLASS[128:] = 9
_CLASSES = 10


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text: lengths, shares of byte classes, word lengths and repetition."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    text = np.repeat(np.arange(n, dtype=np.int64) * _CLASSES, sizes)
    classes = _CLASS[data]
    shares = np.bincount(text + classes, minlength=n * _CLASSES).reshape(n, _CLASSES) / np.maximum(sizes, 1)[:, None]
    marks = (classes >= 7) & (classes < 9)
    paired = np.flatnonzero(marks[1:] & marks[:-1] & (text[1:] == text[:-1]))
    doubled = np.bincount(text[paired] // _CLASSES, minlength=n) / np.maximum(sizes, 1)
    words = find_words(data, offsets)
    counts = np.maximum(words.counts, 1)
    of = words.text_of()
    lengths = words.ends - words.starts
    mean = np.bincount(of, lengths, n) / counts
    spread = np.sqrt(np.maximum(0, np.bincount(of, lengths.astype(float) ** 2, n) / counts - mean**2))
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1]))
    stutter = np.bincount(of[again], minlength=n) / counts

    def distinct(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        keys = np.unique(texts.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
        total = np.bincount(texts, minlength=n)
        return np.where(total > 0, np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=n) / np.maximum(total, 1), 1)

    runs, at = words.windows(4)
    columns = [np.log1p(sizes), np.log1p(words.counts), mean, spread, stutter, distinct(words.hashes, of), distinct(runs, of[at]), doubled]
    return np.column_stack([*columns, np.sqrt(shares[:, 1:])]).astype(np.float32)


_WIDTH = text_statistics(np.empty(0, np.uint8), np.zeros(2, np.int64)).shape[1]


@dataclass
class QualityModel:
    """Everything that scoring needs; a few hundred numbers."""

    mean: np.ndarray
    scale: np.ndarray
    ridge: np.ndarray
    levels: tuple[np.ndarray, np.ndarray]

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale) @ self.ridge

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities of a good text; a small share of the raw score keeps texts on one calibration step apart."""
        raw = self.raw_scores(statistics)
        return 0.999 * np.interp(raw, *self.levels) + 0.001 * np.clip(0.25 + raw / 2, 0, 1)


def fourier_features(inputs: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.RandomState(1)
    waves, phases = random.normal(size=(inputs.shape[1], FEATURES)) / BANDWIDTH, random.uniform(0, 2 * np.pi, FEATURES)
    features = np.cos(np.clip(inputs, -5, 5) @ waves + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([features, np.ones((len(inputs), 1))])


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every document; NULL counts as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(data, offsets) for _, _, data, offsets in slices(batch.column(1))]
            flat = np.concatenate(rows).ravel() if rows else np.empty(0, np.float32)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * _WIDTH
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], names=["id", "statistics"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col))
    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<float>")


def _statistics_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, _WIDTH).astype(np.float64)


def _partition_sums(rows: DataFrame, sums, height: int) -> np.ndarray:
    """Add up one matrix for each partition, row by row, so that no task or driver holds more than one whole matrix."""

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((sums(batch) for batch in batches if batch.num_rows), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(height), pa.int32()), "value": pa.array(list(total))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[row] = totals.get(row, 0) + value.values.to_numpy()
        if totals:
            yield pa.RecordBatch.from_pydict({"row": pa.array(totals.keys(), pa.int32()), "value": pa.array(list(totals.values()))})

    schema = "row int, value array<double>"
    found = rows.mapInArrow(one, schema).repartition("row").mapInArrow(add, schema).collect()
    return np.array([r["value"] for r in sorted(found)])


def fit(described: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on (id, statistics) and labels (id, label), label 0 or 1; None without any labelled document.

    Every labelled document counts.  Several labels of one identifier count as their mean.
    """
    target = labels.where("id is not null and label is not null").groupBy("id").agg(F.avg("label").alias("label"))
    known = stored(described.join(target, "id").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_FOLDS))), "labelled-statistics")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _statistics_of(batch.column("statistics"))
        return np.vstack([np.full(_WIDTH, len(x)), x.sum(0), (x**2).sum(0)])

    found = _partition_sums(known, moments, 3)
    if not len(found):
        return None
    mean = found[1] / found[0]
    scale = np.sqrt(np.maximum(found[2] / found[0] - mean**2, 1e-12)) + 1e-6

    def normal(batch: pa.RecordBatch) -> np.ndarray:
        z = fourier_features((_statistics_of(batch.column("statistics")) - mean) / scale)
        return np.hstack([z.T @ z, z.T @ batch.column("label").to_numpy()[:, None]])

    def solve(rows: DataFrame) -> np.ndarray | None:
        sums = _partition_sums(rows, normal, FEATURES + 1)
        if not len(sums):
            return None
        n = sums[-1, -2]
        return np.linalg.solve(sums[:, :-1] / n + RIDGE * np.eye(len(sums)), sums[:, -1] / n)

    ridge = solve(known.where("fold > 0"))
    if ridge is None:
        ridge = solve(known)
    model = QualityModel(mean, scale, ridge, (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    model.levels = _calibration(known.where("fold = 0"), model)
    return model


def _calibration(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the label on the raw score, over counts in narrow steps of the score."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw_scores(_statistics_of(batch.column("statistics")))
            steps = np.clip(np.floor((raw + 0.5) * SCORE_STEPS / 2), 0, SCORE_STEPS - 1)
            yield pa.RecordBatch.from_arrays([pa.array(steps.astype(np.int32)), pa.array(raw), batch.column("label")], names=["step", "raw", "label"])

    sums = rows.mapInArrow(step, "step int, raw double, label double").groupBy("step").agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("step")
    blocks: list[list[float]] = []
    for _, raw, label, n in sums.collect():
        blocks.append([raw, label, n])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (raw_a, label_a, a), (raw_b, label_b, b) = blocks[-2:]
            blocks[-2:] = [[(raw_a * a + raw_b * b) / (a + b), (label_a * a + label_b * b) / (a + b), a + b]]
    if len(blocks) < 2:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


def score_statistics(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """(id, score) of described documents; without a model every score is 0.5."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_statistics_of(batch.column(1))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return described.mapInArrow(score, f"id {described.schema['id'].dataType.simpleString()}, score double")


def keep_good_texts(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score at least `threshold`, with their own columns; all of them without a model."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.scores(text_statistics(data, offsets).astype(np.float64)) >= threshold for _, _, data, offsets in slices(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(good) if good else [], pa.bool_()))

    at = docs.columns.index(text_col)
    return docs.mapInArrow(keep, docs.schema) if model else docs


def id_fold(id_col: str, folds: int) -> Column:
    """A fold from 0 to folds - 1 by the CRC-32 of the identifier as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
