"""Mine hard negatives for contrastive training: near misses of another label.

Scores are exact inner products of integer vectors, computed by the Four-Russians method.
The dimensions are taken in groups of eight.  For each anchor and group, a table holds the
sums of all 256 subsets of the anchor's eight components.  The candidates' components are
written as bit planes, so that eight bits of one plane are one byte, and the byte is the
index into the table: a score is the sum of the looked-up sums, each plane counting twice
the next lower one.

Anchors and candidates meet in cells of bounded size (some anchors, some candidates), each a
task of its own.  A cell puts out only its best rows for each anchor, so the merge is small,
and no label, however common, gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

SCALE = 256
LARGEST = 1 << 22
ANCHORS_PER_CELL = 4096
ROWS_PER_CELL = 16384
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 512

FOUND = "anchor_id bigint, positive_id bigint, found_id bigint, score bigint"


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with components floor(256 * x), without the rows that cannot be compared."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < LARGEST // SCALE, F.lit(False)) & ~F.isnan(v))
    ints = F.transform(x, lambda v: F.floor(v * SCALE).cast("int"))
    kept = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    one = kept.select(F.col(id_col).cast("bigint").alias("id"), F.struct(F.col(label_col).cast("bigint").alias("label"), ints.alias("vector")).alias("row"))
    return one.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of every subset of each anchor's components: (groups, 256, anchors)."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        np.add(sums[:, : 1 << k], parts[:, k, None], out=sums[:, 1 << k : 2 << k])
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bytes of eight dimensions' bits, the highest plane first: (planes, groups, rows); components are not negative."""
    count = int(rows.max(initial=0)).bit_length()
    return np.array([np.packbits((rows >> b & 1).astype(bool), axis=1, bitorder="little").T for b in reversed(range(count))], np.intp)


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores (rows, anchors) of candidates given as bit planes: one lookup for each byte, one shift for each plane."""
    rows = planes.shape[2] if planes.ndim == 3 else 0
    total, looked_up = np.zeros((rows, sums.shape[2]), sums.dtype), np.empty((rows, sums.shape[2]), sums.dtype)
    for plane in planes:
        total <<= 1
        for table, at in zip(sums, plane):
            np.take(table, at, axis=0, out=looked_up, mode="clip")
            total += looked_up
    return total


class Best:
    """The `limit` best candidates of each anchor; candidates come in ascending order of their ids."""

    def __init__(self, anchors: int, limit: int) -> None:
        self.limit = limit
        self.least = np.full(anchors, np.iinfo(np.int64).min)
        self.held = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take (rows, anchors) scores where allowed; an equal score later on has a larger id, and so loses."""
        row, anchor = np.nonzero(allowed & (scores > self.least))
        if not len(row):
            return
        held = np.concatenate([self.held, [anchor, scores[row, anchor], ids[row]]], axis=1)
        held = held[:, np.lexsort((held[2], -held[1], held[0]))]
        first = np.searchsorted(held[0], held[0])
        place = np.arange(held.shape[1]) - first
        last = held[:, place == self.limit - 1]
        self.least[last[0]] = last[1]
        self.held = held[:, place < self.limit]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*tables: pa.Table) -> int:
    longest = max((len(v) for t in tables for v in t.column("vector")), default=0)
    return max(8, -(-longest // 8) * 8)


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """All scores of a cell, in blocks that stay small: (anchors, rows, scores)."""
    width = _width(anchors, rows)
    left, right = _matrix(anchors.column("vector"), width), _matrix(rows.column("vector"), width)
    low = int(right.min(initial=0))
    bound = int(np.abs(left).max(initial=0)) * max(int(right.max(initial=0)) - low, -low, 1) * width
    exact = np.int32 if bound < 1 << 30 else np.int64
    planes = [bit_planes(right[k : k + ROWS_AT_ONCE] - low) for k in range(0, len(right), ROWS_AT_ONCE)]
    for a in range(0, len(left), ANCHORS_AT_ONCE):
        part = left[a : a + ANCHORS_AT_ONCE].astype(exact)
        sums, offset = subset_sums(part), low * part.sum(axis=1, dtype=np.int64)
        for k, plane in zip(range(0, len(right), ROWS_AT_ONCE), planes):
            count = len(right[k : k + ROWS_AT_ONCE])
            scores = inner_products(plane, sums) if len(plane) else np.zeros((count, len(part)), exact)
            yield slice(a, a + len(part)), slice(k, k + count), scores + offset


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _found(best: Best, anchors: np.ndarray, positives: np.ndarray | None = None) -> pa.Table:
    anchor, score, found = best.held
    columns = [anchors[anchor], (positives if positives is not None else anchors)[anchor], found, score]
    return pa.table(dict(zip(("anchor_id", "positive_id", "found_id", "score"), columns)))


def nearest_of_label(limit: int):
    """Cell function: each anchor's best other rows of its own label."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels, own, own_labels = (_numbers(t, c) for t in (rows, anchors) for c in ("id", "label"))
        out, best = [], None
        for a, k, scores in _scored(anchors, rows):
            if k.start == 0:
                best = Best(len(own[a]), limit)
                out.append((best, own[a]))
            best.add(scores, (labels[k, None] == own_labels[a]) & (ids[k, None] != own[a]), ids[k])
        return pa.concat_tables([_found(*found) for found in out]) if out else _found(Best(0, limit), own[:0])

    return search


def near_misses(limit: int, low: int, high: int):
    """Cell function: for each anchor and positive, the best rows of other labels within the score window."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels, own, own_labels = (_numbers(t, c) for t in (rows, anchors) for c in ("id", "label"))
        positives, reached = (_matrix(anchors.column(c), max((len(p) for p in anchors.column(c)), default=0)) for c in ("positive_ids", "positive_scores"))
        known = anchors.column("positive_ids").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        out, best = [_found(Best(0, limit), own[:0])], []
        for a, k, scores in _scored(anchors, rows):
            if k.start == 0:
                best = [Best(len(own[a]), limit) for _ in range(positives.shape[1])]
            other = labels[k, None] != own_labels[a]
            for j, chosen in enumerate(best):
                least, most = -(-low * reached[a, j] // 100), high * reached[a, j] // 100
                chosen.add(scores, other & (known[a] > j) & (scores >= least) & (scores <= most), ids[k])
            if k.stop == len(ids):
                out += [_found(chosen, own[a], positives[a, j]) for j, chosen in enumerate(best)]
        return pa.concat_tables(out)

    return search


def _in_cells(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """Let every anchor meet every row, in cells that hold a bounded number of both."""
    across, down = (-(-t.count() // size) or 1 for t, size in ((anchors, ANCHORS_PER_CELL), (rows, ROWS_PER_CELL)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        placed = table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).repartition(across * down, "across", "down")

    left, right = dealt(anchors, "across", across, "down", down), dealt(rows, "down", down, "across", across)
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(search, FOUND)


def _first(found: DataFrame, limit: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels, best first.

    A row's score is its inner product with the anchor, components taken as floor(256 * x);
    equal scores go by the smaller identifier.  An anchor's positives are its best `positives`
    other rows of the same label.  A negative's score lies between `low` and `high` percent of
    the positive's.  Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `is_anchor` reads the columns of `rows`.  Identifiers and labels are integers.  Rows with
    a NULL identifier, label, vector or component, or with a component that is not finite or
    not below 16,384 in size, take no part.  Of rows that repeat an identifier, the smallest
    by label and vector counts.  Shorter vectors are compared as if they ended in zeros.  An
    empty table gives no rows; other columns are not read.
    """
    table = stored(integer_vectors(rows, id_col, vector_col, label_col), "integer-vectors")
    chosen = rows.where(is_anchor).select(F.col(id_col).cast("bigint").alias("id")).distinct()
    anchors = stored(table.join(chosen, "id", "left_semi"), "anchors")
    same = _first(_in_cells(anchors, table, nearest_of_label(positives)), positives, "anchor_id")
    pairs = same.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("p"))
    known = stored(anchors.join(pairs, "id").select("id", "label", "vector", F.col("p.found_id").alias("positive_ids"), F.col("p.score").alias("positive_scores")), "positives")
    missed = _first(_in_cells(known, table, near_misses(negatives, low, high)), negatives, "anchor_id", "positive_id")
    scores = known.select(F.col("id").alias("anchor_id"), F.explode(F.arrays_zip("positive_ids", "positive_scores")).alias("p"))
    scores = scores.select("anchor_id", F.col("p.positive_ids").alias("positive_id"), F.col("p.positive_scores").alias("positive_score"))
    return missed.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
