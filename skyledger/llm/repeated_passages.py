"""Remove passages that repeat anywhere in a corpus, found through suffix arrays.

Two equal strings of `length` bytes contain the same smallest gram (by hash) of GRAM bytes,
wherever they stand.  Neighbouring places of a text that share their smallest gram are cut out as one
piece, and pieces are dealt to buckets by that gram, so all copies of a string of `length`
bytes meet in one bucket, and texts of any number are compared without any pairs.

In a bucket, equal pieces become one with several places.  The others that share a gram are
joined in the order of their documents, and the suffixes of that text are sorted by prefixes
of doubling length.  For each suffix, the nearest ones in suffix order that stand earlier in the text
(previous and next smaller position) are its candidates for an earlier match: if the longest previous
factor reaches `length` bytes, one of the two shares that many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.textscan import mix, slices

GRAM = 32
SLICE_BYTES = 1 << 20
HELD_BYTES = 16 << 20
BUCKET_BYTES = 5 << 18
BUCKETS_PER_TASK = 32
ZSTD = pa.Codec("zstd", compression_level=3)

SPANS = pa.schema([("id", pa.int64()), ("code", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
NO_ID = np.iinfo(np.int64).min


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window."""
    least, size = values, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of GRAM bytes, from those of half the length."""
    hashes, size = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]
        hashes ^= hashes >> np.uint64(31)
        size *= 2
    return mix(hashes)


@dataclass
class Pieces:
    """Pieces of texts: their smallest gram, document (id and code), place in it, number of places, and bytes one after another."""

    gram: np.ndarray
    id: np.ndarray
    code: np.ndarray
    start: np.ndarray
    places: np.ndarray
    twice: np.ndarray
    text: np.ndarray

    TYPES = (np.uint32, np.int64, np.uint32, np.uint32, np.uint32, np.bool_)

    def columns(self) -> list[np.ndarray]:
        return [self.gram, self.id, self.code, self.start, self.places, self.twice]

    def ends(self, length: int) -> np.ndarray:
        """Where each piece's bytes end; before the first, 0."""
        return np.concatenate([[0], np.cumsum(self.places.astype(np.int64) + (length - 1))])

    def packed(self) -> tuple[int, int, bytes]:
        """(number of pieces, size unpacked, bytes)."""
        raw = b"".join(c.tobytes() for c in (*self.columns(), self.text))
        return len(self.gram), len(raw), ZSTD.compress(raw, asbytes=True)

    @classmethod
    def unpacked(cls, count: int, size: int, data: bytes) -> Pieces:
        raw, at, columns = ZSTD.decompress(data, decompressed_size=size), 0, []
        for kind in cls.TYPES:
            columns.append(np.frombuffer(raw, kind, count, at))
            at += columns[-1].nbytes
        return cls(*columns, np.frombuffer(raw, np.uint8, offset=at))

    @classmethod
    def joined(cls, parts: list[Pieces]) -> Pieces:
        return cls(*(np.concatenate(c) for c in zip(*([*p.columns(), p.text] for p in parts))))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at `starts`."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, codes: np.ndarray, length: int) -> Pieces | None:
    """The pieces of consecutive texts: runs of places whose next `length` bytes have the same smallest gram."""
    places = np.maximum(np.diff(offsets) - length + 1, 0)
    if not places.any():
        return None
    grams, width = _grams(data), length - GRAM + 1
    text_of, at = np.repeat(np.arange(len(places)), places), _ranges(offsets[:-1], places)
    own = _sliding(grams, width)[at]
    first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (text_of[1:] != text_of[:-1])]))
    places = np.diff(np.append(first, len(at)))
    start, gram, text = at[first], own[first], text_of[first]
    window, last = np.arange(width), start + places + width - 2
    head = start + (grams[start[:, None] + window] == gram[:, None]).argmax(axis=1)
    tail = last - (grams[last[:, None] - window] == gram[:, None]).argmax(axis=1)
    return Pieces(gram, ids[text], codes[text], start - offsets[text], places, head != tail, data[_ranges(start, places + length - 1)])


def deal_pieces(held: list[Pieces], buckets: int, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Pack pieces by bucket: (bucket, number of pieces, size unpacked, bytes)."""
    pieces = Pieces.joined(held)
    ends, bucket = pieces.ends(length), (pieces.gram % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    columns = [c.astype(kind) for c, kind in zip([pieces.gram // np.uint64(buckets) & np.uint64(0xFFFFFFFF), *pieces.columns()[1:]], Pieces.TYPES)]
    for low, high in zip(bounds, bounds[1:]):
        some = order[low:high]
        text = pieces.text[_ranges(ends[some], ends[some + 1] - ends[some])]
        yield int(bucket[some[0]]), *Pieces(*(c[some] for c in columns), text).packed()


def suffix_order(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """`starts` in the order of the `length` bytes that follow them, and the number of each one's distinct string."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    size = 8
    ranks = np.ndarray(len(text), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    while True:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        ahead = min(size, length - size)
        then = np.concatenate([ranks[ahead:], np.zeros(ahead, np.uint64)])
        ranks = ranks << np.uint64(32) | then
        size += ahead
        if size == length:
            break
    ranks = ranks[starts]
    order = np.argsort(ranks)
    ranks = ranks[order]
    return starts[order], np.cumsum(np.concatenate([[0], ranks[1:] != ranks[:-1]]))


def smaller_neighbours(positions: np.ndarray) -> np.ndarray:
    """For each entry, the index of the nearest entry before it that is smaller, or -1."""
    found = np.arange(len(positions)) - 1
    left = np.flatnonzero(found >= 0)
    while len(left):
        left = left[positions[found[left]] > positions[left]]
        found[left] = found[found[left]]
        left = left[found[left] >= 0]
    return found


def repeated_places(text: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """The places among `starts` whose `length` bytes also stand at an earlier one, or anywhere else."""
    order, strings = suffix_order(text, starts, length)
    back = len(order) - 1
    before, after = smaller_neighbours(order), back - smaller_neighbours(order[::-1])[::-1]
    after[after > back] = -1
    repeated = np.zeros(len(order), bool)
    for near in (before, after):
        matches = np.flatnonzero((near >= 0) & (strings[near] == strings))
        repeated[matches] = True
        if not keep_first:
            repeated[near[matches]] = True
    return np.sort(order[repeated])


def match_bucket(pieces: Pieces, length: int, keep_first: bool) -> pa.RecordBatch:
    """The spans of one bucket's pieces that repeat."""
    ends = pieces.ends(length)
    _, group, count = np.unique(pieces.gram, return_inverse=True, return_counts=True)
    order = np.flatnonzero((count[group] > 1) | pieces.twice)
    order = order[np.lexsort((pieces.start[order], pieces.code[order], pieces.id[order]))]
    gram, ids, codes, start, places, twice = (c[order] for c in pieces.columns())
    same = (ids[1:] == ids[:-1]) & (codes[1:] == codes[:-1]) & (start[1:] == start[:-1])
    alone = np.concatenate([[True], ~same])[: len(order)]
    order, gram, ids, codes, start, places, twice = (c[alone] for c in (order, gram, ids, codes, start, places, twice))
    start, places, raw, known = start.astype(np.int64), places.astype(np.int64), pieces.text.tobytes(), {}
    kind = np.array([known.setdefault(raw[a:b], len(known)) for a, b in zip(ends[order].tolist(), ends[order + 1].tolist())], np.int64)
    first = np.unique(kind, return_index=True)[1]
    whole = np.bincount(kind)[kind] > 1
    if keep_first:
        whole[first] = False
    found = [(np.flatnonzero(whole), np.zeros(whole.sum(), np.int64), places[whole])]
    _, group, count = np.unique(gram[first], return_inverse=True, return_counts=True)
    shared = first[(count[group] > 1) | twice[first]]
    if len(shared):
        sizes = places[shared] + (length - 1)
        begins = np.cumsum(sizes) - sizes
        text = pieces.text[_ranges(ends[order[shared]], sizes)]
        hits = repeated_places(text, _ranges(begins, places[shared]), length, keep_first)
        piece = np.searchsorted(begins, hits, side="right") - 1
        opens = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
        closes = np.append(opens[1:], len(hits))[: len(opens)] - 1
        piece = piece[opens]
        found.append((shared[piece], hits[opens] - begins[piece], hits[closes] - begins[piece] + 1))
    piece, low, high = (np.concatenate(c) for c in zip(*found))
    columns = [ids[piece], codes[piece].astype(np.int64), start[piece] + low, start[piece] + high + (length - 1)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=SPANS)


def _repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(id, code, start, end) of all spans that repeat in texts (id, code, digest, text); of equal texts in a task, the first counts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, waiting = set(), [], 0
        for batch in batches:
            new = [k for k, d in enumerate(batch.column("digest").to_pylist()) if not (d in seen or seen.add(d))]
            batch = batch.take(pa.array(new, pa.int64()))
            ids, codes = (batch.column(c).to_numpy() for c in ("id", "code"))
            for row, end, data, offsets in slices(batch.column("text"), SLICE_BYTES):
                pieces = cut_pieces(data, offsets, ids[row:end], codes[row:end], length)
                if pieces is not None:
                    held.append(pieces)
                    waiting += len(data)
                if waiting > HELD_BYTES:
                    yield from dealt(held)
                    held, waiting = [], 0
        if held:
            yield from dealt(held)

    def dealt(held: list[Pieces]) -> Iterator[pa.RecordBatch]:
        for bucket, count, size, data in deal_pieces(held, buckets, length):
            yield pa.RecordBatch.from_pydict({"bucket": [bucket], "pieces": pa.array([count], pa.int64()), "size": pa.array([size], pa.int64()), "data": pa.array([data], pa.binary())})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
        for _, packs in groupby(rows, lambda row: row["bucket"]):
            yield match_bucket(Pieces.joined([Pieces.unpacked(p["pieces"], p["size"], p["data"]) for p in packs]), length, keep_first)

    if keep_first:
        texts = texts.sortWithinPartitions("id")
    packed = texts.mapInArrow(cut, "bucket bigint, pieces bigint, size bigint, data binary")
    packed = packed.repartition(buckets // BUCKETS_PER_TASK + 1, "bucket").sortWithinPartitions("bucket")
    return packed.mapInArrow(match, "id bigint, code bigint, start bigint, end bigint")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts of (id, text, spans)."""
    for batch in batches:
        spans = batch.column("spans")
        for row, end, data, offsets in slices(batch.column("text"), SLICE_BYTES):
            some = spans.slice(row, end - row)
            counts = some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            low, high = (some.flatten().field(k).to_numpy() + np.repeat(offsets[:-1], counts) for k in (0, 1))
            depth = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
            covered = np.cumsum(depth)[:-1] > 0
            opens = covered.copy()
            opens[1:] &= ~covered[:-1]
            borders = offsets[:-1][np.diff(offsets) > 0]
            opens[borders] = covered[borders]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(c)])[offsets]) for c in (covered, opens))
            kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer(kept), pa.py_buffer(data[~covered])])
            columns = [batch.column("id").slice(row, end - row), *map(pa.array, (np.diff(offsets), removed, runs)), texts.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents without the bytes of strings of `length` bytes that repeat in the corpus.

    With `keep_first`, the copy in the document of the smallest identifier stays, and in it
    the earliest one; without, all copies go.  Texts are read as UTF-8, and strings never reach over the
    end of a text.  What repeats is judged on the given texts, not on what is left of them.

    Returns the identifier (an integer), n_bytes, n_removed, n_spans (removed runs) and kept, the bytes that
    are left; a cut may divide a character of several bytes.  A NULL text counts as empty and
    a NULL identifier as the smallest; rows that repeat both identifier and text are one
    document where the first copy stays.  An empty table gives no rows; other columns are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    text = F.coalesce(text_col, F.lit(""))
    key = [F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.crc32(text).alias("code")]
    long = docs.where(F.octet_length(text) >= length)
    names = long.select(*key, F.unhex(F.md5(text)).alias("digest"), F.octet_length(text).cast("bigint").alias("end"))
    copies = names.groupBy("digest").agg(F.count("*").alias("copies"), F.min("id").alias("first")).where("copies > 1")
    later = names.join(copies, "digest").where(F.col("id") != F.col("first") if keep_first else F.lit(True))
    later = later.select("id", "code", F.lit(0).cast("bigint").alias("start"), "end").distinct()
    spans = _repeated_spans(long.select(*key, F.unhex(F.md5(text)).alias("digest"), text.alias("text")), length, keep_first)
    spans = stored(later.union(spans).groupBy("id", "code").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    # This table grows with the corpus, so it is never broadcast.
    texts = docs.select(*key, F.col(id_col).alias("own_id"), text.alias("text"))
    marked = texts.join(spans.hint("merge"), ["id", "code"], "left").select(F.col("own_id").alias("id"), "text", "spans")
    kind = docs.schema[id_col].dataType.simpleString()
    return marked.mapInArrow(_cut_out, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
