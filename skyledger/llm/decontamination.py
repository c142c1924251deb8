"""Benchmark decontamination: find test passages in training documents by their word windows.

The windows of the benchmark (ten words; an item of fewer words is one window) go to the
tasks as a sorted hash set together with their words.  Documents are scanned once, every
window of words is looked up, and a hit counts only after its words have been compared.
The set is broadcast in blocks of a bounded number of windows, where a window that several
items share counts once for each: a larger benchmark means more scans, never a larger
broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.textscan import find_words, slices

WINDOW_WORDS = 10
BLOCK_WINDOWS = 500_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

HITS = "array<struct<start:int,end:int,item:string>>"
_HIT_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())]))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window and item: words (normalised text), length, item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for row, end, data, offsets in slices(batch.column(1)):
                words = find_words(data, offsets)
                found = {}
                for k in range(row, end):
                    first, last = words.first[k - row], words.first[k - row + 1]
                    length = min(size, last - first)
                    for at in range(first, last - length + 1 if length else first):
                        text = _normalised(words.data[words.starts[at] : words.ends[at + length - 1]])
                        found[text, int(length), items[k]] = None
                if found:
                    texts, lengths, owners = zip(*found)
                    yield pa.RecordBatch.from_pydict({"words": pa.array(texts, pa.binary()), "length": pa.array(lengths, pa.int32()), "item": pa.array(owners, pa.string())})

    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col))
    return rows.mapInArrow(cut, "words binary, length int, item string").distinct()


def _normalised(data: np.ndarray) -> bytes:
    return b" ".join(WORD.findall(data.tobytes()))


class WindowSet:
    """Sorted window hashes by length, with the words and items of each."""

    def __init__(self, rows: list) -> None:
        by_length: dict[int, dict[bytes, list]] = {}
        for words, length, item in rows:
            by_length.setdefault(length, {}).setdefault(bytes(words), []).append(item)
        self.lengths = {}
        for length, owners in by_length.items():
            windows = list(owners.items())
            joined = pa.array([w.decode("utf-8", "replace") for w, _ in windows], pa.large_string())
            hashes = np.concatenate([find_words(data, offsets).windows(length)[0] for _, _, data, offsets in slices(joined)])
            order = np.argsort(hashes, kind="stable")
            self.lengths[length] = hashes[order], [windows[k] for k in order]

    def find(self, words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, end word, items) of each verified hit."""
        for length, (known, windows) in self.lengths.items():
            hashes, at = words.windows(length)
            place = np.searchsorted(known, hashes)
            place[place == len(known)] = 0
            for k in np.flatnonzero(known[place] == hashes):
                first, code = int(at[k]), place[k]
                text = _normalised(words.data[words.starts[first] : words.ends[first + length - 1]])
                while code < len(known) and known[code] == hashes[k]:
                    if windows[code][0] == text:
                        yield first, first + length, windows[code][1]
                    code += 1


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    text_col: str = "text",
    block_windows: int = BLOCK_WINDOWS,
    added: tuple[str, str] = ("n_words", "hits"),
) -> DataFrame:
    """Add n_words and hits, or columns of the two names given in `added`: the word intervals [start, end) that match a benchmark item, each with its item.

    Matches of one item that overlap or touch are one interval.  NULL and empty texts have
    no words and no hits, as have all texts if the benchmark has no words.  Items without
    an identifier still match; their intervals carry a NULL item.  Columns that have
    these two names are replaced; all others stay, and so does every row.
    """
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    blocks = -(-windows.count() // block_windows)
    spark = docs.sparkSession
    marked = docs.withColumns({added[0]: F.lit(0).cast("bigint"), added[1]: F.lit(None).cast(HITS)})
    for block in range(max(1, blocks)):
        part = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(max(1, blocks))) == block)
        known = spark.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()])
        marked = _scan(marked, known, text_col, added)
        if blocks > 1:
            marked = stored(marked, "benchmark-hits")
    return marked


def _scan(docs: DataFrame, known, text_col: str, added: tuple[str, str]) -> DataFrame:
    at, n_words, hits = (docs.columns.index(c) for c in (text_col, *added))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSet(known.value)
        for batch in batches:
            counts, found = [], batch.column(hits).to_pylist()
            for row, _, data, offsets in slices(batch.column(at)):
                words = find_words(data, offsets)
                counts.append(words.counts)
                for first, end, items in windows.find(words):
                    k = int(np.searchsorted(words.first, first, side="right")) - 1
                    base = int(words.first[k])
                    found[row + k] = found[row + k] or []
                    found[row + k] += [{"start": first - base, "end": end - base, "item": item} for item in items]
            columns = batch.columns
            columns[n_words] = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            columns[hits] = pa.array([_merged(f) for f in found], _HIT_TYPE)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def _merged(hits: list[dict] | None) -> list[dict]:
    whole: list[dict] = []
    for hit in sorted(hits or [], key=lambda h: (h["item"] or "", h["start"], h["end"])):
        if whole and whole[-1]["item"] == hit["item"] and hit["start"] <= whole[-1]["end"]:
            whole[-1]["end"] = max(whole[-1]["end"], hit["end"])
        else:
            whole.append(dict(hit))
    return whole


def _new_names() -> tuple[str, str]:
    """Names for two helper columns that no table has."""
    mark = uuid4().hex
    return f"n_words_{mark}", f"hits_{mark}"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    added = _new_names()
    return mark_contamination(docs, benchmark, size, text_col, added=added).where(F.size(added[1]) == 0).select(docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """All documents, with the matched passages removed from their texts; other text stays as it was."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, hits in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                texts.append(_without(text, hits) if hits else text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    at = docs.columns.index(text_col)
    added = _new_names()
    return mark_contamination(docs, benchmark, size, text_col, added=added).select(*docs.columns, added[1]).mapInArrow(cut, docs.schema)


def _without(text: str, hits: list[dict]) -> str:
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data.lower())]
    kept, at = [], 0
    for hit in sorted(hits, key=lambda h: h["start"]):
        kept.append(data[at : max(at, words[hit["start"]][0])])
        at = max(at, words[hit["end"] - 1][1])
    return b"".join([*kept, data[at:]]).decode()


def hit_words(hits: str = "hits") -> Column:
    """How many words lie in at least one of the intervals."""
    return F.expr(f"""aggregate(
        array_sort(transform({hits}, h -> struct(h.start, h.end))),
        struct(0L as total, 0 as end),
        (a, h) -> struct(a.total + greatest(0, h.end - greatest(h.start, a.end)) as total, greatest(a.end, h.end) as end),
        a -> a.total)""")


def hit_items(hits: str = "hits") -> Column:
    """The distinct identifiers of the items that match, sorted as strings."""
    return F.expr(f"array_sort(array_distinct(filter(transform({hits}, h -> h.item), i -> i is not null)))")
