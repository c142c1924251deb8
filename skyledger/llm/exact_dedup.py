"""Exact de-duplication of whole texts with compressed radix tries.

Each task first collapses the copies that it holds itself, so that however large a group
of copies is, at most one row per task and text is shuffled.  Those rows are partitioned
and sorted by text length and content hash.  Each (length, hash) value is one subtree: the
full texts are inserted into its trie, whose terminal nodes hold the identifier to keep,
and the subtree is written out and freed when the next one begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPILL_BYTES = 32 << 20


class RadixTrie:
    """Byte strings with merged values; chains of single children are one edge."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.bytes = 0

    def add(self, text: bytes, best, copies: int, larger: bool) -> None:
        """Insert a text, or merge (identifier, copies) into its terminal node."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.bytes += len(text) - at + 300
                node, at = child, len(text)
            elif text.startswith(child[0], at):
                node, at = child, at + len(child[0])
            else:
                shared = _common_prefix(child[0], text[at : at + len(child[0])])
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][text[at]] = upper
                node, at = upper, at + shared
        if node[2] is None:
            node[2] = [best, copies]
            return
        kept = node[2]
        kept[1] += copies
        if kept[0] is None or best is not None and (best > kept[0]) == larger:
            kept[0] = best

    def drain(self) -> Iterator[tuple[bytes, object, int]]:
        """Take out every (text, identifier, copies), one subtree after another, freeing each."""
        stack = [(b"", self.root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node[0]
            if node[2] is not None:
                yield text, *node[2]
            stack.extend((text, child) for child in node[1].values())
            node[1] = {}
        self.__init__()


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per distinct text: text_sha256 (hex), keep_id and group_size.

    `keep` says which identifier of equal texts stays, the "largest" or the "smallest".
    Texts are equal when identical; NULL counts as empty.  A NULL identifier is kept only
    if the group has no other.  An empty table gives no rows; other columns are not read.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    larger = keep == "largest"
    rows = docs.select(F.col(id_col).alias("keep_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["keep_id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, schema = RadixTrie(), None

        def entries() -> Iterator[tuple]:
            return ((text, best, copies) for text, best, copies in trie.drain())

        for batch in batches:
            schema = pa.schema([("text", pa.binary()), ("keep_id", batch.schema.field("keep_id").type), ("copies", pa.int64())])
            for best, text in zip(batch.column("keep_id").to_pylist(), batch.column("text")):
                trie.add(text.as_py(), best, 1, larger)
                if trie.bytes > SPILL_BYTES:
                    yield from _batches(entries(), schema)
        if schema is not None:
            yield from _batches(entries(), schema)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, key, schema = RadixTrie(), None, None

        def owners() -> Iterator[tuple]:
            nonlocal key, schema
            for batch in batches:
                schema = schema or pa.schema([("text_sha256", pa.string()), ("keep_id", batch.schema.field("keep_id").type), ("group_size", pa.int64())])
                columns = [batch.column(c).to_pylist() for c in ("size", "hash", "keep_id", "copies")]
                for size, code, best, copies, text in zip(*columns, batch.column("text")):
                    if (size, code) != key:
                        yield from trie.drain()
                        key = (size, code)
                    trie.add(text.as_py(), best, copies, larger)
            yield from trie.drain()

        named = ((hashlib.sha256(text).hexdigest(), best, copies) for text, best, copies in owners())
        first = next(named, None)
        if first is not None:
            yield from _batches(_chain(first, named), schema)

    local = rows.mapInArrow(collapse, f"text binary, keep_id {id_type}, copies bigint")
    dealt = local.withColumns({"size": F.octet_length("text"), "hash": F.xxhash64("text")}).repartition("size", "hash")
    return dealt.sortWithinPartitions("size", "hash").mapInArrow(own, f"text_sha256 string, keep_id {id_type}, group_size bigint")


def _chain(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """Every document with the identifier kept for its text: id, keep_id, group_size, kept, text_sha256.

    Rows that repeat both identifier and text are all marked kept if that identifier is.
    """
    groups = distinct_texts(docs, id_col, text_col, keep).where("group_size > 1")
    digests = docs.select(F.col(id_col), F.sha2(F.coalesce(text_col, F.lit("")).cast("binary"), 256).alias("text_sha256"))
    joined = digests.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        F.col(id_col),
        F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.when(alone, True).otherwise(F.col(id_col).eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
