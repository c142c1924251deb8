"""Token ids on disk as directly addressable codes, in the order of the documents.

An id is cut into chunks of eight bits.  The first level holds the lowest chunk of every
id, with a bitmap that says which ids continue; the next level holds only those ids' next
chunks, and so on.  A rank directory counts each bitmap's set bits in blocks, so that any
token is found with one look at each of its levels and nothing else is decoded (directly
addressable codes after Brisaboa, Ladra and Navarro).

A store is a folder of two Parquet tables that any Spark path can hold: `tokens` has one
row for each document and `parts` the number of tokens before each part of the order.
The codes are written as they are, without compression, so that reading one token never unpacks others.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.textscan import slices

CACHED_WORDS = 400_000
ENCODED_BYTES = 6 << 20
BLOCK_BYTES = 64
#: Tokens of one stretch of the store; positions meet only the documents that reach into their own stretch.
STRETCH = 1 << 14

LEVELS = "array<struct<chunks:binary,more:binary,ranks:binary>>"
_LEVEL_TYPE = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.uint32)


def pack(ids: np.ndarray) -> list[dict]:
    """The levels of a sequence of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        higher = rest >> np.uint32(8)
        more = higher > 0
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(_ONES[bits], np.arange(0, len(bits), BLOCK_BYTES))
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = higher[more]
    return levels


def token_at(levels: list[dict], place: int) -> int:
    """The id at one place, read from the levels directly."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["chunks"][place] << 8 * depth
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = byte // BLOCK_BYTES
        before = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        before += int.from_bytes(level["more"][block * BLOCK_BYTES : byte], "little").bit_count()
        place = before + (level["more"][byte] & (1 << bit) - 1).bit_count()
    return token


def unpack(levels: list[dict]) -> np.ndarray:
    """All ids of a sequence."""
    ids = np.empty(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


class Encoder:
    """Encodes batches of texts with a tokenizer file.

    With `words_apart`, for tokenizers that drop white space and never join what it
    separates, every distinct word of a batch is encoded once and kept for later batches.
    The ids are those of encoding each whole text.  Words of plain letters go to the
    tokenizer's model directly, with the marks that follow them encoded apart, if the
    tokenizer treats such words that way.
    """

    def __init__(self, path: str, words_apart: bool) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words_apart = words_apart
        self.known: dict[str, bytes] = {"": b""}
        alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.any_case = self._encode([alphabet]) == self._encode([alphabet.lower()])
        split = self.tokenizer.pre_tokenizer
        self.spelling = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) for c in _LETTERS} if split else {}
        self.plain_letters = self._encode([_LETTERS + ".*"]) == [self._letters(_LETTERS) + self._encode([".*"])[0]]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers, which take far less memory than lists."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        """The ids of a word of plain letters, spelled as the tokenizer's model knows them."""
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin (one entry more)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        texts = pa.concat_arrays([texts, texts[:0]])  # a copy that begins at 0: ascii_lower gives wrong offsets for slices
        if not self.words_apart:
            flat, lengths = _flat(self._encode(texts.to_pylist()))
            return flat, np.concatenate([[0], np.cumsum(lengths)])
        if self.any_case and not any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self.special):
            texts = pc.ascii_lower(texts)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        places = words.indices.to_numpy()
        flat, lengths = _flat(self._of_words(words.dictionary.to_pylist()))
        starts, taken = np.cumsum(lengths) - lengths, lengths[places]
        ends = np.concatenate([[0], np.cumsum(taken)])
        gathered = flat[np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], taken)]
        offsets = split.offsets.to_numpy()
        return gathered, ends[offsets - offsets[0]]

    def _of_words(self, words: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known, others = self.known, []
        ids = list(map(known.get, words))
        for k in [k for k, found in enumerate(ids) if found is None]:
            parts = _PLAIN.fullmatch(words[k]) if self.plain_letters else None
            if parts is None:
                others.append(k)
                continue
            stem, marks = parts.groups()
            if stem not in known:
                known[stem] = self._letters(stem)
            if marks not in known:
                known[marks] = self._encode([marks])[0]
            ids[k] = known[stem] + known[marks]
        for k, found in zip(others, self._encode([words[k] for k in others])):
            ids[k] = known[words[k]] = found
        return ids


def _flat(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each entry has."""
    return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


@lru_cache(maxsize=1)
def _encoder(path: str, words_apart: bool) -> Encoder:
    """A worker process keeps its encoder from task to task."""
    return Encoder(path, words_apart)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, words_apart: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all documents and write them to a new store in ascending order of identifier.

    `tokenizer` is the path of a tokenizers file that every executor has.  NULL texts count
    as empty; NULL identifiers come first; rows with equal identifiers are ordered by a hash
    of their texts.  `end_id`, if given, is appended to each document.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text", F.spark_partition_id().alias("part"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = _encoder(tokenizer, words_apart), 0
        for batch in (b.slice(row, end - row) for b in batches for row, end, _, _ in slices(b.column(1), ENCODED_BYTES)):
            flat, ends = encoder.encode(batch.column(1))
            levels, counts = [], np.diff(ends) + (end_id is not None)
            for start, end in zip(ends[:-1], ends[1:]):
                ids = flat[start:end]
                levels.append(pack(ids if end_id is None else np.append(ids, np.uint32(end_id))))
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            columns = [batch.column(0), batch.column(2), pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(levels, _LEVEL_TYPE)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start_in_part", "n_tokens", "levels"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"doc_id {id_type}, part int, start_in_part bigint, n_tokens bigint, levels {LEVELS}")
    encoded.write.option("compression", "none").parquet(f"{folder}/tokens")
    spark = docs.sparkSession
    totals = spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    first, parts = 0, []
    for part, n in totals:  # one row for each partition of the order
        parts.append((part, first))
        first += n
    spark.createDataFrame(parts, "part int, first bigint").coalesce(1).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: doc_id, start (tokens of all documents before it), n_tokens, levels."""
    tokens, parts = spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/parts")
    return tokens.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("start_in_part")).alias("start"), "n_tokens", "levels")


def tokens_at(positions: DataFrame, folder: str, position_col: str = "position") -> DataFrame:
    """(position, doc_id, token) for positions counted over all tokens of a store, without decoding any document.

    Repeated positions give repeated rows; NULL, negative ones and those past the end give none.
    """
    spark = positions.sparkSession
    wanted = positions.select(F.col(position_col).cast("bigint").alias("position")).where("position >= 0")
    wanted = wanted.withColumn("stretch", F.floor(F.col("position") / STRETCH))
    ends = read_tokens(spark, folder).where("n_tokens > 0").withColumn("end", F.col("start") + F.col("n_tokens"))
    reach = F.sequence(F.floor(F.col("start") / STRETCH), F.floor((F.col("end") - 1) / STRETCH))
    # The codes stay out of the join that finds the documents, and only those found are read.
    holders = wanted.join(ends.select("start", "end", F.explode(reach).alias("stretch")), "stretch").where("position >= start and position < end")
    found = holders.select("position", "start").join(ends.select("start", "doc_id", "levels"), "start").select("position", "start", "doc_id", "levels")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pc.subtract(batch.column(0), batch.column(1)).to_pylist()
            tokens = [token_at(levels.as_py(), k) for levels, k in zip(batch.column(3), places)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], names=["position", "doc_id", "token"])

    return found.mapInArrow(look, f"position bigint, doc_id {ends.schema['doc_id'].dataType.simpleString()}, token bigint")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the decoded ids as little-endian 32-bit integers."""
    import zlib

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(unpack(levels.as_py()).astype("<u4").tobytes()) for levels in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "levels").mapInArrow(check, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
