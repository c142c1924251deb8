"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

A document is a bag of five-word shingles.  A shingle weighs (1 + ln count) times a
document frequency factor that is 1 for shingles of few documents and falls towards a floor
for boilerplate found in many.  Improved consistent weighted sampling (Ioffe, 2010) draws
samples that two bags share with a probability equal to their weighted Jaccard similarity;
bands of samples make buckets, and pairs from a bucket become links only after the weighted
Jaccard similarity of their whole texts has been computed.

Identical texts are one node.  A bucket never lists all of its pairs: its members are first
compared with the one that shares most buckets.  Where that leaves a bucket in parts, every
text outside its largest part is compared with the texts of all other parts.

In a large bucket that would be quadratic for pages made from one template, which meet by
what they have in common but are not similar.  There a prefix filter (Chaudhuri et al., 2006)
comes first: two similar texts share at least one of the shingles that come first in each
when the rarest are put first, so only texts that share such a shingle are compared.  Texts
that still are many to one shingle are compared by blocks that only put out the links found.
So no link inside a bucket is missed that would join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.graph import components
from skyledger.llm.storage import stored
from skyledger.llm.textscan import Words, find_words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 14, 5
SLOT_BITS = 18
RARE_SHARE = 0.02
WEIGHT_FLOOR = 0.8
PAIRED_TEXTS = 8
RARITY_BITS = 20
BLOCK_BYTES = 1 << 18

_HASH_BITS = 48
_HASH_MASK = np.uint64(2**_HASH_BITS - 1)
_MULTIPLIERS = np.random.RandomState(8).randint(0, 2**62, BANDS * BAND_SAMPLES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _gamma_quantiles() -> np.ndarray:
    """Gamma(2, 1) at the middles of 65,536 equal steps of probability."""
    x = np.concatenate([[0.0], np.geomspace(1e-4, 40, 200_000)])
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def shingle_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The document frequency factor of each of 2**18 hash slots, counted over all documents.

    The table has a fixed size.  A slot counts the documents of all its shingles; unless a
    frequent one is among them, that stays far below the share where the factor begins to fall.
    """
    found, total = _slot_counts(docs.select(text_col), SLOT_BITS)
    return np.clip(np.log(max(1, total) / np.maximum(found, 1)) / np.log(1 / RARE_SHARE), WEIGHT_FLOOR, 1).astype(np.float32)


def _slot_counts(texts: DataFrame, bits: int) -> tuple[np.ndarray, int]:
    """In how many texts each of 2**bits hash slots has a shingle, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(2**bits, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                slots = np.unique(_bag_keys(find_words(data, offsets)) >> np.uint64(_HASH_BITS - bits)) & np.uint64(2**bits - 1)
                np.add.at(totals, slots.astype(np.int64), 1)
                rows += len(offsets) - 1
        full = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.append(full, -1), pa.int32()), "docs": pa.array(np.append(totals[full], rows), pa.int64())})

    counted = texts.mapInArrow(count, "slot int, docs bigint").groupBy("slot").agg(F.sum("docs").alias("docs")).toPandas()
    found, known = np.zeros(2**bits, np.int64), counted[counted["slot"] >= 0]
    found[known["slot"].to_numpy()] = known["docs"].to_numpy()
    return found, int(counted.loc[counted["slot"] < 0, "docs"].sum())


def _bag_keys(words: Words) -> np.ndarray:
    """Sorted (text, shingle hash) keys, repeats included."""
    hashes, texts = words.shingles(SHINGLE_WORDS)
    return np.sort(texts.astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS))


def _bags(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) keys in order, with the TF-IDF weight of each."""
    keys, counts = np.unique(_bag_keys(words), return_counts=True)
    slots = (keys & _HASH_MASK) >> np.uint64(_HASH_BITS - SLOT_BITS)
    return keys, (1 + np.log(counts)).astype(np.float32) * weights[slots]


def band_hashes(words: Words, weights: np.ndarray) -> np.ndarray:
    """One row of band hashes for each text that has words."""
    keys, weight = _bags(words, weights)
    texts, hashes = keys >> np.uint64(_HASH_BITS), keys & _HASH_MASK
    starts = np.flatnonzero(np.diff(texts, prepend=np.uint64(2**63)))
    log_weight = np.log(weight)
    bands = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        joined = np.full(len(starts), band + 1, np.uint64)
        for multiplier in _MULTIPLIERS[band * BAND_SAMPLES : (band + 1) * BAND_SAMPLES]:
            drawn = hashes * multiplier
            drawn ^= drawn >> np.uint64(31)
            drawn *= np.uint64(0xD6E8FEB86659FD93)
            parts = drawn.view(np.uint16).reshape(-1, 4)  # three uniform draws; the low half names the sample
            r = _GAMMA[parts[:, 3]]
            beta = parts[:, 1] * np.float32(2**-16)
            t = np.floor(log_weight / r + beta)
            log_a = _LOG_GAMMA[parts[:, 2]] + r * (beta - t - 1)
            # A positive float's bits are in its order, so one minimum finds the sample and its name.
            keys = np.empty((len(drawn), 2), np.uint32)
            keys[:, 1] = (log_a + np.float32(64)).view(np.uint32)
            keys[:, 0] = drawn.view(np.uint32)[::2] + t.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
            least = np.minimum.reduceat(keys.view(np.uint64)[:, 0], starts)
            joined = mix(joined * np.uint64(0x100000001B3) + (least & np.uint64(0xFFFFFFFF)))
        bands[:, band] = joined
    return bands


def weighted_jaccard(a: pa.Array, b: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Similarity of the texts in each row of two arrays; 1 if neither has words."""
    result = np.ones(len(a))
    for row, end, data, offsets in slices(a):
        left, left_weight = _bags(find_words(data, offsets), weights)
        _, _, data, offsets = next(slices(b.slice(row, end - row), 2**62))
        right, right_weight = _bags(find_words(data, offsets), weights)
        _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
        n = end - row

        def total(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), values, n)

        shared = total(left[i], np.minimum(left_weight[i], right_weight[j]))
        union = total(left, left_weight) + total(right, right_weight) - shared
        result[row:end] = np.where(union > 0, shared / np.maximum(union, 1e-30), 1)
    return result


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its class: id, class_id (the smallest id in it), class_size, kept, text_md5.

    Texts of one class are linked by weighted Jaccard similarities of at least `similarity`,
    directly or through others.  NULL counts as empty; texts without words are only grouped
    with identical ones; one of fewer than five words is a single shingle.
    """
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs, text_col))
    content = F.unhex(F.md5(F.coalesce(text_col, F.lit("")).cast("binary")))
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content"), F.col(text_col).alias("text"))
    signed = stored(_sign(rows, weights), "signatures")
    nodes = signed.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first(F.struct("bands", "size")).alias("signed"))
    nodes = stored(nodes.select("content", "id", "copies", "signed.*", F.monotonically_increasing_id().alias("node")), "distinct-texts")
    roots = _linked(rows, nodes, weights, similarity)
    known = nodes.select("content", "node", "id", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = stored(known.where("copies > 1 or root <> node or is_linked"), "linked-texts")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "content")).alias("first")
    classes = stored(known.groupBy("root").agg(first, F.sum("copies").alias("class_size")), "classes")
    of_text = stored(known.select("content", "root").join(classes, "root").drop("root"), "classes-of-texts")
    joined = signed.select("id", "content").join(of_text, "content", "left")
    alone = F.col("class_size").isNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("bigint")).alias("class_size"),
        (alone | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content")))).alias("kept"),
        F.lower(F.hex("content")).alias("text_md5"),
    )


def _sign(rows: DataFrame, weights) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands: list = [None] * batch.num_rows
            for row, _, data, offsets in slices(batch.column(2)):
                words = find_words(data, offsets)
                full = np.flatnonzero(words.counts)
                if len(full):
                    for k, hashes in zip(full, band_hashes(words, weights.value).view(np.int64)):
                        bands[row + k] = hashes
            sizes = pc.binary_length(batch.column(2)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64())), sizes], names=["id", "content", "bands", "size"])

    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, content binary, bands array<bigint>, size bigint")


def _linked(rows: DataFrame, nodes: DataFrame, weights, similarity: float) -> DataFrame:
    """(node, root, is_linked) of all nodes that have a verified link."""
    members = stored(nodes.select("node", F.explode("bands").alias("band")), "bands")
    shared = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = stored(members.join(shared, "band"), "bucket-members")
    # The text that shares most buckets with others is likely the one that the others were made from.
    degrees = stored(members.groupBy("node").agg(F.sum("n").alias("degree")), "bucket-texts")
    members = stored(members.drop("n").join(degrees, "node"), "bucket-members")
    texts = _texts(rows, nodes.join(degrees, "node", "left_semi"))
    leaders = members.groupBy("band").agg(F.max(F.struct("degree", "node")).alias("first"))
    leaders = stored(leaders.select("band", F.col("first.node").alias("leader")), "leaders")
    links = stored(_verified(_pairs(members.join(leaders, "band")), texts, weights, similarity), "similar-pairs")
    roots = components(links)

    rest = members.join(roots, "node", "left").join(nodes.select("node", "size"), "node")
    rest = stored(rest.select("band", "node", "size", F.coalesce("root", "node").alias("root")), "bucket-members")
    rest = _in_parts(rest)
    few, many = rest.where(F.col("texts") <= PAIRED_TEXTS), rest.where(F.col("texts") > PAIRED_TEXTS)
    found = _verified(_pairs_across(few), texts, weights, similarity)
    rare = _in_parts(_by_rare_shingle(many.groupBy("node").agg(F.first("root").alias("root"), F.first("size").alias("size")), texts, weights, similarity))
    found = found.union(_verified(_pairs_across(rare.where(F.col("texts") <= PAIRED_TEXTS)), texts, weights, similarity))
    alike = stored(rare.where(F.col("texts") > PAIRED_TEXTS).select("node").distinct(), "texts-alike")
    many = _in_parts(many.select("band", "node", "size", "root").join(alike, "node", "left_semi"))
    found = found.union(_linked_in_blocks(many, texts, weights, similarity))
    return components(links.union(stored(found, "similar-pairs"))).withColumn("is_linked", F.lit(True))


def _in_parts(members: DataFrame) -> DataFrame:
    """The members (band, node, size, root) of buckets with several roots, and whether they are apart from the largest part."""
    parts = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    split = parts.groupBy("band").agg(F.sum("n").alias("texts"), F.sum("size").alias("all_size"), F.max(F.struct("n", "size", "root")).alias("main"))
    split = stored(split.where("texts > main.n"), "split-buckets")
    return stored(members.join(split, "band").withColumn("apart", F.col("root") != F.col("main.root")), "split-bucket-members")


def _pairs_across(few: DataFrame) -> DataFrame:
    """Pairs of texts from different parts of small buckets."""
    asking = stored(few.where("apart").select("band", F.col("node").alias("leader"), F.col("root").alias("leader_root")), "texts-apart")
    return _pairs(few.join(asking, "band").where("root <> leader_root"))


def _by_rare_shingle(nodes: DataFrame, texts: DataFrame, weights, similarity: float) -> DataFrame:
    """Put the texts of nodes (node, root, size) into a bucket for each shingle of their prefix.

    How rare a shingle is gets counted in a table of fixed size.  Slots that several shingles
    share only make the order less sharp; similar texts meet in any order.
    """
    read = stored(nodes.join(texts, "node").select("text", "node", "root", "size"), "texts-of-large-buckets")
    counts = read.sparkSession.sparkContext.broadcast(_slot_counts(read.select("text"), RARITY_BITS)[0].astype(np.int32))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(0)):
                of, hashes = rare_prefixes(find_words(data, offsets), weights.value, counts.value, similarity)
                own = batch.select([1, 2, 3]).take(pa.array(of + row))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), *own.columns], names=["band", "node", "root", "size"])

    return stored(read.mapInArrow(spread, "band bigint, node bigint, root bigint, size bigint"), "rare-shingles")


def rare_prefixes(words: Words, weights: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of the shingles that come before the last `similarity` of each text's weight, rarest first.

    Two texts as similar as that share this much of the weight of either, so the first
    shingle they share cannot lie behind the prefix of any.
    """
    keys, weight = _bags(words, weights)
    texts, hashes = (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & _HASH_MASK
    bits = len(counts).bit_length() - 1
    order = np.lexsort((hashes, counts[(hashes >> np.uint64(_HASH_BITS - bits)).astype(np.int64)], texts))
    weight = weight[order].astype(np.float64)
    totals = np.bincount(texts, weight, len(words.first) - 1)
    ends = np.cumsum(totals)
    left = ends[texts] - (np.cumsum(weight) - weight)
    prefix = np.flatnonzero(left >= totals[texts] * similarity - 1e-4)
    return texts[prefix], hashes[order][prefix]


def _linked_in_blocks(rest: DataFrame, texts: DataFrame, weights, similarity: float) -> DataFrame:
    """Links (a, b) between the parts of large buckets.

    The texts outside the largest part and all texts are both dealt into blocks of about
    BLOCK_BYTES, and one task compares two blocks at a time, whatever the size of the bucket.
    """

    def blocks(size: Column) -> Column:
        return F.ceil((size + 1) / BLOCK_BYTES).cast("int")

    asking, asked = blocks(F.col("all_size") - F.col("main.size")), blocks(F.col("all_size"))

    def dealt(rows: DataFrame, own: Column, other: Column, asks: bool) -> DataFrame:
        place, across = F.pmod(F.hash("node"), own), F.explode(F.sequence(F.lit(0), other - 1))
        row, column = (place, across) if asks else (across, place)
        return rows.select("band", row.alias("row"), column.alias("column"), "node", "root", F.lit(asks).alias("asks"))

    def compare(block: pa.Table) -> pa.Table:
        return _links_of_block(block, weights.value, similarity)

    both = dealt(rest.where("apart"), asking, asked, True).union(dealt(rest, asked, asking, False))
    return both.join(texts, "node").groupBy("band", "row", "column").applyInArrow(compare, "a bigint, b bigint")


def _links_of_block(block: pa.Table, weights: np.ndarray, similarity: float) -> pa.Table:
    """For each asking text, one similar text of every other part."""
    sides = [block.filter(pc.equal(block["asks"], asks)) for asks in (True, False)]
    (asking, asking_roots), (nodes, roots) = ((side["node"].to_numpy(), side["root"].to_numpy()) for side in sides)
    (of, hashes, weight), (texts, all_hashes, all_weight) = (_bags_of(side["text"].combine_chunks(), weights) for side in sides)
    totals, ends, links = np.bincount(texts, all_weight, len(nodes)), np.searchsorted(of, np.arange(len(asking) + 1)), []
    for k, (start, end) in enumerate(zip(ends, ends[1:])):
        place = np.minimum(np.searchsorted(hashes[start:end], all_hashes), end - start - 1) + start
        hit = np.flatnonzero(hashes[place] == all_hashes)
        shared = np.bincount(texts[hit], np.minimum(weight[place[hit]], all_weight[hit]), len(nodes))
        near = np.flatnonzero((shared >= similarity * (weight[start:end].sum() + totals - shared)) & (roots != asking_roots[k]))
        links += [(asking[k], nodes[near[first]]) for first in np.unique(roots[near], return_index=True)[1]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _bags_of(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, hash and weight of each distinct shingle, in order, for a column of texts."""
    found = []
    for row, _, data, offsets in slices(column):
        keys, weight = _bags(find_words(data, offsets), weights)
        found.append(((keys >> np.uint64(_HASH_BITS)).astype(np.int64) + row, keys & _HASH_MASK, weight))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.float32))


def _pairs(led: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket's member and leader, the smaller node last."""
    pairs = led.where("node <> leader")
    return pairs.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()


def _texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, text) for some nodes; joined by id as well, so that many copies of a text are spread out."""
    wanted = wanted.select("node", F.col("content").alias("_content"), F.col("id").alias("_id"))
    found = rows.join(wanted, F.col("content").eqNullSafe(F.col("_content")) & F.col("id").eqNullSafe(F.col("_id")))
    return stored(found.select("node", "text").dropDuplicates(["node"]), "bucket-texts")


def _verified(pairs: DataFrame, texts: DataFrame, weights, similarity: float) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = weighted_jaccard(batch.column(2), batch.column(3), weights.value) >= similarity
            yield batch.select([0, 1]).filter(pa.array(close))

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with its own columns; of rows equal in identifier and text, one stays."""
    classes = stored(near_duplicate_classes(docs, similarity, id_col, text_col), "near-duplicate-classes")
    mark = uuid4().hex
    key = [F.col(id_col).alias(f"id_{mark}"), F.col("text_md5").alias(f"md5_{mark}")]
    same = F.col(f"id_{mark}").eqNullSafe(F.col(id_col)) & (F.col(f"md5_{mark}") == F.md5(F.coalesce(text_col, F.lit("")).cast("binary")))
    kept = docs.join(classes.where("not kept").select(key), same, "left_anti")
    repeated = stored(classes.where("kept and class_size > 1").groupBy(key).count().where("count > 1").drop("count"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").union(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
