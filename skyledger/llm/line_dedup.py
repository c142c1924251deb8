"""Delete runs of lines that an earlier document, or an earlier place, already has.

Lines become numbers, and the suffixes of the documents' number sequences are ranked by
ever longer prefixes: the ranks of runs of n lines at two neighbouring places give the rank
of the run one line longer, in order.  Suffixes of equal rank are neighbours in the suffix
array and share a prefix of that many lines, so each rank is one interval of common
prefixes.  Ranking stops at the number of lines from which every run counts: every longer
repeated run consists of such runs, so their union is the union of all maximal repeated
runs.  Shorter runs count if they have enough words.  Of each interval the first copy stays.

Lines that occur once are dropped before the first ranking, since no repeated run has any.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.storage import stored

MIN_LINES = 3
LONG_LINE_WORDS = 25


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_words: int = LONG_LINE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents with later copies of line runs deleted, and n_dropped, the number of lines deleted.

    A run counts from `min_lines` lines on, and a shorter one, or a single line, from
    `long_line_words` words on.
    Blank lines are no part of a run and always stay.  The first copy is the one of the
    smallest identifier (NULL first), then of the earliest line; copies that overlap it leave it whole.  Rows that repeat both
    identifier and text count as one document.  A column named n_dropped is overwritten.
    """
    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content")]
    lines = docs.where(F.col(text_col).contains("\n") | (F.length(text_col) > 0)).select(*key, F.split(text_col, "\n").alias("lines"))
    full = F.expr("filter(transform(lines, (l, k) -> struct(k as line, l as text)), l -> l.text rlike '[^ \\t\\r]')")
    rows = lines.select("id", "content", F.posexplode(full).alias("place", "l")).select(
        "id", "content", "place", F.col("l.line").alias("line"), F.md5("l.text").alias("code"), F.regexp_count("l.text", F.lit(r"\S+")).alias("words")
    )
    rows = stored(rows, "lines")
    ranks = _ranked(rows.groupBy("code").count().where("count > 1").select("code"), ["code"])
    singles = stored(rows.join(ranks, "code").select("id", "content", "place", "line", "words", "rank").distinct(), "repeated-lines")
    runs = singles.select("id", "content", "place", "rank", "words", F.col("words").alias("last"))
    late = _later_copies(runs if min_lines <= 1 else runs.where(F.col("words") >= long_line_words), 1)
    for length in range(2, min_lines + 1):
        runs = _longer(runs)
        late = late.union(_later_copies(runs if length == min_lines else runs.where(F.col("words") >= long_line_words), length))
    places = singles.select("id", "content", "place", "line")
    same = [F.col("p.id").eqNullSafe(F.col("d.id")), F.col("p.content") == F.col("d.content")]
    dropped = late.distinct().alias("d").join(places.alias("p"), [*same, F.col("p.place") == F.col("d.place")]).select("p.id", "p.content", "p.line")
    dropped = stored(dropped.groupBy("id", "content").agg(F.collect_set("line").alias("gone")), "dropped-lines")
    # This list grows with the corpus, so it is never broadcast.
    mark = f"dropped_{uuid4().hex}"
    dropped = dropped.select(F.struct("id", "content").alias(mark), F.col("gone").alias(f"{mark}_lines"))
    joined = docs.join(dropped.hint("merge"), F.col(id_col).eqNullSafe(F.col(f"{mark}.id")) & (F.xxhash64(text_col) == F.col(f"{mark}.content")), "left")
    marked = joined.drop(mark, "n_dropped")
    schema = T.StructType([f for f in marked.schema if f.name != f"{mark}_lines"] + [T.StructField("n_dropped", T.IntegerType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = batch.column(f"{mark}_lines").to_pylist()
            texts = [_without(text.as_py(), lines) if lines else text.as_py() for text, lines in zip(batch.column(text_col), gone)]
            columns = {n: batch.column(n) for n in batch.schema.names if n != f"{mark}_lines"}
            columns[text_col] = pa.array(texts, batch.column(text_col).type)
            columns["n_dropped"] = pa.array([len(lines or ()) for lines in gone], pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    return marked.mapInArrow(cut, schema)


def _without(text: str, lines: list[int]) -> str:
    """The text without the lines of these numbers."""
    gone = set(lines)
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def _ranked(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Number distinct keys so that the numbers are in the order of the keys."""
    return stored(keys.orderBy(*columns).withColumn("rank", F.monotonically_increasing_id()), "ranks")


def _longer(runs: DataFrame) -> DataFrame:
    """Rank runs that are one line longer, by the ranks of the runs that begin at both places; unrepeated ones go."""
    ahead = runs.select(
        F.col("id").alias("_id"), F.col("content").alias("_content"), (F.col("place") - 1).alias("_place"), F.col("rank").alias("then"), F.col("last").alias("_last")
    )
    at = F.col("id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")) & (F.col("place") == F.col("_place"))
    words = (F.col("words") + F.col("_last")).alias("words")
    pairs = stored(runs.join(ahead, at).select("id", "content", "place", F.col("rank").alias("now"), "then", words, F.col("_last").alias("last")), "run-pairs")
    ranks = _ranked(pairs.groupBy("now", "then").count().where("count > 1").select("now", "then"), ["now", "then"])
    return stored(pairs.join(ranks, ["now", "then"]).select("id", "content", "place", "rank", "words", "last"), "runs")


def _later_copies(runs: DataFrame, length: int) -> DataFrame:
    """The places of all lines in the runs of each rank but the first, without those that the first has too."""
    first = runs.groupBy("rank").agg(F.min(F.struct("id", "content", "place")).alias("first"))
    late = runs.join(stored(first, "first-copies"), "rank").where(~F.struct("id", "content", "place").eqNullSafe(F.col("first")))
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("content") == F.col("first.content"))
    start = F.when(same, F.greatest("place", F.col("first.place") + length)).otherwise(F.col("place"))
    return late.select("id", "content", F.explode(F.sequence(start, F.col("place") + (length - 1))).alias("place"))
