"""Mix sources to target weights by weighted sampling without replacement.

Sources share a budget of words by weight; a source's target never exceeds a given number
of epochs over its words.  Complete epochs of a source are taken first.  The rest of its
target is a weighted sample after Efraimidis and Spirakis: every document draws the key
-ln(u) / quality, u uniform from a hash of the document, and the documents with the
smallest keys are taken until their sizes fill the budget.

No source is ever sorted in one task.  Keys are first summed in narrow bands per source,
which finds the one band where the budget ends; only that band's documents are ordered.
All that comes back is one cut-off key per source, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

SHARES = (5.0, 2.0, 1.0)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2.0
BAND_ROWS = 2000
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Runs of characters other than white space (space, tab, line breaks); 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def text_quality(text: str = "text") -> Column:
    """A weight from 0.25 to 1 that falls with the share of symbols among a text's characters."""
    symbols = F.regexp_count(F.col(text), F.lit(r"[!-/:-@\[-`{-~]"))
    return F.coalesce(F.greatest(F.lit(0.25), 1 - 3 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.25))


def source_targets(sizes: DataFrame, shares: tuple = SHARES, budget_ratio: float = BUDGET_RATIO, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's target number of words to rows of (source, source_size).

    Sources ordered by code point, NULL last, have the `shares` in turn.  What a capped source
    cannot take goes to the others by weight, until none is above its cap: every target is
    min(cap, level * weight), and the level follows from sums over the sources ordered by
    cap / weight.  The work is on one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(shares)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, shares)), turn + 1))
    capped = weighed.withColumn("cap", F.col("source_size") * max_epochs).withColumn("cap_level", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) * budget_ratio - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / weights)
    # The first source that the level leaves below its cap sets the level of all that follow.
    level = F.min(F.when(F.col("level") < F.col("cap_level"), F.struct("cap_level", "level"))).over(everything)["level"]
    target = F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap"))
    return levels.withColumn("target", target).select("source", "source_size", "source_rows", "target")


def mix_sources(
    docs: DataFrame,
    quality: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shares: tuple = SHARES,
    budget_ratio: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add size, source_size, target and epochs (how often the mix takes the document) to all documents.

    `quality` is the positive weight of a document in the sample; by default it is
    `text_quality`.  A NULL source is a source of its own; texts without words have size 0
    and are taken in complete epochs only.  Rows that repeat both identifier and text share
    one key and are taken or left together.  Columns with these names are replaced.
    """
    added = ("size", "source_size", "target", "epochs")
    mixed = _taken(docs, quality, seed, id_col, text_col, source_col, shares, budget_ratio, max_epochs)
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def sample_mix(
    docs: DataFrame,
    quality: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shares: tuple = SHARES,
    budget_ratio: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """The mix itself: each document as often as `mix_sources` takes it, with its own columns whatever their names."""
    mixed = _taken(docs, quality, seed, id_col, text_col, source_col, shares, budget_ratio, max_epochs)
    return mixed.where("epochs > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select("row.*")


def _taken(
    docs: DataFrame, quality: Column | None, seed: int, id_col: str, text_col: str, source_col: str, shares: tuple, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """(row, size, source_size, target, epochs) of all documents; `row` holds their own columns, so no names can clash."""
    u = (F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)).bitwiseAND(F.lit(2**52 - 1)) + F.lit(0.5)) / F.lit(float(2**52))
    weight = F.greatest(text_quality(text_col) if quality is None else quality, F.lit(1e-6))
    key = F.pow(u, 1 / weight)  # falls as -ln(u) / weight rises, and lies between 0 and 1
    sized = docs.select(F.struct("*").alias("row"), word_count(text_col).alias("size"), (1 - key).alias("key"), F.col(source_col).alias("source"))
    keys = stored(sized.select("source", "size", "key"), "mixing-keys")
    per_source = keys.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = stored(source_targets(per_source, shares, budget_ratio, max_epochs), "mixing-targets")
    cuts = _few(stored(_cut_keys(keys, targets), "mixing-cuts")).select(
        F.col("source").alias("name"), "source_size", "target", "whole", "cut"
    )
    taken = F.col("whole") + F.when((F.col("size") > 0) & (F.col("key") < F.col("cut")), 1).otherwise(0)
    mixed = sized.join(cuts, F.col("source").eqNullSafe(F.col("name")))
    return mixed.select("row", "size", "source_size", "target", taken.cast("int").alias("epochs"))


def _few(sources: DataFrame) -> DataFrame:
    """Mark a table of sources for broadcasting if it is small enough; else Spark joins it by shuffle."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _cut_keys(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the complete epochs and the key below which documents fill what is left of the target."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plans = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    plans = plans.withColumn("bands", F.greatest(F.lit(1), F.ceil(F.col("source_rows") / BAND_ROWS)))
    named = _few(plans).select(F.col("source").alias("name"), "bands", "budget")
    banded = (
        keys.where("size > 0")
        .join(named, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("band", F.floor(F.col("key") * F.col("bands")))
        .select("name", "budget", "band", "key", "size")
    )
    upto = Window.partitionBy("name").orderBy("band")
    sums = banded.groupBy("name", "budget", "band").agg(F.sum("size").alias("band_size")).withColumn("upto", F.sum("band_size").over(upto))
    last = (
        sums.where("upto >= budget")
        .groupBy("name")
        .agg(F.min(F.struct("band", (F.col("upto") - F.col("band_size")).alias("before"))).alias("end"))
        .select(F.col("name").alias("end_name"), F.col("end.band").alias("end_band"), F.col("end.before").alias("before"))
    )
    # Within the last band, a document is taken while at least half of it fits.
    ordered = Window.partitionBy("name").orderBy("key")
    edge = banded.join(last, F.col("name").eqNullSafe(F.col("end_name")) & (F.col("band") == F.col("end_band")))
    fits = edge.withColumn("sum", F.sum("size").over(ordered)).where(F.col("before") + F.col("sum") - F.col("size") / 2 > F.col("budget"))
    first_out = fits.groupBy("name").agg(F.min("key").alias("out"))
    ends = last.join(first_out, F.col("end_name").eqNullSafe(F.col("name")), "left").select("end_name", "out", "end_band")
    cuts = plans.join(ends, F.col("source").eqNullSafe(F.col("end_name")), "left")
    # The key of the first document left out; the band's end if all of the band is taken.
    cut = F.when(F.col("budget") <= 0, F.lit(0.0)).otherwise(F.coalesce("out", (F.col("end_band") + 1) / F.col("bands"), F.lit(2.0)))
    return cuts.withColumn("cut", cut).select("source", "source_size", "target", "whole", "cut")
