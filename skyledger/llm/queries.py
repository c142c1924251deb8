"""Named queries over a folder of corpus tables: documents, labels and benchmark."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    repeated_passages,
    secret_scan,
    surrogates,
    token_store,
    toxicity,
)
from skyledger.llm.storage import stored
from skyledger.session import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    marked = decontamination.mark_contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    items = decontamination.hit_items()
    return marked.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "source", "epochs")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of identical texts: the one with the largest id."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicate_classes(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as directly addressable codes and check what is read back."""
    store = scratch_folder(spark, "token-store")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(table(spark, folder, "documents"), store, tokenizer, end_id=2, words_apart=True)
    return token_store.token_checksums(token_store.read_tokens(spark, store))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    described = stored(quality.with_statistics(table(spark, folder, "documents")), "text-statistics")
    labels = table(spark, folder, "labels").where(quality.id_fold("doc_id", 3) != 1)
    model = quality.fit(described, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return _scored(quality.score_statistics(described, model).withColumnRenamed("id", "doc_id"), quality.id_fold("doc_id", 3) == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from confirmed toxic texts and unlabelled ones."""
    docs, in_training = table(spark, folder, "documents"), quality.id_fold("doc_id", 5) != 0
    labels = table(spark, folder, "labels").where(in_training & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    weights = toxicity.fit(docs.where(in_training), labels.where("toxic = 1").select("doc_id"), prior)
    return _scored(toxicity.score_texts(docs, weights), ~in_training)


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data; without SURROGATE_KEY, every run draws a key of its own."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex())


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secret_scan.secret_spans(table(spark, folder, "documents"), vocabulary)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), digest, listed(F.col("spans")).alias("spans"), count("random"))


def line_copies_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line runs that earlier documents already have."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that stand anywhere else too, and what is left of it."""
    left = repeated_passages.drop_repeated_passages(table(spark, folder, "documents"), length=200, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
