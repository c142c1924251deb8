"""Prepare a corpus of documents for training: filter, de-duplicate, decontaminate, mix and tokenise.

Each stage takes (spark, docs, folder) and returns the documents that go on; `folder` holds
the tables that a stage needs besides them.  Every stage's result is written before the next
one begins, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, mixing, near_dedup, quality, token_store
from skyledger.llm.storage import stored
from skyledger.session import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from all labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality.keep_good_texts(docs, quality.fit(quality.with_statistics(docs), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample the documents of each source up to its share of the mix."""
    return mixing.sample_mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all documents; returns where each document lies in the store."""
    store = scratch_folder(spark, "token-store")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(docs, store, tokenizer, end_id=2, words_apart=True)
    return token_store.token_checksums(token_store.read_tokens(spark, store)).withColumn("store", F.lit(store))


STAGES = [
    ("quality classifier", filter_quality),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
