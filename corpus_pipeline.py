"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before
it kept; ``folder`` holds the tables that a stage needs besides.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import bpe, decontaminate, lines, near, toxicity
from lodestar.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.7) -> DataFrame:
    """Documents that score below ``threshold``, by a model fitted to all labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.filter(model.score(spark, F.col("text")) < threshold)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them repeat."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str, similarity: int = 80) -> DataFrame:
    """One document of each group that near-duplicates of at least ``similarity`` percent form."""
    others = near.near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    return docs.join(materialize(others, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark."""
    found = decontaminate.find_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into="benchmark_hits")
    return found.filter(F.size("benchmark_hits.items") == 0).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
