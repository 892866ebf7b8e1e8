"""Jobs over a folder of Parquet tables, each a row per document, page or
conversation, with digests in place of long results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import bpe, chat, clusters, collocations, decontaminate, exact, lines, near, packing, secrets, toxicity, urls, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(count(kind) for kind, *_ in secrets.FORMS), F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Conversations of an event log, formatted and read back: turns, and the text to learn."""
    done = chat.format_conversations(events).select("conv_id", "segments", chat.formatted_text(F.col("segments")).alias("formatted"))
    joined = lambda parts: F.array_join(parts, "")
    learned = joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])))
    read = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").alias("size"))
    turns: Column = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("bigint").alias("formatted_chars"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items."""
    found = decontaminate.find_benchmark(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("found.hits", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.col("found.items").alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of each document, and what they decode to."""
    table = bpe.read_ranks(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), table)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without lines that many documents repeat."""
    kept = lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back from them."""
    pages = _table(spark, folder, "pages")
    read = warc.read_payloads(warc.archive_pages(pages))
    stored, key = F.col("payload").isNotNull(), pages.schema["page_id"].dataType
    return read.select(
        F.col("page_id").cast(key).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(stored, warc.sha1_base32(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that has seen two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(F.coalesce(~held_out, F.lit(False))).select("doc_id", "toxic")
    model = toxicity.train(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), model.score(spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most attached phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster of 16, and how tight it is."""
    found = clusters.cluster_vectors(_table(spark, folder, "embeddings"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def packed_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 tokens, a row per part of a document."""
    table = bpe.read_ranks(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = packing.tokenizer(spark, table, end=1)
    docs = _table(spark, folder, "documents").select("doc_id", tokens(F.col("text")).alias("ids"))
    packed = packing.pack_examples(docs, cut=True, id_col="doc_id")
    parts = packed.select("sequence_id", F.explode("segments").alias("s"))
    return parts.select(
        F.col("s.id").alias("doc_id"),
        "s.start",
        "s.length",
        F.col("s.crc32").alias("ids_crc32"),
        F.col("s.total").alias("doc_tokens"),
        "sequence_id",
        "s.offset",
    )
