"""The corpus operators applied to a data folder, each as (spark, data_dir) -> DataFrame.

`data_dir` holds documents, embeddings, pages, benchmark and labels as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanes.llm import (byte_pairs, decontamination, filter_audit, near_duplicates, packing, secrets, sharding, source_audit, toxicity,
                       url_rules, vector_search)
from lanes.llm.common import text_or_empty

TOXIC_FROM = 0.3
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in each document, and a digest of those that known patterns find."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"), ["doc_id"])
    kinds = F.array(*map(F.lit, secrets.KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), carry={"ids_crc32": F.crc32("ids")})


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, from whose labels nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they hold."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in eight shards whose row counts differ by one at most."""
    shards = sharding.write_shards(_table(spark, data_dir, "documents"), 8)
    text = text_or_empty()
    return shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they are decoded to."""
    ids = _table(spark, data_dir, "documents").select("doc_id", byte_pairs.token_ids(F.col("text"), rank_file()).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded_bytes(F.col("ids"), rank_file()), 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_audit.source_divergence(_table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in each order of applying them."""
    return filter_audit.order_steps(filter_audit.failure_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))
