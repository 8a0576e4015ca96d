"""Corpus jobs over a folder of Parquet tables, with production settings.

Each takes (spark, folder) and works on the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.llm import (chunks, filter_audit, fingerprints, language, mixing, neardup, packing, repeats, sharding,
                          topk, toxicity, warc)

# Score from which a document is called toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 160 bytes or more, and whole texts, that stand earlier in the corpus too."""
    return chunks.repeated_passages(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards whose row counts differ by one at most."""
    return (sharding.assign_shards(table(spark, folder, "documents"), 24)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC records and list what the archives hold."""
    return warc.archive_pages(table(spark, folder, "pages")).drop("url", "html")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, better documents first."""
    docs = table(spark, folder, "documents")
    return mixing.mix(docs, mixing.word_count(F.col("text")), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, as tokens, into sequences of at most 1024."""
    return packing.pack_documents(table(spark, folder, "documents"))


def held_out() -> Column:
    """A quarter of all documents, chosen by doc_id, that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is never learned from."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs, language.fit(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited text of it, and how alike they are."""
    return fingerprints.compare_with_successor(table(spark, folder, "documents"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left once every repeated string of 100 bytes is gone."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document; a quarter of them is never learned from."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, table(spark, folder, "labels"), ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
