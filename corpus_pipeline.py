"""A training corpus from raw documents, in five stages.

Documents whose language is not recognised go, then all but one of each group of
near duplicates, then passages that an earlier document holds as well. What is
left is mixed to the target weights of its sources and packed into token
sequences. Each stage is saved before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import run_dir
from logspend.llm import language, mixing, neardup, packing, repeats
from logspend.llm.queries import table
from logspend.operators.sizing import join_small


def with_own_id(docs: DataFrame) -> DataFrame:
    """Add the column own_id, and make doc_id tell rows apart that lack an id or share one.

    Such rows get a negative id made from their id and text; only equal rows still share it.
    """
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("shared"))
    marked = join_small(docs.withColumn("own_id", F.col("doc_id")), shared, "doc_id", "left")
    made = -1 - F.shiftrightunsigned(F.xxhash64("own_id", "text"), 2)
    return marked.withColumn("doc_id", F.when(F.col("own_id").isNull() | F.col("shared"), made).otherwise(F.col("own_id"))).drop("shared")


def recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language a model of the labelled ones recognises."""
    return language.keep_identified(docs, language.fit(docs, F.lit(True)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates.

    Documents without an id stay, since no decision can name them. Of equal rows
    with one id, one stays.
    """
    groups = neardup.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return (docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id is null")))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; those left empty go."""
    cut = repeats.remove_repeats(with_own_id(docs), with_text=True, carried=["lang", "source", "own_id"])
    return (cut.where("n_removed = 0 or text <> ''")
            .select(F.col("own_id").alias("doc_id"), "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them.

    The last copy of the document at the edge of a source's budget holds only
    the words taken, with single spaces between them. Equal rows are taken alike.
    """
    docs = with_own_id(docs)
    words = mixing.word_count(F.col("text"))
    drawn = mixing.mix(docs, words, table(spark, folder, "labels"))
    taken = drawn.where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    first_words = F.array_join(F.slice(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""),
                                       F.lit(1), left.cast("int")), " ")
    return (docs.join(taken, "doc_id").withColumn("copy", F.explode(copies))
            .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(first_words))
            .select(F.col("own_id").alias("doc_id"), "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes among sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", recognised),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return the packed pieces."""
    docs, saved = table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{saved}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
