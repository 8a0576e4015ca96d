"""Mixing sources to target weights, by quality-weighted sampling without Python.

Each source gets a budget of words. Whole epochs of the source come first. The
rest of the budget is drawn without replacement: every document gets an
exponential key divided by its quality weight, keys are sorted within the
source, and documents are taken until their sizes fill the budget. The document
at the edge gives just the words that fill it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.llm.ranks import hash_unit, running_total

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_EPOCHS) -> DataFrame:
    """Budget of each source: one row per source in, the same with ``number`` and ``target``.

    ``sizes`` holds source and source_size. Sources in order of code point, null
    last, weigh ``weights`` in turn and share ``share`` of all words. No source
    gets over ``most`` times its size; what it leaves is shared by weight among
    the others. Sources are capped in order of size by weight, so running sums
    over one row per source find which ones are capped.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("_need", "number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("number") % len(weights) + 1).cast("int"))
    capped_before = F.coalesce(F.sum("_cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("_weight", weight)
            .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("_need", F.col("_cap") / F.col("_weight"))
            .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_level", (F.col("_budget") - capped_before) / weight_left)
            .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_need"), F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_level").isNull() | (F.col("_need") <= F.col("_level")), F.col("_cap"))
                        .otherwise(F.col("_level") * F.col("_weight")))
            .select("source", "source_size", "number", "target"))


def mix(docs: DataFrame, size: Column, quality: DataFrame | None = None, weights: tuple[float, ...] = WEIGHTS,
        share: float = SHARE, most: float = MOST_EPOCHS, best: float = 3.0) -> DataFrame:
    """How many words the mix takes of every document.

    Returns doc_id, size, source_size, target and taken. ``quality`` may hold
    doc_id and quality (0 to 1); a document of quality 1 is drawn ``best`` times
    as readily as one of quality 0 or unknown quality. Keys depend on doc_id and
    size alone, so reruns agree. Null sources form one source, documents without
    words are never taken, and repeated rows are drawn one by one.
    """
    rows = docs.select("doc_id", "source", size.cast("long").alias("size"))
    if quality is None:
        rows = rows.withColumn("_quality", F.lit(1.0))
    else:
        known = quality.groupBy("doc_id").agg(F.max("quality").cast("double").alias("_known"))
        within = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("_known", F.lit(0.0))))
        rows = rows.join(known, "doc_id", "left").withColumn("_quality", 1 + (best - 1) * within).drop("_known")
    rows = cut_lineage(rows)
    sources = cut_lineage(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, share, most))
    # The exponential key -ln(u) / weight, as 1 - exp(-key): the same order, between 0 and 1.
    key = 1 - F.pow(1 - hash_unit("doc_id", "size"), 1 / F.col("_quality"))
    drawn = (rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_key", F.least(key, F.lit(1 - 2.0 ** -50))))
    summed = running_total(drawn, "number", "_key", ["doc_id", "size"], value="size", name="_before")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return summed.select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).alias("taken"))
