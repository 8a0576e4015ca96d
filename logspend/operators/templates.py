"""Template mining: group free-form messages into families by repeated refinement.

Lines without a repeat signature are reduced to a message (an app line's
``msg``, a container payload, else the line), variable-looking tokens are
masked, and the words are grouped:

1. Coarse: lines of one source, word count and first word form a group; a
   word position stays literal when it holds one value in the group, else it
   becomes ``<*>``.
2. Refine, repeatedly: a group is split on wildcard positions that take only
   a few values, and positions are measured again inside the new groups.

Per-position variability is a distinct-count sketch, which is exact for the few
values that matter here. Sketches combine map-side, so words are not shuffled;
they are joined back through a size-checked broadcast, so a family
holding a third of all lines costs no hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.functions import json as J
from logspend.operators.sizing import join_small

WILDCARD = "<*>"
# A wildcard position with at most this many values splits its group when refining.
SPLIT_VALUES = 4
REFINE_ROUNDS = 2
# 2^8 registers: a sketch of at most 256 bytes that lists its values while there are up to seven.
SKETCH_BITS = 8

# Variable tokens, masked before grouping: times, IPs, hex ids, numbers, quoted text.
_MASKS = (
    (r"\d{4}-\d{2}-\d{2}[T ][0-9:.,]+Z?", "<time>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "<ip>"),
    (r"\b[0-9a-fA-F]{8,}\b", "<hex>"),
    (r"\b\d+(?:\.\d+)?\b", "<num>"),
    (r'"[^"]*"', "<str>"),
)


def message_of(verdicts: DataFrame) -> Column:
    """The free-form text of a line: app ``msg``, container payload, else the line itself."""
    app_msg = J.string_field(F.col("_json"), "msg")
    return (F.when(F.col("src") == "app", F.coalesce(app_msg, F.lit("")))
            .when(F.col("src") == "k8s", F.col("payload"))
            .otherwise(F.col("raw")))


def mask(text: Column) -> Column:
    for pattern, token in _MASKS:
        text = F.regexp_replace(text, pattern, token)
    return text


def _variability(df: DataFrame, group: str) -> DataFrame:
    """Per group, a map position -> number of distinct words there, estimated above seven."""
    marked = F.concat(F.lit("="), "word")  # sketches pass over empty strings
    per_pos = df.select(group, F.posexplode("words").alias("pos", "word")) \
        .groupBy(group, "pos").agg(F.hll_sketch_estimate(F.hll_sketch_agg(marked, F.lit(SKETCH_BITS))).alias("n"))
    return per_pos.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("_var"))


def _template(words: Column, var: Column, max_values: int) -> Column:
    kept = F.transform(words, lambda w, i: F.when(F.coalesce(var[i], F.lit(0)) <= max_values, w)
                       .otherwise(F.lit(WILDCARD)))
    return F.concat_ws(" ", kept)


def mine_templates(verdicts: DataFrame, rounds: int = REFINE_ROUNDS,
                   split_values: int = SPLIT_VALUES) -> DataFrame:
    """Per line: ``template`` of its family. Needs ``keep_work`` verdicts; keyed lines are left out."""
    free = verdicts.filter(F.col("dup_key").isNull())
    words = F.split(F.trim(mask(message_of(free))), r"\s+")
    df = free.select("seq", "src", "raw_bytes", words.alias("words"))
    df = df.withColumn("group", F.concat_ws("\u0001", F.col("src"), F.size("words").cast("string"),
                                              F.col("words")[0]))
    # Each round reads its table twice (its variability, then the join), so
    # the table is saved once per round instead of re-deriving every round.
    df = cut_lineage(df)
    var = _variability(df, "group")
    df = join_small(df, var, "group", "left").withColumn("template", _template(F.col("words"), F.col("_var"), 1))
    for _ in range(rounds):
        # Split each family on its wildcard positions that take only a few values.
        splitter = F.transform(F.col("words"), lambda w, i: F.when(
            (F.coalesce(F.col("_var")[i], F.lit(0)) > 1) & (F.col("_var")[i] <= split_values), w))
        df = cut_lineage(df.withColumn("group", F.concat_ws("\u0001", F.col("src"), F.col("template"),
                                                            F.concat_ws(" ", splitter))).drop("_var"))
        var = _variability(df, "group")
        df = join_small(df, var, "group", "left").withColumn(
            "template", _template(F.col("words"), F.col("_var"), 1))
    return df.drop("_var", "group")


def template_costs(mined: DataFrame) -> DataFrame:
    """Lines and bytes per (src, template), costliest first, with the share of all free-form bytes."""
    per = mined.groupBy("src", "template").agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                                               F.sum("raw_bytes").cast("bigint").alias("bytes"))
    total = mined.agg(F.sum("raw_bytes")).scalar()
    return per.select("src", "template", "lines", "bytes",
                      F.when(total == 0, F.lit(0.0)).otherwise(F.col("bytes") * 100.0 / total).alias("byte_pct")) \
        .orderBy(F.col("bytes").desc(), "src", "template")
