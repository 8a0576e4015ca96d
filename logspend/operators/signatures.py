"""Saved summaries of repeat signatures, from which any range of time can be answered.

A summary holds the lines of ten minutes and a theta sketch of their signatures. Sketches can be
merged and subtracted, so the number of signatures in a month, and of those that are new in it,
comes from the summaries alone. A sketch is exact up to its size and keeps that size beyond it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_MINUTES = 10
SLOTS_BEFORE = 6
# log2 of the hashes a sketch holds: above 32,768 signatures the error is about 0.6%.
SKETCH_LG = 15


def summarize(verdicts: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """One summary (slot, lines, sketch) per slot with lines. Late lines may get a further one for their slot."""
    seconds = minutes * 60
    slot = F.timestamp_seconds(F.floor(F.unix_micros("recv_ts") / (seconds * 1_000_000)) * seconds)
    # Lines are counted by signature first, so that a frequent signature reaches its sketch once a task.
    return (verdicts.groupBy(slot.alias("slot"), "dup_key").agg(F.count(F.lit(1)).alias("lines"))
            .groupBy("slot").agg(F.sum("lines").alias("lines"), F.theta_sketch_agg("dup_key", SKETCH_LG).alias("sketch")))


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """One summary per value of ``keys``."""
    return summaries.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.theta_union_agg("sketch", SKETCH_LG).alias("sketch"))


def count_keys(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")


def new_per_slot(summaries: DataFrame, minutes: int = SLOT_MINUTES, before: int = SLOTS_BEFORE) -> DataFrame:
    """Per slot with lines: its signatures, those of the ``before`` slots by the clock, and how many are new."""
    slots = merged(summaries, "slot")
    later = F.explode(F.sequence(F.lit(1), F.lit(before)))
    past = (merged(summaries.withColumn("later", later).withColumn("slot", F.timestamp_seconds(
        F.unix_seconds("slot") + F.col("later") * minutes * 60)), "slot").select("slot", F.col("sketch").alias("past")))
    fresh = F.when(F.col("past").isNull(), F.col("sketch")).otherwise(F.theta_difference("sketch", "past"))
    return slots.join(past, "slot", "left").select("slot", "lines", count_keys(F.col("sketch")).alias("keys"),
                                                   count_keys(F.col("past")).alias("past_keys"), count_keys(fresh).alias("new_keys"))


def new_in_range(summaries: DataFrame, start: datetime, end: datetime, since: datetime) -> DataFrame:
    """One row for the slots from ``start`` up to ``end``: lines, keys, and new_keys that none from ``since`` to ``start`` has."""
    inside, earlier = (F.col("slot") >= F.lit(start)) & (F.col("slot") < F.lit(end)), (F.col("slot") >= F.lit(since)) & (F.col("slot") < F.lit(start))
    sketch = lambda part: F.theta_union_agg(F.when(part, F.col("sketch")), SKETCH_LG)
    both = summaries.where(inside | earlier).agg(F.coalesce(F.sum(F.when(inside, F.col("lines"))), F.lit(0)).alias("lines"),
                                                 sketch(inside).alias("now"), sketch(earlier).alias("past"))
    return both.select("lines", count_keys(F.col("now")).alias("keys"), count_keys(F.theta_difference("now", "past")).alias("new_keys"))
