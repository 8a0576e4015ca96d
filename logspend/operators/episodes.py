"""Crash loops and retry storms: runs of one repeat signature on a node without a longer pause.

Lines are summed by minute first, before they move, since lines of one minute are
never further apart than a pause. So a loop of any size is a few rows, and rows that were summed
apart, in any order, can be joined later with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 60
_KEYS = ("node", "dup_key")


def runs_of(verdicts: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Runs of lines with a repeat signature: node, dup_key, start_ts, end_ts, lines and bytes."""
    span = F.floor(F.unix_micros("recv_ts") / (pause_seconds * 1_000_000))
    summed = verdicts.where("dup_key is not null").groupBy(*_KEYS, span.alias("span")).agg(
        F.min("recv_ts").alias("start_ts"), F.max("recv_ts").alias("end_ts"), F.count(F.lit(1)).alias("lines"),
        F.sum("raw_bytes").alias("bytes"))
    return join_runs(summed.drop("span"), pause_seconds)


def join_runs(runs: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Join runs that overlap, or follow each other in less than the pause."""
    ordered = Window.partitionBy(*_KEYS).orderBy("start_ts", "end_ts")
    reached = F.max(F.unix_micros("end_ts")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("start_ts") - reached >= pause_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = runs.withColumn("starts", starts) \
        .withColumn("run", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_KEYS, "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes")).drop("run")
