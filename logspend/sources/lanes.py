"""Lane sinks: copies of lines to named lanes, and delivery into one folder per lane."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import LANES


class LaneError(ValueError):
    """A line was routed to a lane that has no destination."""


def fan_out(lines: DataFrame, lanes=("raw", "policy")) -> DataFrame:
    """One unchanged copy of every line per lane: seq, lane, raw."""
    return lines.select("seq", F.explode(F.array(*[F.lit(n) for n in lanes])).alias("lane"), "raw")


def write_fan_out(laned: DataFrame, root: str) -> None:
    """Each lane's copies into its own folder under ``root``."""
    laned.write.mode("append").partitionBy("lane").parquet(root)


def write_lanes(laned: DataFrame, root: str) -> None:
    """Deliver (lane, raw) rows as text, one folder per lane; any lane but raw, hot or cold fails.

    The lanes are checked before anything is written, so a bad lane leaves
    no partial delivery. This reads the lanes twice: save them first where they are costly to compute.
    """
    bad = laned.filter(~F.coalesce(F.col("lane").isin(*LANES), F.lit(False))).select("lane").limit(1).collect()
    if bad:
        raise LaneError(f"unknown lane {bad[0]['lane']!r}; expected one of {LANES}")
    # Rebalance, not repartition: with three lanes a plain hash shuffle would leave
    # at most three writing tasks; adaptive execution splits each lane into
    # partitions of the advisory size instead.
    (laned.select("lane", F.col("raw").alias("value"))
     .hint("rebalance", "lane").write.mode("append").partitionBy("lane")
     .option("lineSep", "\n").text(root))


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and go on with the written copy, so that several outputs share one computation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deliver(lines: DataFrame, path: str, *folders: str) -> None:
    """Append the text of lines, unchanged, in a folder per value of the ``folders`` columns."""
    out = lines.select(*folders, F.col("raw").alias("value"))
    out = out.hint("rebalance", *folders) if folders else out
    out.write.mode("append").partitionBy(*folders).option("lineSep", "\n").text(path)


def lane_volumes(laned: DataFrame, *keys: str) -> DataFrame:
    """Lines and bytes per lane, and per further keys."""
    return laned.groupBy(*keys, "lane").agg(F.count(F.lit(1)).alias("events"),
                                            F.sum(F.octet_length("raw")).alias("bytes"))


def read_lanes(spark, root: str) -> DataFrame:
    """Delivered lines back as (lane, raw)."""
    return spark.read.option("lineSep", "\n").text(root).select(
        F.col("lane").cast("string").alias("lane"), F.col("value").alias("raw"))
