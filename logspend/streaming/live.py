"""The live cost job: log files as they land, routed, delivered, archived and priced as one stream.

Collectors drop text files into folders named after the minute in which the lines
were received, ``minute=YYYYMMDDHHMM``. Each micro-batch is classified once and
goes to all lanes. Its counts are written last: a batch counts, and its hot lines
are read, only when all of its output is complete. A batch that is run again after
a failure replaces its own output.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import DEFAULT_PRICES, LANES, Prices, prepare_session
from logspend.functions.pricing import cold_monthly_cost, hot_cost
from logspend.operators.classify import classify, non_empty, tier_lane
from logspend.operators.policy import archive_hour_of
from logspend.sources.archive import write_archive
from logspend.streaming.jobs import ALL_THERE_IS

_COUNTS = "lane string, received timestamp, events bigint, bytes bigint, batch bigint"


def read_log_files(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the non-empty lines of landed text files, byte for byte: raw and recv_ts, the minute of receipt."""
    prepare_session(spark)
    lines = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_trigger).text(landing))
    minute = F.regexp_extract(F.col("_metadata.file_path"), r"/minute=(\d{12})/", 1)
    return non_empty(lines.select(F.col("value").alias("raw"), F.try_to_timestamp(minute, F.lit("yyyyMMddHHmm")).alias("recv_ts")))


def start_live(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ALL_THERE_IS):
    """Route lines by the tiers policy: hot text to ``out/hot``, cold lines to ``out/archive``, counts to ``out/counts``."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def ship(batch: DataFrame, number: int) -> None:
        routed = archive_hour_of(classify(batch, keep_work=True)).withColumn("lane", tier_lane())
        routed = routed.select("lane", "hour", "recv_ts", "raw", "raw_bytes").persist()
        try:
            (routed.where("lane = 'hot'").select(F.col("raw").alias("value"))
             .write.mode("overwrite").option("lineSep", "\n").text(f"{out}/hot/batch={number}"))
            write_archive(routed.where("lane = 'cold'"), f"{out}/archive", f"{stream}-{number}")
            lanes = F.when(F.col("lane") == "dropped", F.array(F.lit("raw"))).otherwise(F.array(F.lit("raw"), "lane"))
            (routed.select(F.explode(lanes).alias("lane"), F.col("recv_ts").alias("received"), "raw_bytes")
             .groupBy("lane", "received").agg(F.count(F.lit(1)).alias("events"), F.sum("raw_bytes").alias("bytes"))
             .coalesce(1).write.mode("overwrite").parquet(f"{out}/counts/batch={number}"))
        finally:
            routed.unpersist()

    return [lines.writeStream.foreachBatch(ship).option("checkpointLocation", checkpoint).trigger(**trigger).start()]


def read_hot(spark: SparkSession, out: str) -> DataFrame:
    """The delivered hot lines of all complete batches."""
    complete = spark.read.schema(_COUNTS).parquet(f"{out}/counts").select("batch").distinct()
    hot = spark.read.schema("value string, batch bigint").option("lineSep", "\n").text(f"{out}/hot")
    return hot.join(F.broadcast(complete), "batch").select(F.col("value").alias("raw"))


def reset_meter(spark: SparkSession, out: str, since: datetime) -> None:
    """Leave lines received before ``since``, a whole minute, out of events, bytes and cost from now on.

    The archive, the delivered lines and the place in the input stay as they are.
    """
    if since.second or since.microsecond:
        raise ValueError(f"the meter counts by minute and cannot be reset at {since}")
    spark.createDataFrame([(since,)], "since timestamp").write.mode("append").parquet(f"{out}/resets")


def read_meter(spark: SparkSession, out: str, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Per lane: all lines so far, and events, bytes and cost since the last reset."""
    spark.createDataFrame([], "since timestamp").write.mode("append").parquet(f"{out}/resets")
    since = spark.read.schema("since timestamp").parquet(f"{out}/resets").agg(F.max("since")).first()[0]
    counts = spark.read.schema(_COUNTS).parquet(f"{out}/counts")
    every = counts.select("lane", "received", "events", "bytes").unionByName(
        spark.createDataFrame([(lane, None, 0, 0) for lane in LANES], "lane string, received timestamp, events bigint, bytes bigint"))
    counted = F.lit(True) if since is None else F.col("received") >= F.lit(since)
    metered = every.groupBy("lane").agg(
        F.sum("events").alias("total_lines"),
        *[F.coalesce(F.sum(F.when(counted, F.col(name))), F.lit(0)).alias(name) for name in ("events", "bytes")])
    cost = F.when(F.col("lane") == "cold", cold_monthly_cost(F.col("bytes"), prices)) \
        .otherwise(hot_cost(F.col("bytes"), F.col("events"), prices))
    return metered.select("*", cost.alias("cost_usd"))
