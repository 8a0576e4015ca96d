"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes a streaming DataFrame and sinks, and returns
the started queries; each ``read_*`` function reads what the sinks hold.
The same column expressions as the batch jobs decide every row.

Sinks are Spark file sinks (exactly once through their metadata logs) or
``foreachBatch`` writers that overwrite one folder per batch id, so a batch
replayed after a failure replaces its own output instead of adding copies.

By default a job stops when it has taken all input there is. With a ``trigger``
such as ``{"processingTime": "10 seconds"}`` it keeps running.
"""

from __future__ import annotations

import hashlib
import json
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from logspend.config import (DEDUPE_MAX_ROWS, DEDUPE_SECONDS, DEFAULT_PRICES, SAMPLE_PCT, SAMPLE_SEED,
                             TTL_SECONDS, Prices, prepare_session)
from logspend.functions.sampling import roll
from logspend.functions.timeparse import iso_timestamp
from logspend.operators import metering as M
from logspend.operators.classify import classify, non_empty, tier_lane
from logspend.operators.dedupe import slot_of, ttl_keep
from logspend.operators.policy import archive_hour_of
from logspend.sources import envelopes as E
from logspend.sources.archive import _file_system, read_archive, write_archive

LINE_SCHEMA = "seq bigint, recv_ts timestamp, node string, origin string, raw string"
EVENT_SCHEMA = ("event_id bigint, ts string, site string, service string, level string, kind string, "
                "message string, http_target string, dup_key string, compliance string, "
                "duration_ms bigint, ever_queried boolean")
PAYLOAD_SCHEMA = "payload_id bigint, lane string, received_at timestamp, body string"
# Take all input there is, then stop.
ALL_THERE_IS = {"availableNow": True}


def read_stream(spark: SparkSession, landing: str, schema: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of Parquet files dropped into a landing folder, oldest first, so many at a time."""
    prepare_session(spark)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def _state_on_disk(df: DataFrame) -> DataFrame:
    """Let streams started from here on keep their state on disk instead of in memory. Restarted ones keep their store."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return df


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, fmt: str = "parquet",
               partition_by=(), **options):
    w = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    for k, v in options.items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**trigger).start()


# ---------------------------------------------------------------------------
# Intake, tiers, audit export, archive.

def start_intake(lines: DataFrame, table: str, checkpoint: str, trigger: dict = ALL_THERE_IS):
    """Append every non-empty line, verbatim, with its size, to a line table."""
    out = non_empty(lines).select("seq", "recv_ts", "node", "raw",
                                  F.octet_length("raw").cast("bigint").alias("raw_bytes"))
    return [_file_sink(out, table, checkpoint, trigger)]


def read_intake(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def _archive_sink(df: DataFrame, root: str, checkpoint: str, trigger: dict):
    """Append (hour, raw) rows to the archive; a batch replayed after a failure is completed, not repeated."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    return (df.select("hour", "raw").writeStream
            .foreachBatch(lambda batch, number: write_archive(batch, root, f"{stream}-{number}"))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_tiers(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ALL_THERE_IS):
    """Route arriving lines: every decision to ``out/lanes``, cold lines to the archive ``out/archive``."""
    v = classify(non_empty(lines), keep_work=True).withColumn("lane", tier_lane())
    decided = v.select("seq", "lane", "raw")
    cold = archive_hour_of(v.filter(F.col("lane") == "cold"))
    return [_file_sink(decided, f"{out}/lanes", f"{checkpoint}/lanes", trigger, partition_by=("lane",)),
            _archive_sink(cold, f"{out}/archive", f"{checkpoint}/archive", trigger)]


def read_tiers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/lanes").select("seq", F.col("lane").cast("string"), "raw")


def start_archive(lines: DataFrame, root: str, checkpoint: str, trigger: dict = ALL_THERE_IS):
    """Append cold lines to their hour folders as they arrive; no watermark, so late lines are kept."""
    v = classify(non_empty(lines), keep_work=True).withColumn("lane", tier_lane())
    return [_archive_sink(archive_hour_of(v.filter(F.col("lane") == "cold")), root, checkpoint, trigger)]


def read_archived(spark: SparkSession, root: str) -> DataFrame:
    back = read_archive(spark, root)
    return back.groupBy("hour", "raw").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def start_audit_export(lines: DataFrame, out: str, checkpoint: str, trigger: dict = ALL_THERE_IS):
    """Ship every line hot and write its envelope, as lines arrive."""
    ok = non_empty(lines)
    env = E.envelopes(classify(ok, keep_work=True))
    hot = ok.select("seq", F.lit("hot").alias("lane"), "raw")
    return [_file_sink(env, f"{out}/envelopes", f"{checkpoint}/envelopes", trigger, fmt="json",
                       ignoreNullFields="false"),
            _file_sink(hot, f"{out}/hot", f"{checkpoint}/hot", trigger)]


def read_audit_export(spark: SparkSession, out: str) -> DataFrame:
    return E.read_envelope_files(spark, f"{out}/envelopes")


# ---------------------------------------------------------------------------
# Tables of what a stream has seen, in a folder per hour of the rows' own time ``at``.

_KEPT_LOG = "seq bigint, node string, slot bigint, dup_key string, at timestamp, hour string, batch bigint"
_EVENT_LOG = "event_id bigint, dup_key string, at timestamp, change int, hour string, batch bigint"


def _hour(at: Column) -> Column:
    return F.date_format(at, "yyyy-MM-dd-HH")


def _by_hour(df: DataFrame, path: str, number: int) -> None:
    """Write one batch's rows in hour folders, replacing what an interrupted try of the batch left."""
    (df.withColumn("hour", _hour(F.col("at"))).withColumn("batch", F.lit(number)).hint("rebalance", "hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(path))


def _read_hours(spark: SparkSession, path: str, schema: str, wanted: Callable[[str], bool]) -> DataFrame:
    """Rows of the wanted hours. The folders of other hours are not even listed."""
    files, home, _ = _file_system(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(home)] if files.exists(home) else []
    paths = [f"{path}/{name}" for name in names if name.startswith("hour=") and wanted(name.removeprefix("hour="))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


# ---------------------------------------------------------------------------
# Ten-second repeat suppression, without a row cap.

def start_dedupe_window(lines: DataFrame, out: str, checkpoint: str, seconds: int = DEDUPE_SECONDS,
                        trigger: dict = ALL_THERE_IS):
    """Keep one line per (node, slot, dup_key) and every unkeyed line.

    The stream keeps no state: a batch looks up the lines kept before in the hours it
    touches, so a line counts however late it arrives, and other hours are not read.
    """
    key = ["node", "slot", "dup_key"]

    def keep(batch: DataFrame, number: int):
        batch = batch.persist()
        keyed = batch.filter(F.col("dup_key").isNotNull())
        hours = [row["hour"] for row in keyed.select(_hour(F.col("at")).alias("hour")).distinct().collect()]
        before = _read_hours(batch.sparkSession, out, _KEPT_LOG, hours.__contains__).filter(F.col("batch") < number)
        first = keyed.dropDuplicates(key).join(before.select(key), key, "left_anti")
        _by_hour(first.unionByName(batch.filter(F.col("dup_key").isNull()), allowMissingColumns=True), out, number)
        batch.unpersist()

    slot = slot_of(F.col("recv_ts"), seconds)
    v = classify(non_empty(lines)).select("seq", "node", slot.alias("slot"), "dup_key", F.timestamp_seconds(slot * seconds).alias("at"))
    return [v.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(**trigger).start()]


def read_dedupe_window(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_KEPT_LOG).parquet(out).groupBy("node", "slot").agg(
        F.count(F.lit(1)).cast("bigint").alias("kept_lines"))


# ---------------------------------------------------------------------------
# Filter steps 1-4 with window state that spans batches.

_FILTER_OUT = "seq long, lane string, raw string"
_FILTER_STATE = "seen long, kept string"


def _window_walk(max_rows: int, pct: int):
    def step(key, batches: Iterator[pd.DataFrame], state):
        seen, kept = (state.get[0], set(json.loads(state.get[1]))) if state.exists else (0, set())
        pdf = pd.concat(list(batches)).sort_values("seq")
        out = []
        for row in pdf.itertuples(index=False):
            chunk = seen // max_rows
            seen += 1
            if row.is_health or row.is_debug:
                continue
            if row.dup_key is not None:
                mark = f"{chunk}|{row.dup_key}"
                if mark in kept:
                    continue
                kept.add(mark)
            if row.signal or row.roll < pct:
                out.append((row.seq, "hot", row.raw))
        state.update((seen, json.dumps(sorted(kept))))
        if out:
            yield pd.DataFrame(out, columns=["seq", "lane", "raw"])
    return step


def start_filter(lines: DataFrame, out: str, checkpoint: str, pct: int = SAMPLE_PCT,
                 seed: int = SAMPLE_SEED, max_rows: int = DEDUPE_MAX_ROWS, trigger: dict = ALL_THERE_IS):
    """Steps 1-4 on arriving lines; survivors shipped hot.

    The state per (node, slot) is the number of lines seen and the
    (chunk, signature) pairs already kept, so the first line of a window
    wins even when the window spans batches. Lines arrive in seq order; each
    batch's lines are ordered by seq. Windows stay in the state, so lines that
    arrive late, however late, are treated like any other.
    """
    v = classify(non_empty(_state_on_disk(lines))).withColumn("slot", slot_of(F.col("recv_ts"), DEDUPE_SECONDS)) \
        .withColumn("roll", roll(F.col("seq"), seed))
    cols = v.select("node", "slot", "recv_ts", "seq", "raw", "is_health", "is_debug", "signal", "dup_key",
                    "roll")
    survivors = cols.groupBy("node", "slot").applyInPandasWithState(
        _window_walk(max_rows, pct), _FILTER_OUT, _FILTER_STATE, "append", GroupStateTimeout.NoTimeout)
    return [_file_sink(survivors, out, checkpoint, trigger)]


def read_filter(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Keyed time-to-live on structured events.

def start_dedupe_ttl(events: DataFrame, out: str, checkpoint: str, ttl_seconds: int = TTL_SECONDS,
                     trigger: dict = ALL_THERE_IS):
    """Suppress repeats of a key for the TTL after each kept event, independent of batch boundaries.

    Events may arrive in any order and however late. Every batch takes up each of its
    keys at the earliest new event: from the kept event before it, the key's events are
    decided again, and ``out/changes`` gets what that changes: 1 for an event that is
    kept now, -1 for one that no longer is. ``out/seen`` holds the keyed events by
    hour; hours before the earliest new event are not read, so idle keys cost nothing.
    """
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")

    def decide(batch: DataFrame, number: int):
        spark = batch.sparkSession
        batch = batch.persist()
        _by_hour(batch, f"{out}/seen", number)
        keyed = batch.filter(F.col("dup_key").isNotNull() & F.col("at").isNotNull())
        touched = keyed.groupBy("dup_key").agg(F.min("at").alias("since"))
        oldest = touched.select(_hour(F.min("since") - ttl)).first()[0]
        changes = batch.filter(F.col("dup_key").isNull() | F.col("at").isNull()) \
            .select("event_id", "dup_key", "at", F.lit(1).alias("change"))
        if oldest is not None:
            recent = lambda hour: oldest <= hour and hour[0].isdigit()
            seen = _read_hours(spark, f"{out}/seen", _EVENT_LOG, recent).filter(F.col("batch") <= number)
            before = _read_hours(spark, f"{out}/changes", _EVENT_LOG, recent).filter(F.col("batch") < number)
            kept = (before.join(touched, "dup_key").filter(F.col("at") >= F.col("since") - ttl)
                    .groupBy("event_id", "dup_key", "at", "since").agg(F.sum("change").alias("kept")).filter("kept > 0"))
            open_again = seen.join(touched, "dup_key").filter("at >= since")
            columns = ["event_id", "dup_key", "at"]
            decided = open_again.select(columns).unionByName(kept.filter("at < since").select(columns)).distinct()
            now = ttl_keep(decided, F.col("at"), ttl_seconds).join(decided, "event_id")
            both = (now.select(*columns, F.lit(1).alias("change"))
                    .unionByName(kept.select(*columns, F.lit(-1).alias("change"))))
            changes = changes.unionByName(both.groupBy(columns).agg(F.sum("change").cast("int").alias("change"))
                                          .filter("change <> 0"))
        _by_hour(changes, f"{out}/changes", number)
        batch.unpersist()

    timed = events.select("event_id", "dup_key", iso_timestamp(F.col("ts")).alias("at"))
    return [timed.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start()]


def read_dedupe_ttl(spark: SparkSession, out: str) -> DataFrame:
    """Ids of the events kept so far."""
    changes = spark.read.schema(_EVENT_LOG).parquet(f"{out}/changes")
    free = F.col("dup_key").isNull() | F.col("at").isNull()
    keyed = changes.filter(~free).groupBy("event_id").agg(F.sum("change").alias("kept")).filter("kept > 0")
    return changes.filter(free).select("event_id").unionByName(keyed.select("event_id"))


# ---------------------------------------------------------------------------
# The meter on a stream of deliveries.

def start_meter(payloads: DataFrame, out: str, checkpoint: str, trigger: dict = ALL_THERE_IS):
    """Running per-lane counts of accepted deliveries, and cold events appended to ``out/archive``.

    A redelivery (same id, whenever it is received) is dropped, and a late delivery
    counts like any other. Each batch's counts are written to ``out/counts/batch=<id>``,
    replacing that batch's folder if it is replayed; the running meter is their sum. Refused deliveries are counted under a null lane.
    """
    once = ["payload_id"]

    def write_counts(batch: DataFrame, number: int):
        (batch.groupBy(F.when(F.col("accepted"), F.col("lane")).alias("lane"))
         .agg(F.count(F.lit(1)).alias("payloads"), F.sum("events").alias("events"), F.sum("bytes").alias("bytes"))
         .write.mode("overwrite").parquet(f"{out}/counts/batch={number}"))

    spark = payloads.sparkSession
    spark.createDataFrame([], "last_batch bigint").write.mode("append").parquet(f"{out}/resets")
    judged = M.judge_payloads(_state_on_disk(payloads))
    counts = (M.payload_sizes(judged).dropDuplicates(once).writeStream.foreachBatch(write_counts)
              .option("checkpointLocation", f"{checkpoint}/counts").trigger(**trigger).start())
    cold = M.cold_event_hours(M.split_payloads(judged.filter("lane = 'cold'").dropDuplicates(once)))
    return [counts, _archive_sink(cold, f"{out}/archive", f"{checkpoint}/archive", trigger)]


def _counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts of the batches since the last reset."""
    schema = "lane string, payloads bigint, events bigint, bytes bigint, batch bigint"
    counts = spark.read.schema(schema).parquet(f"{out}/counts")
    resets = spark.read.schema("last_batch bigint").parquet(f"{out}/resets")
    return counts.join(F.broadcast(resets.agg(F.max("last_batch").alias("last_batch"))),
                       F.col("batch") <= F.col("last_batch"), "left_anti")


def reset_meter(spark: SparkSession, out: str) -> None:
    """Start the counts again from zero. The place in the input and the archive stay as they are."""
    (spark.read.parquet(f"{out}/counts").agg(F.max("batch").cast("bigint").alias("last_batch"))
     .write.mode("append").parquet(f"{out}/resets"))


def read_meter(spark: SparkSession, out: str, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Payloads, events, bytes and cost per lane since the start or the last reset."""
    summed = _counts(spark, out).groupBy("lane").agg(*[F.sum(c).alias(c) for c in ("payloads", "events", "bytes")])
    return M.metered_costs(M.every_lane(summed), prices)


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
