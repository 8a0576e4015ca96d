"""Corpus reports over classified lines: breakdowns, one-row summary, costly
signatures, approximate sketches for very large intakes, and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspend.config import ROUTED_LANES, run_dir
from logspend.functions import json as J
from logspend.functions.timeparse import iso_timestamp
from logspend.operators import signatures as S
from logspend.operators.classify import tier_lane
from logspend.plans.classification import CLASSIFIED_SQL, verdicts_of
from logspend.plans.filtering import TIER_LANE_SQL
from logspend.sources.lanes import saved

TOP_SIGNATURES = 20
LATE_SECONDS = 300
# log2 of the registers of the distinct-count sketch once a group is large:
# about 0.8% relative error, so 5% is six standard errors. Small groups stay in
# the sketch's exact-list mode, where a count of a few keys is not moved.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def corpus_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per source, level, app level and query class; lines and bytes per tier lane."""
    v = verdicts_of(spark, folder).withColumn("lane", tier_lane())
    dims = F.array(
        F.struct(F.lit("src").alias("dimension"), F.col("src").alias("value")),
        F.struct(F.lit("level").alias("dimension"), F.col("level").alias("value")),
        F.when(F.col("src") == "app", F.struct(F.lit("app_level").alias("dimension"),
                                               F.col("level").alias("value"))),
        F.struct(F.lit("queried_class").alias("dimension"), F.col("queried_class").alias("value")),
        F.struct(F.lit("lane").alias("dimension"), F.col("lane").alias("value")))
    exploded = v.select(F.explode(F.filter(dims, lambda d: d.isNotNull())).alias("d"), "raw_bytes")
    counted = exploded.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("raw_bytes").cast("bigint").alias("bytes"))
    zero = spark.createDataFrame([("lane", lane, 0, 0) for lane in ROUTED_LANES],
                                 "dimension string, value string, lines bigint, bytes bigint")
    full = counted.unionByName(zero).groupBy("dimension", "value").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("bytes").cast("bigint").alias("bytes"))
    return full.select("dimension", "value", "lines",
                       F.when(F.col("dimension") == "lane", F.col("bytes")).alias("bytes"))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of volumes, signal, keys, flags, garbage share and deduplicated signal."""
    v = verdicts_of(spark, folder)
    b = F.col("raw_bytes")
    keyed_sig = F.col("dup_key").isNotNull() & F.col("level").isin("error", "warn")

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = v.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(count_if(F.col("signal")), F.lit(0)).alias("signal_lines"),
        F.coalesce(F.sum(F.when(F.col("signal"), b).otherwise(0)), F.lit(0)).cast("bigint").alias("signal_bytes"),
        F.coalesce(count_if(F.col("dup_key").isNotNull()), F.lit(0)).alias("keyed_lines"),
        F.countDistinct("dup_key").cast("bigint").alias("distinct_keys"),
        F.coalesce(count_if(F.col("slow")), F.lit(0)).alias("slow"),
        F.coalesce(count_if(F.col("retain")), F.lit(0)).alias("retain"),
        F.coalesce(count_if(F.col("is_health")), F.lit(0)).alias("health"),
        F.coalesce(count_if(F.col("is_debug")), F.lit(0)).alias("debug"),
        F.coalesce(F.sum(F.when(F.col("queried_class") == "never", b).otherwise(0)), F.lit(0)).alias("_never"),
        F.coalesce(count_if(~F.col("is_health") & ~F.col("is_debug") & ~F.col("signal")), F.lit(0)).alias("rest"),
        F.coalesce(count_if(keyed_sig), F.lit(0)).alias("_keyed_sig"),
        F.countDistinct(F.when(keyed_sig, F.col("dup_key"))).cast("bigint").alias("_keyed_sig_keys"))
    garbage = F.when(F.col("bytes") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("_never").cast("double") * 100.0 / F.col("bytes"), 2))
    return agg.select("lines", "bytes", "signal_lines", "signal_bytes", "keyed_lines", "distinct_keys",
                      "slow", "retain", "health", "debug", garbage.alias("garbage_pct"), "rest",
                      (F.col("signal_lines") - F.col("_keyed_sig") + F.col("_keyed_sig_keys"))
                      .cast("bigint").alias("signal_dedup"))


def top_repeat_signatures(spark: SparkSession, folder: str, n: int = TOP_SIGNATURES) -> DataFrame:
    """The repeat signatures with most lines, with bytes and emitting nodes.

    Per-key totals combine map-side; the top ``n`` is taken per partition
    and merged, so only ``n`` rows per partition move.
    """
    v = verdicts_of(spark, folder).filter(F.col("dup_key").isNotNull())
    per_key = v.groupBy("dup_key").agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                                       F.sum("raw_bytes").cast("bigint").alias("bytes"),
                                       F.countDistinct("node").cast("bigint").alias("nodes"))
    top = per_key.orderBy(F.col("lines").desc(), F.col("dup_key").asc()).limit(n)
    # A window over the n rows left after the limit: one small partition by design.
    by_rank = Window.orderBy(F.col("lines").desc(), F.col("dup_key").asc())
    return top.select(F.row_number().over(by_rank).cast("int").alias("rank"),
                      "dup_key", "lines", "bytes", "nodes")


def approx_distinct_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct repeat signatures per node and receive hour.

    A HyperLogLog sketch per group: its size is fixed however many lines
    arrive, partial sketches merge map-side, and a group with few keys keeps
    them as an exact list until it grows. Null keys are not counted.
    """
    v = verdicts_of(spark, folder)
    return v.groupBy("node", F.date_trunc("hour", "recv_ts").alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dup_key", DISTINCT_LG_K)).cast("double").alias("approx_keys"))


def new_signatures(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repeat signatures of every ten minutes, and how many of them the hour before did not have.

    ``root`` (a new folder under the shared folder by default) keeps the summaries, for
    ``operators.signatures`` to answer longer ranges without the lines.
    """
    root = root or run_dir(spark, "signatures")
    return S.new_per_slot(saved(S.summarize(verdicts_of(spark, folder)), f"{root}/summaries"))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile line size per source, from a mergeable quantile sketch."""
    v = verdicts_of(spark, folder)
    q = F.percentile_approx("raw_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return v.groupBy("src").agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q")) \
        .select("src", "lines", *[F.col("_q")[i].cast("bigint").alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))])


def late_line_report(spark: SparkSession, folder: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per origin: lines with a written time, lines later than ``late_seconds``, and the largest lag."""
    v = verdicts_of(spark, folder, keep_work=True)
    j = F.col("_json")
    own = F.when(F.col("src") == "app", iso_timestamp(J.string_field(j, "timestamp")))
    written = F.coalesce(own, iso_timestamp(J.string_field(j, "ts")))
    lag = (F.unix_micros("recv_ts") - F.unix_micros(written)) / 1e6
    timed = v.select("origin", lag.alias("lag")).filter(F.col("lag").isNotNull())
    return timed.groupBy("origin").agg(
        F.count(F.lit(1)).cast("bigint").alias("timed_lines"),
        F.sum(F.when(F.col("lag") > late_seconds, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.max("lag").alias("max_lag_seconds"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results (the sketches are checked by bounds in tests).

CORPUS_BREAKDOWN_SQL = f"""
WITH v AS (SELECT *, {TIER_LANE_SQL} AS lane FROM ({CLASSIFIED_SQL})),
k(lane) AS (VALUES ('hot'), ('cold'), ('dropped'))
SELECT 'src' AS dimension, src AS value, count(*) AS lines, CAST(NULL AS BIGINT) AS bytes FROM v GROUP BY src
UNION ALL SELECT 'level', level, count(*), NULL FROM v GROUP BY level
UNION ALL SELECT 'app_level', level, count(*), NULL FROM v WHERE src = 'app' GROUP BY level
UNION ALL SELECT 'queried_class', queried_class, count(*), NULL FROM v GROUP BY queried_class
UNION ALL SELECT 'lane', k.lane, count(v.seq), CAST(coalesce(sum(v.raw_bytes), 0) AS BIGINT)
          FROM k LEFT JOIN v USING (lane) GROUP BY k.lane
"""
CORPUS_SUMMARY_SQL = f"""
SELECT count(*) AS lines, CAST(coalesce(sum(raw_bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE signal) AS signal_lines,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE signal), 0) AS BIGINT) AS signal_bytes,
       count(dup_key) AS keyed_lines, count(DISTINCT dup_key) AS distinct_keys,
       count(*) FILTER (WHERE slow) AS slow, count(*) FILTER (WHERE retain) AS retain,
       count(*) FILTER (WHERE is_health) AS health, count(*) FILTER (WHERE is_debug) AS debug,
       CASE WHEN coalesce(sum(raw_bytes), 0) = 0 THEN 0.0 ELSE
            round(coalesce(sum(raw_bytes) FILTER (WHERE queried_class = 'never'), 0) * 100.0 / sum(raw_bytes), 2)
       END AS garbage_pct,
       count(*) FILTER (WHERE NOT is_health AND NOT is_debug AND NOT signal) AS rest,
       count(*) FILTER (WHERE signal)
         - count(*) FILTER (WHERE dup_key IS NOT NULL AND level IN ('error', 'warn'))
         + count(DISTINCT dup_key) FILTER (WHERE dup_key IS NOT NULL AND level IN ('error', 'warn')) AS signal_dedup
FROM ({CLASSIFIED_SQL})
"""
TOP_REPEAT_SIGNATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, dup_key) AS INTEGER) AS rank, dup_key, lines, bytes, nodes
FROM (SELECT dup_key, count(*) AS lines, CAST(sum(raw_bytes) AS BIGINT) AS bytes, count(DISTINCT node) AS nodes
      FROM ({CLASSIFIED_SQL}) WHERE dup_key IS NOT NULL GROUP BY dup_key)
ORDER BY lines DESC, dup_key LIMIT {TOP_SIGNATURES}
"""
EXACT_DISTINCT_SIGNATURES_SQL = f"""
SELECT node, date_trunc('hour', recv_ts) AS hour, count(DISTINCT dup_key) AS exact_keys
FROM ({CLASSIFIED_SQL}) GROUP BY ALL
"""
NEW_SIGNATURES_SQL = f"""
WITH v AS (SELECT time_bucket(INTERVAL 10 MINUTE, recv_ts AT TIME ZONE 'UTC') AS slot, dup_key FROM ({CLASSIFIED_SQL})),
k AS (SELECT DISTINCT slot, dup_key FROM v WHERE dup_key IS NOT NULL),
past AS (SELECT DISTINCT s.slot, k.dup_key FROM (SELECT DISTINCT slot FROM v) s
         JOIN k ON k.slot < s.slot AND k.slot >= s.slot - INTERVAL 1 HOUR)
SELECT slot, count(*) AS lines, (SELECT count(*) FROM k WHERE k.slot = v.slot) AS keys,
       (SELECT count(*) FROM past WHERE past.slot = v.slot) AS past_keys,
       (SELECT count(*) FROM k ANTI JOIN past USING (slot, dup_key) WHERE k.slot = v.slot) AS new_keys
FROM v GROUP BY slot
"""
LATE_LINE_REPORT_SQL = f"""
WITH v AS ({CLASSIFIED_SQL}),
t AS (SELECT origin, recv_ts,
             coalesce(CASE WHEN src = 'app' AND json_type(j, '$.timestamp') = 'VARCHAR' THEN {{ts_app}} END,
                      CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN {{ts_any}} END) AS written
      FROM v)
SELECT origin, count(*) AS timed_lines,
       CAST(count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(written) > {LATE_SECONDS} * 1000000) AS BIGINT)
         AS late_lines,
       max((epoch_us(recv_ts) - epoch_us(written)) / 1e6) AS max_lag_seconds
FROM t WHERE written IS NOT NULL GROUP BY origin
"""


def _late_sql() -> str:
    from logspend.plans.filtering import ISO_TS_SQL
    return LATE_LINE_REPORT_SQL.replace("{ts_app}", ISO_TS_SQL.format(c="(j ->> '$.timestamp')")) \
        .replace("{ts_any}", ISO_TS_SQL.format(c="(j ->> '$.ts')"))


LATE_LINE_REPORT_SQL = _late_sql()
