"""Cost and volume jobs over the line table: policy comparison, conservation,
signal lost by filtering, costs per node and service, dedupe savings,
slow-threshold sweep, price presets and volume per archive hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import DEFAULT_PRICES, SLOW_MS
from logspend.functions.pricing import cold_monthly_cost, hot_cost
from logspend.operators import cost as C
from logspend.operators.classify import tier_lane
from logspend.operators.policy import archive_hour_of, ladder_flags
from logspend.plans.classification import CLASSIFIED_SQL, verdicts_of, windowed_verdicts_of
from logspend.plans.filtering import LADDER_SQL, TIER_LANE_SQL
from logspend.plans.tables import default_prices, read_table

SWEEP_THRESHOLDS = (500, 1000, 2000, 5000)


def compare_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, hot and cold volume, reduction and annual cost of every policy over the same lines."""
    laned = C.policy_lanes(windowed_verdicts_of(spark, folder))
    return C.compare(C.policy_volumes(laned), default_prices(spark, folder))


def lane_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy, whether every line lands in exactly one of hot, cold or dropped."""
    laned = C.policy_lanes(windowed_verdicts_of(spark, folder))
    vol = C.policy_volumes(laned, ("tax", "step1", "step2", "step3", "step4", "tiers"))
    total = F.col("hot_events") + F.col("cold_events") + F.col("dropped_events")
    return vol.select("policy", F.col("raw_events").alias("input_lines"),
                      F.col("hot_events").alias("hot"), F.col("cold_events").alias("cold"),
                      F.col("dropped_events").alias("dropped"),
                      (total == F.col("raw_events")).alias("ok"))


def signal_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Signal lines removed by filter steps 1-3, per step and level (slow for other levels)."""
    flags = ladder_flags(windowed_verdicts_of(spark, folder)).filter(F.col("signal"))
    lost_at = (F.when(~F.col("step1"), 1).when(~F.col("step2"), 2).when(~F.col("step3"), 3))
    kind = F.when(F.col("level").isin("error", "warn"), F.col("level")).otherwise(F.lit("slow"))
    return (flags.select(lost_at.alias("step"), kind.alias("level"), "raw_bytes")
            .filter(F.col("step").isNotNull())
            .groupBy("step", "level")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lost_lines"),
                 F.sum("raw_bytes").cast("bigint").alias("lost_bytes"))
            .select(F.col("step").cast("int"), "level", "lost_lines", "lost_bytes"))


def node_tier_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Hot and cold volume and cost of the tiers policy per collector node."""
    v = verdicts_of(spark, folder).withColumn("lane", tier_lane())
    b = F.col("raw_bytes")
    hot, cold = F.col("lane") == "hot", F.col("lane") == "cold"
    agg = v.groupBy("node").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.when(hot, 1).otherwise(0)).cast("bigint").alias("hot_events"),
        F.sum(F.when(hot, b).otherwise(0)).cast("bigint").alias("hot_bytes"),
        F.sum(F.when(cold, b).otherwise(0)).cast("bigint").alias("cold_bytes"))
    prices = default_prices(spark, folder)
    return agg.select("*", hot_cost(F.col("hot_bytes"), F.col("hot_events"), prices).alias("hot_cost_usd"),
                      cold_monthly_cost(F.col("cold_bytes"), prices).alias("cold_monthly_usd"))


def service_hot_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Hot cost per application service before and after filter step 4."""
    flags = ladder_flags(windowed_verdicts_of(spark, folder, "service")).filter(F.col("src") == "app")
    b = F.col("raw_bytes")
    agg = flags.groupBy("service").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_events"),
        F.sum(b).cast("bigint").alias("raw_bytes"),
        F.sum(F.when(F.col("step4"), 1).otherwise(0)).cast("bigint").alias("hot_events"),
        F.sum(F.when(F.col("step4"), b).otherwise(0)).cast("bigint").alias("hot_bytes"))
    prices = default_prices(spark, folder)
    return agg.select("*", hot_cost(F.col("raw_bytes"), F.col("raw_events"), prices).alias("raw_cost_usd"),
                      hot_cost(F.col("hot_bytes"), F.col("hot_events"), prices).alias("hot_cost_usd"))


def service_hour_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Hot events, bytes and dollars per application service and receive hour under the tiers policy."""
    hot = verdicts_of(spark, folder, keep_work=True).filter((F.col("src") == "app") & (tier_lane() == "hot"))
    agg = hot.groupBy("service", F.date_trunc("hour", "recv_ts").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hot_events"), F.sum("raw_bytes").cast("bigint").alias("hot_bytes"))
    cost = hot_cost(F.col("hot_bytes"), F.col("hot_events"), default_prices(spark, folder))
    return agg.select("*", cost.alias("hot_cost_usd"))


def dedupe_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bytes the 10 s repeat suppression removes after probes and debug, per node."""
    flags = ladder_flags(windowed_verdicts_of(spark, folder))
    removed = flags.filter(F.col("step2") & ~F.col("step3"))
    return removed.groupBy("node").agg(
        F.count(F.lit(1)).cast("bigint").alias("removed_lines"),
        F.sum("raw_bytes").cast("bigint").alias("removed_bytes"),
        F.countDistinct("dup_key").cast("bigint").alias("distinct_keys"))


def slow_threshold_sweep(spark: SparkSession, folder: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Tiers policy volumes as the slow-request threshold moves; one pass for all thresholds."""
    v = verdicts_of(spark, folder, keep_work=True)
    b = F.col("raw_bytes")
    aggs = []
    for t in thresholds:
        slow = (F.col("src") == "app") & F.coalesce(F.col("duration_ms") > float(t), F.lit(False))
        signal = F.col("level").isin("error", "warn") | slow
        junk = (F.col("is_health") | F.col("is_debug")) & ~F.col("retain")
        lane = (F.when(junk, "dropped").when(signal, "hot").when(F.col("retain"), "cold")
                .otherwise("dropped"))
        aggs += [F.sum(F.when(lane == "hot", 1).otherwise(0)).alias(f"h{t}"),
                 F.sum(F.when(lane == "hot", b).otherwise(0)).alias(f"hb{t}"),
                 F.sum(F.when(lane == "cold", 1).otherwise(0)).alias(f"c{t}"),
                 F.sum(F.when(lane == "dropped", 1).otherwise(0)).alias(f"d{t}")]
    wide = v.agg(*aggs)
    rows = [F.struct(F.lit(t).alias("slow_ms"), F.col(f"h{t}").alias("hot_lines"),
                     F.col(f"hb{t}").alias("hot_bytes"), F.col(f"c{t}").alias("cold_lines"),
                     F.col(f"d{t}").alias("dropped_lines")) for t in thresholds]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select(F.col("slow_ms").cast("int"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("hot_lines", "hot_bytes", "cold_lines", "dropped_lines")])


def preset_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Tiers policy priced under every stored preset; defaults fill nulls, negatives are invalid."""
    v = verdicts_of(spark, folder).withColumn("lane", tier_lane())
    b = F.col("raw_bytes")
    vol = v.agg(F.sum(F.when(F.col("lane") == "hot", 1).otherwise(0)).cast("bigint").alias("he"),
                F.sum(F.when(F.col("lane") == "hot", b).otherwise(0)).cast("bigint").alias("hb"),
                F.sum(F.when(F.col("lane") == "cold", b).otherwise(0)).cast("bigint").alias("cb"))
    vol = vol.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("he", "hb", "cb")])
    presets = read_table(spark, folder, "price_presets")
    d = DEFAULT_PRICES
    gb = F.coalesce(F.col("hot_per_gb_ingest"), F.lit(d.hot_per_gb_ingest))
    ev = F.coalesce(F.col("hot_per_million_events"), F.lit(d.hot_per_million_events))
    cold = F.coalesce(F.col("cold_per_gb_month"), F.lit(d.cold_per_gb_month))
    valid = (gb >= 0) & (ev >= 0) & (cold >= 0)
    # One scalar subquery carries all three totals, so the lines are classified once.
    tot = vol.select(F.struct("he", "hb", "cb")).scalar()
    he, hb, cb = tot["he"], tot["hb"], tot["cb"]
    return presets.select(
        "preset", valid.alias("valid"),
        F.when(valid, hot_cost(hb, he, per_gb=gb, per_million=ev)).alias("hot_cost_usd"),
        F.when(valid, cold_monthly_cost(cb, per_gb_month=cold)).alias("cold_monthly_usd"))


def archive_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Archive hour of every line."""
    return archive_hour_of(verdicts_of(spark, folder, keep_work=True)).select("seq", "hour")


def hourly_lane_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bytes per archive hour and tier lane."""
    v = archive_hour_of(verdicts_of(spark, folder, keep_work=True)).withColumn("lane", tier_lane())
    return v.groupBy("hour", "lane").agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                                         F.sum("raw_bytes").cast("bigint").alias("bytes"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_ANNUAL = ("(hot_bytes / 1e9 * 0.10 + hot_events / 1e6 * 1.70) * 8760 / 2 "
           "+ cold_bytes / 1e9 * 0.023 * 12")

POLICY_LANES_SQL = f"""
SELECT *, 'hot' AS lane_tax, 'hot' AS lane_audit,
       CASE WHEN s1 THEN 'hot' ELSE 'dropped' END AS lane_step1,
       CASE WHEN s2 THEN 'hot' ELSE 'dropped' END AS lane_step2,
       CASE WHEN s3 THEN 'hot' ELSE 'dropped' END AS lane_step3,
       CASE WHEN s4 THEN 'hot' ELSE 'dropped' END AS lane_step4,
       {TIER_LANE_SQL} AS lane_tiers
FROM ({LADDER_SQL})
"""


def _volumes_sql(policies) -> str:
    parts = [f"""SELECT '{p}' AS policy, count(*) AS raw_events, CAST(sum(raw_bytes) AS BIGINT) AS raw_bytes,
       CAST(count(*) FILTER (WHERE lane_{p} = 'hot') AS BIGINT) AS hot_events,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE lane_{p} = 'hot'), 0) AS BIGINT) AS hot_bytes,
       CAST(count(*) FILTER (WHERE lane_{p} = 'cold') AS BIGINT) AS cold_events,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE lane_{p} = 'cold'), 0) AS BIGINT) AS cold_bytes,
       CAST(count(*) FILTER (WHERE lane_{p} = 'dropped') AS BIGINT) AS dropped_events
FROM pl""" for p in policies]
    return f"WITH pl AS ({POLICY_LANES_SQL}) " + " UNION ALL ".join(parts)


COMPARE_POLICIES_SQL = f"""
SELECT policy, raw_events, raw_bytes, hot_events, hot_bytes, cold_bytes,
       CASE WHEN raw_bytes = 0 THEN 0.0 ELSE (1 - hot_bytes / raw_bytes) * 100 END AS reduction_pct,
       {_ANNUAL} AS annual_usd
FROM ({_volumes_sql(C.POLICIES)})
"""
LANE_CONSERVATION_SQL = f"""
SELECT policy, raw_events AS input_lines, hot_events AS hot, cold_events AS cold, dropped_events AS dropped,
       hot_events + cold_events + dropped_events = raw_events AS ok
FROM ({_volumes_sql(("tax", "step1", "step2", "step3", "step4", "tiers"))})
"""
SIGNAL_LOSS_SQL = f"""
SELECT CAST(step AS INTEGER) AS step, level, count(*) AS lost_lines, CAST(sum(raw_bytes) AS BIGINT) AS lost_bytes
FROM (SELECT CASE WHEN NOT s1 THEN 1 WHEN NOT s2 THEN 2 WHEN NOT s3 THEN 3 END AS step,
             CASE WHEN level IN ('error', 'warn') THEN level ELSE 'slow' END AS level, raw_bytes
      FROM ({LADDER_SQL}) WHERE signal)
WHERE step IS NOT NULL GROUP BY ALL
"""
NODE_TIER_COSTS_SQL = f"""
SELECT node, count(*) AS lines,
       CAST(count(*) FILTER (WHERE lane = 'hot') AS BIGINT) AS hot_events,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE lane = 'hot'), 0) AS BIGINT) AS hot_bytes,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE lane = 'cold'), 0) AS BIGINT) AS cold_bytes,
       coalesce(sum(raw_bytes) FILTER (WHERE lane = 'hot'), 0) / 1e9 * 0.10
         + count(*) FILTER (WHERE lane = 'hot') / 1e6 * 1.70 AS hot_cost_usd,
       coalesce(sum(raw_bytes) FILTER (WHERE lane = 'cold'), 0) / 1e9 * 0.023 AS cold_monthly_usd
FROM (SELECT *, {TIER_LANE_SQL} AS lane FROM ({CLASSIFIED_SQL})) GROUP BY node
"""
SERVICE_HOT_COST_SQL = f"""
SELECT service, count(*) AS raw_events, CAST(sum(raw_bytes) AS BIGINT) AS raw_bytes,
       CAST(count(*) FILTER (WHERE s4) AS BIGINT) AS hot_events,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE s4), 0) AS BIGINT) AS hot_bytes,
       sum(raw_bytes) / 1e9 * 0.10 + count(*) / 1e6 * 1.70 AS raw_cost_usd,
       coalesce(sum(raw_bytes) FILTER (WHERE s4), 0) / 1e9 * 0.10
         + count(*) FILTER (WHERE s4) / 1e6 * 1.70 AS hot_cost_usd
FROM ({LADDER_SQL}) WHERE src = 'app' GROUP BY service
"""
SERVICE_HOUR_COST_SQL = f"""
WITH p AS (SELECT coalesce(max(hot_per_gb_ingest), 0.10) AS gb, coalesce(max(hot_per_million_events), 1.70) AS million
           FROM price_presets WHERE preset = 'default')
SELECT service, date_trunc('hour', recv_ts) AS hour, count(*) AS hot_events, CAST(sum(raw_bytes) AS BIGINT) AS hot_bytes,
       sum(raw_bytes) / 1e9 * any_value(gb) + count(*) / 1e6 * any_value(million) AS hot_cost_usd
FROM (SELECT *, {TIER_LANE_SQL} AS lane FROM ({CLASSIFIED_SQL})), p
WHERE src = 'app' AND lane = 'hot' GROUP BY ALL
"""
DEDUPE_SAVINGS_SQL = f"""
SELECT node, count(*) AS removed_lines, CAST(sum(raw_bytes) AS BIGINT) AS removed_bytes,
       count(DISTINCT dup_key) AS distinct_keys
FROM ({LADDER_SQL}) WHERE s2 AND NOT s3 GROUP BY node
"""
SLOW_THRESHOLD_SWEEP_SQL = f"""
WITH v AS ({CLASSIFIED_SQL}),
x AS ({" UNION ALL ".join(f"""
  SELECT {t} AS slow_ms, raw_bytes,
         CASE WHEN (is_health OR is_debug) AND NOT retain THEN 'dropped'
              WHEN level IN ('error', 'warn') OR coalesce(src = 'app' AND duration_ms > {t}, false) THEN 'hot'
              WHEN retain THEN 'cold' ELSE 'dropped' END AS lane
  FROM v""" for t in SWEEP_THRESHOLDS)}
)
SELECT CAST(slow_ms AS INTEGER) AS slow_ms,
       CAST(count(*) FILTER (WHERE lane = 'hot') AS BIGINT) AS hot_lines,
       CAST(coalesce(sum(raw_bytes) FILTER (WHERE lane = 'hot'), 0) AS BIGINT) AS hot_bytes,
       CAST(count(*) FILTER (WHERE lane = 'cold') AS BIGINT) AS cold_lines,
       CAST(count(*) FILTER (WHERE lane = 'dropped') AS BIGINT) AS dropped_lines
FROM x GROUP BY slow_ms
"""
PRESET_COSTS_SQL = f"""
WITH vol AS (
  SELECT count(*) FILTER (WHERE lane = 'hot') AS he,
         coalesce(sum(raw_bytes) FILTER (WHERE lane = 'hot'), 0) AS hb,
         coalesce(sum(raw_bytes) FILTER (WHERE lane = 'cold'), 0) AS cb
  FROM (SELECT *, {TIER_LANE_SQL} AS lane FROM ({CLASSIFIED_SQL}))
), p AS (
  SELECT preset, coalesce(hot_per_gb_ingest, 0.10) AS gb, coalesce(hot_per_million_events, 1.70) AS ev,
         coalesce(cold_per_gb_month, 0.023) AS cold
  FROM price_presets
)
SELECT preset, gb >= 0 AND ev >= 0 AND cold >= 0 AS valid,
       CASE WHEN gb >= 0 AND ev >= 0 AND cold >= 0
            THEN (SELECT hb FROM vol) / 1e9 * gb + (SELECT he FROM vol) / 1e6 * ev END AS hot_cost_usd,
       CASE WHEN gb >= 0 AND ev >= 0 AND cold >= 0 THEN (SELECT cb FROM vol) / 1e9 * cold END AS cold_monthly_usd
FROM p
"""
ARCHIVE_HOUR_EXPR_SQL = (
    "date_trunc('hour', coalesce(CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN "
    "{iso} END, recv_ts))")


def _archive_hour_sql() -> str:
    from logspend.plans.filtering import ISO_TS_SQL
    return ARCHIVE_HOUR_EXPR_SQL.format(iso=ISO_TS_SQL.format(c="(j ->> '$.ts')"))


ARCHIVE_HOUR_SQL = f"SELECT seq, {_archive_hour_sql()} AS hour FROM ({CLASSIFIED_SQL})"
HOURLY_LANE_VOLUME_SQL = f"""
SELECT hour, lane, count(*) AS lines, CAST(sum(raw_bytes) AS BIGINT) AS bytes
FROM (SELECT {_archive_hour_sql()} AS hour, {TIER_LANE_SQL} AS lane, raw_bytes FROM ({CLASSIFIED_SQL}))
GROUP BY hour, lane
"""
