"""Volumes and dollars per policy and lane.

All policies are decided in one pass: each gets a lane column, and one
aggregate with conditional sums meters them all, so comparing seven
policies costs one scan, one dedupe shuffle and one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import DEFAULT_PRICES, PIPELINE, WINDOW_HOURS, Prices
from logspend.functions.pricing import annualize, cold_monthly_cost, hot_cost, reduction_pct
from logspend.operators.classify import tier_lane
from logspend.operators.policy import ladder_flags

POLICIES = ("tax", "audit", "step1", "step2", "step3", "step4", "tiers")


def policy_lanes(verdicts: DataFrame, profile: str = PIPELINE, **ladder) -> DataFrame:
    """Add ``lane_<policy>`` for every policy: hot, cold or dropped."""
    flags = ladder_flags(verdicts, **ladder)
    steps = [F.when(F.col(f"step{n}"), "hot").otherwise("dropped").alias(f"lane_step{n}")
             for n in (1, 2, 3, 4)]
    return flags.select("*", F.lit("hot").alias("lane_tax"), F.lit("hot").alias("lane_audit"),
                        *steps, tier_lane(profile).alias("lane_tiers"))


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def _sum_if(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value).otherwise(0)), F.lit(0)).cast("bigint")


def policy_volumes(laned: DataFrame, policies=POLICIES) -> DataFrame:
    """One row per policy: raw, hot, cold and dropped events and bytes."""
    b = F.col("raw_bytes")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("raw_events"),
            F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("raw_bytes")]
    for p in policies:
        lane = F.col(f"lane_{p}")
        for name in ("hot", "cold", "dropped"):
            aggs.append(_count_if(lane == name).alias(f"{p}__{name}_events"))
            aggs.append(_sum_if(lane == name, b).alias(f"{p}__{name}_bytes"))
    wide = laned.agg(*aggs)
    parts = []
    for p in policies:
        parts.append(F.struct(F.lit(p).alias("policy"),
                              *[F.col(f"{p}__{n}_{m}").alias(f"{n}_{m}")
                                for n in ("hot", "cold", "dropped") for m in ("events", "bytes")]))
    return wide.select("raw_events", "raw_bytes", F.explode(F.array(*parts)).alias("p")) \
        .select("p.policy", "raw_events", "raw_bytes", "p.hot_events", "p.hot_bytes",
                "p.cold_events", "p.cold_bytes", "p.dropped_events", "p.dropped_bytes")


def annual_usd(hot_bytes: Column, hot_events: Column, cold_bytes: Column,
               prices: Prices = DEFAULT_PRICES, window_hours: float = WINDOW_HOURS) -> Column:
    hot, cold = annualize(hot_cost(hot_bytes, hot_events, prices),
                          cold_monthly_cost(cold_bytes, prices), window_hours)
    return hot + cold


def compare(volumes: DataFrame, prices: Prices = DEFAULT_PRICES,
            window_hours: float = WINDOW_HOURS) -> DataFrame:
    """Reduction and annual cost per policy."""
    return volumes.select(
        "policy", "raw_events", "raw_bytes", "hot_events", "hot_bytes", "cold_bytes",
        reduction_pct(F.col("hot_bytes"), F.col("raw_bytes")).alias("reduction_pct"),
        annual_usd(F.col("hot_bytes"), F.col("hot_events"), F.col("cold_bytes"), prices,
                   window_hours).alias("annual_usd"))
