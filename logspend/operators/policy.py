"""Shipping policies: what goes hot, what goes cold, what is dropped.

Policies read verdicts and only decide; what ships is always the original
line, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import (DEDUPE_MAX_ROWS, DEDUPE_SECONDS, PIPELINE, SAMPLE_PCT, SAMPLE_SEED,
                             SLOW_MS, TTL_SECONDS)
from logspend.functions import json as J
from logspend.functions.sampling import roll
from logspend.functions.timeparse import iso_timestamp
from logspend.operators.classify import tier_lane
from logspend.operators.dedupe import first_in_window, ttl_keep

LADDER_STEPS = (1, 2, 3, 4)


def ship_all(lines: DataFrame) -> DataFrame:
    """The control policy: every line goes hot, unchanged."""
    return lines.select("seq", F.lit("hot").alias("lane"), "raw")


def drop_health(verdicts: DataFrame) -> DataFrame:
    """Step 1: remove probe and health-check traffic, failing probes included."""
    return verdicts.filter(~F.col("is_health"))


def drop_debug(verdicts: DataFrame) -> DataFrame:
    """Step 2: remove debug lines, even slow or retained ones."""
    return verdicts.filter(~F.col("is_debug"))


def with_roll(verdicts: DataFrame, seed: int = SAMPLE_SEED, id_col: str = "seq") -> DataFrame:
    return verdicts.withColumn("roll", roll(F.col(id_col), seed))


def sample_routine(verdicts: DataFrame, pct: int = SAMPLE_PCT, seed: int = SAMPLE_SEED) -> DataFrame:
    """Step 4: keep all signal, and the rest when its repeatable roll is under ``pct``."""
    return with_roll(verdicts, seed).filter(F.col("signal") | (F.col("roll") < pct))


def ladder_flags(verdicts: DataFrame, pct: int = SAMPLE_PCT, seed: int = SAMPLE_SEED,
                 seconds: int = DEDUPE_SECONDS, max_rows: int = DEDUPE_MAX_ROWS) -> DataFrame:
    """Add ``step1`` .. ``step4``: whether a line survives filter steps 1 to N.

    Steps apply in order: probes, debug, repeats, sampling. The repeat
    windows and their row cap count all lines, but only lines that survive
    steps 1 and 2 compete to be the first of their window.
    """
    s2 = ~F.col("is_health") & ~F.col("is_debug")
    marked = first_in_window(verdicts, s2, seconds, max_rows)
    marked = with_roll(marked, seed)
    return marked.select(
        "*",
        (~F.col("is_health")).alias("step1"),
        s2.alias("step2"),
        (s2 & F.col("dedupe_keep")).alias("step3"),
        (s2 & F.col("dedupe_keep") & (F.col("signal") | (F.col("roll") < pct))).alias("step4"),
    )


def survived_steps(verdicts: DataFrame, steps=LADDER_STEPS, **params) -> DataFrame:
    """Every line once, with the list of ``steps`` it survives: (seq, steps, raw)."""
    survived = F.array_compact(F.array(*[F.when(F.col(f"step{n}"), F.lit(n)) for n in steps]))
    return ladder_flags(verdicts, **params).select("seq", survived.alias("steps"), "raw")


def filter_ladder(survived: DataFrame) -> DataFrame:
    """One row per step and surviving line: (step, seq, lane hot, raw)."""
    return survived.select(F.explode("steps").alias("step"), "seq", F.lit("hot").alias("lane"), "raw")


def route_tiers(verdicts: DataFrame, profile: str = PIPELINE) -> DataFrame:
    """Add ``lane``: hot for signal, cold for retained, else dropped; junk dropped unless retained."""
    return verdicts.withColumn("lane", tier_lane(profile))


def archive_hour_of(verdicts: DataFrame) -> DataFrame:
    """Add ``hour``: the UTC hour of a line's own top-level ISO ``ts`` string, else its receive hour."""
    own = iso_timestamp(J.string_field(F.col("_json"), "ts"))
    return verdicts.withColumn("hour", F.date_trunc("hour", F.coalesce(own, F.col("recv_ts"))))


# ---------------------------------------------------------------------------
# Policies for already structured events (level, kind, compliance given).

def _is(col: str, *values: str) -> Column:
    return F.coalesce(F.col(col).isin(*values), F.lit(False))


def event_junk() -> Column:
    """Health and heartbeat kinds, and DEBUG level; case-sensitive, null never matches."""
    return _is("kind", "health", "heartbeat") | _is("level", "DEBUG")


def event_signal(slow_ms: int = SLOW_MS) -> Column:
    return _is("level", "ERROR", "WARN") | (F.coalesce(F.col("duration_ms"), F.lit(0)) > slow_ms)


def filter_events(events: DataFrame, pct: int = SAMPLE_PCT, seed: int = SAMPLE_SEED,
                  ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Older filter policy: drop junk, suppress repeats for the TTL, keep signal, sample the rest."""
    clean = events.filter(~event_junk())
    kept_ids = ttl_keep(clean, iso_timestamp(F.col("ts")), ttl_seconds)
    survivors = clean.join(kept_ids, "event_id", "left_semi")
    rolled = survivors.withColumn("roll", roll(F.col("event_id"), seed))
    return rolled.filter(event_signal() | (F.col("roll") < pct))


def route_events(events: DataFrame) -> DataFrame:
    """Older tier policy: junk dropped even if retained; hot for signal or queried; cold for retained."""
    lane = (F.when(event_junk(), "dropped")
            .when(event_signal() | F.coalesce(F.col("ever_queried"), F.lit(False)), "hot")
            .when(_is("compliance", "retain"), "cold")
            .otherwise("dropped"))
    return events.withColumn("lane", lane)
