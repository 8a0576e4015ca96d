"""Data-quality checks over a policy run, and drift between the two rule sets.

Every check is a row (scenario, check, expected, observed, ok) computed from
one aggregate over the classified lines, so a failing check points at a
number, not at a log message.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import OFFLINE, PIPELINE
from logspend.operators.classify import classify, tier_lane
from logspend.operators.cost import policy_lanes
from logspend.operators.dedupe import sample_pool

CHECK_SCHEMA = "scenario string, check string, expected double, observed double, ok boolean"
# Share of lines a lane count may move between rule sets, and garbage-share points.
LANE_TOLERANCE = 0.02
GARBAGE_TOLERANCE_PTS = 3.0


def _n(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def _b(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("raw_bytes")).otherwise(0))


def policy_checks(verdicts: DataFrame, archive_counts: tuple[Column, Column] | None = None,
                  laned: DataFrame | None = None) -> DataFrame:
    """Checks of the tax, filter (step 4) and tiers policies over one set of classified lines.

    ``archive_counts`` is an optional (cold lines written, lines read back)
    pair of scalar columns. ``laned`` is a policy run to check (verdicts with
    ``lane_<policy>`` columns); by default the policies are run here.
    """
    laned = policy_lanes(verdicts) if laned is None else laned
    keyed_sig = F.col("dup_key").isNotNull() & F.col("level").isin("error", "warn")
    app = F.col("src") == "app"
    hot4, tier = F.col("lane_step4") == "hot", F.col("lane_tiers")
    a = laned.agg(
        F.count(F.lit(1)).alias("lines"), F.sum("raw_bytes").alias("bytes"),
        _b(hot4).alias("step4_bytes"), _n(hot4).alias("step4_hot"),
        _n(F.col("lane_tax") == "hot").alias("tax_hot"), _b(F.col("lane_tax") == "hot").alias("tax_bytes"),
        _n(app & (F.col("level") == "error")).alias("app_errors"),
        _n(app & (F.col("level") == "error") & hot4).alias("app_errors_kept"),
        _n(app & (F.col("level") == "warn")).alias("app_warns"),
        _n(app & (F.col("level") == "warn") & hot4).alias("app_warns_kept"),
        _n(F.col("signal")).alias("signal"), _n(keyed_sig).alias("keyed_sig"),
        F.countDistinct(F.when(keyed_sig, F.col("dup_key"))).alias("keyed_sig_keys"),
        _n(tier == "hot").alias("tier_hot"), _n(tier == "cold").alias("tier_cold"),
        _n(tier == "dropped").alias("tier_dropped"),
        _n((tier == "hot") & F.col("retain") & ~F.col("signal")).alias("retain_only_hot"))
    pool = sample_pool(verdicts).agg(F.count(F.lit(1)).alias("pool")).select("pool").scalar()
    sig_dedup = F.col("signal") - F.col("keyed_sig") + F.col("keyed_sig_keys")
    reduction4 = F.when(F.col("bytes") == 0, 0.0).otherwise((1 - F.col("step4_bytes") / F.col("bytes")) * 100)
    reduction_tax = F.when(F.col("bytes") == 0, 0.0).otherwise((1 - F.col("tax_bytes") / F.col("bytes")) * 100)

    def row(scenario, check, expected, observed, ok):
        return F.struct(F.lit(scenario).alias("scenario"), F.lit(check).alias("check"),
                        expected.cast("double").alias("expected"), observed.cast("double").alias("observed"),
                        F.coalesce(ok, F.lit(False)).alias("ok"))

    c = F.col
    rows = [
        row("tax", "hot events equal input lines", c("lines"), c("tax_hot"), c("lines") == c("tax_hot")),
        row("tax", "reduction within 0.5 points of 0", F.lit(0.0), reduction_tax, F.abs(reduction_tax) <= 0.5),
        row("filter", "step 4 reduction at least 30%", F.lit(30.0), reduction4, reduction4 >= 30),
        row("filter", "app errors kept", c("app_errors"), c("app_errors_kept"),
            c("app_errors") == c("app_errors_kept")),
        row("filter", "app warnings kept", c("app_warns"), c("app_warns_kept"),
            c("app_warns") == c("app_warns_kept")),
        row("filter", "hot events at least deduplicated signal", sig_dedup, c("step4_hot"),
            c("step4_hot") >= sig_dedup),
        row("filter", "hot events at most deduplicated signal plus a quarter of the pool",
            sig_dedup + F.ceil(pool * 0.25), c("step4_hot"), c("step4_hot") <= sig_dedup + F.ceil(pool * 0.25)),
        row("tiers", "hot lane not empty", F.lit(1), c("tier_hot"), c("tier_hot") >= 1),
        row("tiers", "cold lane not empty", F.lit(1), c("tier_cold"), c("tier_cold") >= 1),
        row("tiers", "lanes add up to input", c("lines"), c("tier_hot") + c("tier_cold") + c("tier_dropped"),
            c("lines") == c("tier_hot") + c("tier_cold") + c("tier_dropped")),
        row("tiers", "no retention-only line goes hot", F.lit(0), c("retain_only_hot"), c("retain_only_hot") == 0),
    ]
    if archive_counts is not None:
        written, back = archive_counts
        rows.append(row("archive", "rehydrated lines equal cold lines", written, back, written == back))
    return a.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_drift(lines: DataFrame) -> DataFrame:
    """Lane counts and garbage share under both rule sets, from one scan, with tolerances.

    Rows: one per lane (hot, cold, dropped) with tolerance ceil(2% of
    lines), and ``garbage_pct`` with a tolerance of 3 points.
    """
    first = classify(lines, PIPELINE).select(
        "seq", "raw", "raw_bytes", tier_lane(PIPELINE).alias("lane_p"),
        (F.col("queried_class") == "never").alias("never_p"))
    both = classify(first.drop("raw_bytes"), OFFLINE).select(
        "lane_p", "never_p", "raw_bytes", tier_lane(OFFLINE).alias("lane_o"),
        (F.col("queried_class") == "never").alias("never_o"))
    aggs = [F.count(F.lit(1)).alias("lines"), F.sum("raw_bytes").alias("bytes"),
            _b(F.col("never_p")).alias("never_p_bytes"), _b(F.col("never_o")).alias("never_o_bytes")]
    for lane in ("hot", "cold", "dropped"):
        aggs += [_n(F.col("lane_p") == lane).alias(f"{lane}_p"), _n(F.col("lane_o") == lane).alias(f"{lane}_o")]
    a = both.agg(*aggs)
    tol = F.ceil(F.col("lines") * LANE_TOLERANCE)

    def row(metric, p, o, t):
        return F.struct(F.lit(metric).alias("metric"), p.cast("double").alias("pipeline"),
                        o.cast("double").alias("offline"), (o - p).cast("double").alias("diff"),
                        t.cast("double").alias("tolerance"), (F.abs(o - p) <= t).alias("ok"))

    def pct(col):
        return F.when(F.col("bytes") == 0, 0.0).otherwise(F.round(F.col(col) * 100.0 / F.col("bytes"), 2))

    rows = [row(f"{lane}_lines", F.col(f"{lane}_p"), F.col(f"{lane}_o"), tol) for lane in ("hot", "cold", "dropped")]
    rows.append(row("garbage_pct", pct("never_p_bytes"), pct("never_o_bytes"), F.lit(GARBAGE_TOLERANCE_PTS)))
    return a.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def tolerance_for(lines: int) -> int:
    return math.ceil(lines * LANE_TOLERANCE)
