"""Check jobs: their rows agree with the jobs they check, and they notice tampering."""

from pyspark.sql import functions as F

from logspend.operators import checks as K
from logspend.operators.classify import classify
from logspend.plans import checks as CH
from logspend.plans import costs as CO
from tests.conftest import data_dir


def test_policy_checks_on_the_tables(spark):
    rows = {(r["scenario"], r["check"]): r for r in CH.policy_checks(spark, data_dir("sf0.01")).collect()}
    assert rows[("tax", "hot events equal input lines")]["ok"]
    assert rows[("archive", "rehydrated lines equal cold lines")]["ok"]
    assert rows[("tiers", "lanes add up to input")]["ok"]
    assert rows[("tiers", "no retention-only line goes hot")]["ok"]
    tiers = {r["policy"]: r for r in CO.compare_policies(spark, data_dir("sf0.01")).collect()}
    assert rows[("filter", "step 4 reduction at least 30%")]["observed"] == tiers["step4"]["reduction_pct"]


def test_policy_checks_fail_on_tampered_lanes(spark):
    from logspend.operators.cost import policy_lanes
    from logspend.plans.classification import verdicts_of
    v = verdicts_of(spark, data_dir("sf0.01"), keep_work=True)
    laned = policy_lanes(v)
    good = {(r["scenario"], r["check"]): r for r in K.policy_checks(v, laned=laned).collect()}
    assert good[("tiers", "no retention-only line goes hot")]["ok"]
    # Failing probes on health paths are removed by step 1, so errors are lost before sampling.
    kept = good[("filter", "app errors kept")]
    assert kept["observed"] < kept["expected"] and not kept["ok"]
    # A tampered run: retained lines forced hot, and app errors dropped by step 4.
    bad = laned.withColumn("lane_tiers", F.when(F.col("retain"), "hot").otherwise(F.col("lane_tiers"))) \
        .withColumn("lane_step4", F.when((F.col("src") == "app") & (F.col("level") == "error"), "dropped")
                    .otherwise(F.col("lane_step4")))
    ok = {(r["scenario"], r["check"]): r for r in K.policy_checks(v, laned=bad).collect()}
    assert not ok[("tiers", "no retention-only line goes hot")]["ok"]
    assert ok[("filter", "app errors kept")]["observed"] == 0


def test_profile_drift_counts(spark):
    drift = {r["metric"]: r for r in CH.profile_drift(spark, data_dir("sf0.01")).collect()}
    lanes = {r["value"]: r["lines"] for r in
             __import__("logspend.plans.corpus", fromlist=["x"]).corpus_breakdown(spark, data_dir("sf0.01"))
             .filter("dimension = 'lane'").collect()}
    for lane in ("hot", "cold", "dropped"):
        assert drift[f"{lane}_lines"]["pipeline"] == lanes[lane]
    total = sum(lanes.values())
    assert drift["hot_lines"]["tolerance"] == K.tolerance_for(total)


def test_drift_sees_rule_differences(spark):
    # Made-up lines that the two rule sets route differently: retained debug, sub-path probe.
    rows = [(1, '{"level":"debug","service":"auth"}'),
            (2, '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /healthz/deep HTTP/1.1" 500 5')]
    lines = spark.createDataFrame(rows, "seq long, raw string")
    d = {r["metric"]: r for r in K.profile_drift(lines).collect()}
    assert d["cold_lines"]["pipeline"] == 1 and d["cold_lines"]["offline"] == 0
    assert d["hot_lines"]["offline"] == 1 and d["dropped_lines"]["pipeline"] == 1
