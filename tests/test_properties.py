"""Properties over generated lines, and plan shape of the classifier."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logspend.config import OFFLINE, PIPELINE
from logspend.operators.classify import classify, tier_lane
from logspend.operators.cost import policy_lanes

T0 = dt.datetime(2026, 6, 10, 12, 0, 0)

# Made-up line pieces: container prefixes, JSON fragments, access and klog shapes, and noise.
PIECES = st.sampled_from([
    "2026-06-10T12:00:00.1Z stdout F ", "2026-06-10T12:00:00.1Z stderr P ", "I0610 12:00:00.1 1 a.go:1] ",
    '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /healthz HTTP/1.1" 200 2 "-" "kube-probe/1.29"',
    '{"level":"error","service":"pay","duration_ms":2500,"http":{"path":"/login","status":500}}',
    '{"level":"debug","service":"auth"}', '{"eventVersion":"1.08","eventName":"GetObject"}',
    '{"level":"info","caller":"a.go:1","msg":"retry"}', "]", "[", "{", "}", '"', " ", "\t", "\r", "é", "\u0001",
    "null", "1", '"x"',
])
LINE = st.one_of(st.lists(PIECES, min_size=1, max_size=4).map("".join), st.text(min_size=1, max_size=40))
LINES = st.lists(LINE, min_size=1, max_size=60)


def _table(spark, raws):
    rows = [(i, T0 + dt.timedelta(seconds=i % 25), f"n{i % 3}", raw) for i, raw in enumerate(raws)]
    return spark.createDataFrame(rows, "seq long, recv_ts timestamp, node string, raw string")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raws=LINES)
def test_classification_is_total_and_partition_free(spark, raws):
    lines = _table(spark, raws)
    for profile in (PIPELINE, OFFLINE):
        cols = ["seq", "src", "level", "queried_class", "signal", "retain", "dup_key", "raw_bytes"]
        once = classify(lines, profile).select(*cols)
        spread = classify(lines.repartition(5, "raw"), profile).select(*cols)
        got = sorted(once.collect())
        assert len(got) == len(raws)
        assert got == sorted(spread.collect())
        assert all(r["src"] is not None and r["queried_class"] in ("regular", "rare", "never") for r in got)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raws=LINES)
def test_lanes_conserve_lines_and_steps_nest(spark, raws):
    laned = policy_lanes(classify(_table(spark, raws)))
    rows = laned.select("step1", "step2", "step3", "step4", "lane_tiers").collect()
    assert len(rows) == len(raws)
    for r in rows:
        assert r["lane_tiers"] in ("hot", "cold", "dropped")
        assert (not r["step4"] or r["step3"]) and (not r["step3"] or r["step2"]) and (not r["step2"] or r["step1"])


def test_classifier_plan_has_no_shuffle_and_no_python(spark):
    lines = _table(spark, ['{"level":"info","service":"x"}', "2026-06-10T12:00:00.1Z stdout F {}"])
    v = classify(lines, PIPELINE).withColumn("lane", tier_lane(PIPELINE))
    v.write.format("noop").mode("overwrite").save()
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # One parse of the line and one of a container payload, each with its
    # confirming parse for texts that could close the wrapper early.
    assert plan.count("parseJson") <= 4


def test_step_outputs_are_subsets(spark):
    raws = ['{"level":"info","service":"x","msg":"same"}'] * 5 + ['{"level":"error","service":"x"}'] * 3 + [
        '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /healthz HTTP/1.1" 200 2 "-" "kube-probe/1.29"']
    laned = policy_lanes(classify(_table(spark, raws)))
    counts = laned.agg(*[F.sum(F.col(f"step{n}").cast("int")).alias(f"s{n}") for n in (1, 2, 3, 4)]).first()
    assert counts["s1"] >= counts["s2"] >= counts["s3"] >= counts["s4"]
    assert counts["s1"] == len(raws) - 1
