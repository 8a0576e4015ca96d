"""Operator cases on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logspend.config import OFFLINE, PIPELINE
from logspend.functions.timeparse import iso_timestamp
from logspend.operators import dedupe as D
from logspend.operators.classify import classify, tier_lane

T0 = dt.datetime(2026, 6, 10, 12, 0, 0)

# Made-up log lines for the classifier cases.
CASES = {
    "app_auth_slow": '{"timestamp":"2026-06-10T12:00:00Z","level":"Error","service":"auth","duration_ms":7100,"http":{"method":"PUT","path":"/v3/tokens","status":503}}',
    "zap_warn": '2026-06-10T12:00:00.1Z stderr F {"level":"warn","ts":"2026-06-10T11:59:58Z","caller":"queue/drain.go:88","msg":"backlog is growing"}',
    "klog_w": "2026-06-10T12:00:00.1Z stdout F W0610 11:58:41.250000 17 lease.go:204] lease renewed late",
    "klog_no_time": "2026-06-10T12:00:00.1Z stdout F E0610 boom",
    "cri_probe": '2026-06-10T12:00:00.1Z stdout F 10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /readyz HTTP/1.1" 200 31 "-" "kube-probe/1.31"',
    "web_502": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /api HTTP/1.1" 502 5 "-" "curl"',
    "web_404": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /api HTTP/1.1" 404 5',
    "web_399": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /api HTTP/1.1" 399 5',
    "web_499": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /api HTTP/1.1" 499 5',
    "login": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "POST /login HTTP/1.1" 200 5',
    "login_sso": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "POST /login/sso HTTP/1.1" 200 5',
    "css": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /static/app.css HTTP/1.1" 200 5',
    "js_query": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /app.js?v=2 HTTP/1.1" 200 5',
    "deep_health": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET /healthz/deep HTTP/1.1" 200 5',
    "dash_request": '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "-" 400 5',
    "cloudtrail": '{"eventVersion":"1.08","eventName":"Decrypt","errorCode":"AccessDenied"}',
    "free_text": "café note 7",
    "trailing": '{"level":"error","service":"x"} tail',
    "truncated": '{"level":"error","service":"x"',
    "dupkeys": '{"level":"info","service":"x","level":"error"}',
    "null_level": '{"level":null,"service":"x"}',
    "fatal": '{"level":"fatal","service":"x"}',
    "http_string": '{"level":"info","service":"x","http":"n/a"}',
    "dur_string": '{"level":"info","service":"x","duration_ms":"2500"}',
    "dur_nan": '{"level":"info","service":"x","duration_ms":"NaN"}',
    "dur_suffix": '{"level":"info","service":"x","duration_ms":"2500d"}',
    "dur_2000": '{"level":"info","service":"x","duration_ms":2000}',
    "dur_2001": '{"level":"info","service":"x","duration_ms":2001}',
    "slow_debug_health": '{"level":"debug","service":"pay","duration_ms":3000,"http":{"path":"/health"}}',
    "auth_debug": '{"level":"debug","service":"auth","http":{"path":"/x"}}',
    "bare_klog": "I0610 12:00:00.000000 1 x.go:1] bare",
    "zap_no_level": '2026-06-10T12:00:00.1Z stderr F {"msg":"hi"}',
    "zap_no_caller": '2026-06-10T12:00:00.1Z stderr F {"level":"info","msg":"hi"}',
    "array": "[1,2]",
    "blank": "   ",
    "early_close": '{"level":"info","service":"x"}] more',
}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, T0, "n1", name, raw) for i, (name, raw) in enumerate(CASES.items())]
    lines = spark.createDataFrame(rows, "seq long, recv_ts timestamp, node string, name string, raw string")
    out = {}
    for profile in (PIPELINE, OFFLINE):
        v = classify(lines, profile, keep_work=True).withColumn("lane", tier_lane(profile))
        out[profile] = {r["name"]: r for r in v.collect()}
    return out


def test_durations_that_are_no_numbers(verdicts):
    assert not verdicts[PIPELINE]["dur_nan"]["slow"] and not verdicts[PIPELINE]["dur_suffix"]["slow"]


def test_one_row_per_line(verdicts):
    assert len(verdicts[PIPELINE]) == len(CASES) == len(verdicts[OFFLINE])


@pytest.mark.parametrize("name,field,value", [
    ("app_auth_slow", "src", "app"), ("app_auth_slow", "level", "error"),
    ("app_auth_slow", "slow", True), ("app_auth_slow", "retain", True),
    ("app_auth_slow", "queried_class", "regular"),
    ("zap_warn", "src", "k8s"), ("zap_warn", "level", "warn"), ("zap_warn", "dup_key", "queue/drain.go:88|backlog is growing"),
    ("klog_w", "level", "warn"), ("klog_w", "dup_key", None),
    ("klog_no_time", "level", "error"),
    ("cri_probe", "is_health", True), ("cri_probe", "queried_class", "never"), ("cri_probe", "src", "k8s"),
    ("web_502", "level", "error"), ("web_404", "level", "warn"),
    ("web_399", "level", "info"), ("web_499", "level", "warn"),
    ("login", "retain", True), ("login", "queried_class", "regular"),
    ("login_sso", "retain", True),
    ("css", "queried_class", "never"), ("js_query", "is_static", False),
    ("deep_health", "is_health", True),
    ("dash_request", "src", "unknown"),
    ("cloudtrail", "src", "cloudtrail"), ("cloudtrail", "level", "info"), ("cloudtrail", "retain", True),
    ("free_text", "src", "unknown"), ("free_text", "raw_bytes", 12),
    ("trailing", "src", "unknown"), ("truncated", "src", "unknown"),
    ("dupkeys", "level", "error"), ("null_level", "level", "info"), ("fatal", "level", "fatal"),
    ("fatal", "signal", False), ("http_string", "path", ""),
    ("dur_string", "slow", True), ("dur_2000", "slow", False), ("dur_2001", "slow", True),
    ("slow_debug_health", "queried_class", "rare"), ("slow_debug_health", "lane", "dropped"),
    ("auth_debug", "lane", "cold"), ("auth_debug", "queried_class", "regular"),
    ("bare_klog", "src", "unknown"),
    ("zap_no_level", "dup_key", "?|hi"), ("zap_no_level", "level", "info"),
    ("zap_no_caller", "dup_key", "?|hi"),
    ("array", "src", "unknown"), ("blank", "src", "unknown"), ("early_close", "src", "unknown"),
])
def test_pipeline_rules(verdicts, name, field, value):
    assert verdicts[PIPELINE][name][field] == value


@pytest.mark.parametrize("name,field,value", [
    ("deep_health", "is_health", False),            # exact health paths
    ("login_sso", "retain", False),                 # exactly /login
    ("js_query", "is_static", True),                # query cut before the suffix test
    ("slow_debug_health", "queried_class", "never"),
    ("zap_no_level", "dup_key", None),              # a payload needs a level key
    ("zap_no_caller", "dup_key", "|hi"),
    ("klog_no_time", "level", "info"),              # klog needs a time
    ("dash_request", "src", "web"),                 # any quoted request
    ("dur_string", "slow", False),
    ("auth_debug", "lane", "dropped"),              # retained junk is dropped
])
def test_offline_rules(verdicts, name, field, value):
    assert verdicts[OFFLINE][name][field] == value


def test_window_chunks_match_brute_force(spark):
    # Made-up lines: one busy window of 23 lines and a quiet one, with a tiny cap.
    rows = [(s, T0 + dt.timedelta(seconds=s % 3), "busy", f"k{s % 4}" if s % 5 else None)
            for s in range(23)]
    rows += [(100 + s, T0 + dt.timedelta(seconds=40), "quiet", "k1") for s in range(3)]
    df = spark.createDataFrame(rows, "seq long, recv_ts timestamp, node string, dup_key string")
    got = D.with_chunks(df, seconds=10, max_rows=5, bucket_rows=4)
    w = Window.partitionBy("node", "slot").orderBy("seq")
    want = D.with_chunks(df, seconds=10, max_rows=10_000).withColumn(
        "chunk", ((F.row_number().over(w) - 1) / 5).cast("bigint"))
    key = ["seq", "slot", "chunk"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())
    kept = D.first_in_window(df, None, 10, 5).filter("dedupe_keep").select("seq").collect()
    brute = want.withColumn("m", F.min("seq").over(Window.partitionBy("node", "slot", "chunk", "dup_key"))) \
        .filter(F.col("dup_key").isNull() | (F.col("seq") == F.col("m"))).select("seq").collect()
    assert sorted(kept) == sorted(brute)


def test_ttl_keeps_one_per_minute(spark):
    times = [0, 40, 80, 120]
    rows = [(i, (T0 + dt.timedelta(seconds=t)).isoformat() + "Z", "loop") for i, t in enumerate(times)]
    rows += [(10, "not-a-time", "loop"), (11, None, "loop"), (12, T0.isoformat(), None)]
    df = spark.createDataFrame(rows, "event_id long, ts string, dup_key string")
    kept = {r[0] for r in D.ttl_keep(df, iso_timestamp(F.col("ts")), 60).collect()}
    assert kept == {0, 2, 10, 11, 12}


def test_ttl_matches_row_by_row_walk(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", "d", None])
        rows.append((i, T0 + dt.timedelta(seconds=rng.randrange(0, 1800)), key))
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, dup_key string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        kept = {r[0] for r in D.ttl_keep(df, F.col("ts"), 60).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want, last = set(), {}
    for i, ts, key in sorted(rows, key=lambda r: (r[2] or "", r[1], r[0])):
        if key is None:
            want.add(i)
        elif key not in last or (ts - last[key]).total_seconds() >= 60:
            want.add(i)
            last[key] = ts
    assert kept == want


def test_ttl_exactly_at_limit_is_kept(spark):
    rows = [(1, "2026-06-10T12:00:00Z", "k"), (2, "2026-06-10T12:01:00Z", "k"), (3, "2026-06-10T12:01:59Z", "k")]
    df = spark.createDataFrame(rows, "event_id long, ts string, dup_key string")
    assert {r[0] for r in D.ttl_keep(df, iso_timestamp(F.col("ts")), 60).collect()} == {1, 2}


def test_iso_parsing(spark):
    texts = ["2026-06-10T13:29:42.477563Z", "2026-06-10 13:00:00", "2026-06-10T13:29:42+02:00",
             "2026-06-10T10:15:00z", "2026", "not-a-time", "2026-02-30T00:00:00Z",
             "2026-06-10T12:00:00.5Z", "2026-06-10T13:29:42.477563000Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 6, 10, 13, 29, 42, 477563), dt.datetime(2026, 6, 10, 13),
                   dt.datetime(2026, 6, 10, 11, 29, 42), dt.datetime(2026, 6, 10, 10, 15),
                   None, None, None, dt.datetime(2026, 6, 10, 12, 0, 0, 500000),
                   dt.datetime(2026, 6, 10, 13, 29, 42, 477563)]
