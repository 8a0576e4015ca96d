"""Streams keep lines and deliveries that arrive many hours late. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logspend.operators.dedupe import ttl_keep
from logspend.plans.delivery import fan_out_lanes
from logspend.sources.archive import read_archive
from logspend.streaming import jobs as S

NOON = dt.datetime(2026, 6, 10, 12)
ERROR = '{"level":"error","service":"pay","duration_ms":5}'
KEYED = '2026-06-10T01:00:00.1Z stderr F {"level":"error","ts":"2026-06-10T01:00:00Z","caller":"a.go:7","msg":"lost %s"}'


def landed(spark, folder, schema, *batches):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_late_lines(spark, scratch):
    late = NOON - dt.timedelta(hours=11)
    on_time = [(i, NOON + dt.timedelta(minutes=i), "n1", "a", ERROR) for i in range(3)]
    behind = [(10, late, "n2", "a", ERROR), (11, late, "n2", "a", KEYED % "x"), (12, late, "n2", "a", KEYED % "x")]
    folder = landed(spark, f"{scratch}/lines", S.LINE_SCHEMA, on_time, on_time[:0] + [(5, NOON, "n1", "a", ERROR)], behind)
    for start, read, seqs in ((S.start_filter, S.read_filter, {0, 1, 2, 5, 10}), (S.start_dedupe_window, None, {0, 1, 2, 5, 10})):
        out = f"{scratch}/{start.__name__}"
        S.await_all(start(S.read_stream(spark, folder, S.LINE_SCHEMA, 1), out, f"{out}-checkpoint"))
        kept = {row["seq"] for row in (read or (lambda s, p: s.read.parquet(p)))(spark, out).collect()}
        assert kept - {11, 12} == seqs and len(kept & {11, 12}) == 1


def test_late_payloads(spark, scratch):
    body = '{"level":"INFO"}'
    rows = [(1, "hot", NOON, body)], [(2, "hot", NOON, body)], [(3, "hot", NOON - dt.timedelta(hours=9), body),
                                                               (1, "hot", NOON + dt.timedelta(minutes=5), body)]
    folder = landed(spark, f"{scratch}/payloads", S.PAYLOAD_SCHEMA, *rows)
    S.await_all(S.start_meter(S.read_stream(spark, folder, S.PAYLOAD_SCHEMA, 1), f"{scratch}/meter", f"{scratch}/meter-checkpoint"))
    counts = spark.read.parquet(f"{scratch}/meter/counts").groupBy("lane").sum("payloads").collect()
    assert [tuple(row) for row in counts] == [("hot", 3)]


def test_late_events_of_a_busy_key(spark, scratch):
    # Made-up events: most of one key, spread over half a day, and delivered latest hours first.
    rng = random.Random(5)
    events = [(i, rng.choice(["busy"] * 9 + ["rare", None]), NOON + dt.timedelta(seconds=rng.randrange(40_000)))
              for i in range(3000)]
    want, last = set(), {}
    for number, key, at in sorted(events, key=lambda event: (event[2], event[0])):
        if key is None or key not in last or at - last[key] >= dt.timedelta(seconds=60):
            want.add(number)
            last[key] = at
    columns = "event_id long, ts string, dup_key string"
    rows = [(number, at.isoformat() + "Z", key) for number, key, at in sorted(events, key=lambda event: event[2])]
    frame = spark.createDataFrame(rows, columns)
    assert {row[0] for row in ttl_keep(frame, F.to_timestamp("ts"), 60).collect()} == want
    folder, out = f"{scratch}/events", f"{scratch}/kept"
    for part in (rows[2000:] + rows[:500:7], [row for i, row in enumerate(rows[:2000]) if i >= 500 or i % 7]):
        landed(spark, folder, columns, part)
        S.await_all(S.start_dedupe_ttl(S.read_stream(spark, folder, S.EVENT_SCHEMA, 1), out, f"{out}-checkpoint"))
    assert {row[0] for row in S.read_dedupe_ttl(spark, out).collect()} == want


def test_reset_keeps_place_and_archive(spark, scratch):
    folder, out = f"{scratch}/payloads", f"{scratch}/meter"
    body = '{"level":"INFO"}'
    for number, resets in ((1, True), (2, False)):
        landed(spark, folder, S.PAYLOAD_SCHEMA, [(number, "cold", NOON, body), (number + 10, "warm", NOON, body)])
        S.await_all(S.start_meter(S.read_stream(spark, folder, S.PAYLOAD_SCHEMA, 1), out, f"{out}-checkpoint"))
        meter = {row["lane"]: row["payloads"] for row in S.read_meter(spark, out).collect()}
        assert meter == {"raw": 0, "hot": 0, "cold": 1}
        if resets:
            S.reset_meter(spark, out)
            assert S.read_meter(spark, out).agg({"payloads": "sum"}).first()[0] == 0
    assert read_archive(spark, f"{out}/archive").count() == 2


def test_numeric_lane_names(spark, scratch):
    spark.createDataFrame([(1, NOON, "n", "o", "x")], "seq long, recv_ts timestamp, node string, origin string, raw string") \
        .write.parquet(f"{scratch}/log_lines.parquet")
    assert {row["lane"] for row in fan_out_lanes(spark, scratch, ("007", "12")).collect()} == {"007", "12"}
