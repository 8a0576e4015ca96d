"""Metering jobs against their SQL statements, plus hand-made delivery cases."""

import pytest
from pyspark.sql import functions as F

from logspend.operators import metering as M
from logspend.plans import metering as ME
from logspend.plans.audit import read_envelopes
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (ME.split_payloads, ME.SPLIT_PAYLOADS_SQL),
    (ME.decode_events, ME.DECODE_EVENTS_SQL),
    (ME.lane_meter, ME.LANE_METER_SQL),
    (ME.hot_levels, ME.HOT_LEVELS_SQL),
    (ME.lane_costs, ME.LANE_COSTS_SQL),
    (ME.volume_reduction, ME.VOLUME_REDUCTION_SQL),
    (ME.annual_cost, ME.ANNUAL_COST_SQL),
    (ME.meter_ingest, ME.METER_INGEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_bodies_and_levels(spark):
    # Made-up deliveries: one object then three JSON lines; mixed formats; blank; unknown lane.
    rows = [(1, "hot", '{"ts":"2026-06-10T14:10:00Z","level":"error"}'),
            (2, "hot", '{"level":"info"}\n{"level":"warn"}\r\n\n{"x":1}'),
            (3, "hot", '10.0.0.1 - - [10/Jun/2026:12:00:00 +0000] "GET / HTTP/1.1" 200 5\n'
                       '2026-06-10T12:00:00Z stdout F hi'),
            (4, "hot", "   "), (5, "warm", '{"level":"x"}'), (6, "cold", "[]"),
            (7, "raw", '["a", {"b":1,"a":2}]'), (7, "raw", '["a", {"b":1,"a":2}]')]
    payloads = spark.createDataFrame(rows, "payload_id long, lane string, body string") \
        .withColumn("received_at", F.current_timestamp())
    accepted = M.accept_payloads(payloads)
    events = M.split_payloads(accepted)
    by_id = {}
    for r in events.collect():
        by_id.setdefault(r["payload_id"], []).append((r["pos"], r["event"]))
    assert len(by_id[1]) == 1 and len(by_id[2]) == 3 and len(by_id[3]) == 2
    assert 4 not in by_id and 5 not in by_id and 6 not in by_id
    assert sorted(by_id[7]) == [(0, '"a"'), (1, '{"b":1,"a":2}')]
    levels = {r["level_key"]: r["events"] for r in M.hot_levels(events).collect()}
    assert levels == {"error": 1, "info": 1, "warn": 1, "RAW": 3}
    meter = {r["lane"]: r for r in M.lane_meter(payloads).collect()}
    assert meter["hot"]["payloads"] == 3 and meter["hot"]["events"] == 6
    assert meter["raw"]["payloads"] == 1 and meter["cold"]["events"] == 0
    assert accepted.filter(~F.col("accepted")).count() == 2


def test_rejects_are_written(spark, scratch):
    # Made-up deliveries and envelope lines; the third delivery repeats the second.
    rows = [(1, "hot", "x"), (2, "warm", "x"), (2, "warm", "x"), (3, "hot", " "), (4, None, "x")]
    spark.createDataFrame(rows, "payload_id long, lane string, body string").withColumn("received_at", F.current_timestamp()) \
        .write.parquet(f"{scratch}/payloads.parquet")
    spark.createDataFrame([(1, "a", "{}"), (2, "a", "[1]"), (3, "a", " "), (4, "b", '{"x')], "env_id long, file string, body string") \
        .write.parquet(f"{scratch}/envelope_lines.parquet")
    assert ME.split_payloads(spark, scratch, f"{scratch}/split").count() == 1
    assert spark.read.json(f"{scratch}/split/rejected").first()["rejected"] == 3
    assert read_envelopes(spark, scratch, f"{scratch}/read").filter("file is null").first()["skipped"] == 2
    assert {row["env_id"] for row in spark.read.parquet(f"{scratch}/read/rejects").collect()} == {2, 4}
