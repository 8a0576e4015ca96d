"""Filter, dedupe and tier jobs against their SQL statements."""

import datetime as dt

import pytest

from logspend.operators.policy import ladder_flags
from logspend.plans import filtering as FL
from logspend.plans.classification import windowed_verdicts_of
from logspend.sources.archive import read_archive
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (FL.drop_health, FL.DROP_HEALTH_SQL),
    (FL.drop_debug, FL.DROP_DEBUG_SQL),
    (FL.dedupe_window, FL.DEDUPE_WINDOW_SQL),
    (FL.sample_routine, FL.SAMPLE_ROUTINE_SQL),
    (FL.filter_ladder, FL.FILTER_LADDER_SQL),
    (FL.route_tiers, FL.ROUTE_TIERS_SQL),
    (FL.sample_pool, FL.SAMPLE_POOL_SQL),
    (FL.tax_ship_all, FL.TAX_SHIP_ALL_SQL),
    (FL.dedupe_ttl, FL.DEDUPE_TTL_SQL),
    (FL.filter_events, FL.FILTER_EVENTS_SQL),
    (FL.route_events, FL.ROUTE_EVENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_policies_deliver_archive_and_meter(spark, scratch):
    # Made-up lines: an error, a retained audit record and a probe; one made-up default price.
    error = '{"level":"error","service":"pay"}'
    audit = '{"eventVersion":"1.08","eventName":"DeleteUser","eventSource":"iam.example.com"}'
    probe = '{"level":"info","service":"pay","http":{"path":"/healthz","method":"GET","status":200}}'
    rows = [(i, dt.datetime(2026, 6, 10, 12), "n1", "app", raw) for i, raw in enumerate((error, audit, probe))]
    spark.createDataFrame(rows, "seq long, recv_ts timestamp, node string, origin string, raw string") \
        .write.parquet(f"{scratch}/log_lines.parquet")
    spark.createDataFrame([("default", 0.0, 1e6, 0.0)], "preset string, hot_per_gb_ingest double, "
                          "hot_per_million_events double, cold_per_gb_month double").write.parquet(f"{scratch}/price_presets.parquet")

    def text(path):
        return sorted(row[0] for row in spark.read.text(path).select("value").collect())

    FL.route_tiers(spark, scratch, f"{scratch}/tiers")
    assert text(f"{scratch}/tiers/hot") == [error]
    assert [row["raw"] for row in read_archive(spark, f"{scratch}/tiers/archive").collect()] == [audit]
    meter = {row["lane"]: row["events"] for row in spark.read.json(f"{scratch}/tiers/meter").collect()}
    assert meter == {"raw": 3, "hot": 1, "cold": 1}
    FL.filter_ladder(spark, scratch, f"{scratch}/ladder")
    assert text(f"{scratch}/ladder/hot/step=1") == sorted([error, audit])
    shipped = {row["lane"]: row for row in FL.tax_ship_all(spark, scratch, f"{scratch}/all").collect()}
    assert text(f"{scratch}/all/hot") == sorted([error, audit, probe]) and shipped["hot"]["cost_usd"] == 3.0


def test_lines_without_a_key_are_not_shuffled(spark):
    ladder = ladder_flags(windowed_verdicts_of(spark, data_dir("sf0.001"), "raw"))
    plan = ladder._jdf.queryExecution().optimizedPlan().toString()
    keyed, free = plan.split("Window [")[1].split("Filter ")[1:3]
    assert plan.count("Window [") == 1 and "isnotnull(dup_key" in keyed and "Window" not in free
