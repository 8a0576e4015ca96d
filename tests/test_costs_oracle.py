"""Cost and volume jobs against their SQL statements."""

import datetime as dt

import pytest

from logspend.plans import costs as CO
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (CO.compare_policies, CO.COMPARE_POLICIES_SQL),
    (CO.lane_conservation, CO.LANE_CONSERVATION_SQL),
    (CO.signal_loss, CO.SIGNAL_LOSS_SQL),
    (CO.node_tier_costs, CO.NODE_TIER_COSTS_SQL),
    (CO.service_hot_cost, CO.SERVICE_HOT_COST_SQL),
    (CO.service_hour_cost, CO.SERVICE_HOUR_COST_SQL),
    (CO.dedupe_savings, CO.DEDUPE_SAVINGS_SQL),
    (CO.slow_threshold_sweep, CO.SLOW_THRESHOLD_SWEEP_SQL),
    (CO.preset_costs, CO.PRESET_COSTS_SQL),
    (CO.archive_hour, CO.ARCHIVE_HOUR_SQL),
    (CO.hourly_lane_volume, CO.HOURLY_LANE_VOLUME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_stored_default_prices_count(spark, scratch):
    # One made-up error line, and a default preset that leaves one price out.
    line = '{"level":"error","service":"pay"}'
    spark.createDataFrame([(1, dt.datetime(2026, 6, 10, 12), "n1", "app", line)],
                          "seq long, recv_ts timestamp, node string, origin string, raw string") \
        .write.parquet(f"{scratch}/log_lines.parquet")
    spark.createDataFrame([("default", 5.0, None, 0.0), ("other", 9.0, 9.0, 9.0)],
                          "preset string, hot_per_gb_ingest double, hot_per_million_events double, cold_per_gb_month double") \
        .write.parquet(f"{scratch}/price_presets.parquet")
    for job in (CO.service_hour_cost, CO.service_hot_cost, CO.node_tier_costs):
        assert job(spark, scratch).first()["hot_cost_usd"] == pytest.approx(len(line) * 5.0 / 1e9 + 1.70 / 1e6)
