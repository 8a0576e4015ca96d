"""Filter, dedupe, sampling and tier jobs over the line and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import TTL_SECONDS, run_dir
from logspend.functions.pricing import hot_cost
from logspend.functions.timeparse import iso_timestamp
from logspend.operators import dedupe as D
from logspend.operators import policy as P
from logspend.plans.classification import CLASSIFIED_SQL, lines_of, verdicts_of, windowed_verdicts_of
from logspend.plans.tables import default_prices, read_table
from logspend.sources.archive import write_archive
from logspend.sources.lanes import deliver, lane_volumes, saved


def drop_health(spark: SparkSession, folder: str) -> DataFrame:
    """Filter step 1 alone: lines that are not probe traffic."""
    return P.drop_health(verdicts_of(spark, folder)).select("seq", "raw")


def drop_debug(spark: SparkSession, folder: str) -> DataFrame:
    """Filter step 2 alone: lines whose level is not debug."""
    return P.drop_debug(verdicts_of(spark, folder)).select("seq", "raw")


def dedupe_window(spark: SparkSession, folder: str) -> DataFrame:
    """Filter step 3 alone: first line per signature per node per 10 s window of at most 5,000 lines."""
    return D.dedupe_window(windowed_verdicts_of(spark, folder, "raw")).select("seq", "node", "slot", "raw")


def sample_routine(spark: SparkSession, folder: str) -> DataFrame:
    """Filter step 4 alone: all signal and a repeatable 10% of the rest."""
    return P.sample_routine(verdicts_of(spark, folder)).select("seq", "roll", "raw")


def filter_ladder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Survivors of filter steps 1 to N, for N = 1..4, shipped hot.

    Under ``root`` (a new folder under the shared folder by default), ``hot/step=N/``
    holds the text that step N ships, and ``meter/`` the lines and bytes of the raw and hot lane per step.
    """
    root = root or run_dir(spark, "ladder")
    # The text is saved once a line; the steps it survives are expanded on reading.
    survived = saved(P.survived_steps(windowed_verdicts_of(spark, folder, "raw")), f"{root}/decisions")
    ladder = P.filter_ladder(survived)
    deliver(ladder, f"{root}/hot", "step")
    intake = survived.select(F.lit(0).alias("step"), F.lit("raw").alias("lane"), "raw")
    lane_volumes(intake.unionByName(ladder.select("step", "lane", "raw")), "step").write.json(f"{root}/meter")
    return ladder


def route_tiers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lane of every line under the tiers policy, with hot lines delivered and cold lines archived.

    Under ``root`` (a new folder under the shared folder by default), ``hot/`` holds the
    delivered text, ``archive/`` the cold lines by hour and ``meter/`` the lines and bytes
    of the raw, hot and cold lanes. The lines are classified once, for all of them.
    """
    root = root or run_dir(spark, "tiers")
    routed = P.route_tiers(P.archive_hour_of(verdicts_of(spark, folder, keep_work=True)))
    routed = saved(routed.select("seq", "lane", "raw", "hour"), f"{root}/decisions")
    deliver(routed.filter("lane = 'hot'"), f"{root}/hot")
    write_archive(routed.filter("lane = 'cold'"), f"{root}/archive")
    copies = F.when(F.col("lane") == "dropped", F.array(F.lit("raw"))).otherwise(F.array(F.lit("raw"), "lane"))
    lane_volumes(routed.select(F.explode(copies).alias("lane"), "raw")).write.json(f"{root}/meter")
    return routed.select("seq", "lane", "raw")


def sample_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the sampling step draws from."""
    return D.sample_pool(verdicts_of(spark, folder))


def tax_ship_all(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ship every line hot, as text under ``root``, and meter raw and hot lanes with the hot cost."""
    lines = lines_of(spark, folder)
    deliver(lines, f"{root or run_dir(spark, 'ship-all')}/hot")
    laned = lines.select(F.explode(F.array(F.lit("raw"), F.lit("hot"))).alias("lane"),
                         F.octet_length("raw").alias("b"))
    meter = laned.groupBy("lane").agg(F.count(F.lit(1)).alias("events"),
                                      F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"))
    lanes = spark.createDataFrame([("raw",), ("hot",)], "lane string")
    meter = lanes.join(F.broadcast(meter), "lane", "left").select(
        "lane", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
    cost = F.when(F.col("lane") == "hot", hot_cost(F.col("bytes"), F.col("events"), default_prices(spark, folder)))
    return meter.select("lane", "events", "bytes", cost.alias("cost_usd"))


def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Older structured-event filter policy; kept event ids."""
    return P.filter_events(read_table(spark, folder, "tagged_events")).select("event_id")


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Older structured-event tier policy; lane of every event."""
    return P.route_events(read_table(spark, folder, "tagged_events")).select("event_id", "lane")


def dedupe_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Events kept by a 60 s keyed time-to-live over dup_key."""
    events = read_table(spark, folder, "tagged_events")
    return D.ttl_keep(events, iso_timestamp(F.col("ts")), TTL_SECONDS)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

ROLL_SQL = "CAST(('0x' || substr(md5('42|' || CAST({id} AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)"

LADDER_SQL = f"""
WITH v AS ({CLASSIFIED_SQL}),
w AS (SELECT *, CAST(floor(epoch_us(recv_ts) / 10000000) AS BIGINT) AS slot FROM v),
c AS (SELECT *, (row_number() OVER (PARTITION BY node, slot ORDER BY seq) - 1) // 5000 AS chunk FROM w),
s AS (SELECT *, NOT is_health AS s1, NOT is_health AND NOT is_debug AS s2, {ROLL_SQL.format(id='seq')} AS roll FROM c),
d AS (SELECT *, dup_key IS NULL OR seq = min(CASE WHEN s2 THEN seq END)
                OVER (PARTITION BY node, slot, chunk, dup_key) AS first_kept FROM s)
SELECT *, s2 AND first_kept AS s3, s2 AND first_kept AND (signal OR roll < 10) AS s4 FROM d
"""

DROP_HEALTH_SQL = f"SELECT seq, raw FROM ({CLASSIFIED_SQL}) WHERE NOT is_health"
DROP_DEBUG_SQL = f"SELECT seq, raw FROM ({CLASSIFIED_SQL}) WHERE NOT is_debug"
DEDUPE_WINDOW_SQL = f"""
WITH v AS ({CLASSIFIED_SQL}),
w AS (SELECT *, CAST(floor(epoch_us(recv_ts) / 10000000) AS BIGINT) AS slot FROM v),
c AS (SELECT *, (row_number() OVER (PARTITION BY node, slot ORDER BY seq) - 1) // 5000 AS chunk FROM w)
SELECT seq, node, slot, raw FROM c
QUALIFY dup_key IS NULL OR seq = min(seq) OVER (PARTITION BY node, slot, chunk, dup_key)
"""
SAMPLE_ROUTINE_SQL = f"""
SELECT seq, roll, raw FROM (SELECT *, {ROLL_SQL.format(id='seq')} AS roll FROM ({CLASSIFIED_SQL}))
WHERE signal OR roll < 10
"""
FILTER_LADDER_SQL = f"""
WITH l AS ({LADDER_SQL})
SELECT 1 AS step, seq, 'hot' AS lane, raw FROM l WHERE s1
UNION ALL SELECT 2, seq, 'hot', raw FROM l WHERE s2
UNION ALL SELECT 3, seq, 'hot', raw FROM l WHERE s3
UNION ALL SELECT 4, seq, 'hot', raw FROM l WHERE s4
"""
TIER_LANE_SQL = ("CASE WHEN (is_health OR is_debug) AND NOT retain THEN 'dropped' "
                 "WHEN signal THEN 'hot' WHEN retain THEN 'cold' ELSE 'dropped' END")
ROUTE_TIERS_SQL = f"SELECT seq, {TIER_LANE_SQL} AS lane, raw FROM ({CLASSIFIED_SQL})"
SAMPLE_POOL_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_SQL}) WHERE NOT is_health AND NOT is_debug AND NOT signal)
SELECT min(seq) AS seq, dup_key FROM c WHERE dup_key IS NOT NULL GROUP BY dup_key
UNION ALL SELECT seq, dup_key FROM c WHERE dup_key IS NULL
"""
TAX_SHIP_ALL_SQL = """
WITH m AS (SELECT count(*) AS events, CAST(coalesce(sum(strlen(raw)), 0) AS BIGINT) AS bytes
           FROM log_lines WHERE raw <> '')
SELECT 'raw' AS lane, events, bytes, CAST(NULL AS DOUBLE) AS cost_usd FROM m
UNION ALL SELECT 'hot', events, bytes, bytes / 1e9 * 0.10 + events / 1e6 * 1.70 FROM m
"""

ISO_TS_SQL = ("CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}(:\\d{{2}}(:\\d{{2}}"
              "([.,]\\d{{1,9}})?)?)?)?(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)?$') "
              "THEN TRY_CAST(regexp_replace({c}, '[zZ]$', '+00:00') AS TIMESTAMPTZ) END")

DEDUPE_TTL_SQL = f"""
WITH RECURSIVE e AS (
  SELECT event_id, dup_key, epoch_us({ISO_TS_SQL.format(c='ts')}) AS t FROM tagged_events
), k AS (
  SELECT *, row_number() OVER (PARTITION BY dup_key ORDER BY t, event_id) AS rn
  FROM e WHERE dup_key IS NOT NULL AND t IS NOT NULL
), walk(dup_key, rn, event_id, last_kept, kept) AS (
  SELECT dup_key, rn, event_id, t, true FROM k WHERE rn = 1
  UNION ALL
  SELECT k.dup_key, k.rn, k.event_id,
         CASE WHEN k.t - w.last_kept >= {TTL_SECONDS * 1_000_000} THEN k.t ELSE w.last_kept END,
         k.t - w.last_kept >= {TTL_SECONDS * 1_000_000}
  FROM walk w JOIN k ON k.dup_key = w.dup_key AND k.rn = w.rn + 1
)
SELECT event_id FROM walk WHERE kept
UNION ALL SELECT event_id FROM e WHERE dup_key IS NULL OR t IS NULL
"""

EVENT_JUNK_SQL = "(coalesce(kind IN ('health', 'heartbeat'), false) OR coalesce(level = 'DEBUG', false))"
EVENT_SIGNAL_SQL = "(coalesce(level IN ('ERROR', 'WARN'), false) OR coalesce(duration_ms, 0) > 2000)"

FILTER_EVENTS_SQL = f"""
WITH RECURSIVE clean AS (
  SELECT *, epoch_us({ISO_TS_SQL.format(c='ts')}) AS t FROM tagged_events WHERE NOT {EVENT_JUNK_SQL}
), k AS (
  SELECT *, row_number() OVER (PARTITION BY dup_key ORDER BY t, event_id) AS rn
  FROM clean WHERE dup_key IS NOT NULL AND t IS NOT NULL
), walk(dup_key, rn, event_id, last_kept, kept) AS (
  SELECT dup_key, rn, event_id, t, true FROM k WHERE rn = 1
  UNION ALL
  SELECT k.dup_key, k.rn, k.event_id,
         CASE WHEN k.t - w.last_kept >= {TTL_SECONDS * 1_000_000} THEN k.t ELSE w.last_kept END,
         k.t - w.last_kept >= {TTL_SECONDS * 1_000_000}
  FROM walk w JOIN k ON k.dup_key = w.dup_key AND k.rn = w.rn + 1
), survivors AS (
  SELECT event_id FROM walk WHERE kept
  UNION ALL SELECT event_id FROM clean WHERE dup_key IS NULL OR t IS NULL
)
SELECT c.event_id FROM clean c JOIN survivors s USING (event_id)
WHERE {EVENT_SIGNAL_SQL} OR {ROLL_SQL.format(id='c.event_id')} < 10
"""

ROUTE_EVENTS_SQL = f"""
SELECT event_id,
       CASE WHEN {EVENT_JUNK_SQL} THEN 'dropped'
            WHEN {EVENT_SIGNAL_SQL} OR coalesce(ever_queried, false) THEN 'hot'
            WHEN coalesce(compliance = 'retain', false) THEN 'cold'
            ELSE 'dropped' END AS lane
FROM tagged_events
"""
