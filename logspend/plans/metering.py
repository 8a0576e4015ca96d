"""Metering jobs over delivered payloads: events, bytes, levels and cost per lane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import run_dir
from logspend.operators import metering as M
from logspend.plans.tables import default_prices, read_table
from logspend.sources import archive as AR


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return M.accept_payloads(read_table(spark, folder, "payloads"))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return M.split_payloads(_accepted(spark, folder))


def _meter(spark: SparkSession, folder: str) -> DataFrame:
    return M.lane_meter(read_table(spark, folder, "payloads"))


def _count_rejected(spark: SparkSession, folder: str, path: str) -> None:
    """Write how many deliveries were refused, for a blank body or an unknown lane."""
    judged = M.payload_sizes(M.judge_payloads(read_table(spark, folder, "payloads"))).select("payload_id", "accepted")
    (judged.dropDuplicates(["payload_id"]).agg(F.count_if(~F.col("accepted")).alias("rejected"))
     .write.mode("errorifexists").json(path))


def split_payloads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Individual events of every accepted delivery, numbered from 0 within it.

    The number of refused deliveries goes to ``rejected/`` under ``root``, by default a
    new folder under the shared folder.
    """
    _count_rejected(spark, folder, f"{root or run_dir(spark, 'split')}/rejected")
    return _events(spark, folder).select("payload_id", "lane", "pos", "event")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered events as typed structured events."""
    return M.decode_events(_events(spark, folder))


def lane_meter(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads, events and bytes per lane."""
    return _meter(spark, folder)


def hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Hot events by their own level text; RAW when they carry none."""
    return M.hot_levels(_events(spark, folder))


def lane_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Hot cost, cold monthly cost and the cost of shipping everything hot."""
    return M.lane_costs(_meter(spark, folder), default_prices(spark, folder))


def volume_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw bytes kept out of the hot tier, and hot and cold shares."""
    return M.volume_reduction(_meter(spark, folder))


def annual_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The metered two-hour window projected to a year."""
    return M.annual_cost(lane_costs(spark, folder))


def meter_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The metering job: accept deliveries, meter and price each lane, archive cold events.

    Side outputs under ``root`` (a new folder under the shared folder by
    default): ``archive/`` with cold events by hour, ``hot_levels/`` and
    ``rejected/`` (payloads refused for a blank body or an unknown lane).
    """
    root = root or run_dir(spark, "meter")
    accepted = _accepted(spark, folder)
    events = M.split_payloads(accepted)
    AR.write_archive(M.cold_event_hours(events), f"{root}/archive")
    M.hot_levels(events).write.mode("errorifexists").json(f"{root}/hot_levels")
    _count_rejected(spark, folder, f"{root}/rejected")
    return M.metered_costs(_meter(spark, folder), default_prices(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

EVENTS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads ORDER BY payload_id),
a AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS bt FROM p
      WHERE lane IN ('raw', 'hot', 'cold')),
b AS (SELECT *, CASE WHEN json_valid(bt) THEN json_type(bt::JSON) END AS jt FROM a WHERE bt <> ''),
lines AS (SELECT payload_id, lane, received_at, body, generate_subscripts(string_split(body, chr(10)), 1) AS idx,
                 unnest(string_split(body, chr(10))) AS part
          FROM b WHERE jt IS NULL OR jt NOT IN ('OBJECT', 'ARRAY'))
SELECT payload_id, lane, received_at, body, 0 AS pos, bt AS event FROM b WHERE jt = 'OBJECT'
UNION ALL
SELECT payload_id, lane, received_at, body, CAST(i AS INTEGER) AS pos,
       CAST(json_extract(bt::JSON, '$[' || i || ']') AS VARCHAR) AS event
FROM b, range(CAST(json_array_length(bt::JSON) AS BIGINT)) t(i) WHERE jt = 'ARRAY'
UNION ALL
SELECT payload_id, lane, received_at, body,
       CAST(row_number() OVER (PARTITION BY payload_id ORDER BY idx) - 1 AS INTEGER) AS pos, ev AS event
FROM (SELECT *, regexp_replace(replace(part, chr(13), ''), '^\s+|\s+$', '', 'g') AS ev FROM lines) WHERE ev <> ''
"""

SPLIT_PAYLOADS_SQL = f"SELECT payload_id, lane, pos, event FROM ({EVENTS_SQL})"

_OBJ_SQL = r"""CASE WHEN json_valid(event) AND json_type(event::JSON) = 'OBJECT' THEN event::JSON
     WHEN json_valid(event) AND json_type(event::JSON) = 'VARCHAR'
          AND regexp_matches(event::JSON ->> '$', '^[ \t\r\n]*\{') AND json_valid(event::JSON ->> '$')
          AND json_type((event::JSON ->> '$')::JSON) = 'OBJECT' THEN (event::JSON ->> '$')::JSON END"""

DECODE_EVENTS_SQL = f"""
SELECT payload_id, pos,
       {", ".join(f"CASE WHEN json_type(o, '$.{f}') = 'VARCHAR' THEN o ->> '$.{f}' END AS {f}"
                  for f in M.EVENT_FIELDS_TEXT)},
       CASE WHEN json_type(o, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(o ->> '$.duration_ms' AS BIGINT) END
         AS duration_ms,
       CASE WHEN json_type(o, '$.ever_queried') = 'BOOLEAN' THEN CAST(o ->> '$.ever_queried' AS BOOLEAN) END
         AS ever_queried
FROM (SELECT payload_id, pos, {_OBJ_SQL} AS o FROM ({EVENTS_SQL})) WHERE o IS NOT NULL
"""

LANE_METER_SQL = r"""
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads ORDER BY payload_id),
ok AS (SELECT * FROM p WHERE lane IN ('raw', 'hot', 'cold') AND regexp_replace(body, '^\s+|\s+$', '', 'g') <> ''),
k(lane) AS (VALUES ('raw'), ('hot'), ('cold')),
pp AS (SELECT lane, count(*) AS payloads, sum(strlen(body)) AS bytes FROM ok GROUP BY lane),
ee AS (SELECT lane, count(*) AS events FROM ({events}) GROUP BY lane)
SELECT k.lane, CAST(coalesce(payloads, 0) AS BIGINT) AS payloads, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(bytes, 0) AS BIGINT) AS bytes
FROM k LEFT JOIN pp USING (lane) LEFT JOIN ee USING (lane)
""".replace("{events}", EVENTS_SQL)

HOT_LEVELS_SQL = f"""
SELECT CASE WHEN regexp_matches(event, '^[ \\t\\r\\n]*\\{{') AND json_valid(event)
                 AND json_type(event::JSON, '$.level') = 'VARCHAR' THEN event::JSON ->> '$.level'
            ELSE 'RAW' END AS level_key, count(*) AS events
FROM ({EVENTS_SQL}) WHERE lane = 'hot' GROUP BY 1
"""

_M = f"(SELECT * FROM ({LANE_METER_SQL}))"
LANE_COSTS_SQL = f"""
SELECT (SELECT bytes FROM {_M} WHERE lane = 'hot') / 1e9 * 0.10 + (SELECT events FROM {_M} WHERE lane = 'hot') / 1e6 * 1.70
         AS hot_cost_usd,
       (SELECT bytes FROM {_M} WHERE lane = 'cold') / 1e9 * 0.023 AS cold_monthly_usd,
       (SELECT bytes FROM {_M} WHERE lane = 'raw') / 1e9 * 0.10 + (SELECT events FROM {_M} WHERE lane = 'raw') / 1e6 * 1.70
         AS raw_cost_usd
"""
VOLUME_REDUCTION_SQL = f"""
WITH v AS (SELECT (SELECT bytes FROM {_M} WHERE lane = 'raw') AS r, (SELECT bytes FROM {_M} WHERE lane = 'hot') AS h,
                  (SELECT bytes FROM {_M} WHERE lane = 'cold') AS c)
SELECT CASE WHEN r = 0 THEN 0.0 ELSE (1 - h / r) * 100 END AS reduction_pct,
       CASE WHEN r = 0 THEN 0.0 ELSE least(100.0, h * 100.0 / r) END AS hot_share_pct,
       CASE WHEN r = 0 THEN 0.0 ELSE least(100.0, c * 100.0 / r) END AS cold_share_pct
FROM v
"""
ANNUAL_COST_SQL = f"""
SELECT hot_cost_usd * 8760 / 2 AS hot_annual_usd, cold_monthly_usd * 12 AS cold_annual_usd,
       hot_cost_usd * 8760 / 2 + cold_monthly_usd * 12 AS annual_usd
FROM ({LANE_COSTS_SQL})
"""
METER_INGEST_SQL = f"""
SELECT lane, payloads, events, bytes,
       CASE WHEN lane = 'cold' THEN bytes / 1e9 * 0.023 ELSE bytes / 1e9 * 0.10 + events / 1e6 * 1.70 END AS cost_usd
FROM ({LANE_METER_SQL})
"""
