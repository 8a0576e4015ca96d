"""Jobs over container log files, whose long entries are cut into several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import run_dir
from logspend.operators import entries as E
from logspend.plans.classification import CLASSIFIED_SQL
from logspend.plans.filtering import ROLL_SQL, TIER_LANE_SQL
from logspend.plans.tables import read_table
from logspend.sources.lanes import deliver, saved


def join_container_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries put together from their lines, each classified and routed as one event."""
    found = E.entry_verdicts(read_table(spark, folder, "container_lines"))
    return found.select("first_id", "file", "stream", F.size("pieces").cast("long").alias("parts"), "complete", "level", "lane", "raw")


def keep_whole_requests(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sample whole requests, so that every error keeps the lines that led to it.

    Under ``root`` (a new folder under the shared folder by default), ``hot/`` holds the delivered text.
    """
    root = root or run_dir(spark, "whole-requests")
    found = E.entry_verdicts(read_table(spark, folder, "container_lines"))
    entries = saved(found.select("first_id", "signal", "trace_id", "pieces"), f"{root}/entries")
    kept = saved(E.keep_whole_traces(entries), f"{root}/kept")
    deliver(kept, f"{root}/hot")
    return kept


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_PIECES_SQL = r"""
SELECT line_id, file, raw, regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\S+ (stdout|stderr) [FP] ') AS cri,
       regexp_extract(raw, '^(\S+) (stdout|stderr) ([FP]) ', 1) AS written, regexp_extract(raw, '^(\S+) (stdout|stderr) ([FP]) ', 2) AS stream,
       regexp_extract(raw, '^(\S+) (stdout|stderr) ([FP]) ', 3) AS flag,
       regexp_extract(raw, '(?s)^\S+ (?:stdout|stderr) [FP] (.*)$', 1) AS payload
FROM container_lines WHERE raw <> ''
"""
_ENTRIES_SQL = f"""
SELECT min(line_id) AS seq, file AS node, NULL AS recv_ts, list(line_id) AS origin,
       arg_min(written, line_id) || ' ' || stream || ' F ' || string_agg(payload, '' ORDER BY line_id) AS raw
FROM (SELECT *, count(*) FILTER (flag = 'F') OVER (PARTITION BY file, stream ORDER BY line_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS number
      FROM ({_PIECES_SQL}) WHERE cri) GROUP BY file, stream, number
UNION ALL SELECT line_id, file, NULL, [line_id], raw FROM ({_PIECES_SQL}) WHERE NOT cri
"""
_VERDICTS_SQL = CLASSIFIED_SQL.replace("FROM log_lines", f"FROM ({_ENTRIES_SQL})")
JOIN_CONTAINER_LINES_SQL = f"""
SELECT seq AS first_id, node AS file, stream, len(origin) AS parts,
       stream IS NULL OR list_has_any(origin, (SELECT list(line_id) FROM ({_PIECES_SQL}) WHERE flag = 'F')) AS complete,
       level, {TIER_LANE_SQL} AS lane, raw
FROM ({_VERDICTS_SQL})
"""
KEEP_WHOLE_REQUESTS_SQL = f"""
WITH e AS (SELECT *, CASE WHEN json_type(pj, '$.trace_id') = 'VARCHAR' THEN nullif(pj ->> '$.trace_id', '') END AS trace_id
           FROM ({_VERDICTS_SQL})),
k AS (SELECT *, CASE WHEN trace_id IS NULL THEN signal OR {ROLL_SQL.format(id='seq')} < 10
                     ELSE bool_or(signal) OVER (PARTITION BY trace_id) OR {ROLL_SQL.format(id='trace_id')} < 10 END AS kept FROM e)
SELECT line_id, trace_id, c.raw FROM (SELECT unnest(origin) AS line_id, trace_id FROM k WHERE kept) JOIN container_lines c USING (line_id)
"""
