"""Intake and delivery jobs: line scans, envelope export, lane fan-out and lane delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import run_dir
from logspend.operators.classify import tier_lane
from logspend.plans.classification import CLASSIFIED_SQL, lines_of, verdicts_of
from logspend.plans.filtering import TIER_LANE_SQL
from logspend.plans.tables import read_table
from logspend.sources import envelopes as E
from logspend.sources import lanes as L
from logspend.sources.lines import scan_lines as scan_line_table


def scan_lines(spark: SparkSession, folder: str, skip_blank: bool = False) -> DataFrame:
    """Every non-empty line of the intake, verbatim, with its UTF-8 size."""
    lines = read_table(spark, folder, "log_lines")
    return scan_line_table(lines, skip_blank).select("seq", "recv_ts", "node", "origin", "raw", "raw_bytes")


def export_envelopes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Classify every line and write its envelope file; the envelopes are read back."""
    path = path or f"{run_dir(spark, 'envelopes')}/envelopes"
    E.write_envelopes(E.envelopes(verdicts_of(spark, folder, keep_work=True)), path)
    return E.read_envelope_files(spark, path)


def fan_out_lanes(spark: SparkSession, folder: str, lanes=("raw", "policy")) -> DataFrame:
    """One copy of every line per lane, each lane delivered to its own folder and read back."""
    root = f"{run_dir(spark, 'fan-out')}/lanes"
    L.write_fan_out(L.fan_out(lines_of(spark, folder), lanes), root)
    # With a schema, lane names come back as written; inferred types would turn 007 into 7.
    return spark.read.schema("seq bigint, raw string, lane string").parquet(root).select("seq", "lane", "raw")


def deliver_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """The tiers policy's hot and cold lines written to one text folder per lane, read back."""
    work = run_dir(spark, "deliver")
    root = f"{work}/lanes"
    laned = verdicts_of(spark, folder).withColumn("lane", tier_lane()).filter(F.col("lane") != "dropped")
    L.write_lanes(L.saved(laned.select("lane", "raw"), f"{work}/decisions"), root)
    return L.read_lanes(spark, root).groupBy("lane", "raw").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

SCAN_LINES_SQL = ("SELECT seq, recv_ts, node, origin, raw, CAST(strlen(raw) AS BIGINT) AS raw_bytes "
                  "FROM log_lines WHERE raw <> ''")
EXPORT_ENVELOPES_SQL = f"""
SELECT seq, src, CASE WHEN src = 'app' THEN service ELSE src END AS service, level, is_health, is_debug,
       slow, retain, dup_key, queried_class, raw_bytes
FROM ({CLASSIFIED_SQL})
"""
FAN_OUT_LANES_SQL = ("SELECT seq, 'raw' AS lane, raw FROM log_lines WHERE raw <> '' "
                     "UNION ALL SELECT seq, 'policy', raw FROM log_lines WHERE raw <> ''")
DELIVER_LANES_SQL = f"""
SELECT lane, raw, count(*) AS copies
FROM (SELECT {TIER_LANE_SQL} AS lane, raw FROM ({CLASSIFIED_SQL})) WHERE lane <> 'dropped' GROUP BY lane, raw
"""
