"""Classification jobs over the line table: source detection, typed per-format
tables, levels, flags, signatures, query classes and the full verdict.

Each job reads ``log_lines`` from a folder of Parquet tables and drops rows
whose line is the empty string. The ``*_SQL`` constants state the same
results in DuckDB SQL over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import OFFLINE, PIPELINE, run_dir
from logspend.functions import json as J
from logspend.operators.classify import (VERDICT_COLUMNS, app_duration, app_path, app_service, app_status,
                                         classify, extract, json_level, klog_level, non_empty)
from logspend.operators.dedupe import with_chunks
from logspend.plans.tables import read_table
from logspend.sources.lanes import saved

VERDICT_OUTPUT = ("seq", "recv_ts", "node", "raw", "src", "level", "is_health", "is_debug",
                  "slow", "retain", "signal", "is_static", "dup_key", "queried_class",
                  "raw_bytes")


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty rows of ``log_lines``."""
    return non_empty(read_table(spark, folder, "log_lines"))


def verdicts_of(spark: SparkSession, folder: str, profile: str = PIPELINE,
                keep_work: bool = False) -> DataFrame:
    return classify(lines_of(spark, folder), profile, keep_work=keep_work)


def windowed_verdicts_of(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Verdicts, and ``more`` columns, of lines already cut into the windows of the repeat suppression.

    The suppression reads lines with and without a key apart, so they are classified once and saved.
    """
    verdicts = classify(with_chunks(lines_of(spark, folder)), keep_work=True)
    return saved(verdicts.select("seq", "node", "slot", "chunk", *VERDICT_COLUMNS, *more),
                 f"{run_dir(spark, 'verdicts')}/lines")


def line_source(spark: SparkSession, folder: str) -> DataFrame:
    """Source format of every line: cloudtrail, app, k8s, web or unknown."""
    return extract(lines_of(spark, folder), PIPELINE).select("seq", "src")


def app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table of JSON application logs."""
    v = verdicts_of(spark, folder, keep_work=True).filter(F.col("src") == "app")
    j = F.col("_json")
    return v.select("seq", json_level(j).alias("level"), app_service(j).alias("service"),
                    app_duration(j).alias("duration_ms"), app_path(j).alias("path"),
                    app_status(j).alias("status"))


def cloud_audit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table of cloud audit records; always info and retained."""
    v = verdicts_of(spark, folder, keep_work=True).filter(F.col("src") == "cloudtrail")
    j = F.col("_json")
    return v.select("seq", J.string_field(j, "eventSource").alias("event_source"),
                    J.string_field(j, "eventName").alias("event_name"),
                    J.string_field(j, "eventTime").alias("event_time"),
                    F.lit("info").alias("level"), F.lit(True).alias("retain"))


def container_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table of container runtime lines; partial lines are not joined."""
    v = verdicts_of(spark, folder, keep_work=True).filter(F.col("src") == "k8s")
    return v.select("seq", "log_time", "stream", "flag", "payload", "payload_kind")


def zap_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Structured JSON payloads of container lines."""
    v = verdicts_of(spark, folder, keep_work=True).filter(F.col("payload_kind") == "json")
    pj = F.col("_pjson")
    return v.select("seq", json_level(pj).alias("level"),
                    J.text_field(pj, "caller").alias("caller"),
                    J.text_field(pj, "msg").alias("msg"),
                    J.text_field(pj, "ts").alias("ts_text"))


def klog_logs(spark: SparkSession, folder: str) -> DataFrame:
    """klog payloads of container lines with their severity letter and level."""
    v = verdicts_of(spark, folder, keep_work=True).filter(F.col("payload_kind") == "klog")
    return v.select("seq", F.substring("payload", 1, 1).alias("sev"),
                    klog_level(F.col("payload")).alias("level"))


def access_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines, bare (src web) or inside container lines (src k8s)."""
    v = verdicts_of(spark, folder, keep_work=True).filter(F.col("acc_status").isNotNull())
    return v.select("seq", "src", F.col("acc_ip").alias("ip"), F.col("acc_method").alias("method"),
                    F.col("acc_path").alias("path"), F.col("acc_status").alias("status"),
                    F.col("acc_ua").alias("ua"))


def line_level(spark: SparkSession, folder: str) -> DataFrame:
    """One severity per line across all formats, plus the debug flag."""
    return verdicts_of(spark, folder).select("seq", "level", "is_debug")


def line_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Health, slow, auth, retention, static-asset and signal flags of every line."""
    v = verdicts_of(spark, folder, keep_work=True)
    return v.select("seq", "is_health", "slow", F.col("_auth").alias("auth"), "retain",
                    "is_static", "signal")


def dup_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat signature caller|msg of structured container payloads; null elsewhere."""
    return verdicts_of(spark, folder).select("seq", "dup_key")


def query_class(spark: SparkSession, folder: str) -> DataFrame:
    """Whether anyone would look at a line: regular, rare or never."""
    return verdicts_of(spark, folder).select("seq", "queried_class")


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Full verdict of every line under the default rule set."""
    return verdicts_of(spark, folder).select(*VERDICT_OUTPUT)


def classify_lines_offline(spark: SparkSession, folder: str) -> DataFrame:
    """Full verdict of every line under the older offline rule set."""
    return verdicts_of(spark, folder, profile=OFFLINE).select(*VERDICT_OUTPUT)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL. ``CLASSIFIED_SQL`` yields one verdict row per
# non-empty line, with working columns, for the queries below to build on.

CLASSIFIED_SQL = r"""
WITH base AS (
  SELECT seq, recv_ts, node, origin, raw,
         CASE WHEN regexp_matches(raw, '^[ \t\r\n]*\{') AND json_valid(raw) THEN raw::JSON END AS j,
         regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\S+ (stdout|stderr) [FP] ') AS cri
  FROM log_lines WHERE raw <> ''
), s AS (
  SELECT *,
         CASE WHEN json_type(j, '$.eventVersion') IS NOT NULL THEN 'cloudtrail'
              WHEN json_type(j, '$.level') IS NOT NULL AND json_type(j, '$.service') IS NOT NULL THEN 'app'
              WHEN cri THEN 'k8s'
              WHEN regexp_matches(raw, '^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+[^"]*" \d{3} \S+') THEN 'web'
              ELSE 'unknown' END AS src
  FROM base
), p AS (
  SELECT *,
         CASE WHEN src = 'k8s' THEN regexp_extract(raw, '^(\S+) (stdout|stderr) ([FP]) ', 1) END AS log_time,
         CASE WHEN src = 'k8s' THEN regexp_extract(raw, '^(\S+) (stdout|stderr) ([FP]) ', 2) END AS stream,
         CASE WHEN src = 'k8s' THEN regexp_extract(raw, '^(\S+) (stdout|stderr) ([FP]) ', 3) END AS flag,
         CASE WHEN src = 'k8s' THEN regexp_extract(raw, '(?s)^\S+ (?:stdout|stderr) [FP] (.*)$', 1) END AS payload
  FROM s
), q AS (
  SELECT *,
         CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{') AND json_valid(payload) THEN payload::JSON END AS pj
  FROM p
), k AS (
  SELECT *,
         CASE WHEN src <> 'k8s' THEN NULL
              WHEN pj IS NOT NULL THEN 'json'
              WHEN regexp_matches(payload, '^[IWEF]\d{4} ') THEN 'klog'
              WHEN regexp_matches(payload, '^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+[^"]*" \d{3} \S+') THEN 'access'
              ELSE 'plain' END AS payload_kind
  FROM q
), a AS (
  SELECT *, CASE WHEN src = 'web' THEN raw WHEN payload_kind = 'access' THEN payload END AS acc
  FROM k
), f AS (
  SELECT *,
         CASE WHEN acc IS NOT NULL THEN regexp_extract(acc, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?', 1) END AS acc_ip,
         CASE WHEN acc IS NOT NULL THEN regexp_extract(acc, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?', 2) END AS acc_method,
         CASE WHEN acc IS NOT NULL THEN regexp_extract(acc, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?', 3) END AS acc_path,
         CASE WHEN acc IS NOT NULL THEN TRY_CAST(regexp_extract(acc, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?', 4) AS INTEGER) END AS acc_status,
         CASE WHEN acc IS NOT NULL AND regexp_extract(acc, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?', 5) <> ''
              THEN regexp_extract(acc, '^(\S+) \S+ \S+ \[[^\]]+\] "(\S+) (\S+)[^"]*" (\d{3}) \S+( "[^"]*" "([^"]*)")?', 6) END AS acc_ua,
         CASE WHEN src = 'app' THEN
              CASE WHEN json_type(j, '$.level') = 'VARCHAR' THEN lower(j ->> '$.level') ELSE 'info' END END AS app_level,
         CASE WHEN src = 'app' THEN j ->> '$.service' END AS service,
         CASE WHEN src = 'app' THEN
              CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                   THEN TRY_CAST(j ->> '$.duration_ms' AS DOUBLE) END END AS duration_ms,
         CASE WHEN src = 'app' THEN
              CASE WHEN json_type(j, '$.http.path') = 'VARCHAR' THEN j ->> '$.http.path' ELSE '' END END AS app_path,
         CASE WHEN src = 'app' AND json_type(j, '$.http.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(j ->> '$.http.status' AS DOUBLE)::INTEGER END AS app_status,
         CASE WHEN payload_kind = 'json' THEN
              CASE WHEN json_type(pj, '$.level') = 'VARCHAR' THEN lower(pj ->> '$.level') ELSE 'info' END END AS zap_level,
         CASE WHEN payload_kind = 'json' THEN pj ->> '$.caller' END AS caller,
         CASE WHEN payload_kind = 'json' THEN pj ->> '$.msg' END AS msg
  FROM a
), l AS (
  SELECT *,
         CASE WHEN src = 'cloudtrail' THEN 'info'
              WHEN src = 'app' THEN app_level
              WHEN payload_kind = 'json' THEN zap_level
              WHEN payload_kind = 'klog' THEN CASE substr(payload, 1, 1) WHEN 'I' THEN 'info' WHEN 'W' THEN 'warn' ELSE 'error' END
              WHEN acc_status IS NOT NULL THEN CASE WHEN acc_status >= 500 THEN 'error' WHEN acc_status >= 400 THEN 'warn' ELSE 'info' END
              ELSE 'info' END AS level,
         CASE WHEN src = 'app' THEN app_path WHEN acc_status IS NOT NULL THEN acc_path ELSE '' END AS path
  FROM f
), g AS (
  SELECT *,
         regexp_matches(path, '^/(health|healthz|ready|livez|metrics)($|[/?])')
           OR (acc_status IS NOT NULL AND contains(coalesce(acc_ua, ''), 'kube-probe')) AS is_health,
         level = 'debug' AS is_debug,
         coalesce(src = 'app' AND duration_ms > 2000, false) AS slow,
         coalesce((src = 'app' AND service = 'auth')
           OR (acc_status IS NOT NULL AND acc_method = 'POST' AND starts_with(path, '/login')), false) AS auth,
         coalesce(acc_status IS NOT NULL AND acc_status < 400
           AND regexp_matches(path, '\.(css|js|png|jpe?g|gif|ico|svg|woff2?)$'), false) AS is_static,
         CASE WHEN payload_kind = 'json' THEN coalesce(caller, '?') || '|' || coalesce(msg, '?') END AS dup_key,
         CAST(strlen(raw) AS BIGINT) AS raw_bytes
  FROM l
)
SELECT *,
       src = 'cloudtrail' OR auth AS retain,
       level IN ('error', 'warn') OR slow AS signal,
       CASE WHEN level IN ('error', 'warn') OR auth THEN 'regular'
            WHEN slow THEN 'rare'
            WHEN is_health OR is_debug OR is_static THEN 'never'
            ELSE 'rare' END AS queried_class
FROM g
"""

_VERDICT_SELECT = ", ".join(VERDICT_OUTPUT)

LINE_SOURCE_SQL = f"SELECT seq, src FROM ({CLASSIFIED_SQL})"
APP_LOGS_SQL = (f"SELECT seq, app_level AS level, service, duration_ms, app_path AS path, "
                f"app_status AS status FROM ({CLASSIFIED_SQL}) WHERE src = 'app'")
CLOUD_AUDIT_LOGS_SQL = f"""
SELECT seq,
       CASE WHEN json_type(j, '$.eventSource') = 'VARCHAR' THEN j ->> '$.eventSource' END AS event_source,
       CASE WHEN json_type(j, '$.eventName') = 'VARCHAR' THEN j ->> '$.eventName' END AS event_name,
       CASE WHEN json_type(j, '$.eventTime') = 'VARCHAR' THEN j ->> '$.eventTime' END AS event_time,
       'info' AS level, true AS retain
FROM ({CLASSIFIED_SQL}) WHERE src = 'cloudtrail'
"""
CONTAINER_LOGS_SQL = (f"SELECT seq, log_time, stream, flag, payload, payload_kind "
                      f"FROM ({CLASSIFIED_SQL}) WHERE src = 'k8s'")
ZAP_LOGS_SQL = (f"SELECT seq, zap_level AS level, caller, msg, pj ->> '$.ts' AS ts_text "
                f"FROM ({CLASSIFIED_SQL}) WHERE payload_kind = 'json'")
KLOG_LOGS_SQL = (f"SELECT seq, substr(payload, 1, 1) AS sev, level "
                 f"FROM ({CLASSIFIED_SQL}) WHERE payload_kind = 'klog'")
ACCESS_LOGS_SQL = (f"SELECT seq, src, acc_ip AS ip, acc_method AS method, acc_path AS path, "
                   f"acc_status AS status, acc_ua AS ua FROM ({CLASSIFIED_SQL}) WHERE acc_status IS NOT NULL")
LINE_LEVEL_SQL = f"SELECT seq, level, is_debug FROM ({CLASSIFIED_SQL})"
LINE_FLAGS_SQL = (f"SELECT seq, is_health, slow, auth, retain, is_static, signal "
                  f"FROM ({CLASSIFIED_SQL})")
DUP_SIGNATURE_SQL = f"SELECT seq, dup_key FROM ({CLASSIFIED_SQL})"
QUERY_CLASS_SQL = f"SELECT seq, queried_class FROM ({CLASSIFIED_SQL})"
CLASSIFY_LINES_SQL = f"SELECT {_VERDICT_SELECT} FROM ({CLASSIFIED_SQL})"
