"""Audit jobs: envelope files in, patterns, actions, buckets and garbage ratio out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import run_dir, shared_dir
from logspend.operators import audit as A
from logspend.plans.classification import CLASSIFIED_SQL, verdicts_of
from logspend.plans.tables import read_table


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return A.read_envelope_bodies(read_table(spark, folder, "envelope_lines"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return A.normalize_envelopes(_read(spark, folder))


def read_envelopes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Records and skipped (malformed or non-object) lines per envelope file, plus totals.

    Skipped lines are set aside, unchanged, in ``rejects/`` under ``root``, by default a
    new folder under the shared folder.
    """
    read = _read(spark, folder)
    (read.filter("status = 'skipped'").select("env_id", "file", "body")
     .write.mode("errorifexists").parquet(f"{root or run_dir(spark, 'envelopes')}/rejects"))
    return A.envelope_counts(read)


def normalize_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Six-field audit records with the byte, class, service and flag fallbacks."""
    return _records(spark, folder)


def audit_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Events, bytes and retained events per pattern, largest bytes first."""
    return A.audit_patterns(_records(spark, folder))


def audit_patterns_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Audit patterns straight from raw lines, classified on the fly; blank lines skipped."""
    v = verdicts_of(spark, folder, keep_work=True).filter(~F.col("raw").rlike(r"^\s*$"))
    return A.audit_patterns(A.raw_line_records(v))


def audit_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended action per pattern."""
    return A.audit_actions(A.audit_patterns(_records(spark, folder)))


def audit_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per action, all four shown."""
    return A.audit_buckets(A.audit_actions(A.audit_patterns(_records(spark, folder))))


def garbage_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of paid bytes that nobody is expected to query."""
    return A.garbage_ratio(_records(spark, folder))


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit job end to end: patterns with actions, run totals and skipped lines.

    The per-action buckets are written beside it as JSON lines under the
    shared folder.
    """
    sums = A.status_pattern_sums(_read(spark, folder))
    # The envelopes are parsed once; the small per-pattern sums are saved in
    # the shared folder and every output below reads them.
    shared_dir(spark)
    sums = sums.checkpoint(eager=True)
    actions = A.audit_actions(A.patterns_of_sums(sums))
    A.audit_buckets(actions).coalesce(1).write.mode("errorifexists").json(
        f"{run_dir(spark, 'audit-report')}/buckets")
    is_record = F.col("status") == "record"
    t = sums.agg(
        F.sum(F.when(is_record, F.col("events"))).alias("events"),
        F.sum(F.when(is_record, F.col("bytes"))).alias("bytes"),
        F.sum(F.when(is_record & (F.col("queried_class") == "never"), F.col("bytes"))).alias("garbage"),
        F.sum(F.when(F.col("status") == "skipped", F.col("events"))).alias("skipped")).first()
    events, nbytes, garbage, skipped = (t["events"] or 0, t["bytes"] or 0, t["garbage"] or 0,
                                        t["skipped"] or 0)
    pct = 0.0 if nbytes == 0 else F.round(F.lit(garbage).cast("double") * 100.0 / F.lit(nbytes), 2)
    return actions.select(
        "*", F.lit(events).cast("bigint").alias("total_events"), F.lit(nbytes).cast("bigint").alias("total_bytes"),
        F.lit(pct).cast("double").alias("garbage_ratio_pct"), F.lit(skipped).cast("bigint").alias("skipped"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

def _truthy_sql(path: str) -> str:
    return (f"coalesce(CASE json_type(e, '{path}') WHEN 'VARCHAR' THEN e ->> '{path}' <> '' "
            f"WHEN 'BOOLEAN' THEN e ->> '{path}' = 'true' "
            f"WHEN 'BIGINT' THEN CAST(e ->> '{path}' AS DOUBLE) <> 0 "
            f"WHEN 'UBIGINT' THEN CAST(e ->> '{path}' AS DOUBLE) <> 0 "
            f"WHEN 'DOUBLE' THEN CAST(e ->> '{path}' AS DOUBLE) <> 0 "
            f"WHEN 'NULL' THEN false WHEN 'ARRAY' THEN json_array_length(e, '{path}') > 0 "
            f"WHEN 'OBJECT' THEN CAST(json_extract(e, '{path}') AS VARCHAR) <> '{{}}' END, false)")


READ_SQL = r"""
SELECT *, CASE WHEN body_trim = '' THEN 'blank'
               WHEN regexp_matches(body_trim, '^\{') AND json_valid(body_trim) THEN 'record'
               ELSE 'skipped' END AS status,
          CASE WHEN regexp_matches(body_trim, '^\{') AND json_valid(body_trim) THEN body_trim::JSON END AS e
FROM (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS body_trim FROM envelope_lines)
"""

RECORDS_SQL = f"""
SELECT env_id,
       coalesce(e ->> '$.src', 'unknown') AS src,
       CASE WHEN {_truthy_sql('$.service')} THEN e ->> '$.service'
            WHEN {_truthy_sql('$.stream')} THEN e ->> '$.stream' ELSE '-' END AS svc,
       coalesce(e ->> '$.level', 'unknown') AS level,
       CASE WHEN json_type(e, '$.queried_class') = 'VARCHAR'
                 AND e ->> '$.queried_class' IN ('regular', 'rare', 'never') THEN e ->> '$.queried_class'
            ELSE 'rare' END AS queried_class,
       {_truthy_sql('$.retain')} AS retain,
       CAST(CASE WHEN json_type(e, '$.raw_bytes') IN ('BIGINT', 'UBIGINT')
                      AND CAST(e ->> '$.raw_bytes' AS HUGEINT) > 0 THEN CAST(e ->> '$.raw_bytes' AS HUGEINT)
                 WHEN json_type(e, '$._raw') = 'VARCHAR' AND e ->> '$._raw' <> '' THEN strlen(e ->> '$._raw')
                 ELSE strlen(body_trim) END AS BIGINT) AS bytes
FROM ({READ_SQL}) WHERE status = 'record'
"""

READ_ENVELOPES_SQL = f"""
SELECT file, CAST(count(*) FILTER (WHERE status = 'record') AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped
FROM ({READ_SQL}) GROUP BY ROLLUP (file)
"""
NORMALIZE_ENVELOPES_SQL = RECORDS_SQL


def _patterns_sql(records: str) -> str:
    return f"""
SELECT src || '/' || svc || '/' || level || '/' || queried_class AS pattern, src, svc, level, queried_class,
       count(*) AS events, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE retain) AS BIGINT) AS retain_events
FROM ({records}) GROUP BY src, svc, level, queried_class
"""


AUDIT_PATTERNS_SQL = _patterns_sql(RECORDS_SQL) + " ORDER BY bytes DESC, pattern"
AUDIT_PATTERNS_RAW_SQL = _patterns_sql(f"""
SELECT src, CASE WHEN src = 'app' THEN coalesce(nullif(service, ''), '-') ELSE src END AS svc,
       level, queried_class, retain, raw_bytes AS bytes
FROM ({CLASSIFIED_SQL}) WHERE NOT regexp_matches(raw, '^\\s*$')
""")
_ACTION_SQL = ("CASE WHEN queried_class = 'never' AND retain_events > 0 THEN 'ROUTE COLD' "
               "WHEN queried_class = 'never' THEN 'STOP SHIPPING' WHEN queried_class = 'rare' THEN 'SAMPLE' "
               "ELSE 'KEEP HOT' END")
AUDIT_ACTIONS_SQL = (f"SELECT pattern, queried_class, events, bytes, retain_events, {_ACTION_SQL} AS action "
                     f"FROM ({_patterns_sql(RECORDS_SQL)})")
AUDIT_BUCKETS_SQL = f"""
WITH a AS ({AUDIT_ACTIONS_SQL}),
k(action) AS (VALUES ('KEEP HOT'), ('SAMPLE'), ('ROUTE COLD'), ('STOP SHIPPING')),
b AS (SELECT k.action, count(a.pattern) AS patterns, CAST(coalesce(sum(a.events), 0) AS BIGINT) AS events,
             CAST(coalesce(sum(a.bytes), 0) AS BIGINT) AS bytes
      FROM k LEFT JOIN a USING (action) GROUP BY k.action)
SELECT action, patterns, events, bytes,
       CASE WHEN sum(bytes) OVER () = 0 THEN 0.0 ELSE bytes * 100.0 / sum(bytes) OVER () END AS byte_pct
FROM b
"""
GARBAGE_RATIO_SQL = f"""
SELECT count(*) AS total_events, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE queried_class = 'never'), 0) AS BIGINT) AS garbage_bytes,
       CASE WHEN coalesce(sum(bytes), 0) = 0 THEN 0.0
            ELSE round(coalesce(sum(bytes) FILTER (WHERE queried_class = 'never'), 0) * 100.0 / sum(bytes), 2)
       END AS garbage_ratio_pct
FROM ({RECORDS_SQL})
"""
AUDIT_REPORT_SQL = f"""
SELECT a.*, g.total_events, g.total_bytes, g.garbage_ratio_pct,
       (SELECT CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) FROM ({READ_SQL})) AS skipped
FROM ({AUDIT_ACTIONS_SQL}) a, ({GARBAGE_RATIO_SQL}) g
"""
