"""Archive jobs: select, rehydrate and count archived lines; archive cold lines and check the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import run_dir
from logspend.operators.classify import tier_lane
from logspend.operators.policy import archive_hour_of
from logspend.operators.sizing import join_small
from logspend.plans.classification import CLASSIFIED_SQL, verdicts_of
from logspend.plans.costs import _archive_hour_sql
from logspend.plans.filtering import ISO_TS_SQL, TIER_LANE_SQL
from logspend.plans.tables import read_table
from logspend.sources import archive as AR
from logspend.sources.lanes import saved

# The whole receive day of the tables, so the default run reads every hour.
DEFAULT_START = "2026-06-10T00:00:00Z"
DEFAULT_END = "2026-06-11T00:00:00Z"
# Hour key (epoch seconds) of archive files outside the hour layout, below any
# real hour: every request lists it, since every range selects those files.
UNKNOWN_LAYOUT_HOUR = -(1 << 62)
HOUR_MICROS = 3_600_000_000
# Parts in which the lines of one hour meet the patterns asked of it.
HOUR_BUCKETS = 16


def scan_archive_range(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Listed archive lines in whole hour folders overlapping [start, end), plus unknown layouts."""
    s, e = AR.TimeRange(start, end).checked(spark)
    return AR.select_listed(read_table(spark, folder, "archive_lines"), s, e) \
        .select("path", "line_no", "raw")


def rehydrate_range(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, pattern: str | None = None,
                    ordered: bool = False) -> DataFrame:
    """Non-blank selected lines, optionally matching a Java regular expression anywhere."""
    AR.check_pattern(spark, pattern)
    df = scan_archive_range(spark, folder, start, end).filter(AR.not_blank(F.col("raw")))
    if pattern is not None:
        df = df.filter(F.col("raw").rlike(pattern))
    return df.orderBy("path", "line_no") if ordered else df


def rehydrate_stats(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, pattern: str | None = None) -> DataFrame:
    """Lines and bytes a rehydration returns, and the files it had to read."""
    AR.check_pattern(spark, pattern)
    sel = scan_archive_range(spark, folder, start, end)
    hit = AR.not_blank(F.col("raw"))
    if pattern is not None:
        hit = hit & F.col("raw").rlike(pattern)
    return sel.agg(F.count(F.when(hit, 1)).cast("bigint").alias("lines"),
                   F.coalesce(F.sum(F.when(hit, F.octet_length("raw"))), F.lit(0)).cast("bigint").alias("bytes"),
                   F.countDistinct("path").cast("bigint").alias("files"))


def rehydrate_requests_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request answered by joins against the archive, or refused with ok false.

    Requests stay a table. Each valid request lists the whole hours it
    overlaps, clamped to the hours the archive holds, and meets the archived
    lines by an equi-join on the hour; files in an unknown layout carry one
    fixed key that every request lists, since every range selects them.
    Files are counted from a per-file aggregate. Single lines meet only the
    distinct patterns asked of their hour, in buckets, so that no hour and not
    the unknown layout becomes one task; requests then share the counts.
    """
    req = read_table(spark, folder, "rehydrate_requests")
    checked = req.select(
        "request_id", "grep", AR.iso_time_text(F.col("start_ts")).alias("s"),
        AR.iso_time_text(F.col("end_ts")).alias("e"),
        (F.col("grep").isNull() | AR.pattern_compiles(F.col("grep"))).alias("_pat_ok"))
    checked = checked.withColumn(
        "ok", F.coalesce(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") < F.col("e"))
                         & F.col("_pat_ok"), F.lit(False)))
    valid = checked.filter("ok").select("request_id", "s", "e", "grep")

    lines = read_table(spark, folder, "archive_lines").filter(F.col("path").endswith(AR.ARCHIVE_SUFFIX))
    hour_sec = F.unix_seconds(AR.bare_path_hour(F.col("path")))
    keyed = lines.select("path", "raw", F.coalesce(hour_sec, F.lit(UNKNOWN_LAYOUT_HOUR)).alias("hour_key"))
    per_file = keyed.groupBy("hour_key", "path").agg(F.count(F.lit(1)).alias("_n"))
    span = per_file.filter(F.col("hour_key") != UNKNOWN_LAYOUT_HOUR) \
        .agg(F.min("hour_key").alias("lo"), F.max("hour_key").alias("hi")).first()

    req_hours = valid.select("request_id", "grep", F.lit(UNKNOWN_LAYOUT_HOUR).alias("hour_key"))
    if span["lo"] is not None:
        # UTC hours H with H < e and H + 1 hour > s, kept within the archive's own hours.
        first = F.greatest(_utc_hour(F.unix_micros("s")), F.lit(span["lo"]))
        last = F.least(_utc_hour(F.unix_micros("e") - 1), F.lit(span["hi"]))
        req_hours = req_hours.unionByName(valid.filter(first <= last).select(
            "request_id", "grep", F.explode(F.sequence(first, last, F.lit(3600).cast("bigint")))
            .alias("hour_key")))

    files = join_small(per_file, req_hours.select("request_id", "hour_key"), "hour_key") \
        .groupBy("request_id").agg(F.count(F.lit(1)).cast("bigint").alias("files"))

    blank_free = AR.not_blank(F.col("raw"))
    plain = (keyed.filter(blank_free).groupBy("hour_key")
             .agg(F.count(F.lit(1)).alias("_l"), F.sum(F.octet_length("raw")).alias("_b")))
    plain_hits = join_small(plain, req_hours.filter(F.col("grep").isNull()).select("request_id", "hour_key"),
                            "hour_key").groupBy("request_id").agg(F.sum("_l").alias("_l"), F.sum("_b").alias("_b"))
    asked = req_hours.filter(F.col("grep").isNotNull())
    patterns = asked.select("hour_key", "grep").distinct() \
        .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(HOUR_BUCKETS - 1))))
    bucketed = keyed.filter(blank_free).select(
        "hour_key", "raw", F.pmod(F.hash("path", "raw"), F.lit(HOUR_BUCKETS)).alias("bucket"))
    matched = (join_small(bucketed, patterns, ["hour_key", "bucket"])
               .filter(F.regexp_like(F.col("raw"), F.col("grep")))
               .groupBy("hour_key", "grep").agg(F.count(F.lit(1)).alias("_l"), F.sum(F.octet_length("raw")).alias("_b")))
    grep_hits = (asked.join(matched, ["hour_key", "grep"])
                 .groupBy("request_id").agg(F.sum("_l").alias("_l"), F.sum("_b").alias("_b")))
    hits = plain_hits.unionByName(grep_hits)

    out = checked.join(files, "request_id", "left").join(hits, "request_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("request_id", "ok",
                      *[F.when(F.col("ok"), F.coalesce(F.col(c).cast("bigint"), zero)).alias(name)
                        for c, name in (("_l", "lines"), ("_b", "bytes"), ("files", "files"))])


def _utc_hour(micros):
    """Epoch seconds of the UTC hour holding an instant given in epoch microseconds."""
    return ((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / F.lit(1_000_000)).cast("bigint")


def _cold_lines(spark: SparkSession, folder: str) -> DataFrame:
    v = archive_hour_of(verdicts_of(spark, folder, keep_work=True)).withColumn("lane", tier_lane())
    return v.filter(F.col("lane") == "cold").select("hour", "raw")


def archive_cold_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the tiers policy's cold lines to the archive, then read it back as (hour, raw, copies).

    Without ``root`` a new archive folder is made under the shared folder.
    """
    root = root or f"{run_dir(spark, 'archive')}/cold"
    AR.write_archive(_cold_lines(spark, folder), root)
    back = AR.read_archive(spark, root)
    return back.groupBy("hour", "raw").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the cold lines into an empty archive, rehydrate every hour, compare as multisets."""
    work = run_dir(spark, "round-trip")
    root = f"{work}/cold"
    cold = saved(_cold_lines(spark, folder), f"{work}/lines")
    AR.write_archive(cold, root)
    back = AR.read_archive(spark, root).filter(AR.not_blank(F.col("raw")))
    want = cold.filter(AR.not_blank(F.col("raw"))).groupBy("raw").agg(F.count(F.lit(1)).alias("n_cold"))
    got = back.groupBy("raw").agg(F.count(F.lit(1)).alias("n_back"))
    both = want.join(got, "raw", "full_outer").select(
        F.coalesce("n_cold", F.lit(0)).alias("a"), F.coalesce("n_back", F.lit(0)).alias("b"))
    agg = both.agg(F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("cold_lines"),
                   F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rehydrated_lines"),
                   F.coalesce(F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))), F.lit(0))
                   .cast("bigint").alias("missing"),
                   F.coalesce(F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))), F.lit(0))
                   .cast("bigint").alias("extra"))
    return agg.select("*", ((F.col("missing") == 0) & (F.col("extra") == 0)).alias("ok"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for the default range and no pattern.

def _selected_sql(start: str = DEFAULT_START, end: str = DEFAULT_END) -> str:
    s = ISO_TS_SQL.format(c=f"'{start}'")
    e = ISO_TS_SQL.format(c=f"'{end}'")
    return rf"""
SELECT path, line_no, raw FROM (
  SELECT *, CASE WHEN regexp_matches(path, '^(\d+)/(\d+)/(\d+)/(\d+)/[^/]+$')
                 THEN try_cast(make_timestamptz(
                        CAST(regexp_extract(path, '^(\d+)/', 1) AS BIGINT),
                        CAST(regexp_extract(path, '^\d+/(\d+)/', 1) AS BIGINT),
                        CAST(regexp_extract(path, '^\d+/\d+/(\d+)/', 1) AS BIGINT),
                        CAST(regexp_extract(path, '^\d+/\d+/\d+/(\d+)/', 1) AS BIGINT), 0, 0.0, 'UTC')
                      AS TIMESTAMPTZ) END AS h
  FROM archive_lines)
WHERE ends_with(path, '.jsonl.gz')
  AND (h IS NULL OR (h < {e} AND h + INTERVAL 1 HOUR > {s}))
"""


SCAN_ARCHIVE_RANGE_SQL = _selected_sql()
REHYDRATE_RANGE_SQL = rf"SELECT * FROM ({_selected_sql()}) WHERE NOT regexp_matches(raw, '^\s*$')"
REHYDRATE_STATS_SQL = rf"""
SELECT CAST(count(*) FILTER (WHERE NOT regexp_matches(raw, '^\s*$')) AS BIGINT) AS lines,
       CAST(coalesce(sum(strlen(raw)) FILTER (WHERE NOT regexp_matches(raw, '^\s*$')), 0) AS BIGINT) AS bytes,
       CAST(count(DISTINCT path) AS BIGINT) AS files
FROM ({_selected_sql()})
"""
_COLD_SQL = (f"SELECT {_archive_hour_sql()} AS hour, raw FROM ({CLASSIFIED_SQL}) "
             f"WHERE {TIER_LANE_SQL} = 'cold'")
ARCHIVE_COLD_LINES_SQL = f"SELECT hour, raw, count(*) AS copies FROM ({_COLD_SQL}) GROUP BY hour, raw"
ARCHIVE_ROUND_TRIP_SQL = rf"""
SELECT count(*) AS cold_lines, count(*) AS rehydrated_lines, CAST(0 AS BIGINT) AS missing,
       CAST(0 AS BIGINT) AS extra, true AS ok
FROM ({_COLD_SQL}) WHERE NOT regexp_matches(raw, '^\s*$')
"""
