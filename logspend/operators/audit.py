"""The audit: which log patterns are paid for and unlikely to be queried.

Records (from exported envelopes or classified lines) are grouped into
patterns (src, svc, level, queried_class); each pattern gets an action, and
the run gets totals and a garbage ratio. Grouping is a hash aggregate with
map-side combining, so a pattern holding most rows costs no hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import ACTIONS
from logspend.functions import json as J

QUERIED_CLASSES = ("regular", "rare", "never")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def trim_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def read_envelope_bodies(lines: DataFrame) -> DataFrame:
    """Add ``body_trim``, ``_env`` (the JSON object or null) and ``status``: record, skipped or blank.

    Blank bodies are neither records nor skipped; malformed JSON and JSON
    that is not an object (array, string, number, null) are skipped.
    """
    df = lines.withColumn("body_trim", trim_ws(F.col("body")))
    df = df.withColumn("_el", J.parse_listed(F.col("body_trim")))
    df = df.select(*[c for c in lines.columns], "body_trim",
                   J.single_value(F.col("body_trim"), F.col("_el")).alias("_env"))
    status = (F.when(F.col("body_trim") == "", "blank")
              .when(F.col("_env").isNotNull(), "record").otherwise("skipped"))
    return df.withColumn("status", status)


def envelope_counts(read: DataFrame) -> DataFrame:
    """Records and skipped lines per file, plus a totals row with a null file, also for no input."""
    rec = F.sum(F.when(F.col("status") == "record", 1).otherwise(0)).cast("bigint")
    skp = F.sum(F.when(F.col("status") == "skipped", 1).otherwise(0)).cast("bigint")
    per_file = read.groupBy("file").agg(rec.alias("records"), skp.alias("skipped"))
    zero = read.sparkSession.range(1).select(F.lit(None).cast("string").alias("file"),
                                             F.lit(0).cast("bigint").alias("records"),
                                             F.lit(0).cast("bigint").alias("skipped"))
    counts = per_file.unionByName(zero).rollup("file").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("skipped").cast("bigint").alias("skipped"),
        F.grouping_id().alias("_total"))
    return counts.filter((F.col("_total") == 1) | F.col("file").isNotNull()).drop("_total")


def _truthy(value: Column, kind: Column | None = None) -> Column:
    """Truthiness of a JSON value: false, 0, "", null, [] and {} are false."""
    kind = J.kind(value) if kind is None else kind
    return F.coalesce(
        F.when(value.isNull() | F.is_variant_null(value), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(kind.rlike(J.NUMBER_TYPES), F.try_variant_get(value, "$", "double") != 0)
        .when(kind == "STRING", value.cast("string") != "")
        .otherwise(~F.to_json(value).isin("[]", "{}")),
        F.lit(False))


def _non_empty_text(value: Column, kind: Column | None = None) -> Column:
    """Text of a truthy value (strings as they are, others in JSON form); null otherwise."""
    kind = J.kind(value) if kind is None else kind
    return F.when(_truthy(value, kind),
                  F.when(kind == "STRING", value.cast("string")).otherwise(F.to_json(value)))


# Envelope keys the audit reads.
_ENV_KEYS = ("raw_bytes", "_raw", "queried_class", "service", "stream", "src", "level", "retain")


def _with_env_fields(df: DataFrame) -> DataFrame:
    """Add each read key of ``_env`` and its JSON kind as columns, computed once per row.

    They sit in projections of their own: the record fields below test
    each value and its kind several times, and Catalyst keeps a costly
    expression that is read more than once in its own projection.
    """
    env = F.col("_env")
    df = df.select("*", *[J.field(env, k).alias(f"_v{k}") for k in _ENV_KEYS])
    return df.select("*", *[J.kind(F.col(f"_v{k}")).alias(f"_k{k}") for k in _ENV_KEYS])


def _record_fields() -> dict[str, Column]:
    """The six audit fields of an envelope record, over the columns of ``_with_env_fields``."""
    def v(k):
        return F.col(f"_v{k}")

    def k(name):
        return F.col(f"_k{name}")

    def string_of(name):
        return F.when(k(name) == "STRING", v(name).cast("string"))

    def text_or_unknown(name: str) -> Column:
        text = (F.when(v(name).isNull() | F.is_variant_null(v(name)), F.lit(None).cast("string"))
                .when(k(name) == "STRING", v(name).cast("string"))
                .otherwise(F.to_json(v(name))))
        return F.coalesce(text, F.lit("unknown"))

    raw_bytes = v("raw_bytes")
    as_bigint = F.try_variant_get(raw_bytes, "$", "bigint")
    positive_int = k("raw_bytes").isin(*_INTEGER_TYPES) & (as_bigint > 0)
    raw_text = string_of("_raw")
    nbytes = (F.when(F.coalesce(positive_int, F.lit(False)), as_bigint)
              .when(F.coalesce(raw_text != "", F.lit(False)), F.octet_length(raw_text))
              .otherwise(F.octet_length(F.col("body_trim"))))
    qc = string_of("queried_class")
    svc = F.coalesce(_non_empty_text(v("service"), k("service")),
                     _non_empty_text(v("stream"), k("stream")), F.lit("-"))
    return {"src": text_or_unknown("src"), "svc": svc, "level": text_or_unknown("level"),
            "queried_class": F.when(qc.isin(*QUERIED_CLASSES), qc).otherwise(F.lit("rare")),
            "retain": _truthy(v("retain"), k("retain")), "bytes": nbytes.cast("bigint")}


def normalize_envelopes(read: DataFrame) -> DataFrame:
    """Six-field audit records: src, svc, level, queried_class, retain, bytes."""
    records = _with_env_fields(read.filter(F.col("status") == "record"))
    return records.select("env_id", *[c.alias(n) for n, c in _record_fields().items()])


_PATTERN_KEYS = ("src", "svc", "level", "queried_class")


def _pattern_sums(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*extra_keys, *_PATTERN_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum(F.when(F.col("retain"), 1).otherwise(0)).cast("bigint").alias("retain_events"))


def _pattern_rows(agg: DataFrame) -> DataFrame:
    pattern = F.concat(F.col("src"), F.lit("/"), F.col("svc"), F.lit("/"), F.col("level"),
                       F.lit("/"), F.col("queried_class"))
    return agg.select(pattern.alias("pattern"), *_PATTERN_KEYS, "events", "bytes", "retain_events") \
        .orderBy(F.col("bytes").desc(), F.col("pattern").asc())


def audit_patterns(records: DataFrame) -> DataFrame:
    """Per (src, svc, level, queried_class): events, bytes, retained events; largest bytes first."""
    return _pattern_rows(_pattern_sums(records))


def status_pattern_sums(read: DataFrame) -> DataFrame:
    """One pass over read envelopes: per-pattern sums of records, and line counts of other statuses.

    Rows of status ``record`` carry the pattern fields; rows of status
    ``skipped`` or ``blank`` have null fields and count lines in ``events``.
    The result has one row per pattern and status, so it is small.
    """
    is_record = F.col("status") == "record"
    df = _with_env_fields(read).select(
        "status", *[F.when(is_record, c).alias(n) for n, c in _record_fields().items()])
    return _pattern_sums(df, "status")


def patterns_of_sums(sums: DataFrame) -> DataFrame:
    """The audit patterns of ``status_pattern_sums``: its record rows, largest bytes first."""
    return _pattern_rows(sums.filter(F.col("status") == "record").drop("status"))


def action_of(queried_class: Column, retain_events: Column) -> Column:
    return (F.when((queried_class == "never") & (retain_events > 0), "ROUTE COLD")
            .when(queried_class == "never", "STOP SHIPPING")
            .when(queried_class == "rare", "SAMPLE")
            .otherwise("KEEP HOT"))


def audit_actions(patterns: DataFrame) -> DataFrame:
    return patterns.select("pattern", "queried_class", "events", "bytes", "retain_events",
                           action_of(F.col("queried_class"), F.col("retain_events")).alias("action"))


def audit_buckets(actions: DataFrame) -> DataFrame:
    """Patterns, events, bytes and byte share per action; all four actions, zero-filled."""
    spark = actions.sparkSession
    zero = spark.createDataFrame([(a, 0, 0, 0) for a in ACTIONS],
                                 "action string, patterns bigint, events bigint, bytes bigint")
    per = actions.groupBy("action").agg(F.count(F.lit(1)).alias("patterns"),
                                        F.sum("events").alias("events"), F.sum("bytes").alias("bytes"))
    both = per.unionByName(zero).groupBy("action").agg(
        F.sum("patterns").cast("bigint").alias("patterns"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("bytes").cast("bigint").alias("bytes"))
    total = both.agg(F.sum("bytes")).scalar()
    pct = F.when(total == 0, F.lit(0.0)).otherwise(F.col("bytes") * 100.0 / total)
    return both.select("action", "patterns", "events", "bytes", pct.alias("byte_pct"))


def garbage_ratio(records: DataFrame) -> DataFrame:
    """Total events and bytes, bytes of never-queried records, and their share to 2 places."""
    never = F.col("queried_class") == "never"
    agg = records.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_events"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(never, F.col("bytes")).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("garbage_bytes"))
    pct = F.when(F.col("total_bytes") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("garbage_bytes").cast("double") * 100.0 / F.col("total_bytes"), 2))
    return agg.select("*", pct.alias("garbage_ratio_pct"))


def raw_line_records(verdicts: DataFrame, *more: str) -> DataFrame:
    """Audit records, and ``more`` columns, of classified lines: svc is the app service, else the source."""
    svc = F.when(F.col("src") == "app",
                 F.coalesce(F.nullif(F.col("service"), F.lit("")), F.lit("-"))).otherwise(F.col("src"))
    return verdicts.select("src", svc.alias("svc"), "level", "queried_class", "retain",
                           F.col("raw_bytes").alias("bytes"), *more)
