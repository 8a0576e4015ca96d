"""Audit envelope files: verdicts without the line text, as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import PIPELINE
from logspend.operators.classify import audit_service

ENVELOPE_SCHEMA = ("seq bigint, src string, service string, level string, is_health boolean, "
                   "is_debug boolean, slow boolean, retain boolean, dup_key string, "
                   "queried_class string, raw_bytes bigint")
ENVELOPE_COLUMNS = ("seq", "src", "service", "level", "is_health", "is_debug", "slow", "retain",
                    "dup_key", "queried_class", "raw_bytes")


def envelopes(verdicts: DataFrame, profile: str = PIPELINE) -> DataFrame:
    """Envelope rows of classified lines (needs ``keep_work`` verdicts for the app service)."""
    return verdicts.withColumn("service", audit_service(profile)).select(*ENVELOPE_COLUMNS)


def write_envelopes(rows: DataFrame, path: str) -> None:
    """Append envelopes as JSON lines; null fields are written as nulls, never left out."""
    rows.write.mode("append").option("ignoreNullFields", "false").json(path)


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).json(path)
