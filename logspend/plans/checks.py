"""Check jobs: data-quality checks of a policy run, and drift between rule sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.operators import checks as K
from logspend.operators.rules import moved_lines
from logspend.plans.archive import archive_round_trip
from logspend.plans.classification import lines_of, windowed_verdicts_of
from logspend.plans.tables import read_table
from logspend.sources.archive import ARCHIVE_SUFFIX, bare_path_hour


def policy_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Tax, filter, tier and archive checks as (scenario, check, expected, observed, ok) rows.

    The archive checks write the tiers policy's cold lines to a new archive
    and read them back, and look at how the stored archive listing is laid out.
    """
    trip = archive_round_trip(spark, folder)
    # One scalar subquery carries both counts, so the archive is read back once.
    both = trip.select(F.struct("cold_lines", "rehydrated_lines")).scalar()
    counts = (both["cold_lines"], both["rehydrated_lines"])
    checks = K.policy_checks(windowed_verdicts_of(spark, folder), counts)
    listed = read_table(spark, folder, "archive_lines")
    in_hours = F.col("path").endswith(ARCHIVE_SUFFIX) & bare_path_hour(F.col("path")).isNotNull()
    layout = listed.agg(F.count(F.lit(1)).cast("double").alias("expected"),
                        F.sum(F.when(in_hours, 1).otherwise(0)).cast("double").alias("observed")) \
        .select(F.lit("archive").alias("scenario"),
                F.lit("stored lines sit in hour folders").alias("check"), "expected", "observed",
                F.coalesce(F.col("expected") == F.col("observed"), F.lit(False)).alias("ok"))
    return checks.unionByName(layout)


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Lane counts and garbage share under the default and the offline rule sets."""
    return K.profile_drift(lines_of(spark, folder))


def rule_set_diff_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that would take another lane under the offline rules, with the rule that decides it."""
    return moved_lines(lines_of(spark, folder))
