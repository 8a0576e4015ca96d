"""Profiles, thresholds, prices and session settings shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Rule sets. "pipeline" is the default; "offline" is the older single-machine
# rule set, which differs in eleven rules (health paths, login, static assets,
# slow health lines, JSON payloads, missing caller/msg, klog time, access
# requests, string durations, retained junk, audit service).
PIPELINE = "pipeline"
OFFLINE = "offline"
PROFILES = (PIPELINE, OFFLINE)

SLOW_MS = 2000
DEDUPE_SECONDS = 10
DEDUPE_MAX_ROWS = 5000
TTL_SECONDS = 60
SAMPLE_PCT = 10
SAMPLE_SEED = 42
WINDOW_HOURS = 2
HOURS_PER_YEAR = 8760
MONTHS_PER_YEAR = 12

LANES = ("raw", "hot", "cold")
ROUTED_LANES = ("hot", "cold", "dropped")
ACTIONS = ("KEEP HOT", "SAMPLE", "ROUTE COLD", "STOP SHIPPING")


@dataclass(frozen=True)
class Prices:
    """Dollar prices: hot ingest per GB, hot events per million, cold storage per GB-month.

    GB is 10^9 bytes.
    """

    hot_per_gb_ingest: float = 0.10
    hot_per_million_events: float = 1.70
    cold_per_gb_month: float = 0.023

    def __post_init__(self):
        for name in ("hot_per_gb_ingest", "hot_per_million_events", "cold_per_gb_month"):
            value = getattr(self, name)
            if value is None or value < 0:
                raise ValueError(f"invalid price {name}={value!r}")


DEFAULT_PRICES = Prices()


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings the operators rely on.

    Times are UTC, and a JSON object with a repeated key keeps its last value,
    as common JSON readers do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; only a local session
    without that setting gets a fresh folder of its own.
    """
    conf = spark.sparkContext.getConf()
    base = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="logspend-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df):
    """Save ``df`` to the shared checkpoint folder and continue from the saved copy.

    Used where a plan would otherwise recompute its input once per later
    use, as in rounds that join a table with an aggregate of itself.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
