"""Reading the input tables of a job from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.config import Prices, prepare_session

TABLES = ("log_lines", "payloads", "tagged_events", "envelope_lines", "archive_lines",
          "price_presets", "rehydrate_requests", "log_searches", "container_lines")
SMALL_SPLITS = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    prepare_session(spark)
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table of few splits over more cores.

    A small table in one unsplittable file would otherwise be parsed by a single
    task. Tables of more than SMALL_SPLITS splits, a few GB, are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SPLITS):
        return df.repartition(min(cores, SMALL_SPLITS))
    return df


def default_prices(spark: SparkSession, folder: str) -> Prices:
    """Prices of the preset named default; those it leaves out keep their usual value."""
    fields = ("hot_per_gb_ingest", "hot_per_million_events", "cold_per_gb_month")
    presets = read_table(spark, folder, "price_presets").where(F.col("preset") == "default")
    row = presets.agg(*[F.max(name).alias(name) for name in fields]).first()
    return Prices(**{name: row[name] for name in fields if row[name] is not None})
