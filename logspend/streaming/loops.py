"""Crash loops and retry storms of a live line stream, correct however late lines arrive.

The stream keeps no state. Each batch writes its runs of repeated lines to a folder of its own,
and every eighth batch also takes in the runs of the seven before it, every 64th those of the
63 before it, and so on. So few folders hold all runs, and ended episodes cost a row each. Folders
that later ones took in are not read any more; they may be deleted while the stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspend.operators.classify import classify, non_empty
from logspend.operators.episodes import PAUSE_SECONDS, join_runs, runs_of
from logspend.sources.archive import _file_system
from logspend.streaming.jobs import ALL_THERE_IS

# Batches whose runs are joined into one folder, and folders of that size into the next.
FOLD = 8
_RUN = "node string, dup_key string, start_ts timestamp, end_ts timestamp, lines long, bytes long"


def covered_by(batch: int, fold: int = FOLD) -> int:
    """How many batches, itself the last, the folder of a batch holds."""
    width = 1
    while (batch + 1) % (width * fold) == 0:
        width *= fold
    return width


def live_folders(last: int, fold: int = FOLD) -> list[int]:
    """The batches whose folders together hold the runs of all batches up to ``last``, each once."""
    found = []
    while last >= 0:
        found.append(last)
        last -= covered_by(last, fold)
    return found


def start_loops(lines: DataFrame, out: str, checkpoint: str, pause_seconds: int = PAUSE_SECONDS, trigger: dict = ALL_THERE_IS):
    """Collect the runs of repeated lines under ``out``. A batch that runs again replaces its own folder."""
    def collect(batch: DataFrame, number: int):
        runs = runs_of(batch, pause_seconds)
        first = number - covered_by(number)
        earlier = [name for name in live_folders(number - 1) if name > first]
        if earlier:
            runs = join_runs(runs.unionByName(_read(batch.sparkSession, out, earlier)), pause_seconds)
        (runs.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{out}/batch={number}"))

    keyed = classify(non_empty(lines)).select("node", "dup_key", "recv_ts", "raw_bytes")
    return [keyed.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint).trigger(**trigger).start()]


def _read(spark: SparkSession, out: str, batches: list[int]) -> DataFrame:
    return spark.read.schema(_RUN).parquet(*[f"{out}/batch={number}" for number in batches])


def read_loops(spark: SparkSession, out: str, pause_seconds: int = PAUSE_SECONDS, least_lines: int = 2) -> DataFrame:
    """Episodes so far, those that still run included: node, dup_key, start_ts, end_ts, lines and bytes."""
    files, home, new_path = _file_system(spark, out)
    names = [status.getPath().getName() for status in files.listStatus(home)] if files.exists(home) else []
    done = [int(name.removeprefix("batch=")) for name in names
            if name.startswith("batch=") and files.exists(new_path(home, f"{name}/_SUCCESS"))]
    if not done:
        return spark.createDataFrame([], _RUN)
    return join_runs(_read(spark, out, live_folders(max(done))), pause_seconds).where(F.col("lines") >= least_lines)
