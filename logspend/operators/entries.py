"""Log entries that the container runtime cut into several lines, put together again.

The runtime cuts a long message into pieces: all but the last carry the flag ``P``, the
last one ``F``. Pieces of one file and stream belong together in the order of their ids.
A busy file is read in blocks of ids, one task each. Only the entries at the ends of blocks
meet once more, so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspend.config import SAMPLE_PCT, SAMPLE_SEED
from logspend.functions import grammar as G
from logspend.functions import json as J
from logspend.functions.sampling import roll
from logspend.operators.classify import classify, non_empty, tier_lane
from logspend.operators.sizing import join_small

# Ids in one block. They are unique, so a block holds no more lines than that.
BLOCK_IDS = 1_000_000
_BEFORE = (Window.unboundedPreceding, -1)


def join_pieces(lines: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Every log entry as first_id, file, stream, complete and its ``pieces`` (line_id, raw) in order.

    ``lines`` needs unique line_id, file and raw; empty lines are left out. A line in no container
    form is an entry of its own without a stream. Pieces that no ``F`` closes form an incomplete entry.
    """
    piece = F.struct("line_id", "raw")
    part = lambda number: F.regexp_extract("raw", G.CRI_PARTS, number)
    read = non_empty(lines).select("line_id", "file", piece.alias("piece"), F.when(F.col("raw").rlike(G.CRI_LINE), part(2)).alias("stream"),
                                   (part(3) == "F").alias("closes"), F.floor(F.col("line_id") / block_ids).alias("block"))
    other = read.where("stream is null").select(F.col("line_id").alias("first_id"), "file", "stream", F.lit(True).alias("complete"),
                                                F.array("piece").alias("pieces"))

    # The same columns place the lines for the count and for the groups, so lines move once.
    before = Window.partitionBy("file", "stream", "block").orderBy("line_id").rowsBetween(*_BEFORE)
    counted = read.where("stream is not null").withColumn("number", F.count(F.when(F.col("closes"), 1)).over(before))
    runs = counted.groupBy("file", "stream", "block", "number").agg(
        F.max("closes").alias("complete"), F.sort_array(F.collect_list("piece")).alias("pieces"))
    inner = (F.col("number") > 0) & F.col("complete")
    entry = [F.col("pieces")[0]["line_id"].alias("first_id"), "file", "stream", "complete", "pieces"]

    # The first run of a block may continue the open one of the block before.
    along = Window.partitionBy("file", "stream").orderBy("block", "number").rowsBetween(*_BEFORE)
    ends = runs.where(~inner).withColumn("entry", F.count(F.when(F.col("complete"), 1)).over(along))
    joined = ends.groupBy("file", "stream", "entry").agg(
        F.max("complete").alias("complete"), F.sort_array(F.flatten(F.collect_list("pieces"))).alias("pieces"))
    return runs.where(inner).select(*entry).unionByName(joined.select(*entry)).unionByName(other)


def joined_text() -> Column:
    """The pieces as one container line: time and stream of the first, ``F``, and all payloads without a gap."""
    head = r"^\S+ (?:stdout|stderr) [FP] "
    payload = lambda piece: piece["raw"].substr(F.length(F.regexp_extract(piece["raw"], f"({head})", 1)) + 1, F.length(piece["raw"]))
    time = F.regexp_extract(F.col("pieces")[0]["raw"], G.CRI_PARTS, 1)
    whole = F.concat(time, F.lit(" "), F.col("stream"), F.lit(" F "), F.array_join(F.transform("pieces", payload), ""))
    return F.when(F.col("stream").isNull(), F.col("pieces")[0]["raw"]).otherwise(whole)


def entry_verdicts(lines: DataFrame) -> DataFrame:
    """Entries with their joined ``raw``, its verdict, lane and ``trace_id`` (null unless a text that is not empty)."""
    joined = join_pieces(lines).select("first_id", "file", "complete", "pieces", joined_text().alias("raw"))
    verdicts = classify(joined, keep_work=True)
    trace = F.nullif(J.string_field(F.col("_pjson"), "trace_id"), F.lit(""))
    return verdicts.select("first_id", "file", "stream", "complete", "pieces", "level", "signal", tier_lane().alias("lane"),
                           trace.alias("trace_id"), "raw")


def keep_whole_traces(entries: DataFrame, pct: int = SAMPLE_PCT, seed: int = SAMPLE_SEED) -> DataFrame:
    """The original lines (line_id, trace_id, raw) of all traces with any signal, and of ``pct`` percent of the others.

    Entries without a trace are judged alone, by their first id. ``entries`` is read twice: save it first.
    """
    drawn = roll(F.coalesce("trace_id", F.col("first_id").cast("string")), seed) < pct
    marked = entries.withColumn("kept", F.col("signal") | drawn)
    failed = entries.where("signal and trace_id is not null").select("trace_id").distinct()
    rest = join_small(marked.where("not kept and trace_id is not null"), failed, "trace_id", "left_semi")
    kept = marked.where("kept").select("trace_id", "pieces").unionByName(rest.select("trace_id", "pieces"))
    return kept.select("trace_id", F.inline("pieces")).select("line_id", "trace_id", "raw")
