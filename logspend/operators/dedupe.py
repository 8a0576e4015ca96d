"""Repeat suppression: per-node time windows, keyed time-to-live, and the sample pool.

Rows whose key is null always pass and never enter a keyed group, so the
(usually large) set of unkeyed lines never forms one hot partition.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspend.config import DEDUPE_MAX_ROWS, DEDUPE_SECONDS, TTL_SECONDS
from logspend.operators.sizing import BROADCAST_MAX_ROWS, join_small

# Rows per seq bucket when a (node, slot) window must be numbered in pieces.
BUCKET_ROWS = 250_000


def slot_of(ts: Column, seconds: int) -> Column:
    """floor(epoch seconds / seconds), in exact integer arithmetic."""
    micros = F.unix_micros(ts)
    width = F.lit(int(seconds) * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")


def with_chunks(df: DataFrame, seconds: int = DEDUPE_SECONDS, max_rows: int = DEDUPE_MAX_ROWS,
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``slot`` and ``chunk``: the window of ``seconds`` per node, split every ``max_rows`` lines.

    ``chunk`` is the 0-based position of the line by ``seq`` among all lines
    of its node and slot, divided by ``max_rows``. A grouped count finds the
    windows over the cap; when there are none, every chunk is 0 and nothing
    is ordered. Otherwise lines are numbered within seq-range buckets of
    about ``bucket_rows`` lines (windows within the cap are one bucket),
    offset by the counts of earlier buckets of their window, so no task
    holds a whole busy window.
    """
    df = df.withColumn("slot", slot_of(F.col("recv_ts"), seconds))
    stats = (df.groupBy("node", "slot")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_lo"), F.max("seq").alias("_hi")))
    big = stats.filter(F.col("_n") > max_rows)
    n_big = big.limit(BROADCAST_MAX_ROWS + 1).count()
    if n_big == 0:
        return df.withColumn("chunk", F.lit(0).cast("bigint"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(bucket_rows)))
    big = big.select("node", "slot", "_lo",
                     F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / buckets))
                     .cast("bigint").alias("_width"))
    big = F.broadcast(big) if n_big <= BROADCAST_MAX_ROWS else big
    marked = df.join(big, ["node", "slot"], "left").withColumn(
        "_bucket", F.coalesce(((F.col("seq") - F.col("_lo")) / F.col("_width")).cast("bigint"),
                              F.lit(0).cast("bigint")))
    counts = (marked.filter(F.col("_width").isNotNull())
              .groupBy("node", "slot", "_bucket").agg(F.count(F.lit(1)).alias("_c")))
    before = Window.partitionBy("node", "slot").orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("node", "slot", "_bucket",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("node", "slot", "_bucket").orderBy("seq")
    numbered = join_small(marked.drop("_lo", "_width"), offsets, ["node", "slot", "_bucket"], "left")
    position = F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(in_bucket) - 1
    return numbered.withColumn("chunk", (position / F.lit(max_rows)).cast("bigint")) \
        .drop("_bucket", "_offset")


def first_in_window(df: DataFrame, eligible: Column | None = None,
                    seconds: int = DEDUPE_SECONDS, max_rows: int = DEDUPE_MAX_ROWS,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``dedupe_keep``: dup_key is null, or lowest seq of its node, slot, chunk and dup_key.

    Only rows where ``eligible`` holds compete; chunks count every row.
    Rows without a key, and those that do not compete, are not shuffled. The
    groups of the others are bounded, since a chunk holds at most ``max_rows`` rows.
    The input is read twice, so save it first where it is costly to compute.
    Lines that have a ``chunk`` already keep it: cut the windows with
    ``with_chunks`` before classifying, and counting them costs no classification.
    """
    chunked = df if "chunk" in df.columns else with_chunks(df, seconds, max_rows, bucket_rows)
    ok = F.lit(True) if eligible is None else eligible
    keyed = F.col("dup_key").isNotNull()
    competes = keyed & F.coalesce(ok, F.lit(False))
    first = F.min("seq").over(Window.partitionBy("node", "slot", "chunk", "dup_key"))
    return (chunked.filter(competes).withColumn("dedupe_keep", F.coalesce(F.col("seq") == first, F.lit(False)))
            .unionByName(chunked.filter(~competes).withColumn("dedupe_keep", ~keyed)))


def dedupe_window(verdicts: DataFrame, seconds: int = DEDUPE_SECONDS,
                  max_rows: int = DEDUPE_MAX_ROWS) -> DataFrame:
    """Kept rows: the first line per repeat signature per node per window."""
    return first_in_window(verdicts, None, seconds, max_rows).filter("dedupe_keep").drop("dedupe_keep")


def sample_pool(verdicts: DataFrame) -> DataFrame:
    """Lines sampling draws from: not health, debug or signal; first per dup_key overall.

    The first row of each key comes from a grouped minimum, which combines
    map-side, so a key holding a third of all rows costs no hot task. Each row
    without a key is a group of its own, so that one pass serves both.
    """
    cand = verdicts.filter(~F.col("is_health") & ~F.col("is_debug") & ~F.col("signal")).select("seq", "dup_key")
    own = F.when(F.col("dup_key").isNull(), F.col("_row"))
    return (cand.withColumn("_row", F.monotonically_increasing_id()).withColumn("_own", own)
            .groupBy("dup_key", "_own").agg(F.min("seq").alias("seq")).select("seq", "dup_key"))


# ---------------------------------------------------------------------------
# Time-to-live dedupe. Whether a row is kept depends on the last *kept* row
# of its key, which no window function expresses. So that a busy key does not
# become one task, each key is cut into blocks of time. What a block keeps
# depends on its first kept row alone, and that is a row of its first TTL or
# the next one. Blocks first report, for each of these candidates, the last row they
# would keep; these short lists are chained per key; then each block keeps its rows.

BLOCK_MICROS = 3_600_000_000


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no block of a key is cut."""
    held = []
    for pdf in batches:
        if pdf.empty:
            continue
        last = (pdf["dup_key"] == pdf["dup_key"].iloc[-1]) & (pdf["_block"] == pdf["_block"].iloc[-1])
        cut = len(pdf) - int(last.sum())
        if cut:
            yield pd.concat([*held, pdf[:cut]], ignore_index=True)
            held = []
        held.append(pdf[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _successors(pdf: pd.DataFrame, ttl: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: whether it starts a block, its time in the block, and the next row kept after it (-1: none)."""
    keys, blocks = pdf["dup_key"].to_numpy(), pdf["_block"].to_numpy()
    starts = np.r_[True, (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])]
    number = np.cumsum(starts)
    offset = pdf["_t"].to_numpy() - blocks
    # Blocks laid end to end, with room for a TTL between them, make one ascending line of times.
    line = number * (BLOCK_MICROS + ttl) + offset
    following = np.searchsorted(line, line + ttl, "left")
    inside = np.r_[number, 0][following] == number
    return starts, offset, np.where(inside, following, -1)


def _block_exits(ttl: int):
    def exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _whole_blocks(batches):
            starts, offset, following = _successors(pdf, ttl)
            candidates = np.flatnonzero(starts | np.r_[True, offset[:-1] < ttl])
            last = candidates.copy()
            while (moving := following[last] >= 0).any():
                last[moving] = following[last[moving]]
            yield pdf.loc[candidates, ["dup_key", "_block", "_t"]].assign(_last=pdf["_t"].to_numpy()[last])
    return exits


def _chain_blocks(ttl: int):
    """First kept row of each block, from the candidates of each key in time order."""
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = block = due = None
        for pdf in batches:
            entries = []
            for row in zip(pdf["dup_key"], pdf["_block"], pdf["_t"], pdf["_last"]):
                if row[0] != key:
                    key, block, due = row[0], None, None
                if row[1] != block and (due is None or row[2] >= due):
                    entries.append(row[:3])
                    block, due = row[1], row[3] + ttl
            yield pd.DataFrame(entries, columns=["dup_key", "_block", "_t"])
    return chain


def _keep_in_blocks(ttl: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _whole_blocks(batches):
            _, _, following = _successors(pdf, ttl)
            kept, rows = [np.array([], "int64")], np.flatnonzero(pdf["_entry"])
            while len(rows):
                kept.append(rows)
                rows = following[rows]
                rows = rows[rows >= 0]
            yield pdf.loc[np.concatenate(kept), ["event_id"]]
    return keep


def ttl_keep(events: DataFrame, ts: Column, ttl_seconds: int = TTL_SECONDS,
             id_col: str = "event_id") -> DataFrame:
    """Ids kept by a keyed time-to-live over ``dup_key``.

    Per key, in order of (time, id): a row is kept when no row of its key
    has been kept yet, or when its time is at least the TTL after the last
    kept row. Rows with a null key or time are always kept and never shuffled.

    A task holds the distinct times of one key in one hour. Only the candidates
    of each hour, those of its first TTL, meet in one task per key.
    """
    ttl = ttl_seconds * 1_000_000
    df = events.select(F.col(id_col).alias("event_id"), "dup_key", F.unix_micros(ts).alias("_t"))
    free = df.filter(F.col("dup_key").isNull() | F.col("_t").isNull()).select("event_id")
    # Of rows with equal times only the first can be kept.
    rows = (df.filter(F.col("dup_key").isNotNull() & F.col("_t").isNotNull())
            .withColumn("_block", F.col("_t") - F.pmod("_t", F.lit(BLOCK_MICROS)))
            .repartition("dup_key", "_block").groupBy("dup_key", "_block", "_t").agg(F.min("event_id").alias("event_id")))
    order = ("dup_key", "_block", "_t")
    exits = rows.sortWithinPartitions(*order).mapInPandas(
        _block_exits(ttl), "dup_key string, _block bigint, _t bigint, _last bigint")
    entries = exits.repartition("dup_key").sortWithinPartitions("dup_key", "_t").mapInPandas(
        _chain_blocks(ttl), "dup_key string, _block bigint, _t bigint")
    marked = (rows.withColumn("_entry", F.lit(False))
              .unionByName(entries.withColumn("_entry", F.lit(True)), allowMissingColumns=True)
              .repartition("dup_key", "_block").groupBy(*order)
              .agg(F.min("event_id").alias("event_id"), F.max("_entry").alias("_entry")))
    kept = marked.sortWithinPartitions(*order).mapInPandas(_keep_in_blocks(ttl), "event_id bigint")
    return kept.unionByName(free)
