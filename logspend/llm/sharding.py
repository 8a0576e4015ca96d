"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on a ring. A document's text is hashed to a place
on the ring and belongs to the shard of the next point clockwise, so copies of
a text start in one shard. A shard takes no more than its even share of rows;
what overflows continues clockwise to the next shard with room. Shard sizes are
therefore equal to one row, and only overflowing rows leave their place.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.llm.ranks import hash_unit, running_total

POINTS = 128


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, list[int]]:
    """Places of the virtual nodes on the ring, ascending, and the shard that owns each."""
    nodes = sorted((xxhash.xxh3_64_intdigest(f"{shard}/{point}") - (1 << 63), shard)
                   for shard in range(shards) for point in range(points))
    return np.array([place for place, _ in nodes], np.int64), [shard for _, shard in nodes]


def fill(owners: list[int], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each arc to shards: (arc, from rank, to rank, shard, first slot).

    ``counts`` holds the rows of each arc. A shard first takes rows of its own
    arcs; rows it has no room for move clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    dealt = []

    def take(arc: int, start: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken:
            dealt.append((arc, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return taken

    over = {}
    for arc, shard in enumerate(owners):
        rows = counts.get(arc, 0)
        taken = take(arc, 0, rows, shard)
        if taken < rows:
            over[arc] = (taken, rows)
    moving: deque = deque()
    for step in range(2 * len(owners)):
        arc = step % len(owners)
        while moving and used[owners[arc]] < room[owners[arc]]:
            source, start, end = moving.popleft()
            start += take(source, start, end - start, owners[arc])
            if start < end:
                moving.appendleft((source, start, end))
        if step < len(owners) and arc in over:
            moving.append((arc, *over[arc]))
    return dealt


def assign_shards(docs: DataFrame, shards: int = 24, points: int = POINTS) -> DataFrame:
    """Put every document into a shard and give it a slot there, without gaps.

    Returns doc_id, size (bytes of the text plus 8), text_crc32, shard and slot.
    Row counts of shards differ by one at most. A null text counts as empty,
    repeated rows get a slot each, and reruns agree. What comes to the driver is
    one row count for each of the ``shards * points`` arcs of the ring.
    """
    places, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(hashes):
        import pandas as pd

        return pd.Series((np.searchsorted(places, hashes.to_numpy()) % len(places)).astype("int32"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), arc_of(F.xxhash64(text)).alias("arc"),
        hash_unit("doc_id").alias("_unit")))
    counts = {row["arc"]: row["n"] for row in rows.groupBy("arc").agg(F.count(F.lit(1)).alias("n")).collect()}
    dealt = docs.sparkSession.createDataFrame(
        fill(owners, counts, shards), "arc int, first long, end long, shard int, slot0 long")
    ranked = running_total(rows, "arc", "_unit", ["doc_id", "text_crc32", "size"], name="rank")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return (ranked.alias("r").join(F.broadcast(dealt).alias("d"), (F.col("r.arc") == F.col("d.arc")) & inside)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("slot0") + F.col("rank") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write the rows of ``docs`` (unique doc_id) to one folder per shard, in order of slot."""
    placed = docs.join(assign_shards(docs, shards).select("doc_id", "shard", "slot"), "doc_id")
    (placed.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
