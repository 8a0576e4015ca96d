"""Joins against small derived tables, broadcast only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and bytes, as JSON text, of a derived table that may be shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with a derived table that is usually small.

    The small side is measured first; it is broadcast only when its rows and
    bytes prove that it fits, otherwise the join stays a shuffle join, where
    adaptive execution splits skewed partitions.
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = small.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
