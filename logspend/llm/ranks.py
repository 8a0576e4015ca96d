"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_unit(*columns) -> Column:
    """A repeatable number, uniform in [0, 1), that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def running_total(df: DataFrame, group: str, unit: str, ties: list[str], value: str | None = None,
                  name: str = "before") -> DataFrame:
    """Add what ``value`` (rows, if None) sums to over the earlier rows of the same group.

    Rows are ordered by ``unit``, a number in [0, 1) spread about evenly, then
    by ``ties``. Each group is cut into as many ranges of ``unit`` as the square
    root of the table's row count: one task sums within a range, and the totals
    of the ranges before it are added. So a group that holds most of the table
    is still spread over many tasks. ``df`` is read three times: pass a saved table.
    """
    amount = F.lit(1).cast("long") if value is None else F.col(value)
    ranges = math.isqrt(df.count()) + 1
    cells = df.withColumn("_range", F.floor(F.col(unit) * F.lit(ranges)))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cells.groupBy(group, "_range").agg(F.sum(amount).alias("_sum"))
               .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy(group, "_range").orderBy(unit, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cells.withColumn("_own", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(offsets, [group, "_range"])
            .withColumn(name, F.col("_own") + F.col("_offset"))
            .drop("_own", "_offset", "_range"))
