"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Give every node of the links (a, b) the smallest node it is connected with.

    Returns node and component. Alternates two steps until nothing moves: each
    node hands its larger neighbours, then its smaller ones, to the smallest of
    all. The number of links never grows, and rounds grow with the logarithm
    of the longest chain. Rounds are saved in the shared checkpoint folder.
    """
    def pointed(df: DataFrame) -> DataFrame:
        return df.where("a != b").distinct()

    def state(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 20))).first())

    # From here on, a is the larger node of each link.
    now = cut_lineage(pointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while (after := state(now)) != before:
        before = after
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = pointed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                              .alias("l")).select("l.*")
        now = cut_lineage(pointed(small))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
