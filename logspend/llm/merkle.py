"""A Merkle manifest of a dataset, and checks of single rows against its root.

Each row is a leaf. Within a group every three consecutive nodes are hashed into
one until a single node, the group's root, remains; the group roots are joined
in the same way. Leaves are numbered by a distributed sort and dealt out in
aligned blocks of 3^7, so a group of any size is built by many tasks: each block
is reduced to its top, and the tops form the next, far smaller layer.

The tree is persistent. A row that no longer matches makes a version of its own:
the version copies the ancestors of that leaf, first inside its block and then
through the layers above, and shares every other node with the original.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspend.config import cut_lineage

FANOUT = 3
# Levels of the tree that one task builds at a time, from 3^7 nodes to one.
BLOCK_LEVELS = 7


def leaf_digest(*columns: Column) -> Column:
    """Digest of values in order, each written as its length in bytes, a colon and the value, or ``-`` if null."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def join_digests(digests) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def grow(nodes: list[str], total: int, depth: int) -> list[list[str]]:
    """Up to ``depth`` levels above the nodes of a block, lowest first.

    ``total`` counts the nodes of the whole group on the lowest level; the tree ends where one is left.
    """
    levels = [nodes]
    while total > 1 and len(levels) <= depth:
        below = levels[-1]
        levels.append([join_digests(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The digests left and right of each node on the way up from leaf ``at``, in turns."""
    path = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        path += ["".join(level[first:at]), "".join(level[at + 1:first + FANOUT])]
        at //= FANOUT
    return path


def copied_path(leaf: str, path: list[str]) -> list[str]:
    """The ancestors that a version with another leaf holds for itself, its root last."""
    copied = [leaf]
    for left, right in zip(path[::2], path[1::2]):
        copied.append(join_digests((left, copied[-1], right)))
    return copied


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add place, from 0 within each ``part``, and total, the rows of the part.

    Rows are sorted across the cluster; a part may span many partitions, and
    only their row counts are added up.
    """
    ordered = cut_lineage(rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
                          .withColumn("_at", F.monotonically_increasing_id())
                          .withColumn("_split", F.shiftright("_at", 33)))
    runs = ordered.groupBy("part", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    part = Window.partitionBy("part")
    before = F.sum("_rows").over(part.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("part", "_split", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(part).alias("total"))
    return (ordered.join(runs, ["part", "_split"]).withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_split", "_shift"))


def with_block(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** depth))


def in_blocks(nodes: DataFrame, run, schema: str) -> DataFrame:
    """Call ``run`` with the rows of each aligned block, ordered by place, and return what it yields."""
    target = [field.split(" ")[0] for field in schema.split(", ")]

    def walk(batches):
        key, rows, done = None, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["part"], row["block"]) != key:
                    done += run(rows) if rows else []
                    key, rows = (row["part"], row["block"]), []
                rows.append(row)
                if len(done) >= 4096:
                    yield packed(done)
                    done = []
        done += run(rows) if rows else []
        if done:
            yield packed(done)

    def packed(done):
        return pa.RecordBatch.from_arrays([pa.array(column, types[name]) for name, column in zip(target, zip(*done))],
                                          names=target)

    whole, text = pa.int64(), pa.string()
    types = {name: text for name in target} | {"place": whole, "total": whole, "doc_id": whole, "path": pa.list_(text)}
    return (nodes.repartition("part", "block").sortWithinPartitions("part", "block", "place")
            .mapInArrow(walk, schema))


def layers(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, the tops of the blocks of those, and so on.

    The last layer has one node per part: its root.
    """
    def top(rows):
        total = rows[0]["total"]
        return [(rows[0]["part"], rows[0]["block"], grow([row["digest"] for row in rows], total, depth)[-1][0],
                 -(-total // FANOUT ** depth))]

    found, largest = [nodes], None
    while largest != 1:
        lower = found[-1].select("part", "place", "digest", "total")
        found.append(cut_lineage(in_blocks(with_block(lower, depth), top, "part string, place long, digest string, total long")))
        largest = found[-1].agg(F.max("total")).first()[0] or 1
    return found


def with_headers(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """Put what the layer above knows of a block in front of the block's rows."""
    header = above.select("part", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path", "subroot")
    return with_block(nodes, depth).unionByName(header, allowMissingColumns=True)


def paths(found: list[DataFrame], tops: DataFrame, lowest: int, depth: int) -> DataFrame:
    """The way from every node of a layer to the root: part, place, path and subroot.

    ``tops`` gives the same for the last layer.
    """
    def extend(rows):
        header, rows = rows[0], rows[1:]
        levels = grow([row["digest"] for row in rows], rows[0]["total"], depth)
        return [(row["part"], row["place"], siblings(levels, i) + header["path"], header["subroot"])
                for i, row in enumerate(rows)]

    for layer in reversed(found[lowest:-1]):
        tops = in_blocks(with_headers(layer.select("part", "place", "digest", "total"), tops, depth), extend,
                         "part string, place long, path array<string>, subroot string")
    return tops


def verify(rows: DataFrame, depth: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's present content against its root.

    ``rows`` holds doc_id, source (the group), leaf (the digest that the manifest
    records) and present (the digest of what the row holds now). Returns doc_id,
    leaf, subroot (of the source), root, proof_sha256 (digest of all siblings on
    the way to the root), folded_root (the root of the version with the present
    leaf) and verified. Sources ascend by bytes, null first; rows ascend by
    doc_id, null first, and rows that share one by their digests. Repeated rows
    are leaves of their own. An empty table gives no rows.
    """
    # The prefix keeps the order of sources and tells null from an empty name.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("part"),
                         F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "present")
    leaves = cut_lineage(numbered(leaves, ["doc_id", "digest", "present"]))
    found = layers(leaves, depth)
    groups = numbered(found[-1].select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), ["name"])
    groups = cut_lineage(groups)
    upper = layers(groups, depth)
    first = upper[-1].first()
    root = first["digest"] if first else None
    no_path = F.array().cast("array<string>")
    way = paths(upper, upper[-1].select("part", "place", no_path.alias("path"), F.lit("").alias("subroot")), 0, depth)
    tops = (groups.join(way.select("place", "path"), "place")
            .select(F.col("name").alias("part"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot")))

    def check(block):
        header, block = block[0], block[1:]
        levels = grow([row["digest"] for row in block], block[0]["total"], depth)
        done = []
        for i, row in enumerate(block):
            path = siblings(levels, i) + header["path"]
            done.append((row["doc_id"], row["digest"], header["subroot"], join_digests(path),
                         copied_path(row["present"], path)[-1]))
        return done

    checked = in_blocks(with_headers(leaves, paths(found, tops, 1, depth), depth), check,
                        "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256",
                          "folded_root", (F.col("folded_root") == F.lit(root).cast("string")).alias("verified"))
