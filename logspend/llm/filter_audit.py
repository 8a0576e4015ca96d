"""What each text filter removes, alone and after others, in every possible order.

Five filters fail a text: A, too few words; B, too few different words; C, too
many capitals; D, symbols that prose rarely has; E, a copy of a document with a
smaller id. The first four look at one text. For E, copies are found with tries:
every task first puts its own texts into compressed tries whose terminals keep
the smallest id, and only those survivors travel, dealt out in the order of
their first characters. Where many texts begin alike, a longer prefix decides,
so boilerplate openings are spread too. A second set of tries settles the rest.

Each document is then a mask of failed filters. All 120 orders are computed from
the counts of the 32 masks, without looking at a text again.
"""

from __future__ import annotations

import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import run_dir
from logspend.operators.sizing import join_small

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
# Characters of a text that decide where it is compared, as long as few texts share them.
PREFIXES = (16, 256, 4096)
# Characters that a task holds in tries before it passes the survivors on.
SLAB_CHARACTERS = 64 << 20


def failures(text: str) -> int:
    """Mask of the filters A to D that a text fails. Words are separated by ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 2 * len(text)) << 2
            | (SYMBOLS.search(data) is not None) << 3)


class Node:
    """A place in a trie: the characters that lead to it, what follows, and the documents that end here."""

    __slots__ = ("label", "after", "documents")

    def __init__(self, label: str):
        self.label, self.after, self.documents = label, {}, []


def shared_length(label: str, text: str, at: int) -> int:
    """How many characters ``label`` shares with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed trie of whole texts. Each terminal keeps the documents of smallest id."""

    def __init__(self):
        self.root, self.size = Node(""), 0

    def terminal(self, text: str) -> Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.after.get(text[at])
            if child is None:
                child = node.after[text[at]] = Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                fork = Node(child.label[:shared_length(child.label, text, at)])
                child.label = child.label[len(fork.label):]
                fork.after[child.label[0]] = child
                child = node.after[text[at]] = fork
            node = child
            at += len(node.label)
        return node

    def add(self, text: str, document: tuple) -> list[tuple]:
        """Put in a document (id, part, mask, rows); return those now known to be copies of a smaller id."""
        node = self.terminal(text)
        if not node.documents or document[0] < node.documents[0][0]:
            copies, node.documents = node.documents, [document]
            return copies
        if document[0] > node.documents[0][0]:
            return [document]
        for i, (key, part, mask, rows) in enumerate(node.documents):
            if part == document[1]:
                node.documents[i] = (key, part, mask, rows + document[3])
                return []
        node.documents.append(document)
        return []

    def survivors(self):
        """Every text with the documents of smallest id, in no set order."""
        open_nodes = [(self.root, "")]
        while open_nodes:
            node, before = open_nodes.pop()
            text = before + node.label
            for document in node.documents:
                yield text, document
            open_nodes += [(child, text) for child in node.after.values()]


SCHEMA = "doc_id long, part string, mask int, n long, text string"


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string())
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["doc_id", "part", "mask", "n", "text"])


def in_batches(rows):
    """Record batches of rows with texts, of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[4] or "") + 64
        if size > 8 << 20:
            yield batch_of(held)
            held, size = [], 0
    if held:
        yield batch_of(held)


def find_local_copies(batches, slab: int):
    """First pass: masks of A to D, and copies within a slab of the task's texts.

    Rows whose text is null in the result are settled. A document without an id
    is no copy and has none, since no id is smaller or larger than a missing one.
    """
    def rows():
        trie = Trie()
        for batch in batches:
            for doc_id, part, text in zip(*(column.to_pylist() for column in batch.columns)):
                document = (doc_id, part, failures(text), 1)
                if doc_id is None:
                    yield *document, None
                    continue
                for key, source, mask, n in trie.add(text, document):
                    yield key, source, mask | COPY, n, None
                if trie.size > slab:
                    for kept, survivor in trie.survivors():
                        yield *survivor, kept
                    trie = Trie()
        for kept, survivor in trie.survivors():
            yield *survivor, kept

    return in_batches(rows())


def find_copies(batches):
    """Second pass, over rows ordered by prefix: one trie for each prefix."""
    def rows():
        trie, prefix = Trie(), None
        for batch in batches:
            for *document, text, begins in zip(*(column.to_pylist() for column in batch.columns)):
                if begins != prefix:
                    for _, survivor in trie.survivors():
                        yield *survivor, None
                    trie, prefix = Trie(), begins
                for key, source, mask, n in trie.add(text, tuple(document)):
                    yield key, source, mask | COPY, n, None
        for _, survivor in trie.survivors():
            yield *survivor, None

    return in_batches(rows())


def prefix_hash(characters: int) -> Column:
    return F.xxhash64(F.left(F.col("text"), F.lit(characters)))


def add_prefix(texts: DataFrame) -> DataFrame:
    """Add the hash of the shortest prefix that few texts share, or of the whole text.

    A prefix is too common if it holds over an eighth of a task's even share, so
    there are at most eight of each length per task, and their table is small
    enough to broadcast.
    """
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lengths = F.array(*[F.struct(F.lit(n).alias("length"), prefix_hash(n).alias("hash")) for n in PREFIXES])
    counts = texts.select(F.inline(lengths)).groupBy("length", "hash").agg(F.count(F.lit(1)).alias("n"))
    limit = max(texts.count() // (8 * tasks), 1000)
    common = spark.createDataFrame(counts.where(F.col("n") > limit).select("length", "hash").collect(),
                                   "length int, hash long")
    key = F.xxhash64("text")
    for n in reversed(PREFIXES):
        found = common.where(F.col("length") == n).select(F.col("hash").alias(f"_{n}"))
        texts = texts.join(F.broadcast(found), prefix_hash(n) == F.col(f"_{n}"), "left")
        key = F.when(F.col(f"_{n}").isNull(), prefix_hash(n)).otherwise(key)
    return texts.withColumn("prefix", key).drop(*[f"_{n}" for n in PREFIXES])


def masks(docs: DataFrame, slab: int = SLAB_CHARACTERS) -> DataFrame:
    """The failed filters of every document: doc_id, part (its source), mask and n, the number of such rows."""
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'filters')}/survivors"
    (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")),
                 F.coalesce(F.col("text").cast("string"), F.lit("")))
     .mapInArrow(lambda batches: find_local_copies(batches, slab), SCHEMA).write.option("compression", "zstd").parquet(path))
    local = spark.read.schema(SCHEMA).parquet(path)
    dealt = (add_prefix(local.where("text is not null")).withColumn("start", F.left("text", F.lit(PREFIXES[0])))
             .repartitionByRange("start", "prefix").sortWithinPartitions("start", "prefix").drop("start"))
    return (dealt.mapInArrow(find_copies, SCHEMA).unionByName(local.where("text is null")).drop("text")
            .groupBy("doc_id", "part", "mask").agg(F.sum("n").alias("n")))


def audit(docs: DataFrame, labels: DataFrame, slab: int = SLAB_CHARACTERS) -> DataFrame:
    """Report every filter at every step of all 120 orders, for each source.

    ``docs`` holds doc_id, source and text; null texts and sources count as
    empty. ``labels`` (doc_id, quality, toxic) may cover only some documents;
    where it repeats one, the document has every label that any of its rows
    gives. Per part, filter_order and step (1 to 5), whose filter is the letter
    there: kept after the step, removed by it, redundant (fail it, but were
    removed before), unique_fails (fail no other filter), good_lost and
    toxic_lost (removed documents of quality 1, of toxic 1) and shapley (what the
    filter removes, summed over all orders). Parts without documents have no rows.
    """
    known = (labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    marked = join_small(masks(docs, slab), known, "doc_id", "left")
    counts = (marked.groupBy("part", "mask")
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                   F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"))
              .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts")))
    steps = [(f"'{''.join(order)}'", step + 1, 1 << FILTERS.index(letter),
              sum(1 << FILTERS.index(earlier) for earlier in order[:step]))
             for order in permutations(FILTERS) for step, letter in enumerate(order)]
    steps = F.expr("array(" + ", ".join(f"struct({', '.join(map(str, step))})" for step in steps) + ")")
    table = counts.select("part", "counts", F.inline(steps).alias("filter_order", "step", "own", "before"))

    def total(which, value=lambda c: c["n"]) -> Column:
        chosen = F.filter("counts", lambda c: which(c["mask"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda sum_, c: sum_ + value(c).cast("long"))

    own, before = F.col("own"), F.col("before")
    fails = lambda mask: mask.bitwiseAND(own) != 0
    here = lambda mask: fails(mask) & (mask.bitwiseAND(before) == 0)
    return table.select(
        "part", "filter_order", "step",
        total(lambda mask: mask.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(here).alias("removed"),
        total(lambda mask: fails(mask) & (mask.bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda mask: mask == own).alias("unique_fails"),
        total(here, lambda c: c["good"]).alias("good_lost"),
        total(here, lambda c: c["toxic"]).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total(fails, lambda c: c["n"] * F.lit(120) / F.bit_count(c["mask"])).alias("shapley"))
