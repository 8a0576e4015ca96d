"""Document fingerprints by winnowing, and how alike two fingerprints are.

Every substring of GRAM bytes is hashed. Of each WINDOW substrings in a row the
one with the smallest hash is kept, the rightmost if several tie. Two texts
that share a stretch of GRAM + WINDOW - 1 bytes therefore always share a kept
hash, and the kept position says where the stretch lies. Long texts are worked
through in slabs; nothing is cut off.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.llm.rolling import minimizers, mixed, substring_hashes

# Half of a text of 70 bytes still holds a hash that an edited copy keeps.
GRAM = 12
WINDOW = 24
_NO_ID = -(1 << 63)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their byte positions, in order of position.

    A text with fewer grams than a window keeps the smallest of all its grams;
    one shorter than a gram keeps one hash of the whole; an empty one keeps none.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    if len(data) < gram:
        whole = substring_hashes(data, len(data)) ^ np.uint64(len(data))
        return (mixed(whole) >> np.uint64(32)).astype(np.uint32), np.zeros(1, np.int64)
    places, hashes, _ = minimizers(data, gram, min(window, len(data) - gram + 1))
    return (hashes >> np.uint64(32)).astype(np.uint32), places


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of the distinct kept hashes of both that they have in common; 1 if both are empty."""
    left, right = np.unique(left), np.unique(right)
    common = len(np.intersect1d(left, right, assume_unique=True))
    total = len(left) + len(right) - common
    return common / total if total else 1.0


def as_text(hashes: np.ndarray) -> str:
    """Fingerprint as text: eight hexadecimal digits for each kept hash."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, fingerprint and the byte positions of its hashes.

    A null text counts as empty. Repeated rows give repeated rows; equal texts
    give equal fingerprints.
    """
    def run(batches):
        for batch in batches:
            kept = [winnow(text or "", gram, window) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([as_text(h) for h, _ in kept], pa.string()),
                 pa.array([p for _, p in kept], pa.list_(pa.int64()))],
                names=["doc_id", "fingerprint", "positions"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint string, positions array<long>"))


def in_descending_order(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal documents to ``ranges`` sorted partitions, each ending with its last one's successor.

    Partitions cover ranges of doc_id of about equal row counts. The successor
    of a range's last document is the head of the next lower range (for the
    lowest: of the highest) and is repeated there with ``borrowed`` set. Only
    the cut points and the heads' ids, one per range, come to the driver.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = []
    if shares:
        found = docs.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0]
        cuts = sorted(set(found or []))

    @F.pandas_udf("int")
    def range_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="left").astype("int32"))

    docs = docs.withColumn("range", range_of("id"))
    heads = sorted((r["range"], r["head"]) for r in
                   docs.groupBy("range").agg(F.max("id").alias("head")).collect())
    # A head is borrowed by the next higher range, the highest head by the lowest range.
    lenders = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    borrowers = docs.sparkSession.createDataFrame(lenders or [(None, None)], "id long, range int")
    borrowed = (docs.drop("range").join(F.broadcast(borrowers), "id")
                .select("id", "text", "range", F.lit(True).alias("borrowed")))
    return (docs.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
            .repartitionById(ranges, F.col("range"))
            .sortWithinPartitions("range", "borrowed", F.desc("id"), "text"))


def compare_with_successor(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint every document and an edited text of it, and say how alike they are.

    The edit replaces the last half of the characters by the first ones of the
    next document in descending order of doc_id (the last is followed by the
    first). ``near_edited`` and ``near_next`` are the likeness of a document to
    its edited text and to that next document; ``positions`` says at which byte each
    hash of ``fingerprint`` starts. Texts cross the network once.

    Null texts are empty, null ids come last, and rows that share an id follow
    each other in order of text. An empty table gives an empty result.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, positions array<int>")

    def compare(doc, after):
        (key, text, (kept, places)), (_, after_text, (after_kept, _)) = doc, after
        half = len(text) // 2
        edited = text[:len(text) - half] + after_text[:half]
        changed = winnow(edited, gram, window)[0]
        return (None if key == _NO_ID else key, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(),
                as_text(kept), as_text(changed), likeness(kept, changed), likeness(kept, after_kept),
                places.astype(np.int32))

    def run(batches):
        names = [x.split()[0] for x in schema.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(),
                 pa.list_(pa.int32())]
        waiting = None
        for batch in batches:
            rows = []
            for key, text, borrowed in zip(*(batch.column(name).to_pylist() for name in ("id", "text", "borrowed"))):
                if borrowed and waiting is None:
                    continue
                doc = (key, text, winnow(text, gram, window))
                if waiting is not None:
                    rows.append(compare(waiting, doc))
                waiting = None if borrowed else doc
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_descending_order(docs, ranges).mapInArrow(run, schema)
