"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with equal shingle sets form a class and are joined as one. A document
can only have a partner if enough of its shingles stand elsewhere too, so
shingles are first counted over the corpus, dealt out by hash, and most documents
drop out. The others are joined by adaptive prefixes: shingles are ordered
rarest first, and two documents that are alike share at least n shingles among
the first of both, if these are n - 1 longer than the shortest safe prefix. Each
document picks the n whose expected candidates cost least. Candidates are then
compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.llm.components import components
from logspend.llm.rolling import CODES, mixed

WORDS = 5
PERCENT = 75
# Words hashed at once, and documents compared at once.
SLAB_WORDS = 1 << 17
BLOCK_DOCS = 4096
# Comparing one candidate costs about as much as reading so many list entries.
VERIFY_COST = 64
_BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=8)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    def series(base: int) -> np.ndarray:
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    Words are separated by ASCII white space, and A-Z count as lower case. A text
    with fewer words has one shingle of all of them; one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    words = min(words, len(parts))
    hashes = []
    for first in range(0, len(parts) - words + 1, SLAB_WORDS):
        part = parts[first:first + SLAB_WORDS + words - 1]
        data = np.frombuffer(b" ".join(part), np.uint8)
        length = np.fromiter(map(len, part), np.int64, len(part))
        ends = np.cumsum(length + 1) - 1
        starts = (ends - length)[:len(part) - words + 1]
        power, inverse = _powers(max(12, len(data).bit_length()))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * power[:len(data)])))
        hashes.append(mixed((total[ends[words - 1:]] - total[starts]) * inverse[starts]))
    return np.unique(np.concatenate(hashes))


def needed(size, percent: int = PERCENT):
    """Shingles that a set must share with any set it is alike to."""
    return -(-size * percent // 100)


def prefix(counts: np.ndarray, need: int) -> tuple[int, int]:
    """Length of a document's prefix and the matches it asks for.

    ``counts`` says in how many sets each of its shared shingles stands, rarest
    first. Shingles that stand nowhere else come before all of these.
    """
    read = np.cumsum(counts.astype(np.float64))
    options = [n for n in (1, 2, 4, 8, 16, 32, 64) if n <= need]
    cost = [read[len(counts) - need + n - 1] * (1 + VERIFY_COST / n ** 2) for n in options]
    best = options[int(np.argmin(cost))]
    return len(counts) - need + best, best


def linked(keys: np.ndarray, sizes: np.ndarray, copies: np.ndarray, block: np.ndarray, side: np.ndarray,
           shingles: list[np.ndarray], counts: list[np.ndarray], percent: int = PERCENT) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all sets which are alike, and how many documents each set is alike to.

    ``copies`` says how many documents have each set. Sets are compared within
    their block, and there only with the other side, unless their side is 0.
    """
    held = np.array([len(x) for x in shingles])
    begin = np.concatenate(([0], np.cumsum(held)))
    owner = np.repeat(np.arange(len(keys)), held)
    _, token = np.unique(np.concatenate(shingles), return_inverse=True)
    chosen = [prefix(c, int(needed(int(n), percent))) for c, n in zip(counts, sizes)]
    matches = np.array([n for _, n in chosen])
    short = np.arange(len(token)) - begin[owner] < np.array([length for length, _ in chosen])[owner]

    def lists(rows):
        order = rows[np.argsort(token[rows], kind="stable")]
        return owner[order], np.searchsorted(token[order], np.arange(token.max() + 2))

    every, prefixes = lists(np.arange(len(token))), lists(np.flatnonzero(short))

    def shared(index, tokens):
        owners, cut = index
        return np.bincount(np.concatenate([owners[cut[t]:cut[t + 1]] for t in tokens]), minlength=len(keys))

    group, partners = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    out = []
    for at in range(len(keys)):
        own = token[begin[at]:begin[at + 1]]
        found = shared(prefixes, own[:chosen[at][0]])
        maybe = (found >= np.minimum(matches, matches[at])) & (block == block[at]) & ((side == 0) | (side != side[at]))
        maybe[:at + 1] = False
        if not maybe.any():
            continue
        common = shared(every, own)
        alike = np.flatnonzero(maybe & (100 * common >= percent * (sizes + sizes[at] - common)))
        partners[at] += copies[alike].sum()
        partners[alike] += copies[at]
        for other in alike[group[alike] != group[at]].tolist():
            if group[other] != group[at]:
                out.append((int(keys[at]), int(keys[other])))
                group[group == group[other]] = group[at]
    return out, partners


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over such pairs) and n_links, the number of other documents that
    form such a pair with this one. Documents without words are alone, repeated
    rows are in one group and linked, and a null id is larger than any other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names, types = ["part", "docs", "shingles"], [pa.int32(), pa.binary(), pa.binary()]
    doc_type = np.dtype([("doc", "<i8"), ("known", "?"), ("size", "<i4"), ("kind", "<i8")])

    def packed(*columns):
        return b"".join(column.tobytes() for column in columns)

    def unpacked(raws, *kinds):
        width = sum(np.dtype(kind).itemsize for kind in kinds)
        out = [[] for _ in kinds]
        for raw in raws:
            count, at = len(raw) // width, 0
            for column, kind in zip(out, kinds):
                column.append(np.frombuffer(raw, kind, count, at))
                at += count * np.dtype(kind).itemsize
        return [np.concatenate(column) if column else np.empty(0, kind) for column, kind in zip(out, kinds)]

    def dealt(part, pack):
        """Rows for the tasks that ``part`` names: (task, what pack makes of its rows)."""
        order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        return [(i, pack(order[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def shingle(batches):
        for batch in batches:
            seen, rows, kinds, sets = set(), [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = shingle_set(text, words)
                kind = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)
                rows.append((doc or 0, doc is not None, len(own), kind))
                if len(own) and kind not in seen:
                    seen.add(kind)
                    kinds.append(kind)
                    sets.append(own)
            if not rows:
                continue
            rows = np.array(rows, doc_type)
            out = [(i, raw, None) for i, raw in dealt(rows["kind"] % parts, lambda at: rows[at].tobytes())]
            if sets:
                hashes, owner = np.concatenate(sets), np.repeat(np.array(kinds, np.int64), [len(x) for x in sets])
                out += [(i, None, raw) for i, raw in dealt((hashes % np.uint64(parts)).astype(np.int64),
                                                           lambda at: packed(hashes[at], owner[at]))]
            yield batch_of(out)

    def count(batches):
        """Keep shingles that stand in several sets, with their counts, and send them to their sets."""
        held = []
        for batch in batches:
            known = [(i, raw, None) for i, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if raw]
            if known:
                yield batch_of(known)
            held += [raw for raw in batch.column(2).to_pylist() if raw]
        hashes, owner = unpacked(held, "<u8", "<i8")
        held = None
        if not len(hashes):
            return
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        fresh = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        times = np.diff(np.append(np.flatnonzero(fresh), len(hashes)))
        some = np.repeat(times > 1, times)
        hashes, owner, group = hashes[some], owner[some], np.repeat(np.arange(len(times)), times)[some]
        # Sets that came from several batches stand here more than once.
        order = np.lexsort((owner, group))
        hashes, owner, group = hashes[order], owner[order], group[order]
        single = np.ones(len(owner), bool)
        single[1:] = (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner, group = hashes[single], owner[single], group[single]
        times = np.bincount(group)[group] if len(group) else group
        hashes, owner, times = hashes[times > 1], owner[times > 1], times[times > 1].astype(np.uint32)
        out = [(i, None, raw) for i, raw in dealt(owner % parts, lambda at: packed(hashes[at], owner[at], times[at]))]
        if out:
            yield batch_of(out)

    def gather(batches):
        """Documents with their sets, and the sets that may have a partner."""
        rows, held = [], []
        for batch in batches:
            rows += [np.frombuffer(raw, doc_type) for raw in batch.column(1).to_pylist() if raw]
            held += [raw for raw in batch.column(2).to_pylist() if raw]
        if not rows:
            return
        rows = np.concatenate(rows)
        none = lambda n, kind: pa.nulls(n, kind)
        fields = ["kind", "size", "doc_id", "copies", "shingles", "counts"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["kind"]), pa.array(rows["size"]), pa.array(rows["doc"], mask=~rows["known"]),
             none(len(rows), pa.int64()), none(len(rows), pa.binary()), none(len(rows), pa.binary())], names=fields)
        hashes, owner, times = unpacked(held, "<u8", "<i8", "<u4")
        order = np.lexsort((hashes, times, owner))
        hashes, owner, times = hashes[order], owner[order], times[order]
        kinds, first, copies = np.unique(rows["kind"], return_index=True, return_counts=True)
        size = rows["size"][first]
        cuts = np.searchsorted(owner, kinds), np.searchsorted(owner, kinds, side="right")
        able = np.flatnonzero((cuts[1] - cuts[0] >= needed(size, percent)) & (size > 0))
        for some in np.array_split(able, len(able) // 1000 + 1):
            spans = [slice(a, b) for a, b in zip(cuts[0][some], cuts[1][some])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds[some]), pa.array(size[some]), none(len(some), pa.int64()), pa.array(copies[some]),
                 pa.array([hashes[x].tobytes() for x in spans], pa.binary()),
                 pa.array([times[x].tobytes() for x in spans], pa.binary())], names=fields)

    def compare(batches):
        """Compare the sets of whole blocks; small blocks share a call."""
        def solve(rows):
            *numbers, shingles, counts = zip(*rows)
            block, side, keys, sizes, copies = (np.array(column, np.int64) for column in numbers)
            found, partners = linked(keys, sizes, copies, block, side, [np.frombuffer(x, "<u8") for x in shingles],
                                     [np.frombuffer(x, "<u4") for x in counts], percent)
            some = np.flatnonzero(partners)
            rows = [(a, b, 0) for a, b in found] + [(key, key, n) for key, n in zip(keys[some].tolist(), partners[some].tolist())]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 3],
                                              names=["a", "b", "partners"])

        rows, last = [], None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(rows) >= 256 and row[0] != last:
                    yield solve(rows)
                    rows = []
                rows.append(row)
                last = row[0]
        if rows:
            yield solve(rows)

    @F.pandas_udf("array<long>")
    def first_shingles(sizes, shingles):
        import pandas as pd

        return pd.Series([np.frombuffer(x, "<i8")[:len(x) // 8 - int(needed(int(n), percent)) + 1]
                          for n, x in zip(sizes, shingles)])

    schema = "part int, docs binary, shingles binary"
    counted = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(shingle, schema)
               .repartitionById(parts, F.col("part")).mapInArrow(count, schema))
    found = cut_lineage(counted.repartitionById(parts, F.col("part")).mapInArrow(
        gather, "kind long, size int, doc_id long, copies long, shingles binary, counts binary"))
    rows = found.where("shingles is null").select("kind", "size", "doc_id")
    sets = found.where("shingles is not null").drop("doc_id")

    # Sets that share a shingle of their shortest safe prefixes belong to one family.
    prefixes = sets.select("kind", F.explode(first_shingles("size", "shingles")).alias("shingle"))
    heads = prefixes.groupBy("shingle").agg(F.min("kind").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = components(prefixes.join(heads, "shingle").select(F.col("kind").alias("a"), F.col("head").alias("b")))

    # A large family is cut into blocks, and each pair of blocks is compared by a task of its own.
    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("blocks"))
    mine = F.pmod(F.xxhash64("kind"), F.col("blocks"))
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                 lambda i: F.struct(F.least(i, mine).alias("low"), F.greatest(i, mine).alias("high"))))
    # Sets of one block meet in the task of its pair with itself; elsewhere only the two sides are compared.
    side = F.when(F.col("pair.low") == F.col("pair.high"), 0).when(F.col("mine") == F.col("pair.low"), 1).otherwise(2)
    placed = (sets.join(families.join(blocks, "component"), F.col("kind") == F.col("node"))
              .select("kind", "size", "copies", "shingles", "counts", "component", mine.alias("mine"), pair.alias("pair"))
              .withColumn("block", F.xxhash64("component", "pair.low", "pair.high")).withColumn("side", side))
    compared = cut_lineage(placed.repartition(parts, "block").sortWithinPartitions("block", "kind")
                           .select("block", "side", "kind", "size", "copies", "shingles", "counts")
                           .mapInArrow(compare, "a long, b long, partners long"))
    joined = components(compared.where("a != b").select("a", "b"))
    partners = compared.where("a = b").groupBy(F.col("a").alias("kind")).agg(F.sum("partners").alias("partners"))

    last = F.lit((1 << 63) - 1)
    kinds = rows.groupBy("kind").agg(F.min(F.coalesce("doc_id", last)).alias("least"), F.count(F.lit(1)).alias("copies"))
    kinds = (kinds.join(joined, F.col("kind") == F.col("node"), "left").join(partners, "kind", "left")
             .select("kind", "least", F.coalesce("component", "kind").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links")))
    tops = kinds.groupBy("component").agg(F.min("least").alias("top"))
    kinds = kinds.join(tops, "component").select("kind", "top", "links")
    grouped = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.nullif("top", last))
    return (rows.join(kinds, "kind")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"), grouped.alias("component_id"),
                    F.when(F.col("size") == 0, 0).otherwise(F.col("links")).cast("long").alias("n_links")))
