"""Substring deduplication with content-defined chunks.

A gear hash rolls over the bytes of each text and cuts it where the hash of the
last bytes matches a mask. An insertion shifts the bytes behind it but not the
places where they are cut, so a repeated passage gives the same chunks in any
document. Chunks are dealt out and matched by digest. Matched chunks in a row,
with copies in a row, form one run. A passage rarely begins and ends at a cut, so
each run is then extended byte by byte, against the text around its copy, to
where the two part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.llm import repeats
from logspend.llm.rolling import CODES, SLAB

LEAST = 20
MOST = 128
# One place in 16 is a cut; the hash covers the last 32 bytes.
MASK = np.uint32(0xF0000000)
REACH = 32
# Shorter repeats are idioms, headings and common lines rather than passages.
LEAST_REPEAT = 160
# Text before and after a run that is held against its copy.
AROUND = 128
# A chunk: 96 bits of its digest, its document and its place there.
CHUNK = np.dtype([("low", "<u8"), ("high", "<u4"), ("doc", "<i8"), ("start", "<i4"), ("length", "<u2")])
# A chunk that stands earlier, and where.
SPANNED = np.dtype([("doc", "<i8"), *repeats.TRACED.descr])


def cut_points(data: np.ndarray) -> list[int]:
    """End of every chunk; the last one is the end of the text.

    Where no hash matches the mask for MOST bytes, as in text that repeats one
    word, the largest hash makes the cut, so that such text is cut alike too.
    """
    gear = CODES.astype(np.uint32)
    slabs = []
    for start in range(0, len(data), SLAB):
        before = min(start, REACH - 1)
        rolled = gear[data[start - before:start + SLAB]]
        step = 1
        while step < REACH:
            # Each pass doubles the number of bytes that a hash covers.
            earlier = rolled[:-step] << np.uint32(step)
            rolled = np.concatenate((rolled[:step], rolled[step:] + earlier))
            step *= 2
        slabs.append(rolled[before:])
    if not slabs:
        return []
    hashes, ends, last = np.concatenate(slabs), [], 0
    for mark in [*(np.flatnonzero((hashes & MASK) == 0) + 1).tolist(), len(data)]:
        while mark - last > MOST:
            last += MOST - int(hashes[last + LEAST - 1:last + MOST][::-1].argmax())
            ends.append(last)
        if mark - last >= LEAST or last < mark == len(data):
            last = mark
            ends.append(last)
    return ends


def chunks_of(doc: int, raw: bytes, least: int) -> np.ndarray:
    """The chunks of a text. One shorter than ``least`` is a single chunk, which equals only copies of the whole."""
    ends = cut_points(np.frombuffer(raw, np.uint8)) if len(raw) >= least else [len(raw)] if raw else []
    starts = [0, *ends[:-1]] if ends else []
    digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(starts, ends)), "<u8")
    out = np.empty(len(ends), CHUNK)
    out["low"], out["high"], out["doc"], out["start"] = digests[::2], digests[1::2] >> np.uint64(32), doc, starts
    out["length"] = np.array(ends, np.int64) - out["start"]
    if len(raw) < least:
        out["high"] ^= np.uint32(1)
    return out


def match_equal(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal chunks, and the later ones as (doc, traced span) records."""
    found = found[np.lexsort((found["start"], found["doc"], found["high"], found["low"]))]
    first = np.ones(len(found), bool)
    first[1:] = (found["low"][1:] != found["low"][:-1]) | (found["high"][1:] != found["high"][:-1])
    leader = found[np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))] if len(found) else found
    # Rows that share an id and a text give the same chunk at the same place.
    later = (found["doc"] != leader["doc"]) | (found["start"] != leader["start"])
    spans = np.empty(int(later.sum()), SPANNED)
    again, leader = found[later], leader[later]
    spans["doc"], spans["start"], spans["end"] = again["doc"], again["start"], again["start"] + again["length"]
    spans["first_doc"], spans["first_start"] = leader["doc"], leader["start"]
    return found[first], spans


def by_doc(spans: np.ndarray):
    """Each document with its spans as bytes."""
    spans = spans[np.argsort(spans["doc"], kind="stable")]
    cuts = np.flatnonzero(np.concatenate(([True], spans["doc"][1:] != spans["doc"][:-1]))) if len(spans) else []
    for a, b in zip(cuts, [*cuts[1:], len(spans)]):
        yield int(spans["doc"][a]), np.ascontiguousarray(spans[a:b]).tobytes()


def matched_runs(texts: DataFrame, least: int) -> DataFrame:
    """Runs of chunks that stand earlier: doc, start, end, first_doc, first_start and first_end of the copy."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches):
        names, types = ["part", "doc", "chunks", "spans"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        for batch in batches:
            found = [chunks_of(doc, text.encode("utf-8", "surrogatepass"), least)
                     for doc, text in zip(*(column.to_pylist() for column in batch.columns))]
            if not sum(map(len, found)):
                continue
            # Copies within a batch are settled here, so that a common chunk travels once a batch.
            found, spans = match_equal(np.concatenate(found))
            part = (found["low"] % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(doc % parts, doc, None, packed) for doc, packed in by_doc(spans)]
            rows += [(i, None, found[order[a:b]].tobytes(), None) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            yield repeats.batch_of(rows, names, types)

    def settle(batches):
        held = []
        for batch in batches:
            known = [spans for spans in batch.column(3).to_pylist() if spans]
            if known:
                yield one_by_one(np.frombuffer(b"".join(known), SPANNED))
            held += [np.frombuffer(x, CHUNK) for x in batch.column(2).to_pylist() if x is not None]
        spans = match_equal(np.concatenate(held))[1] if held else []
        for at in range(0, len(spans), 1 << 18):
            yield one_by_one(spans[at:at + (1 << 18)])

    def one_by_one(spans):
        return pa.RecordBatch.from_arrays([pa.array(spans[name].astype(np.int64)) for name in SPANNED.names], names=SPANNED.names)

    def link(batches):
        """Join spans in order of doc and start; the last run stays open until the next batch."""
        names = [*SPANNED.names, "first_end"]
        last = None
        for batch in batches:
            found = np.stack([column.to_numpy() for column in batch.columns])
            found = found if last is None else np.concatenate((last, found), axis=1)
            # Rows that share an id and a text give the same span twice.
            again = np.concatenate(([False], (found[:, 1:] == found[:, :-1]).all(axis=0)))
            doc, start, end, first_doc, first_start = found = found[:, ~again]
            fresh = np.ones(len(doc), bool)
            fresh[1:] = ((doc[1:] != doc[:-1]) | (start[1:] != end[:-1]) | (first_doc[1:] != first_doc[:-1])
                         | (first_start[1:] != (first_start + end - start)[:-1]))
            begins = np.flatnonzero(fresh)
            runs = found[:, begins]
            runs[2] = end[np.append(begins[1:], len(doc)) - 1]
            last = runs[:, -1:]
            yield with_end(runs[:, :-1], names)
        if last is not None:
            yield with_end(last, names)

    def with_end(runs, names):
        return pa.RecordBatch.from_arrays([pa.array(column) for column in (*runs, runs[4] + runs[2] - runs[1])], names=names)

    dealt = (texts.select("doc", "text").mapInArrow(cut, "part int, doc long, chunks binary, spans binary")
             .repartitionById(parts, F.col("part")))
    spans = ", ".join(f"{name} long" for name in SPANNED.names)
    return cut_lineage(dealt.mapInArrow(settle, spans).repartition("doc").sortWithinPartitions(*SPANNED.names)
                       .mapInArrow(link, f"{spans}, first_end long"))


def common_end(left: bytes, right: bytes) -> int:
    """How many bytes two strings share at their ends."""
    size = min(len(left), len(right))
    differs = int.from_bytes(left[len(left) - size:]) ^ int.from_bytes(right[len(right) - size:])
    return ((differs & -differs).bit_length() - 1) // 8 if differs else size


def common_start(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return (8 * size - (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()) // 8


def extended(texts: DataFrame, runs: DataFrame, least: int) -> DataFrame:
    """Runs to their true ends: doc, start, end, first_doc and first_start. Those shorter than ``least`` go.

    Past a run lies less than one chunk of common text, or text that another run
    covers. So only that much is fetched, once for each place, however many copies ask for it.
    """
    def around(batches):
        names = ["first_doc", "first_start", "first_end", "doc", "start", "end", "before", "after"]
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(column.to_pylist() for column in batch.columns)):
                raw = text.encode("utf-8", "surrogatepass")
                for start, end, *copy in map(dict.values, places):
                    near = raw[max(start - AROUND, 0):start], raw[end:end + AROUND]
                    rows.append((doc, start, end, None, None, None, *near) if copy[0] is None else (*copy, doc, start, end, *near))
            if rows:
                yield repeats.batch_of(rows, names, [pa.int64()] * 6 + [pa.binary()] * 2)

    def extend(batches):
        names = ["doc", "start", "end", "first_doc", "first_start"]
        for batch in batches:
            rows = []
            for doc, start, end, first_doc, first_start, before, after, first_before, first_after in zip(
                    *(column.to_pylist() for column in batch.columns)):
                left, right = common_end(before, first_before), common_start(after, first_after)
                whole = not (before or after or first_before or first_after)
                if whole or end - start + left + right >= least:
                    rows.append((doc, start - left, end + right, first_doc, first_start - left))
            if rows:
                yield repeats.batch_of(rows, names, [pa.int64()] * 5)

    key, place = ["first_doc", "first_start", "first_end"], ["doc", "start", "end"]
    copies = runs.select(*[F.col(name).alias(name.removeprefix("first_")) for name in key]).distinct()
    places = (runs.select(*place, *key).unionByName(copies, allowMissingColumns=True).groupBy("doc")
              .agg(F.collect_list(F.struct("start", "end", *key)).alias("places")))
    near = cut_lineage(texts.select("doc", "text").join(places, "doc").mapInArrow(
        around, ", ".join(f"{name} long" for name in key + place) + ", before binary, after binary"))
    copies = near.where("doc is null").select(*key, F.col("before").alias("first_before"), F.col("after").alias("first_after"))
    return (near.where("doc is not null").join(copies, key)
            .select(*place, "first_doc", "first_start", "before", "after", "first_before", "first_after")
            .mapInArrow(extend, "doc long, start long, end long, first_doc long, first_start long"))


def repeated_passages(docs: DataFrame, least: int = LEAST_REPEAT) -> DataFrame:
    """Passages of at least ``least`` bytes that stand earlier in the table, to their exact ends.

    Earlier means a smaller doc_id, or the same document further ahead. A
    shorter text counts if it equals an earlier one as a whole. Returns one row
    per passage: doc_id, start, length, first_doc_id and first_start of an
    earlier copy of its beginning, and n_kept and n_removed, the bytes of its
    document outside and inside of all its passages. Passages that touch or
    overlap are one, even if their copies stand in different documents. A passage
    is missed if no whole chunk lies within it, which is rare from twice the
    length of an average chunk on. Null and empty texts have none.
    Rows that share a doc_id and a text count as one document.
    """
    texts = repeats.texts_of(docs)

    def run(batches):
        names = ["doc_id", "start", "length", "first_doc_id", "first_start", "n_kept", "n_removed"]
        for batch in batches:
            for doc, size, spans in zip(*(column.to_pylist() for column in batch.columns)):
                start, end, *copy = np.array(sorted(tuple(span.values()) for span in spans), np.int64).T
                found = repeats.merged(start, end, *copy)
                length = found["end"] - found["start"]
                removed = int(length.sum())
                columns = [np.full(len(found), doc), found["start"], length, found["first_doc"], found["first_start"],
                           np.full(len(found), size - removed), np.full(len(found), removed)]
                yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in columns], names=names)

    spans = (extended(texts, matched_runs(texts, least), least).groupBy("doc")
             .agg(F.collect_list(F.struct("start", "end", "first_doc", "first_start")).alias("spans")))
    sizes = texts.select("doc", F.octet_length("text").alias("size")).distinct()
    found = (sizes.join(spans, "doc").select("doc", "size", "spans")
             .mapInArrow(run, "doc_id long, start long, length long, first_doc_id long, first_start long, "
                              "n_kept long, n_removed long"))
    return found.withColumns({name: F.nullif(F.col(name), F.lit(repeats.NO_ID)) for name in ("doc_id", "first_doc_id")})


def remove_passages(docs: DataFrame, least: int = LEAST_REPEAT) -> DataFrame:
    """The documents without the passages that ``repeated_passages`` finds.

    Returns doc_id, text, n_kept and n_removed for every document; n_kept and
    n_removed are bytes. Characters that lost some of their bytes go whole. A
    null text becomes empty.
    """
    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                raw, kept, last = text.encode("utf-8", "surrogatepass"), [], 0
                for start, length in sorted(tuple(span.values()) for span in spans or []):
                    kept.append(raw[last:start])
                    last = start + length
                left = b"".join([*kept, raw[last:]])
                rows.append((None if doc == repeats.NO_ID else doc, left.decode("utf-8", "ignore"), len(left), len(raw) - len(left)))
            if rows:
                yield repeats.batch_of(rows, ["doc_id", "text", "n_kept", "n_removed"],
                                       [pa.int64(), pa.string(), pa.int64(), pa.int64()])

    spans = (repeated_passages(docs, least).groupBy(F.coalesce("doc_id", F.lit(repeats.NO_ID)).alias("doc"))
             .agg(F.collect_list(F.struct("start", "length")).alias("spans")))
    return (repeats.texts_of(docs).join(spans, "doc", "left").select("doc", "text", "spans")
            .mapInArrow(cut, "doc_id long, text string, n_kept long, n_removed long"))
