"""Removing every byte of a repeated passage, exactly, with suffix arrays.

A byte goes if a string of LENGTH bytes covers it that also starts earlier: in a
document of smaller id, or further ahead in its own. Matches never cross
documents.

One suffix array over a whole corpus fits no machine, so strings that could be
equal are brought together first. Of the GRAM-byte pieces of a string the one
with the smallest hash is its anchor, and equal strings have equal anchors at
equal offsets. The strings of a document that share an anchor form a passage.
Passages are dealt out by anchor; equal ones are merged, which takes the weight
out of large groups of copies. Where different passages remain under an anchor,
a suffix array of their text decides which of their strings repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.llm.rolling import minimizers, substring_hashes
from logspend.llm.suffix_array import suffix_order

LENGTH = 100
GRAM = 32
# Text that goes into one suffix array, unless a single anchor has more.
BLOCK_BYTES = 1 << 18
# Stands between passages; no byte of UTF-8 text has this value.
BREAK = b"\xff"
NO_ID = -(1 << 63)
# A passage: its anchor, 128-bit digest and place, the strings in it, and the anchor's offset.
# Passages count as equal by digest alone, and a common line gives as many different ones as it has surroundings.
PASSAGE = np.dtype([("anchor", "<u8"), ("low", "<u8"), ("high", "<u8"), ("doc", "<i8"), ("start", "<i4"),
                    ("strings", "u1"), ("lead", "u1")])
SPAN = np.dtype([("start", "<i4"), ("end", "<i4")])
# A span that also says where an earlier copy of its first string stands.
TRACED = np.dtype([*SPAN.descr, ("first_doc", "<i8"), ("first_start", "<i4")])
# End of a span that covers a whole text; spans are cut to the length of their text.
TEXT_END = (1 << 31) - 1


def passages(doc: int, raw: bytes, length: int, gram: int) -> np.ndarray:
    """The passages of a text: strings in a row that share an anchor."""
    places, hashes, firsts = minimizers(np.frombuffer(raw, np.uint8), gram, length - gram + 1)
    out = np.empty(len(places), PASSAGE)
    if len(places):
        ends = np.append(firsts[1:], len(raw) - length + 1)
        out["anchor"], out["doc"], out["start"] = hashes, doc, firsts
        out["strings"], out["lead"] = ends - firsts, places - firsts
        digest = xxhash.xxh3_128_digest
        digests = np.frombuffer(b"".join(digest(raw[a:b]) for a, b in zip(firsts.tolist(), (ends + length - 1).tolist())), "<u8")
        out["low"], out["high"] = digests[::2], digests[1::2]
    return out


def short_text(doc: int, raw: bytes) -> np.ndarray:
    """A text too short to hold a string, as a passage without strings, which only equals copies of the whole text."""
    low, high = np.frombuffer(xxhash.xxh3_128_digest(raw), "<u8")
    return np.array([(low, low, high, doc, 0, 0, 0)], PASSAGE)


def ends_of(found: np.ndarray, length: int) -> np.ndarray:
    return np.where(found["strings"] > 0, found["start"] + found["strings"] + length - 1, TEXT_END)


def first_of_equal(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort passages, say what each is, and give the first of its text.

    It is 0 for the first of its text, 1 for a repeat of it further on, 2 for one at
    the very place of the first, which only rows that share an id can give.
    """
    found = found[np.lexsort((found["start"], found["doc"], found["high"], found["low"], found["anchor"]))]
    first = np.ones(len(found), bool)
    first[1:] = np.logical_or.reduce([found[name][1:] != found[name][:-1] for name in ("anchor", "low", "high")])
    leader = found[np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))] if len(found) else found
    later = (found["doc"] != leader["doc"]) | (found["start"] != leader["start"])
    return found, np.where(first, 0, np.where(later, 1, 2)), leader


def spans_by_doc(doc: np.ndarray, start: np.ndarray, end: np.ndarray, *first: np.ndarray):
    """Merge overlapping spans; yields each document with its spans as bytes.

    ``first`` may give the document and the start of an earlier copy of each.
    """
    order = np.lexsort((start, doc))
    doc, start, end, first = doc[order], start[order], end[order], [values[order] for values in first]
    cuts = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) else []
    for a, b in zip(cuts, [*cuts[1:], len(doc)]):
        yield int(doc[a]), merged(start[a:b], end[a:b], *[values[a:b] for values in first]).tobytes()


def merged(start: np.ndarray, end: np.ndarray, *copy: np.ndarray) -> np.ndarray:
    """Maximal spans covered by spans that are sorted by start."""
    reach = np.maximum.accumulate(end)
    first = np.concatenate(([True], start[1:] > reach[:-1]))[:len(start)]
    out = np.empty(int(first.sum()), TRACED if copy else SPAN)
    out["start"] = start[first]
    for name, values in zip(("first_doc", "first_start"), copy):
        out[name] = values[first]
    out["end"] = reach[np.append(np.flatnonzero(first)[1:] - 1, len(end) - 1)] if len(end) else 0
    return out


def repeated_strings(found: np.ndarray, texts: list[bytes], length: int, gram: int):
    """Strings of the given passages that also start earlier: arrays of their doc and start, and those of the first.

    Passages share strings only under the same anchor, and only if they agree on
    what is common to a quarter of the strings around it. Quarters without such
    a partner are left out before the suffixes are sorted.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.concatenate(([0], np.cumsum(size + 1)[:-1]))
    text = np.frombuffer(BREAK.join(texts) + BREAK, np.uint8)
    width = -(-(length - gram + 1) // 4)
    core = substring_hashes(text, length - width + 1)
    lead, strings = found["lead"].astype(np.int64), found["strings"].astype(np.int64)
    low, high = np.full(len(found), 1 << 30), np.full(len(found), -1)
    for reach in range(0, length - gram + 1, width):
        # Strings that hold the anchor at offsets reach to reach + width - 1.
        a, b = np.maximum(lead - reach - width + 1, 0), np.minimum(lead - reach, strings - 1)
        rows = np.flatnonzero(a <= b)
        keys = np.stack((found["anchor"][rows], core[begin[rows] + lead[rows] - reach]))
        _, inverse, counts = np.unique(keys, axis=1, return_inverse=True, return_counts=True)
        rows = rows[counts[inverse.ravel()] > 1]
        low[rows], high[rows] = np.minimum(low[rows], a[rows]), np.maximum(high[rows], b[rows])
    rows = np.flatnonzero(high >= 0)
    if not len(rows):
        return (np.empty(0, np.int64),) * 4
    parts = [texts[row][a:b + length] for row, a, b in zip(rows.tolist(), low[rows].tolist(), high[rows].tolist())]
    joined = BREAK.join(parts) + BREAK
    many = high[rows] - low[rows] + 1
    offset = np.concatenate(([0], np.cumsum(many + length)[:-1]))
    # For each string that counts: its document and its start there.
    own = np.repeat(np.arange(len(rows)), many)
    inner = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
    string = np.full(len(joined), -1)
    string[offset[own] + inner] = np.arange(len(own))
    doc = found["doc"][rows][own]
    start = (found["start"][rows] + low[rows])[own] + inner
    order = np.array(suffix_order(joined), np.int64)
    order = order[string[order] >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length)
    fresh = np.ones(len(order), bool)
    for a in range(1, len(order), 1 << 16):
        b = min(a + (1 << 16), len(order))
        fresh[a:b] = (windows[order[a:b]] != windows[order[a - 1:b - 1]]).any(axis=1)
    kind = np.cumsum(fresh)
    at = string[order]
    sort = np.lexsort((start[at], doc[at], kind))
    at, kind = at[sort], kind[sort]
    first = at[np.searchsorted(kind, kind)]
    later = (doc[at] != doc[first]) | (start[at] != start[first])
    return doc[at[later]], start[at[later]], doc[first[later]], start[first[later]]


def batch_of(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _kept(raw: bytes, spans: np.ndarray) -> bytes:
    ends = [0, *spans["end"].tolist()]
    return b"".join(raw[a:b] for a, b in zip(ends, [*spans["start"].tolist(), len(raw)]))


def texts_of(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """doc, text and the carried columns, without nulls in the first two."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.struct(*[F.col(name) for name in carried or []] or [F.lit(0).alias("_")]).alias("rest"))


def repeat_spans(texts: DataFrame, length: int, gram: int, short: bool = False, traced: bool = False) -> DataFrame:
    """Where strings of ``length`` bytes stand that also start earlier: doc and a list of packed spans.

    ``short`` adds shorter texts that equal an earlier one as a whole, and
    ``traced`` says for each span where an earlier copy of its beginning stands.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repeated(found, kind, leader):
        again, first = found[kind == 1], leader[kind == 1]
        return spans_by_doc(again["doc"], again["start"], ends_of(again, length), *[first["doc"], first["start"]] * traced)

    def anchor(batches):
        """Deal passages out by anchor; those that repeat within the batch are settled here."""
        names, types = ["part", "doc", "passages", "spans"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        for batch in batches:
            raws = [text.encode("utf-8", "surrogatepass") for text in batch.column(1).to_pylist()]
            found = [short_text(doc, raw) if short and 0 < len(raw) < length else passages(doc, raw, length, gram)
                     for doc, raw in zip(batch.column(0).to_pylist(), raws)]
            if not sum(map(len, found)):
                continue
            found, kind, leader = first_of_equal(np.concatenate(found))
            rows = [(doc % parts, doc, None, spans) for doc, spans in repeated(found, kind, leader)]
            found = found[kind == 0]
            part = (found["anchor"] % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows += [(i, None, found[order[a:b]].tobytes(), None) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield batch_of(rows, names, types)

    def settle(batches):
        """Merge equal passages; ask for the text of those that differ under one anchor."""
        names, types = ["doc", "passages", "spans"], [pa.int64(), pa.binary(), pa.binary()]
        held = []
        for batch in batches:
            known = [(doc, None, spans) for doc, spans in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())
                     if spans is not None]
            if known:
                yield batch_of(known, names, types)
            held += [np.frombuffer(x, PASSAGE) for x in batch.column(2).to_pylist() if x is not None]
        if not held:
            return
        found, kind, leader = first_of_equal(np.concatenate(held))
        rows = [(doc, None, spans) for doc, spans in repeated(found, kind, leader)]
        found = found[(kind == 0) & (found["strings"] > 0)]
        same = found["anchor"][1:] == found["anchor"][:-1]
        mixed = found[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        mixed = mixed[np.argsort(mixed["doc"], kind="stable")]
        cuts = np.flatnonzero(np.concatenate(([True], mixed["doc"][1:] != mixed["doc"][:-1]))) if len(mixed) else []
        rows += [(int(mixed["doc"][a]), mixed[a:b].tobytes(), None) for a, b in zip(cuts, [*cuts[1:], len(mixed)])]
        for at in range(0, len(rows), 20_000):
            yield batch_of(rows[at:at + 20_000], names, types)

    def fetch(batches):
        for batch in batches:
            for text, lists in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw = text.encode("utf-8", "surrogatepass")
                found = np.frombuffer(b"".join(lists), PASSAGE)
                cut = [raw[a:a + n + length - 1] for a, n in zip(found["start"].tolist(), found["strings"].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"].astype(np.int64)), pa.array([found[i:i + 1].tobytes() for i in range(len(found))]),
                     pa.array(cut, pa.binary())], names=["anchor", "passage", "raw"])

    def sort(batches):
        names, types = ["doc", "spans"], [pa.int64(), pa.binary()]

        def solve(heads, raws):
            doc, start, *first = repeated_strings(np.frombuffer(b"".join(heads), PASSAGE), raws, length, gram)
            return batch_of(list(spans_by_doc(doc, start, start + length, *first * traced)), names, types) if len(doc) else None

        heads, raws, held, last = [], [], 0, None
        for batch in batches:
            for key, head, raw in zip(*(column.to_pylist() for column in batch.columns)):
                if held > BLOCK_BYTES and key != last:
                    if out := solve(heads, raws):
                        yield out
                    heads, raws, held = [], [], 0
                heads.append(head)
                raws.append(raw)
                held, last = held + len(raw), key
        if heads and (out := solve(heads, raws)):
            yield out

    dealt = texts.select("doc", "text").mapInArrow(anchor, "part int, doc long, passages binary, spans binary").repartitionById(parts, F.col("part"))
    found = cut_lineage(dealt.mapInArrow(settle, "doc long, passages binary, spans binary"))
    asked = found.where("passages is not null").groupBy("doc").agg(F.collect_list("passages").alias("passages"))
    fetched = (texts.join(asked, "doc").select("text", "passages", "rest")
               .mapInArrow(fetch, "anchor long, passage binary, raw binary"))
    sorted_out = (fetched.repartition(parts, "anchor").sortWithinPartitions("anchor")
                  .mapInArrow(sort, "doc long, spans binary"))
    return (found.where("spans is not null").select("doc", "spans").unionByName(sorted_out)
            .groupBy("doc").agg(F.collect_list("spans").alias("spans")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, with_text: bool = False,
                   carried: list[str] | None = None, short: bool = False) -> DataFrame:
    """Remove all bytes covered by a string of ``length`` bytes that also starts earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes; ``with_text`` adds the remaining text,
    without characters that lost some of their bytes, and ``carried`` names other
    columns to pass along. With ``short``, a shorter text goes as well if an
    earlier one equals it as a whole. Null texts are empty, a null id sorts first.
    Rows that share an id should not occur: they do not remove each other's
    strings at equal places, and each loses what the id loses.
    """
    texts = texts_of(docs, carried)
    spans = repeat_spans(texts, length, gram, short)

    def finish(batches):
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "rest"]
        types = [pa.int64()] * 4 + [pa.string()] * 2
        for batch in batches:
            rows = []
            for doc, text, lists in zip(*(column.to_pylist() for column in batch.columns[:3])):
                raw = text.encode("utf-8", "surrogatepass")
                spans = np.sort(np.frombuffer(b"".join(lists or []), SPAN), order="start")
                spans = merged(spans["start"], np.minimum(spans["end"], len(raw)))
                kept = _kept(raw, spans)
                rows.append((None if doc == NO_ID else doc, len(raw), len(raw) - len(kept), len(spans),
                             hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if with_text else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] + [batch.column(3)],
                                                 names=names)

    out = (texts.join(spans, "doc", "left").select("doc", "text", "spans", "rest")
           .mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                               f"text string, rest {texts.schema['rest'].dataType.simpleString()}"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["text"] * with_text,
                      *[F.col("rest")[name].alias(name) for name in carried or []])
