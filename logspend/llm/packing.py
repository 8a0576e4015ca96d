"""Packing tokenized documents into sequences of fixed length with little padding.

Documents are cut into full sequences and one shorter rest. The rests are packed
by their length histogram, longest first: documents of one length go into the
packs that are shortest so far, so the work depends on the number of different
lengths and not on the number of documents. The result is a short list of
packing patterns with counts. Documents then join the patterns by their rank
among those of their length.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspend.config import cut_lineage
from logspend.llm.ranks import hash_unit, running_total

CAPACITY = 1024
TOKENIZER = "byte_bpe_50k.json"
END = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(path: str):
    """Function from a text to its token ids, for a byte-level BPE file of ``tokenizers``.

    The same vocabulary runs in ``tiktoken``, which gives the same ids several
    times faster. Texts that spell out a special token go through
    ``tokenizers`` itself, which gives such a token its own id.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = [token["content"] for token in spec["added_tokens"]]
    # Byte-level vocabularies write each byte as one printable character.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    ranks = {bytes(letters[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special):
            return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text).astype("<u4")

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents, end each with id 0, and cut them into pieces of at most ``capacity``.

    One row per piece: doc_id, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers) and doc_tokens, the length of the whole document.
    """
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(END)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((key, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"))


def packing_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns (count, {length: pieces of it in one pack}) that hold the whole histogram.

    Lengths are placed longest first, each piece into the pack filled least so
    far that has room for it.
    """
    open_packs: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(open_packs, default=0)
            if room < length:
                open_packs.setdefault(capacity - length, []).append((left, {length: 1}))
                break
            count, pattern = open_packs[room].pop()
            used = min(left, count)
            if used < count:
                open_packs[room].append((count - used, pattern))
            if not open_packs[room]:
                del open_packs[room]
            grown = pattern | {length: pattern.get(length, 0) + 1}
            open_packs.setdefault(room - length, []).append((used, grown))
            left -= used
    return [pack for packs in open_packs.values() for pack in packs]


def placements(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go by their rank among those of their length.

    Rows are (length, first rank, end rank, first sequence, pieces of this
    length in one sequence, offset of the first of them).
    """
    rows, ranks, sequence = [], {}, 0
    for count, pattern in patterns:
        offset = 0
        for length, each in pattern.items():
            first = ranks.get(length, 0)
            ranks[length] = first + count * each
            rows.append((length, first, ranks[length], sequence, each, offset))
            offset += length * each
        sequence += count
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and its offset there; other columns stay.

    ``pieces`` needs doc_id, start and length (1 to ``capacity``). Repeated rows
    are packed one by one. The driver sees one count per length; the patterns
    sent to the executors are at most a few thousand rows at any input size.
    """
    extra = [name for name in pieces.columns if name not in ("doc_id", "start", "length")]
    pieces = cut_lineage(pieces.withColumn("_unit", hash_unit("doc_id", "start")))
    histogram = {row["length"]: row["n"] for row in
                 pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed = pieces.sparkSession.createDataFrame(
        placements(packing_patterns(histogram, capacity)),
        "length long, first long, end long, sequence0 long, each long, offset0 long")
    ranked = running_total(pieces, "length", "_unit", ["doc_id", "start", *extra], name="rank")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    step = F.col("rank") - F.col("first")
    return (ranked.alias("p").join(F.broadcast(placed).alias("q"),
                                   (F.col("p.length") == F.col("q.length")) & inside)
            .select("doc_id", "start", "p.length", *extra,
                    (F.col("sequence0") + F.floor(step / F.col("each"))).alias("sequence_id"),
                    (F.col("offset0") + step % F.col("each") * F.col("p.length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece.

    ``tokenizer`` is the path of the vocabulary file on every executor; by
    default it lies in the folder that TOKENIZER_DIR names. A null text is an
    empty document of one token.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(docs, path, capacity), capacity)
