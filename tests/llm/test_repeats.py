"""Exact removal of repeated strings against brute force, on texts that the tests make up."""

import hashlib

import numpy as np
import pytest

from logspend.llm import chunks, repeats
from logspend.llm.suffix_array import suffix_order


def brute_force(texts, length):
    seen, out = set(), {}
    for key in sorted(texts, key=lambda k: (k is not None, k)):
        raw = (texts[key] or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - length + 1):
            string = raw[at:at + length]
            if string in seen:
                gone[at:at + length] = True
            seen.add(string)
        kept = bytes(b for b, x in zip(raw, gone) if not x)
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(raw) else 0
        out[key] = (len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_suffix_order():
    rng = np.random.default_rng(1)
    for _ in range(500):
        symbols = rng.integers(0, rng.integers(1, 6), rng.integers(0, 40)).tolist()
        assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda at: symbols[at:])
    text = b"a stretch of bytes, " * 30
    assert suffix_order(text) == sorted(range(len(text)), key=lambda at: text[at:])


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with edited copies, shared passages, loops, and odd rows."""
    rng = np.random.default_rng(2)
    said = lambda n: " ".join("".join(chr(c) for c in rng.integers(97, 110, rng.integers(1, 9))) for _ in range(n))
    base, shared = said(300), said(40)
    out = {100 + i: said(int(rng.integers(1, 80))) for i in range(40)}
    out |= {200 + i: base[:200 + 31 * i] + "é" * (i % 3) + base[200 + 31 * i:] for i in range(25)}
    out |= {300 + i: said(12) + shared[i:] + said(9) for i in range(20)}
    out |= {0: None, 1: "", 2: "ab" * 400, 3: "x" * 99, 4: "x" * 100, 5: "x" * 101, 6: "ab" * 40, None: base, 7: base, 8: base}
    return out


@pytest.mark.parametrize("length, gram", [(100, 32), (40, 10)])
def test_remove_repeats(spark, texts, length, gram):
    docs = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], "doc_id long, text string, doc string")
    rows = repeats.remove_repeats(docs.repartition(6), length, gram, with_text=True).collect()
    expected = brute_force(texts, length)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == expected[row["doc_id"]], row["doc_id"]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_small_blocks_and_slabs(spark, texts, monkeypatch):
    docs = list(texts.items())
    found = np.concatenate([repeats.passages(i, (t or "").encode(), 100, 32) for i, (_, t) in enumerate(docs)])
    monkeypatch.setattr("logspend.llm.rolling.SLAB", 37)
    again = np.concatenate([repeats.passages(i, (t or "").encode(), 100, 32) for i, (_, t) in enumerate(docs)])
    assert found.tobytes() == again.tobytes()


def test_rows_that_share_an_id(spark):
    text = "the very same row stands twice in this table, which ought not to happen but must not fail either " * 2
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    rows = {(row["doc_id"], row["n_removed"] > 0) for row in repeats.remove_repeats(docs).collect()}
    assert (2, True) in rows and len(rows) == 2


def test_different_lines_around_one_anchor_stay(spark):
    """Two made-up lines that differ in their number only, and whose digests agree in their last 32 bits."""
    rest = " is the number of this made-up line, and all of the words behind it are the same in each of them"[:92]
    docs = spark.createDataFrame([(n, f"{n:08d}{rest}") for n in (47242, 148242)], "doc_id long, text string")
    assert [row["n_removed"] for row in repeats.remove_repeats(docs).collect()] == [0, 0]


def passages_by_hand(raws, least):
    """Maximal runs of bytes that strings seen earlier cover, and short texts seen earlier as a whole."""
    seen, out = set(), set()
    for key, raw in raws.items():
        gone = np.zeros(len(raw) + 2, np.int8)
        size = least if len(raw) >= least else max(len(raw), 1)
        for at in range(len(raw) - size + 1):
            string = (raw[at:at + size], size < least)
            if string in seen:
                gone[at + 1:at + size + 1] = 1
            seen.add(string)
        edges = np.flatnonzero(np.diff(gone)).tolist()
        out |= {(key, a, b - a) for a, b in zip(edges[::2], edges[1::2])}
    return out


@pytest.mark.parametrize("least", [160, 60, 300])
def test_passages_against_every_string(spark, texts, least):
    """Every byte found repeats, and chunks find nearly all bytes that do. Passages of 60 bytes are below their reach."""
    raws = {key: (texts[key] or "").encode() for key in sorted(texts, key=lambda k: (k is not None, k))}
    place = {key: at for at, key in enumerate(raws)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    found = chunks.repeated_passages(docs, least).collect()
    covered = lambda spans: {(key, at) for key, start, length in spans for at in range(start, start + length)}
    ours = covered((row["doc_id"], row["start"], row["length"]) for row in found)
    theirs = covered(passages_by_hand(raws, least))
    assert ours <= theirs
    assert len(ours) >= (0.9 if least >= 160 else 0.8) * len(theirs)
    for row in found:
        size = min(row["length"], least)
        first = raws[row["first_doc_id"]][row["first_start"]:][:size]
        assert first == raws[row["doc_id"]][row["start"]:][:size]
        assert (place[row["first_doc_id"]], row["first_start"]) < (place[row["doc_id"]], row["start"])


def test_long_passages_are_found_to_their_exact_ends(spark):
    """Made-up texts; each shares one passage of 300 bytes or more with an earlier one, at another place."""
    rng = np.random.default_rng(12)
    said = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    rows, want = [], set()
    for i in range(0, 120, 2):
        passage, before, size = said(300 + i), said(int(rng.integers(1, 500))), 300 + i
        rows += [(i, said(int(rng.integers(1, 500))) + "<" + passage + ">" + said(90)), (i + 1, before + "(" + passage + ")" + said(40))]
        want.add((i + 1, len(before) + 1, size, i, rows[-2][1].index(passage)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {tuple(row)[:5] for row in chunks.repeated_passages(docs).collect()}
    assert found == want


def test_texts_without_their_passages(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    left = {row["doc_id"]: row for row in chunks.remove_passages(docs).collect()}
    cut = {key: bytearray((text or "").encode()) for key, text in texts.items()}
    found = chunks.repeated_passages(docs).collect()
    for row in sorted(found, key=lambda row: -row["start"]):
        del cut[row["doc_id"]][row["start"]:row["start"] + row["length"]]
    assert {key: row["text"] for key, row in left.items()} == {key: raw.decode("utf-8", "ignore") for key, raw in cut.items()}
    assert {key: row["n_kept"] for key, row in left.items()} == {key: len(raw) for key, raw in cut.items()}
    assert found and all((row["n_kept"], row["n_removed"]) == left[row["doc_id"]][2:] for row in found)
