"""Near-duplicate groups against brute force, on texts that the tests make up."""

import numpy as np
import pytest

from logspend.llm import neardup
from logspend.llm.components import components


def shingles(text, words=5):
    parts = (text or "").encode().lower().split()
    if not parts:
        return set()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))}


def brute_force(texts):
    sets = {key: shingles(text) for key, text in texts.items()}
    group, links = {key: key for key in texts}, dict.fromkeys(texts, 0)
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group |= {key: new for key, own in group.items() if own == old}
    least = {own: min(key for key in group if group[key] == own) for own in set(group.values())}
    return {key: (len(sets[key]), least[group[key]], links[key]) for key in texts}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a chain of edits, edited copies, a common passage, short and odd ones."""
    rng = np.random.default_rng(6)
    words = ["w" + str(i) for i in range(3000)]
    said = lambda n: rng.choice(words, n).tolist()
    common, base, out = said(30), said(120), {}
    for i in range(60):
        copy = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 7)):
            copy[at] = "new" + str(rng.integers(1000))
        out[100 + i] = " ".join(copy)
    chain = said(100)
    for i in range(30):
        chain = chain[3:] + said(3)
        out[400 - i] = " ".join(chain)
    out |= {500 + i: " ".join(said(8) + common + said(int(rng.integers(1, 60)))) for i in range(40)}
    out |= {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One\tTWO ", 5: "one two three", 6: "É é é é é x", 7: "é é é é é x",
            8: " ".join(base), 9: " ".join(base).upper() + "\n", 10: "a a a a a a a a", 11: "a a a a a", 12: " ".join(said(3000))}
    return out


def test_slabs_do_not_change_shingles(texts, monkeypatch):
    whole = [neardup.shingle_set(text).tolist() for text in texts.values()]
    monkeypatch.setattr(neardup, "SLAB_WORDS", 16)
    assert [neardup.shingle_set(text).tolist() for text in texts.values()] == whole


@pytest.mark.parametrize("block", [4096, 7])
def test_near_duplicates(spark, texts, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", block)
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, size int").repartition(4)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"], row["n_links"]) for row in neardup.near_duplicates(docs).collect()}
    assert found == brute_force(texts)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (None, "alone")], "doc_id long, text string")
    found = sorted(map(tuple, neardup.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 1, 1, 2), (1, 1, 1, 2), (None, 1, 1, 2), (None, 0, None, 0), (None, 1, None, 0)], key=str)
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 7), (200, 201), (201, 202), (202, 200), (5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(51)} | {100: 0, 200: 200, 201: 200, 202: 200}
