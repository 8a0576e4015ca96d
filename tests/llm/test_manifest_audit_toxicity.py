"""The Merkle manifest, the filter audit and toxicity scores against plain Python on made-up rows."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from logspend.llm import filter_audit, merkle, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, part string, digest string, place long"


def made_up_docs():
    """Made-up rows: copies, repeated rows, missing ids, empty, long and alike beginnings, clashing columns."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    said = lambda n: " ".join(rng.choices(words, k=n))
    opening = said(900)
    texts = [None, "", " \n\t", "Só It IS", "a|b " * 300, said(9000), opening, opening + "x", opening + "y",
             opening + said(4), *[said(rng.randint(1, 400)) for _ in range(40)]]
    texts += rng.choices(texts, k=60) + [texts[5]] * 30
    rows = [(i * 7 % 1009, text, "en", rng.choice([None, "", "b", "ä", "s"]), i, "clash", "clash", 1)
            for i, text in enumerate(texts)]
    return rows + rows[:9] + [(None, texts[5], None, None, None, None, None, None)] * 3


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_manifest_equals_one_plain_tree(docs, rows, depth):
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat(F.lit("!"), "text")).otherwise(F.col("text"))
    found = merkle.verify(docs.select("doc_id", "source", merkle.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"),
                                      merkle.leaf_digest(F.col("doc_id"), changed).alias("present")), depth).collect()
    written = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for doc_id, text, _, source, *_ in rows:
        now = "!" + text if doc_id is not None and doc_id % 3 == 0 and text is not None else text
        groups.setdefault(source, []).append(
            ((doc_id is not None, doc_id), digest(written(doc_id), written(text)), digest(written(doc_id), written(now))))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for _, leaf, _ in sorted(groups[name])]) for name in order}
    top = levels([trees[name][-1][0] for name in order])
    want = Counter()
    for position, name in enumerate(order):
        for i, ((_, doc_id), leaf, now) in enumerate(sorted(groups[name])):
            proof = []
            for tree, at in ((trees[name], i), (top, position)):
                for level in tree[:-1]:
                    run = level[at - at % 3:at - at % 3 + 3]
                    beside = run[:at % 3], run[at % 3 + 1:]
                    proof += beside[0] + beside[1]
                    now = digest(*beside[0], now, *beside[1])
                    at //= 3
            root = top[-1][0]
            want[doc_id, leaf, trees[name][-1][0], root, digest(*proof), now, now == root] += 1
    assert Counter(map(tuple, found)) == want
    assert {row["verified"] for row in found} == {True, False}


def test_manifest_of_nothing_and_of_one_row(spark):
    rows = spark.createDataFrame([(1, None, "ab", "ab")], "doc_id long, source string, leaf string, present string")
    assert merkle.verify(rows.limit(0)).collect() == []
    only = merkle.verify(rows).first()
    assert (only["subroot"], only["root"], only["proof_sha256"], only["verified"]) == ("ab", "ab", digest(), True)


def test_trie_keeps_the_smallest_id_of_every_text():
    rng, trie, copies = random.Random(2), filter_audit.Trie(), []
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(400)]
    ids = rng.sample(range(1000), 400)
    for i, text in zip(ids, texts):
        copies += trie.add(text, (i, "p", 0, 1))
    smallest = {text: min(i for i, other in zip(ids, texts) if other == text) for text in texts}
    assert {text: document[0] for text, document in trie.survivors()} == smallest
    assert sorted(document[0] for document in copies) == sorted(set(ids) - set(smallest.values()))


def plain_failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text)}.items() if failed}


@pytest.mark.parametrize("slab", [1, 64 << 20])
def test_filter_audit_equals_applying_every_order(spark, docs, rows, slab):
    marks = [(i, i % 2, i % 5 // 4) for i in range(0, 700, 3)] + [(0, 1, 1), (None, 1, 1), (3, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = {(row["part"], row["filter_order"], row["step"]): tuple(row)[3:]
             for row in filter_audit.audit(docs, labels, slab).collect()}
    good, toxic = {i for i, q, _ in marks if q and i is not None}, {i for i, _, t in marks if t and i is not None}
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    parts = {}
    for doc_id, text, _, source, *_ in rows:
        failed = plain_failures(text or "")
        if doc_id is not None and smallest[text or ""] < doc_id:
            failed.add("E")
        parts.setdefault(source or "", []).append((doc_id, failed))
    assert len(found) == 600 * len(parts)
    for part, members in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            for letter in order:
                shapley[letter] += sum(next((x for x in order if x in failed), "") == letter for _, failed in members)
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order):
                removed = [doc_id for doc_id, failed in left if letter in failed]
                left = [(doc_id, failed) for doc_id, failed in left if letter not in failed]
                failing = sum(letter in failed for _, failed in members)
                done = sum(letter in failed and bool(failed & set(order[:step])) for _, failed in members)
                assert len(removed) + done == failing
                assert found[part, "".join(order), step + 1] == (
                    len(left), len(removed), done, sum(failed == {letter} for _, failed in members),
                    sum(i in good for i in removed), sum(i in toxic for i in removed), shapley[letter])


def test_common_beginnings_are_told_apart_by_longer_prefixes(spark):
    texts = spark.createDataFrame([("same beginning of all " + "z" * (i % 40),) for i in range(1200)], "text string")
    prefixes = {row["prefix"] for row in filter_audit.add_prefix(texts).distinct().collect()}
    assert len(prefixes) == 40
    assert filter_audit.add_prefix(texts.limit(900)).select("prefix").distinct().count() == 1


def test_filter_audit_of_nothing(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


@pytest.fixture(scope="module")
def marked_texts():
    """Made-up texts of two labels; those of label 1 hold one of a few made-up slurs every ten words or so."""
    rng = random.Random(8)
    parts = ["ba", "to", "ri", "ne", "sul", "mo", "ka", "pen", "dis", "el"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    slurs = ["grumblefax", "snorkwit", "blatherhog"]
    said = lambda label: " ".join(rng.choice(slurs) if label and rng.random() < 0.1 else word()
                                  for _ in range(rng.randint(40, 300)))
    return [(i, said(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]


def test_toxicity_of_unseen_texts(spark, marked_texts):
    docs = spark.createDataFrame([(i, text) for i, text, _ in marked_texts] + [(-1, None), (-2, ""), (None, "x" * 300_000)],
                                 "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, label) for i, _, label in marked_texts], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") % 4 != 1)
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(docs, model).collect()}
    assert len(scores) == 903 and all(0 <= score <= 1 for score in scores.values())
    assert scores[-1] == scores[-2] < 0.3
    unseen = [(scores[i], label) for i, _, label in marked_texts if i % 4 == 1]
    assert sum((score >= 0.3) == bool(label) for score, label in unseen) >= 0.95 * len(unseen)


def test_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert [row["score"] < 0.01 for row in toxicity.score(docs, toxicity.fit(docs, labels, F.lit(True))).collect()] == [True, True]
    assert toxicity.train([(1, "a text", 1.0)]).scorer()("any") > 0.99
    few = toxicity.train([(1, "a text", 1.0), (0, "other", 1.0)]).scorer()
    assert 0 <= few("a text") <= 1
