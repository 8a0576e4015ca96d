"""Corpus operators against plain Python on small tables that the tests make up."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logspend.llm import chunks, fingerprints, language, mixing, packing, sharding, topk, warc
from logspend.llm.rolling import minimizers, substring_hashes, window_minima

DOCS = "doc_id long, text string, lang string, source string, n_chars long, start long, size string"
PASSAGE = " ".join(f"passage{i}word" for i in range(60))


def made_up_texts():
    """Made-up texts: null, empty, blank, short, repeated, long, and with a shared passage."""
    rng = np.random.default_rng(3)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 9))) for _ in range(400)]
    said = lambda n: " ".join(rng.choice(words, n))
    return [None, "", " \n", "a", "çé ünï", "two words", said(40), said(300) + " " + PASSAGE + " " + said(50),
            said(20) + " " + PASSAGE, said(5000), "x" * 5000, "same again", "same again", "same again",
            *[said(int(n)) for n in rng.integers(1, 200, 60)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", None, 1, "clash")
            for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


def test_hashes_and_windows():
    data = np.frombuffer(b"abcabcabc" * 9, np.uint8)
    for length in (1, 2, 5, 8, 13):
        hashes = substring_hashes(data, length)
        same = {}
        for i, value in enumerate(hashes.tolist()):
            assert same.setdefault(data[i:i + length].tobytes(), value) == value
        assert len(set(same.values())) == len(same)
    values = np.random.default_rng(1).integers(0, 5, 200).astype(np.uint32)
    for window in (1, 2, 7, 64):
        expected = [max(range(i, i + window), key=lambda j: (-int(values[j]), j)) for i in range(201 - window)]
        assert window_minima(values, window).tolist() == expected


def test_minimizers_do_not_depend_on_slabs(monkeypatch):
    data = np.random.default_rng(2).integers(97, 101, 3000).astype(np.uint8)
    whole = minimizers(data, 6, 20)
    monkeypatch.setattr("logspend.llm.rolling.SLAB", 64)
    for one, other in zip(whole, minimizers(data, 6, 20)):
        assert one.tolist() == other.tolist()


def test_winnowing_finds_every_long_match():
    shared = "the stretch that both of these texts hold, which is long enough to be found for sure"
    left, right = winnow_places("before it " + shared), winnow_places(shared + " and after it")
    assert set(left) & set(right)


def winnow_places(text):
    hashes, _ = fingerprints.winnow(text, 24, 48)
    return hashes.tolist()


def test_fingerprints(docs, empty):
    texts = texts_of(docs)
    found = {row["doc_id"]: row for row in fingerprints.compare_with_successor(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for i, key in enumerate(order):
        after = texts[order[(i + 1) % len(order)]]
        text, half = texts[key], len(texts[key]) // 2
        edited = text[:len(text) - half] + after[:half]
        row = found[key]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other = fingerprints.winnow(text)[0], fingerprints.winnow(edited)[0]
        assert row["fingerprint"] == fingerprints.as_text(own)
        assert row["near_edited"] == pytest.approx(fingerprints.likeness(own, other))
        assert row["positions"] == fingerprints.winnow(text)[1].tolist()
        assert row["near_next"] == pytest.approx(fingerprints.likeness(own, fingerprints.winnow(after)[0]))
    assert fingerprints.compare_with_successor(empty).count() == 0
    assert fingerprints.fingerprints(docs).count() == len(texts)


def test_winnowing_equals_a_plain_search():
    """Of every window of grams the smallest hash is kept, the rightmost if several tie, and nothing else."""
    rng = np.random.default_rng(7)
    for size in (13, 40, 300):
        text = "".join(rng.choice(list("ab é"), size))
        raw = text.encode()
        hashes = [int(substring_hashes(np.frombuffer(raw[i:i + 12], np.uint8), 12)[0]) >> 32 for i in range(len(raw) - 11)]
        window = min(24, len(hashes))
        kept = {max(range(i, i + window), key=lambda at: (-hashes[at], at)) for i in range(len(hashes) - window + 1)}
        found, places = fingerprints.winnow(text)
        assert places.tolist() == sorted(kept) and found.tolist() == [hashes[at] for at in sorted(kept)]


def test_half_of_a_short_text_is_recognised():
    rng = np.random.default_rng(8)
    said = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    for size in (70, 80, 120):
        for _ in range(200):
            text = said(size)
            assert fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(text[:size - size // 2] + said(size // 2))[0]) > 0


def test_fractions_and_numbers_are_no_letters():
    model = language.LanguageModel(("en",), np.zeros((language.BUCKETS, 1), np.float32), 1.0, 0.0)
    assert [model.predict(text)[0] for text in ("½ ² ①", "12 %", "½ a")] == ["und", "und", "en"]


def test_one_document_follows_itself(spark):
    alone = spark.createDataFrame([(None, "only one", None, None, None, 1, "")], DOCS)
    row = fingerprints.compare_with_successor(alone).first()
    assert row["doc_id"] is None and row["near_next"] == 1.0


def test_sharding(docs, empty, spark):
    rows = sharding.assign_shards(docs, 7).collect()
    texts = texts_of(docs)
    assert Counter(row["doc_id"] for row in rows) == Counter(list(texts))
    slots = defaultdict(list)
    for row in rows:
        raw = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        slots[row["shard"]].append(row["slot"])
    sizes = [len(slots[shard]) for shard in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, sharding.assign_shards(docs.repartition(3), 7).collect()))
    assert sharding.assign_shards(empty, 7).count() == 0
    copies = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("copy").alias("text"))
    assert {row["n"] for row in sharding.assign_shards(copies, 24).groupBy("shard").agg(
        F.count("*").alias("n")).collect()} == {20, 21}


def test_growing_a_ring_moves_few_rows():
    arcs = {arc: 10 for arc in range(10 * sharding.POINTS)}
    places = sharding.ring(10)[0]
    before = dict(zip(places.tolist(), sharding.ring(10)[1]))
    grown = dict(zip(*map(list, (sharding.ring(11)[0].tolist(), sharding.ring(11)[1]))))
    assert all(grown[place] == shard for place, shard in before.items())
    dealt = sharding.fill(sharding.ring(10)[1], arcs, 10)
    assert sum(end - start for _, start, end, _, _ in dealt) == sum(arcs.values())


def test_written_shards(docs, scratch, spark):
    unique = docs.dropDuplicates(["doc_id"])
    sharding.write_shards(unique, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == unique.count() and back.select("shard").distinct().count() == 4


def test_archives(spark, scratch):
    pages = [(1, "http://a/", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b/\n", "<p>same</p>"), (4, "u", None),
             (5, "u", ""), (6, "u", "Länge\r\n\r\n" * 9000), (7, "u", "WARC/1.1\r\n\r\n"), (None, "u", "<p>same</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = {row["page_id"]: row for row in warc.archive_pages(table, scratch).collect()}
    assert len(rows) == len(pages)
    holder = {1: 9, 2: 9, 4: 5}
    for page_id, _, html in pages:
        raw, row = (html or "").encode(), rows[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), warc.digest_of(raw))
        assert (row["record_type"], row["refers_to"]) == (("revisit", holder[page_id]) if page_id in holder else ("response", None))
        assert row["html"] == (None if page_id in holder else html or "")
    first = next(name for name in os.listdir(scratch) if name.endswith(".zst"))
    with open(f"{scratch}/{first}", "rb") as file:
        assert file.read(4) == bytes.fromhex("5d2a4d18")
    assert warc.archive_pages(table.limit(0), scratch).count() == 0


def shared_out(sizes, weights, budget, most):
    """Targets by sharing out again and again until no source is above its cap."""
    targets, free = {}, dict(weights)
    while free:
        level = (budget - sum(targets.values())) / sum(free.values())
        over = [s for s in free if level * free[s] > most * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in free.items()}
        for s in over:
            targets[s] = most * sizes[s]
            del free[s]
    return targets


def test_mixing(docs, empty, spark):
    quality = spark.createDataFrame([(30, 1), (33, 0), (30, 1)], "doc_id long, quality int")
    rows = mixing.mix(docs, mixing.word_count(F.col("text")), quality).collect()
    source = {row["doc_id"]: row["source"] for row in docs.collect()}
    texts = texts_of(docs)
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]]))
        assert 0 <= row["taken"] <= 2 * row["size"]
        own = source[row["doc_id"]]
        sizes[own] += row["size"]
        taken[own] += row["taken"]
        targets[own] = row["target"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    expected = shared_out(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for name in names:
        assert targets[name] == pytest.approx(expected[name])
        assert abs(taken[name] - targets[name]) <= 1
    again = mixing.mix(docs.repartition(2), mixing.word_count(F.col("text")), quality).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert mixing.mix(empty, mixing.word_count(F.col("text"))).count() == 0


def test_search(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 0.2, 40).tolist() for i in range(700)}
    vectors |= {i: vectors[1] for i in range(700, 760)} | {760: [0.5, float("nan")], 761: None, 762: [1.0, None], 763: [0.25], 764: []}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for row in topk.top_k(table, table.where("vec_id % 20 = 0")).collect():
        found[row["query_id"]][row["rank"]] = (row["vec_id"], row["score"])
    whole = {i: np.pad(np.floor(np.array(v) * 64), (0, 40 - len(v))) for i, v in vectors.items() if i not in (760, 761, 762)}
    ids = np.array(list(whole))
    values = np.array(list(whole.values()))
    assert set(found) == {i for i in whole if i % 20 == 0}
    for query, best in found.items():
        scores = values @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert [best[rank] for rank in range(1, 21)] == [(ids[i], scores[i]) for i in order]
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_repeated_queries_count_once(spark):
    rng = np.random.default_rng(12)
    table = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(60)], "vec_id long, embedding array<double>")
    asked = table.where("vec_id < 3")
    once, twice = (sorted(map(tuple, topk.top_k(table, queries).collect())) for queries in (asked, asked.unionByName(asked)))
    assert once == twice and len({row[2] for row in once if row[0] == 0}) == topk.TOP


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = {key: [*exact.encode(text, add_special_tokens=False).ids, 0] for key, text in texts_of(docs).items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs).collect():
        own = ids[row["doc_id"]]
        piece = np.array(own[row["start"]:row["start"] + row["length"]], "<u4")
        assert (len(piece), zlib.crc32(piece.tobytes()), len(own)) == (row["length"], row["ids_crc32"], row["doc_tokens"])
        pieces[row["doc_id"]].append((row["start"], row["length"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts, total in [(pieces[key], len(own)) for key, own in ids.items()] + [(own, None) for own in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total else at <= 1024
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("text", ["a  b\n\n c ", "it's 12x3 don't", "<|endoftext|> end", "日本 é x", "\t\r\n", "🙂🙂 ok"])
def test_fast_encoder_gives_the_ids_of_the_tokenizer(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    assert packing.encoder(path)(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_patterns_hold_the_histogram():
    histogram = {length: 1 + length % 7 for length in range(1, 1025)}
    patterns = packing.packing_patterns(histogram)
    held = Counter()
    for count, pattern in patterns:
        assert sum(length * each for length, each in pattern.items()) <= 1024
        held.update({length: count * each for length, each in pattern.items()})
    assert held == Counter(histogram)
    used = sum(length * n for length, n in histogram.items())
    assert used / (1024 * sum(count for count, _ in patterns)) > 0.97


def test_language_model(spark):
    """Two made-up languages with letters of their own, and unlabelled rows."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        letters = "aeiounst" if i % 2 else "äöklmrvz"
        text = " ".join("".join(rng.choice(list(letters), 5)) for _ in range(rng.integers(5, 60)))
        rows.append((i, text, None if i % 9 == 0 else ("one", "two")[i % 2 == 0]))
    rows += [(1000, None, "one"), (1001, "", None), (1002, "12 34 %%", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table, F.col("doc_id") < 200)
    found = {row["doc_id"]: row for row in language.identify(table, model).collect()}
    right = [found[i]["lang_pred"] == ("one", "two")[i % 2 == 0] for i in range(200, 400)]
    assert len(found) == len(rows) and sum(right) / len(right) > 0.97
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] for i in (1000, 1001, 1002))
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert language.keep_identified(table, model).count() == sum(not row["rejected"] for row in found.values())
    untaught = language.fit(table.limit(0), F.lit(True))
    assert {row["lang_pred"] for row in language.identify(table, untaught).collect()} == {"und"}


def test_chunks_cover_the_text_and_survive_insertions():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 123, 20_000).astype(np.uint8)

    def cut(raw):
        own = chunks.cut_points(raw)
        return {raw[a:b].tobytes() for a, b in zip([0, *own[:-1]], own)}

    ends = chunks.cut_points(data)
    assert ends[-1] == len(data) and max(np.diff([0, *ends])) <= chunks.MOST
    moved = np.concatenate((data[:500], rng.integers(97, 123, 7).astype(np.uint8), data[500:]))
    assert len(cut(data) - cut(moved)) < 8
    assert chunks.cut_points(data[:0]) == []


def test_repeated_passages(docs, empty):
    found = chunks.repeated_passages(docs).collect()
    texts = texts_of(docs)
    by_doc = {row["doc_id"]: row for row in found if row["first_doc_id"] != row["doc_id"]}
    assert set(by_doc) == {24, 36, 39}
    assert all((by_doc[key]["first_doc_id"], by_doc[key]["length"]) == (33, len("same again")) for key in (36, 39))
    row, raw = by_doc[24], texts[24].encode()
    assert row["first_doc_id"] == 21 and raw[row["start"]:row["start"] + row["length"]] in texts[21].encode()
    assert {row["doc_id"] for row in found} <= {24, 30, 36, 39}
    assert chunks.repeated_passages(empty).count() == 0
