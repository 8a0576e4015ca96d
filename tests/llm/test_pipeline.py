"""The corpus pipeline on a small table that the test makes up, odd rows included."""

from pyspark.sql import functions as F
import numpy as np
import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(9)
    words = ["".join(chr(c) for c in rng.integers(97, 123, 6)) for _ in range(3000)]
    said = lambda n: " ".join(rng.choice(words, n))
    passage = said(60)
    texts = [said(int(rng.integers(30, 200))) for _ in range(150)]
    texts += [texts[0], texts[0] + " more", said(50) + " " + passage, said(50) + " " + passage, None, "", "12 %"]
    rows = [(i, text, "en" if i % 3 else None, ("a", "b", None)[i % 3], len(text or "")) for i, text in enumerate(texts)]
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[-1:] + rows[5:6], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for number, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert docs.columns == columns
            left.append({row["doc_id"]: row["text"] for row in docs.collect()})
    languages, groups, repeats, mix = left
    assert set(range(154)) == set(languages)
    assert set(languages) - set(groups) == {150, 151}
    assert set(repeats) == set(groups) and len(repeats[153]) < len(groups[153]) - 300
    assert set(mix) <= set(repeats)
    assert docs.where("start = 0").select("doc_id").distinct().count() == len(mix)


def test_run(spark, folder):
    assert pipeline.run(spark, folder).agg(F.max("offset")).first()[0] < 1024


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_are_kept(spark, folder, scratch):
    """Made-up rows: a repeat between two of them must not cut the others at the same places."""
    rng = np.random.default_rng(10)
    said = lambda n: " ".join("".join(chr(c) for c in rng.integers(97, 123, 6)) for _ in range(n))
    passage = said(40)
    texts = [said(80) + passage, said(60), passage + said(70), said(90), said(75)]
    rows = [(key, text, "en", "a", len(text)) for key, text in zip([None, None, None, 7, 7], texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for number, stage in enumerate((pipeline.one_of_each_group, pipeline.without_repeats, pipeline.mixed)):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        found = [(row["doc_id"], row["text"]) for row in docs.collect()]
        assert sorted({(key or 0) for key, _ in found}) == [0, 7]
        if number < 2:
            assert len(found) == 5 and sum(text in texts for _, text in found) == 5 - number
    whole = {text for _, text in found}
    assert len(whole) >= 4 and all(any(part in text for text in texts) for part in whole)
