"""Searches over archive files: equal to a plain search, and few files are opened."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logspend.sources import archive as AR
from logspend.sources import search_index as X


def write(spark, root, rows):
    AR.write_archive(spark.createDataFrame([(datetime(2026, 6, 10) + timedelta(hours=hour), raw) for hour, raw in rows], "hour timestamp, raw string"), root)


def test_searches_equal_a_plain_search_and_open_few_files(spark, scratch):
    rng = random.Random(2)
    lines = [(rng.randrange(20), "".join(rng.choices("abcdefgh %_é日\r", k=rng.randint(0, 60)))) for _ in range(1500)]
    root = f"{scratch}/archive"
    write(spark, root, lines[:1000] + [(7, "only here: needle-42"), (7, "needle-42 needle-42")])
    assert X.index_archive(spark, root) == AR.catalogue(spark, root).count()
    assert X.index_archive(spark, root) == 0
    table = lambda terms: spark.createDataFrame([(term,) for term in terms], "term string")
    rare = X.files_for(spark, root, table(["needle-42", "nowhere at all", None, ""]))
    assert [row["hour"].hour for row in rare.collect()] == [7]

    write(spark, root, lines[1000:])  # not indexed yet, but found all the same
    terms = ["needle-42", "abc", "é日", "%_", "日", "a", "e\r", "zzz", "h% ", "", None, "abc"]
    for indexed in (False, True):
        if indexed:
            assert 0 < X.index_archive(spark, root) < AR.catalogue(spark, root).count()
        for chosen in (terms, [term for term in terms if term and len(term.encode()) >= 3]):
            held = {}
            for row in AR.read_archive(spark, root).orderBy("path", "line_no").collect():
                for term in {term for term in chosen if term and term in row["raw"]}:
                    count, first = held.get((term, row["path"]), (0, row["line_no"]))
                    held[term, row["path"]] = (count + 1, first)
            found = X.find_in_archive(spark, root, table(chosen)).collect()
            assert {(r["term"], r["path"]): (r["lines"], r["first_line"]) for r in found} == held and len(found) == len(held)
    assert [row["hour"].hour for row in X.files_for(spark, root, table(["needle-42"])).collect()] == [7]


def test_an_empty_archive_holds_nothing(spark, scratch):
    assert X.index_archive(spark, f"{scratch}/none") == 0
    assert X.find_in_archive(spark, f"{scratch}/none", spark.range(1).select(F.lit("text").alias("term"))).isEmpty()
