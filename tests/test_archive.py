"""Archive jobs: SQL statements, the written archive, and requests against brute force."""

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from logspend.operators import metering as M
from logspend.plans import archive as AP
from logspend.sources import archive as AR
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (AP.scan_archive_range, AP.SCAN_ARCHIVE_RANGE_SQL),
    (AP.rehydrate_range, AP.REHYDRATE_RANGE_SQL),
    (AP.rehydrate_stats, AP.REHYDRATE_STATS_SQL),
    (AP.archive_cold_lines, AP.ARCHIVE_COLD_LINES_SQL),
    (AP.archive_round_trip, AP.ARCHIVE_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_match_one_by_one(spark, scale):
    folder = data_dir(scale)
    batch = {r["request_id"]: r for r in AP.rehydrate_requests_batch(spark, folder).collect()}
    for req in spark.read.parquet(f"{folder}/rehydrate_requests.parquet").collect():
        got = batch[req["request_id"]]
        try:
            want = AP.rehydrate_stats(spark, folder, req["start_ts"], req["end_ts"], req["grep"]).first()
        except AR.RangeError:
            assert got["ok"] is False and got["lines"] is None
            continue
        assert got["ok"] is True
        assert (got["lines"], got["bytes"], got["files"]) == (want["lines"], want["bytes"], want["files"])


@pytest.mark.parametrize("start,end,pattern", [
    ("yesterday", "2026-06-10T13:00:00Z", None),
    ("2026-06-10T14:00:00Z", "2026-06-10T13:00:00Z", None),
    ("2026-06-10T13:00:00Z", "2026-06-10T13:00:00Z", None),
    ("2026-06-10T12:00:00Z", "2026-06-10T13:00:00Z", "(unclosed"),
])
def test_bad_requests_raise(spark, start, end, pattern):
    with pytest.raises(AR.RangeError):
        AP.rehydrate_range(spark, data_dir("sf0.01"), start, end, pattern)


def test_archive_appends_and_prunes(spark, scratch):
    # Made-up cold lines in three hours; one has a carriage return inside, one is late.
    rows = [("2026-06-10 13:10:00", "a\rb"), ("2026-06-10 14:55:00", "{\"x\":1}"),
            ("2026-06-10 15:01:00", "c"), ("2026-06-10 09:00:00", "late line é")]
    df = spark.createDataFrame(rows, "t string, raw string").select(
        F.date_trunc("hour", F.to_timestamp("t")).alias("hour"), "raw")
    root = f"{scratch}/archive"
    AR.write_archive(df, root)
    AR.write_archive(df, root)
    back = AR.read_archive(spark, root)
    counts = {(r["raw"]): r["n"] for r in back.groupBy("raw").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a\rb": 2, "{\"x\":1}": 2, "c": 2, "late line é": 2}
    got = AR.rehydrate_folder(spark, root, "2026-06-10T14:05:00", "2026-06-10T15:00:00Z")
    assert sorted(r["raw"] for r in got.collect()) == ["{\"x\":1}", "{\"x\":1}"]
    # A made-up broken file in another hour: the range must not open it.
    os.makedirs(f"{root}/2026/06/10/20")
    with open(f"{root}/2026/06/10/20/broken.jsonl.gz", "wb") as file:
        file.write(b"not gzip")
    again = AR.rehydrate_folder(spark, root, "2026-06-10T14:05:00", "2026-06-10T15:00:00Z")
    assert again.count() == 2


def test_listing_of_a_written_archive_selects_its_lines(spark, scratch):
    # Made-up deliveries: an event over several lines, an event without a time, and one from another day.
    bodies = ['{\n  "ts": "2026-06-10T13:10:00Z",\n  "msg": "a"\n}', '{"msg":"b"}', '{"ts":"2026-06-09T01:00:00Z","msg":"c"}']
    payloads = spark.createDataFrame([(i, "cold", dt.datetime(2026, 6, 10, 13, 59), b) for i, b in enumerate(bodies)],
                                     "payload_id long, lane string, received_at timestamp, body string")
    root = f"{scratch}/archive"
    events = M.cold_event_hours(M.split_payloads(M.accept_payloads(payloads)))
    AR.write_archive(events, root, "first")
    AR.write_archive(events, root, "first")
    listing = AR.read_archive(spark, root)
    start, end = AR.TimeRange("2026-06-10T13:00:00Z", "2026-06-10T14:00:00Z").checked(spark)
    got = [json.loads(row["raw"])["msg"] for row in AR.select_listed(listing, start, end).collect()]
    assert sorted(got) == ["a", "b"]
    assert listing.count() == 3


def test_requests_batch_on_made_up_archive(spark, scratch):
    # Made-up archive: two hour-layout files, one file in an unknown layout,
    # a file with another suffix, a blank line and lines matching a pattern.
    lines = [(1, "2026/06/10/12/a.jsonl.gz", 1, '{"msg":"boot"}'),
             (2, "2026/06/10/12/a.jsonl.gz", 2, "   "),
             (3, "2026/06/10/12/a.jsonl.gz", 3, '{"msg":"error one"}'),
             (4, "2026/06/10/14/b.jsonl.gz", 1, '{"msg":"error two"}'),
             (5, "misc/old.jsonl.gz", 1, '{"msg":"error three"}'),
             (6, "misc/notes.txt", 1, '{"msg":"error four"}')]
    requests = [(1, "2026-06-10T12:30:00Z", "2026-06-10T12:40:00Z", None),
                (2, "2026-06-10T00:00:00", "2026-06-11T00:00:00z", "error"),
                (3, "2025-01-01T00:00:00Z", "2030-01-01T00:00:00Z", None),
                (4, "2026-06-10T13:00:00Z", "2026-06-10T14:00:00Z", None),
                (5, "2026-06-10T15:00:00Z", "2026-06-10T14:00:00Z", None),
                (6, "2026-06-10T12:00:00Z", "2026-06-10T13:00:00Z", "(open")]
    folder = f"{scratch}/tables"
    spark.createDataFrame(lines, "line_id bigint, path string, line_no bigint, raw string") \
        .write.parquet(f"{folder}/archive_lines.parquet")
    spark.createDataFrame(requests, "request_id bigint, start_ts string, end_ts string, grep string") \
        .write.parquet(f"{folder}/rehydrate_requests.parquet")
    got = {r["request_id"]: (r["ok"], r["lines"], r["bytes"], r["files"])
           for r in AP.rehydrate_requests_batch(spark, folder).collect()}
    size = {i: len(raw.encode()) for i, _, _, raw in lines}
    assert got[1] == (True, 3, size[1] + size[3] + size[5], 2)
    assert got[2] == (True, 3, size[3] + size[4] + size[5], 3)
    assert got[3] == (True, 4, size[1] + size[3] + size[4] + size[5], 3)
    assert got[4] == (True, 1, size[5], 1)
    assert got[5] == (False, None, None, None)
    assert got[6] == (False, None, None, None)


def made_up_files(spark, root, files):
    """Write made-up archive files, given as {path without suffix: lines}."""
    rows = [(*name.rpartition("/")[::2], raw, i) for name, lines in files.items() for i, raw in enumerate(lines)]
    lines = spark.createDataFrame(rows, "folder string, name string, raw string, place int").coalesce(1)
    AR.write_files(lines.sortWithinPartitions("folder", "name", "place"), root, "made-up")


def contents(spark, root):
    """Lines by hour and text."""
    rows = AR.read_archive(spark, root).collect()
    return sorted(((row["hour"] and row["hour"].hour) or -1, row["raw"]) for row in rows)


def test_refile_moves_dated_lines_and_leaves_the_rest(spark, scratch):
    raws = ['{"ts":"2026-06-10T13:10:00+02:00"}', '{"ts":"soon","eventTime":"2026-06-10T09:59:59Z"}',
            "2026-06-10T12:00:00.123456789Z stdout F hello", '10.1.1.1 - - [10/Jun/2026:12:30:00 -0100] "-" 400 0',
            "no time", "no time", "", '{"ts":5}']
    hours = [11, 9, 12, 13, None, None, None, None]
    root = f"{scratch}/archive"
    made_up_files(spark, root, {"old": raws, "other/kept": ["no time either"],
                                "2026/06/10/12/a": ['{"ts":"2026-06-10T01:00:00Z"}']})
    found = AR.refile(spark, root).where("path = 'old.jsonl.gz'").orderBy("line_no").collect()
    assert [(row["hour"] and row["hour"].hour, row["raw"]) for row in found] == list(zip(hours, raws))
    want = sorted([(hour or -1, raw) for hour, raw in zip(hours, raws)]
                  + [(-1, "no time either"), (12, '{"ts":"2026-06-10T01:00:00Z"}')])
    assert contents(spark, root) == want
    files = {row["path"] for row in AR.catalogue(spark, root).collect()}
    assert AR.refile(spark, root).count() == 5
    assert {row["path"] for row in AR.catalogue(spark, root).collect()} == files and "other/kept.jsonl.gz" in files
    assert contents(spark, root) == want


def test_compaction_keeps_lines_and_order(spark, scratch):
    root = f"{scratch}/archive"
    made_up_files(spark, root, {"2026/06/10/12/b": ["3", "", "5"], "2026/06/10/12/a": ["1", "2"], "2026/06/10/13/a": ["x"], "stray": ["s"]})
    before = contents(spark, root)
    lines = lambda: [(row["hour"].hour, row["position"], row["raw"])
                     for row in AR.compact(spark, root).orderBy("hour", "position").collect()]
    want = [(12, 1, "1"), (12, 2, "2"), (12, 3, "3"), (12, 4, ""), (12, 5, "5"), (13, 1, "x")]
    assert lines() == want and contents(spark, root) == before
    files = sorted(map(tuple, AR.catalogue(spark, root).collect()))
    assert lines() == want and sorted(map(tuple, AR.catalogue(spark, root).collect())) == files
    AR.write_archive(spark.createDataFrame([("late",)], "raw string").withColumn("hour", F.lit(dt.datetime(2026, 6, 10, 13))), root)
    assert sorted(lines()[5:]) == [(13, 1, "late"), (13, 2, "x")]
    assert AR.catalogue(spark, root).where("path like '2026/06/10/13/%'").count() == 1


def test_an_archive_of_other_tools_is_listed(spark, scratch):
    os.makedirs(f"{scratch}/2026/06/10/12")
    with gzip.open(f"{scratch}/2026/06/10/12/x.jsonl.gz", "wb") as file:
        file.write(b"one\r\ntwo\nlast without an end")
    assert [row["raw"] for row in AR.read_archive(spark, scratch).orderBy("line_no").collect()] == ["one\r", "two", "last without an end"]
