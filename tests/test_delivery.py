"""Delivery jobs against their SQL statements; file scans and lane checks on small files."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from logspend.plans import delivery as DV
from logspend.sources import lanes as L
from logspend.sources.lines import scan_text_files
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (DV.scan_lines, DV.SCAN_LINES_SQL),
    (DV.export_envelopes, DV.EXPORT_ENVELOPES_SQL),
    (DV.fan_out_lanes, DV.FAN_OUT_LANES_SQL),
    (DV.deliver_lanes, DV.DELIVER_LANES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_text_files_verbatim(spark, scratch):
    # Made-up log files: blank, white-space-only, CR-terminated and multi-byte lines.
    with open(os.path.join(scratch, "app.log"), "wb") as fh:
        fh.write("first\n\n   \nwith cr\r\ncafé ünïcode\n".encode("utf-8"))
    with gzip.open(os.path.join(scratch, "k8s.log.gz"), "wb") as fh:
        fh.write(b"one\ntwo\n")
    rows = scan_text_files(spark, [os.path.join(scratch, "app.log"), os.path.join(scratch, "k8s.log.gz")])
    got = sorted((os.path.basename(r["origin"]), r["line_no"], r["raw"], r["raw_bytes"]) for r in rows.collect())
    assert got == [("app.log", 1, "first", 5), ("app.log", 3, "   ", 3), ("app.log", 4, "with cr\r", 8),
                   ("app.log", 5, "café ünïcode", 15), ("k8s.log.gz", 1, "one", 3), ("k8s.log.gz", 2, "two", 3)]
    blank_free = scan_text_files(spark, os.path.join(scratch, "app.log"), skip_blank=True)
    assert sorted(r["raw"] for r in blank_free.collect()) == ["café ünïcode", "first", "with cr\r"]


def test_line_numbers_run_on_across_splits(spark, scratch):
    # Made-up log file, read in splits of about a hundred bytes.
    with open(os.path.join(scratch, "long.log"), "w") as fh:
        fh.writelines(f"line {n}\n" for n in range(1, 201))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        rows = scan_text_files(spark, os.path.join(scratch, "long.log")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["line_no"], r["raw"]) for r in rows) == [(n, f"line {n}") for n in range(1, 201)]


def test_unknown_lane_writes_nothing(spark, scratch):
    df = spark.createDataFrame([("hot", "a"), ("Hot", "b")], "lane string, raw string")
    root = os.path.join(scratch, "lanes")
    with pytest.raises(L.LaneError):
        L.write_lanes(df, root)
    assert not os.path.exists(root)
