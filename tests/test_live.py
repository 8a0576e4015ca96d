"""The live job on made-up log files: restarts, a failure within a batch, and the reset of its meter."""

import datetime as dt
import os

import pytest

from logspend.sources.archive import read_archive
from logspend.streaming import live
from logspend.streaming.jobs import await_all

HOT = '{"level":"error","service":"pay"}'
COLD = '{"eventVersion":"1"}\r'
DROPPED = "plain text"


def land(folder, minute, name, *lines):
    os.makedirs(f"{folder}/landing/minute={minute}", exist_ok=True)
    with open(f"{folder}/landing/minute={minute}/{name}.log", "w", newline="") as file:
        file.write("\n".join(lines) + "\n")


def run(spark, folder):
    await_all(live.start_live(live.read_log_files(spark, f"{folder}/landing"), f"{folder}/out", f"{folder}/checkpoint"))


def totals(spark, folder):
    return {row["lane"]: (row["total_lines"], row["events"], row["bytes"]) for row in live.read_meter(spark, f"{folder}/out").collect()}


def test_failed_batch_is_finished_once(spark, scratch, monkeypatch):
    land(scratch, "202606101259", "a", HOT, "", COLD, DROPPED, HOT)
    archive = live.write_archive

    def fail_after_writing(*arguments):
        archive(*arguments)
        raise OSError("made-up failure")

    monkeypatch.setattr(live, "write_archive", fail_after_writing)
    with pytest.raises(Exception, match="made-up failure"):
        run(spark, scratch)
    monkeypatch.undo()
    run(spark, scratch)
    assert sorted(row["raw"] for row in live.read_hot(spark, f"{scratch}/out").collect()) == [HOT, HOT]
    assert [row["raw"] for row in read_archive(spark, f"{scratch}/out/archive").collect()] == [COLD]
    assert totals(spark, scratch) == {"raw": (4, 4, 2 * len(HOT) + len(COLD) + len(DROPPED)),
                                      "hot": (2, 2, 2 * len(HOT)), "cold": (1, 1, len(COLD))}


def test_reset_leaves_lanes_and_place(spark, scratch):
    land(scratch, "202606101259", "a", HOT, COLD)
    run(spark, scratch)
    live.reset_meter(spark, f"{scratch}/out", dt.datetime(2026, 6, 10, 13))
    assert totals(spark, scratch) == {"raw": (2, 0, 0), "hot": (1, 0, 0), "cold": (1, 0, 0)}
    land(scratch, "202606101300", "b", HOT)
    land(scratch, "202606101210", "late", HOT)
    run(spark, scratch)
    assert totals(spark, scratch) == {"raw": (4, 1, len(HOT)), "hot": (3, 1, len(HOT)), "cold": (1, 0, 0)}
    assert read_archive(spark, f"{scratch}/out/archive").count() == 1
    with pytest.raises(ValueError):
        live.reset_meter(spark, f"{scratch}/out", dt.datetime(2026, 6, 10, 13, 0, 5))
