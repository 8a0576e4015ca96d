"""Loop episodes against a plain walk over all lines, whatever the batches were."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from logspend.operators import episodes as E
from logspend.streaming import jobs as S
from logspend.streaming import loops as L

NINE = datetime(2026, 6, 10, 9, tzinfo=timezone.utc)


def walk(rows):
    """Episodes (node, key, start, end, lines, bytes) of (node, key, time, bytes) rows."""
    found = []
    for node, key, at, size in sorted(row for row in rows if row[1] is not None):
        last = found[-1] if found else None
        if last and last[:2] == [node, key] and at - last[3] < timedelta(seconds=60):
            last[3:] = [at, last[4] + 1, last[5] + size]
        else:
            found.append([node, key, at, at, 1, size])
    return sorted(map(tuple, found))


def tuples(runs):
    return sorted((r["node"], r["dup_key"], r["start_ts"].replace(tzinfo=timezone.utc), r["end_ts"].replace(tzinfo=timezone.utc),
                   r["lines"], r["bytes"]) for r in runs.collect())


def test_runs_joined_in_any_order_equal_one_pass(spark):
    rng = random.Random(8)
    times = [0, 60, 120, 179.999999, 240] + [rng.random() * 20_000 for _ in range(600)]
    rows = [(rng.choice("ab"), rng.choice(["x", "X", None]), NINE + timedelta(seconds=at), rng.randrange(9)) for at in times]
    table = lambda part: spark.createDataFrame(part, "node string, dup_key string, recv_ts timestamp, raw_bytes long")
    assert tuples(E.runs_of(table(rows))) == walk(rows)
    rng.shuffle(rows)
    apart = E.runs_of(table(rows[:200])).unionByName(E.runs_of(table(rows[200:210]))).unionByName(E.runs_of(table(rows[210:])))
    assert tuples(E.join_runs(apart)) == walk(rows)


@pytest.mark.parametrize("fold", [2, 3, 8])
def test_live_folders_hold_every_batch_once(fold):
    for last in range(200):
        held = [number for name in L.live_folders(last, fold) for number in range(name, name - L.covered_by(name, fold), -1)]
        assert held == list(range(last, -1, -1))
        assert len(L.live_folders(last, fold)) <= (fold - 1) * 8


def test_late_lines_join_episodes_across_folded_batches_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(L, "covered_by", lambda batch, fold=2: 1 << (((batch + 1) & -(batch + 1)).bit_length() - 1))
    rng = random.Random(5)
    # Made-up container lines: seven batches in random order of time, so most of them are late.
    rows = [(NINE + timedelta(seconds=rng.randrange(9_000)), rng.choice("ab"), rng.choice("xyz")) for _ in range(420)]
    raw = '2026-06-10T09:00:00Z stdout F {{"level": "error", "caller": "c", "msg": "{}"}}'
    for number in range(7):
        part = rows[number * 60:number * 60 + 60]
        spark.createDataFrame([(n, at, node, "o", raw.format(key)) for n, (at, node, key) in enumerate(part)], S.LINE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if number in (2, 3, 6):
            S.await_all(L.start_loops(S.read_stream(spark, f"{scratch}/landing", S.LINE_SCHEMA, 1), f"{scratch}/out", f"{scratch}/checkpoint"))
            so_far = [(node, f"c|{key}", at, len(raw.format(key))) for at, node, key in rows[:number * 60 + 60]]
            assert tuples(L.read_loops(spark, f"{scratch}/out")) == [row for row in walk(so_far) if row[4] > 1]
    assert not tuples(L.read_loops(spark, f"{scratch}/nothing"))
