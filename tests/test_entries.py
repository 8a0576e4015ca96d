"""Container entries put together again: the jobs against SQL, and block ends against a plain walk."""

import random

import pytest

from logspend.operators import entries as E
from logspend.plans import entries
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

JOBS = [("join_container_lines", entries.JOIN_CONTAINER_LINES_SQL), ("keep_whole_requests", entries.KEEP_WHOLE_REQUESTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", JOBS)
def test_job_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(entries, name)(spark, folder), duck(folder), sql)


def walk(rows):
    """Entries as lists of ids, line by line."""
    open_runs, done = {}, []
    for line_id, file, raw in sorted(rows):
        words = raw.split(" ", 3)
        if len(words) < 4:
            done += [(True, [line_id])] if raw else []
            continue
        run = open_runs.setdefault((file, words[1]), [])
        run.append(line_id)
        if words[2] == "F":
            done.append((True, open_runs.pop((file, words[1]))))
    return sorted(done + [(False, run) for run in open_runs.values()])


@pytest.mark.parametrize("block_ids", [1, 3, 50, 10_000])
def test_entries_may_cross_any_number_of_blocks(spark, block_ids):
    rng = random.Random(block_ids)
    rows = []
    for line_id in rng.sample(range(2000), 400):  # made-up container lines, most of them in one file
        flag, stream = rng.choice("PPPF"), rng.choice(["stdout", "stdout", "stderr"])
        raw = rng.choice(["", "no container line"]) if rng.random() < 0.1 else f"2026-06-10T09:00:00Z {stream} {flag}  x{line_id} "
        rows.append((line_id, rng.choice("aaab"), raw))
    found = E.join_pieces(spark.createDataFrame(rows, "line_id long, file string, raw string"), block_ids).collect()
    assert sorted((row["complete"], [piece["line_id"] for piece in row["pieces"]]) for row in found) == walk(rows)
    assert all(row["first_id"] == row["pieces"][0]["line_id"] for row in found)


def test_a_trace_is_kept_whole_across_files(spark):
    # Made-up requests: an error in one file keeps the debug lines of the same trace in another.
    entry = '2026-06-10T09:00:00Z stdout F {{"level": "{}", "trace_id": {}}}'
    rows = [(n, "a", entry.format("debug", f'"t{n % 50}"')) for n in range(200)] + [(900, "b", entry.format("error", '"t7"')),
                                                                                   (901, "b", entry.format("error", "5"))]
    found = E.keep_whole_traces(E.entry_verdicts(spark.createDataFrame(rows, "line_id long, file string, raw string"))).collect()
    counts = {}
    for row in found:
        counts[row["trace_id"]] = counts.get(row["trace_id"], 0) + 1
    assert counts.pop("t7") == 5 and counts.pop(None) == 1
    assert 0 < len(counts) < 20 and set(counts.values()) == {4}
