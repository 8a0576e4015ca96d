"""Signatures from saved summaries against exact sets."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from logspend.operators import signatures as S
from logspend.plans import corpus
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

NINE = datetime(2026, 6, 10, 9, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_small_slots_are_exact(spark, scale):
    folder = data_dir(scale)
    assert_same(corpus.new_signatures(spark, folder), duck(folder), corpus.NEW_SIGNATURES_SQL)


def test_late_summaries_and_gaps_and_ranges(spark):
    rng = random.Random(3)
    rows = [(NINE + timedelta(minutes=10 * slot, seconds=rng.randrange(600)), rng.choice([None, f"key{rng.randrange(40) + 8 * slot}"]))
            for slot in (0, 1, 5, 7, 20) for _ in range(60)] + [(NINE + timedelta(hours=9), None)]
    table = lambda part: S.summarize(spark.createDataFrame(part, "recv_ts timestamp, dup_key string"))
    summaries = table(rows[::2]).unionByName(table(rows[1::2]))

    def keys(start, end):
        return {key for at, key in rows if start <= at < end and key}

    found = {row["slot"].replace(tzinfo=timezone.utc): row for row in S.new_per_slot(summaries).collect()}
    assert len(found) == 6
    for slot, row in found.items():
        now, past = keys(slot, slot + timedelta(minutes=10)), keys(slot - timedelta(hours=1), slot)
        assert (row["keys"], row["past_keys"], row["new_keys"]) == (len(now), len(past), len(now - past))
    middle, end = NINE + timedelta(minutes=50), NINE + timedelta(hours=5)
    row = S.new_in_range(summaries, middle, end, NINE).first()
    assert (row["keys"], row["new_keys"]) == (len(keys(middle, end)), len(keys(middle, end) - keys(NINE, middle)))
    assert tuple(S.new_in_range(summaries, NINE - timedelta(days=1), NINE, NINE - timedelta(days=2)).first()) == (0, 0, 0)


def test_large_slots_stay_within_five_percent(spark):
    rows = spark.range(400_000).selectExpr("timestamp_seconds(1781082000 + 600 * (id % 2)) as recv_ts",
                                           "concat('k', if(id % 2 = 0, id, id - id % 3)) as dup_key")
    first, second = S.new_per_slot(S.summarize(rows)).orderBy("slot").collect()
    wanted = [{f"k{n}" for n in range(0, 400_000, 2)}, {f"k{n - n % 3}" for n in range(1, 400_000, 2)}]
    assert abs(first["keys"] / len(wanted[0]) - 1) < 0.05 and abs(second["keys"] / len(wanted[1]) - 1) < 0.05
    assert abs(second["new_keys"] - len(wanted[1] - wanted[0])) < 0.05 * len(wanted[0] | wanted[1])
