"""Corpus reports against their SQL statements; sketches against exact bounds."""

import pytest

from logspend.plans import corpus as CP
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of_sql

CASES = [
    (CP.corpus_breakdown, CP.CORPUS_BREAKDOWN_SQL, False),
    (CP.corpus_summary, CP.CORPUS_SUMMARY_SQL, False),
    (CP.top_repeat_signatures, CP.TOP_REPEAT_SIGNATURES_SQL, True),
    (CP.late_line_report, CP.LATE_LINE_REPORT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    df = job(spark, folder)
    if ordered:
        df = df.orderBy("rank")
    assert_same(df, duck(folder), sql, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {(r["node"], r["hour"]): r["approx_keys"]
           for r in CP.approx_distinct_signatures(spark, folder).collect()}
    exact = {(n, h.replace(tzinfo=None)): k
             for n, h, k in rows_of_sql(duck(folder), CP.EXACT_DISTINCT_SIGNATURES_SQL)}
    assert got.keys() == exact.keys()
    for key, k in exact.items():
        assert (got[key] == 0) if k == 0 else abs(got[key] - k) <= 0.05 * k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    sizes = {}
    from logspend.plans.classification import CLASSIFIED_SQL
    for src, b in con.execute(f"SELECT src, raw_bytes FROM ({CLASSIFIED_SQL})").fetchall():
        sizes.setdefault(src, []).append(b)
    for r in CP.approx_size_quantiles(spark, folder).collect():
        values = sorted(sizes[r["src"]])
        assert r["lines"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            assert v in values
            lo = sum(x < v for x in values) / len(values)
            hi = sum(x <= v for x in values) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01
