"""Audit jobs against their SQL statements, plus the hand-made envelope case."""

import json

import pytest

from logspend.operators import audit as A
from logspend.plans import audit as AU
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = [
    (AU.read_envelopes, AU.READ_ENVELOPES_SQL, False),
    (AU.normalize_envelopes, AU.NORMALIZE_ENVELOPES_SQL, False),
    (AU.audit_patterns, AU.AUDIT_PATTERNS_SQL, True),
    (AU.audit_patterns_raw, AU.AUDIT_PATTERNS_RAW_SQL, False),
    (AU.audit_actions, AU.AUDIT_ACTIONS_SQL, False),
    (AU.audit_buckets, AU.AUDIT_BUCKETS_SQL, False),
    (AU.garbage_ratio, AU.GARBAGE_RATIO_SQL, False),
    (AU.audit_report, AU.AUDIT_REPORT_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, ordered):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)


def _envelopes(spark, bodies):
    rows = [(i, "f.jsonl", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "env_id long, file string, body string")


def test_four_actions(spark):
    # Made-up envelopes: one pattern per action.
    bodies = []
    bodies += [json.dumps({"src": "k8s", "service": "k8s", "level": "warn", "queried_class": "rare",
                           "retain": False, "raw_bytes": 75})] * 8
    bodies += [json.dumps({"src": "app", "service": "ledger", "level": "debug", "queried_class": "never",
                           "retain": True, "raw_bytes": 310})] * 3
    bodies += [json.dumps({"src": "k8s", "service": "k8s", "level": "debug", "queried_class": "never",
                           "raw_bytes": 90})] * 7
    bodies += [json.dumps({"src": "web", "service": "web", "level": "error", "queried_class": "regular",
                           "raw_bytes": 240})] * 2
    records = A.normalize_envelopes(A.read_envelope_bodies(_envelopes(spark, bodies)))
    actions = {r["pattern"]: r["action"] for r in A.audit_actions(A.audit_patterns(records)).collect()}
    assert actions == {"k8s/k8s/warn/rare": "SAMPLE", "app/ledger/debug/never": "ROUTE COLD",
                       "k8s/k8s/debug/never": "STOP SHIPPING", "web/web/error/regular": "KEEP HOT"}
    g = A.garbage_ratio(records).first()
    assert (g["total_events"], g["total_bytes"], g["garbage_ratio_pct"]) == (20, 2640, 59.09)


def test_skips_and_byte_fallbacks(spark):
    # Made-up envelope lines: a good one, plain text, a blank, an array, and byte fallbacks.
    bodies = ['{"src":"app","raw_bytes":10}', "plain text", "   ", "[1,2]",
              '{"src":"app","raw_bytes":0,"_raw":"abc"}', '{"src":"app","raw_bytes":"9","_raw":""}']
    read = A.read_envelope_bodies(_envelopes(spark, bodies))
    counts = {r["file"]: (r["records"], r["skipped"]) for r in A.envelope_counts(read).collect()}
    assert counts == {"f.jsonl": (3, 2), None: (3, 2)}
    got = sorted(r["bytes"] for r in A.normalize_envelopes(read).collect())
    assert got == [3, 10, len('{"src":"app","raw_bytes":"9","_raw":""}')]


def test_empty_input_gives_zeros(spark):
    records = A.normalize_envelopes(A.read_envelope_bodies(_envelopes(spark, [])))
    g = A.garbage_ratio(records).first()
    assert (g["total_events"], g["total_bytes"], g["garbage_bytes"], g["garbage_ratio_pct"]) == (0, 0, 0, 0.0)
    counts = A.envelope_counts(A.read_envelope_bodies(_envelopes(spark, []))).collect()
    assert [tuple(row) for row in counts] == [(None, 0, 0)]
