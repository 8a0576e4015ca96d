"""Rule sets: each change on a made-up line that only it moves, and no change against the classifier."""

import pytest

from logspend.operators import rules as R
from logspend.operators.classify import classify, tier_lane
from logspend.plans.classification import lines_of
from tests.conftest import data_dir

ACCESS = '10.0.0.9 - - [10/Jun/2026:12:00:00 +0000] "{}" {} 7'
POD = "2026-06-10T12:00:00Z stderr F "
APP = '{{"level":"{}","service":"{}","duration_ms":{}}}'
CASES = [
    (ACCESS.format("GET /ready/db", 500), "dropped", "hot", "health_path"),
    (ACCESS.format("POST /login/reset", 200), "cold", "dropped", "login_path"),
    (POD + "E0610 broken", "hot", "dropped", "klog_time"),
    (ACCESS.format("", 502), "dropped", "hot", "any_request"),
    (APP.format("info", "pay", '"2500"'), "hot", "dropped", "text_duration"),
    (APP.format("debug", "auth", 1), "cold", "dropped", "retained_junk"),
    # Both of these change the line, and the later one decides.
    (POD + "W0610 " + ACCESS.format("-", 200)[len("10.0.0.9 "):], "hot", "dropped", "klog_time"),
]
UNMOVED = [ACCESS.format("GET /ready", 500), ACCESS.format("POST /login?next=1", 200), POD + "E0610 12:00:00.1 broken",
           APP.format("info", "pay", 2500), APP.format("error", "auth", 1), "plain", '{"eventVersion":"1"}']


def test_each_change_decides_its_line(spark):
    lines = [case[0] for case in CASES] + UNMOVED
    moved = R.moved_lines(spark.createDataFrame(list(enumerate(lines)), "seq long, raw string")).orderBy("seq").collect()
    assert [(row["raw"], row["default_lane"], row["offline_lane"], row["rule"]) for row in moved] == CASES


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unchanged_rules_equal_the_classifier(spark, scale):
    lines = lines_of(spark, data_dir(scale))
    ours = R.parse(lines).select("seq", R.lane(()).alias("lane"))
    theirs = classify(lines).select("seq", tier_lane().alias("lane"))
    assert ours.exceptAll(theirs).count() == 0 and ours.count() == theirs.count()


def test_unknown_rules_are_refused():
    with pytest.raises(ValueError):
        R.lane(["no such rule"])


def test_every_line_is_parsed_once(spark):
    plan = R.moved_lines(lines_of(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(concat([, raw") == 1
