"""Rule sets as data: which rules are changed, and the lane a line takes under them.

A rule set is a collection of names from CHANGES. All rule sets are evaluated from
the same parsed columns, so comparing many of them parses each line once.
"""

from __future__ import annotations

from typing import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import SLOW_MS
from logspend.functions import grammar as G
from logspend.operators import classify as C

# What each change does, in the order in which a review applies them.
CHANGES = {
    "health_path": "a probe path must match exactly once its query is cut, without sub-paths",
    "login_path": "the login path must match exactly once its query is cut",
    "klog_time": "a klog header needs a time of day",
    "any_request": "an access line may hold any quoted request, even an empty one",
    "text_duration": "a duration given as text is never slow",
    "retained_junk": "health and debug lines are dropped even if they must be retained",
}


def _access(text: Column, pattern: str, fields: str, method, path, status: int) -> Column:
    """Request and status of an access line, or null."""
    group = lambda number: F.regexp_extract(text, fields, number)
    return F.when(text.rlike(pattern), F.struct(
        method(group).alias("method"), path(group).alias("path"), group(status).cast("int").alias("status"),
        F.when(group(status + 1) != "", group(status + 2)).otherwise("").alias("agent")))


def _word(number: int):
    """A word of the quoted request of a loosely read access line, empty if missing."""
    return lambda group: F.coalesce(F.get(F.split(F.regexp_replace(group(2), r"^\s+|\s+$", ""), r"\s+"), number), F.lit(""))


def parse(lines: DataFrame) -> DataFrame:
    """Add everything that any rule set reads from ``raw``, in the struct ``parsed``."""
    work = C.extract(lines)
    src, payload = F.col("src"), F.col("payload")
    text = F.when(src.isin("web", "unknown"), F.col("raw")).when((src == "k8s") & F.col("_pjson").isNull(), payload)
    obj = F.when(src == "app", F.col("_json")).when(src == "k8s", F.col("_pjson"))
    app = src == "app"
    fields = {
        "kind": F.when(src.isin("cloudtrail", "app"), src).when(F.col("_pjson").isNotNull(), "json").otherwise("text"),
        "level": C.json_level(obj), "klog_level": F.when(payload.rlike(G.KLOG), C.klog_level(payload)),
        "klog_timed": F.coalesce(payload.rlike(G.KLOG_TIMED), F.lit(False)),
        "auth": F.coalesce(app & (C.app_service(F.col("_json")) == G.AUTH_SERVICE), F.lit(False)),
        "path": F.when(app, C.app_path(F.col("_json"))).otherwise(""),
        "duration": F.when(app, C.app_duration(F.col("_json"))),
        "number": F.when(app, C.app_duration(F.col("_json"), C.OFFLINE)),
        "strict": _access(text, G.ACCESS, G.ACCESS_FIELDS, lambda group: group(2), lambda group: group(3), 4),
        "loose": _access(text, G.ACCESS_LOOSE, G.ACCESS_LOOSE_FIELDS, _word(0), _word(1), 3),
    }
    # A generator keeps the parsed values as they are: expressions over them are not merged into a second parse.
    return work.select(*lines.columns, F.inline(F.array(F.struct(F.struct(
        *[value.alias(name) for name, value in fields.items()]).alias("parsed")))))


def lane(changed: Collection[str], slow_ms: float = SLOW_MS) -> Column:
    """Lane of a parsed line under the tiers policy with the given rules changed."""
    if unknown := set(changed) - set(CHANGES):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    p = F.col("parsed")
    text = p["kind"] == "text"
    klog = text & p["klog_level"].isNotNull()
    if "klog_time" in changed:
        klog = klog & p["klog_timed"]
    request = F.when(text & ~klog, p["loose"] if "any_request" in changed else p["strict"])
    access = request.isNotNull()
    level = (F.when(p["kind"].isin("app", "json"), p["level"]).when(klog, p["klog_level"])
             .when(access, C.status_level(request["status"])).otherwise("info"))
    path = F.when(access, request["path"]).otherwise(p["path"])
    cut = F.substring_index(path, "?", 1)
    probe = cut.isin(*G.HEALTH_PATHS_EXACT) if "health_path" in changed else path.rlike(G.HEALTH_PATH)
    login = cut == G.LOGIN_PREFIX if "login_path" in changed else path.startswith(G.LOGIN_PREFIX)
    duration = p["number"] if "text_duration" in changed else p["duration"]
    false = F.lit(False)
    junk = (level == "debug") | probe | (access & F.coalesce(request["agent"].contains(G.PROBE_AGENT), false))
    retain = (p["kind"] == "cloudtrail") | p["auth"] | (access & F.coalesce((request["method"] == "POST") & login, false))
    if "retained_junk" not in changed:
        junk = junk & ~retain
    signal = level.isin("error", "warn") | F.coalesce(duration > F.lit(float(slow_ms)), false)
    return F.when(junk, "dropped").when(signal, "hot").when(retain, "cold").otherwise("dropped")


def moved_lines(lines: DataFrame, changes: Collection[str] = tuple(CHANGES)) -> DataFrame:
    """Lines whose lane changes with the rules: seq, default_lane, offline_lane, the deciding rule and raw.

    The rules are changed one after another; the last one that moves the line decides.
    """
    changes = list(changes)
    lanes = [lane(changes[:count]).alias(f"lane{count}") for count in range(len(changes) + 1)]
    found = parse(lines).select("seq", "raw", *lanes)
    decided = F.coalesce(*[F.when(F.col(f"lane{i}") != F.col(f"lane{i - 1}"), F.lit(changes[i - 1]))
                           for i in range(len(changes), 0, -1)], F.lit(None).cast("string"))
    first, last = F.col("lane0"), F.col(f"lane{len(changes)}")
    return found.where(first != last).select("seq", first.alias("default_lane"), last.alias("offline_lane"),
                                             decided.alias("rule"), "raw")
