"""Classification of raw log lines into verdicts.

The work is a chain of projections over the line table: no shuffle, no Python.
Each stage computes the costly values (one JSON parse of the line, one of a
container payload, one regex pass per grammar) in a column of their own, so
later stages read them instead of recomputing them.

``extract`` yields the parsed working columns; ``classify`` turns them into
the verdict: src, level, is_health, is_debug, slow, retain, signal,
is_static, dup_key, queried_class and raw_bytes, one row per line in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import OFFLINE, PIPELINE, SLOW_MS, check_profile, prepare_session
from logspend.functions import grammar as G
from logspend.functions import json as J

# Working columns added by ``extract``.
WORK_COLUMNS = (
    "_json", "src", "log_time", "stream", "flag", "payload", "_pjson", "payload_kind",
    "acc_ip", "acc_method", "acc_path", "acc_status", "acc_ua",
)

VERDICT_COLUMNS = (
    "src", "level", "is_health", "is_debug", "slow", "retain", "signal", "is_static",
    "dup_key", "queried_class", "raw_bytes",
)


def non_empty(lines: DataFrame) -> DataFrame:
    """Drop rows whose line is the empty string; white-space-only lines stay."""
    return lines.filter(F.col("raw") != "")


def extract(lines: DataFrame, profile: str = PIPELINE) -> DataFrame:
    """Add the parsed working columns to a table with a ``raw`` string column."""
    check_profile(profile)
    prepare_session(lines.sparkSession)
    offline = profile == OFFLINE
    keep = [F.col(c) for c in lines.columns]
    raw = F.col("raw")

    # Stage 1: the one parse of the line, and the container-prefix test.
    df = lines.select(*keep, J.parse_listed(raw).alias("_jl"),
                      raw.rlike(G.CRI_LINE).alias("_cri"))
    obj = J.single_value(raw, F.col("_jl"))
    df = df.select(*keep, obj.alias("_json"), "_cri")

    j = F.col("_json")
    is_ct = F.coalesce(J.has_key(j, "eventVersion"), F.lit(False))
    is_app = F.coalesce(J.has_key(j, "level") & J.has_key(j, "service"), F.lit(False))
    access_grammar = G.ACCESS_LOOSE if offline else G.ACCESS
    src = (F.when(is_ct, "cloudtrail").when(is_app, "app")
           .when(F.col("_cri"), "k8s").when(raw.rlike(access_grammar), "web")
           .otherwise("unknown"))
    df = df.select(*keep, "_json", src.alias("src"))

    # Stage 2: container fields and the one parse of the payload.
    k8s = F.col("src") == "k8s"
    prefix = F.regexp_extract(raw, r"^(\S+ (?:stdout|stderr) [FP] )", 1)
    df = df.select(
        *keep, "_json", "src",
        F.when(k8s, F.regexp_extract(raw, G.CRI_PARTS, 1)).alias("log_time"),
        F.when(k8s, F.regexp_extract(raw, G.CRI_PARTS, 2)).alias("stream"),
        F.when(k8s, F.regexp_extract(raw, G.CRI_PARTS, 3)).alias("flag"),
        F.when(k8s, raw.substr(F.length(prefix) + 1, F.length(raw) + 1)).alias("payload"),
    )
    pay = F.col("payload")
    df = df.select("*", J.parse_listed(pay).alias("_pl"))
    df = df.select(*keep, "_json", "src", "log_time", "stream", "flag", "payload",
                   J.single_value(pay, F.col("_pl")).alias("_pjson"))

    pj = F.col("_pjson")
    zap = pj.isNotNull() & J.has_key(pj, "level") if offline else pj.isNotNull()
    klog = pay.rlike(G.KLOG_TIMED if offline else G.KLOG)
    kind = (F.when(~k8s, F.lit(None).cast("string"))
            .when(F.coalesce(zap, F.lit(False)), "json")
            .when(klog, "klog")
            .when(pay.rlike(access_grammar), "access")
            .otherwise("plain"))
    df = df.select("*", kind.alias("payload_kind"))

    # Stage 3: access-line fields, bare or inside a container line.
    acc = (F.when(F.col("src") == "web", raw)
           .when(F.col("payload_kind") == "access", pay))
    if offline:
        fields = G.ACCESS_LOOSE_FIELDS
        request = F.regexp_extract(acc, fields, 2)
        words = F.split(F.regexp_replace(request, r"^\s+|\s+$", ""), r"\s+")
        method = F.coalesce(F.get(words, 0), F.lit(""))
        path = F.coalesce(F.get(words, 1), F.lit(""))
        status_group, pair_group, ua_group = 3, 4, 5
    else:
        fields = G.ACCESS_FIELDS
        method = F.regexp_extract(acc, fields, 2)
        path = F.regexp_extract(acc, fields, 3)
        status_group, pair_group, ua_group = 4, 5, 6
    has_acc = acc.isNotNull()
    df = df.select(
        "*",
        F.when(has_acc, F.regexp_extract(acc, fields, 1)).alias("acc_ip"),
        F.when(has_acc, method).alias("acc_method"),
        F.when(has_acc, path).alias("acc_path"),
        F.when(has_acc, F.regexp_extract(acc, fields, status_group).cast("int")).alias("acc_status"),
        F.when(has_acc & (F.regexp_extract(acc, fields, pair_group) != ""),
               F.regexp_extract(acc, fields, ua_group)).alias("acc_ua"),
    )
    return df


# ---------------------------------------------------------------------------
# Per-format field expressions over the working columns.

def json_level(obj: Column, profile: str = PIPELINE) -> Column:
    """Level of a JSON object: lowercased string, else info.

    The older rule set writes any value as text instead (null is "none").
    """
    value = J.field(obj, "level")
    if profile == OFFLINE:
        return (F.when(value.isNull() | F.is_variant_null(value), F.lit("none"))
                .when(J.is_string(value), F.lower(value.cast("string")))
                .otherwise(F.lower(F.to_json(value))))
    return F.when(J.is_string(value), F.lower(value.cast("string"))).otherwise(F.lit("info"))


def app_service(obj: Column) -> Column:
    return J.text_field(obj, "service")


def app_duration(obj: Column, profile: str = PIPELINE) -> Column:
    """duration_ms as a number; a string holding a number counts too, except in the older rules."""
    if profile == OFFLINE:
        value = J.field(obj, "duration_ms")
        return F.when(J.is_number(value), F.try_variant_get(value, "$", "double"))
    return J.number_field(obj, "duration_ms")


def app_path(obj: Column) -> Column:
    """http.path when http is an object and path a string, else the empty string."""
    value = F.try_variant_get(obj, "$['http']['path']", "variant")
    return F.coalesce(F.when(J.is_string(value), value.cast("string")), F.lit(""))


def app_status(obj: Column) -> Column:
    value = F.try_variant_get(obj, "$['http']['status']", "variant")
    return F.when(J.is_number(value), F.try_variant_get(value, "$", "int"))


def klog_level(payload: Column) -> Column:
    sev = F.substring(payload, 1, 1)
    return (F.when(sev == "I", "info").when(sev == "W", "warn")
            .when(sev.isin("E", "F"), "error"))


def status_level(status: Column) -> Column:
    return F.when(status >= 500, "error").when(status >= 400, "warn").otherwise("info")


def zap_signature(pj: Column, profile: str = PIPELINE) -> Column:
    """Repeat signature ``caller|msg`` of a structured container payload."""
    caller = J.text_field(pj, "caller")
    msg = J.text_field(pj, "msg")
    if profile == OFFLINE:
        given = (F.coalesce(caller, F.lit("")) != "") | (F.coalesce(msg, F.lit("")) != "")
        return F.when(given, F.concat(F.coalesce(caller, F.lit("")), F.lit("|"),
                                      F.coalesce(msg, F.lit(""))))
    return F.concat(F.coalesce(caller, F.lit("?")), F.lit("|"), F.coalesce(msg, F.lit("?")))


def _cut_query(path: Column) -> Column:
    return F.substring_index(path, "?", 1)


def classify(lines: DataFrame, profile: str = PIPELINE, slow_ms: float = SLOW_MS,
             keep_work: bool = False) -> DataFrame:
    """Verdict columns for every line; exactly one row out per row in.

    Input needs a ``raw`` string column; all input columns are carried.
    ``keep_work`` also keeps the parsed working columns and ``service``.
    """
    offline = profile == OFFLINE
    df = extract(lines, profile)
    src, j, pj = F.col("src"), F.col("_json"), F.col("_pjson")
    kind = F.col("payload_kind")
    status = F.col("acc_status")
    is_acc = status.isNotNull()
    is_app = src == "app"

    level = (F.when(src == "cloudtrail", "info")
             .when(is_app, json_level(j, profile))
             .when(kind == "json", json_level(pj, profile))
             .when(kind == "klog", klog_level(F.col("payload")))
             .when(is_acc, status_level(status))
             .otherwise("info"))
    service = F.when(is_app, app_service(j))
    duration = F.when(is_app, app_duration(j, profile))
    path = (F.when(is_app, app_path(j)).when(is_acc, F.col("acc_path"))
            .otherwise(F.lit("")))
    ua = F.coalesce(F.col("acc_ua"), F.lit(""))
    method = F.col("acc_method")

    df = df.select("*", level.alias("level"), service.alias("service"),
                   duration.alias("duration_ms"), path.alias("path"))
    level, path = F.col("level"), F.col("path")
    probe = ua.contains(G.PROBE_AGENT)
    if offline:
        cut = _cut_query(path)
        is_health = cut.isin(*G.HEALTH_PATHS_EXACT) | (is_acc & probe)
        login = is_acc & (method == "POST") & (cut == G.LOGIN_PREFIX)
        static_path = cut.startswith(G.STATIC_PREFIX)
        for ext in G.STATIC_EXTENSIONS_LOOSE:
            static_path = static_path | cut.endswith(ext)
        is_static = is_acc & (status < 300) & static_path
    else:
        is_health = path.rlike(G.HEALTH_PATH) | (is_acc & probe)
        login = is_acc & (method == "POST") & path.startswith(G.LOGIN_PREFIX)
        is_static = is_acc & (status < 400) & path.rlike(G.STATIC_ASSET)
    auth = (is_app & (F.col("service") == G.AUTH_SERVICE)) | login
    slow = is_app & (F.col("duration_ms") > F.lit(float(slow_ms)))

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    df = df.select("*", flag(is_health).alias("is_health"), flag(level == "debug").alias("is_debug"),
                   flag(slow).alias("slow"), flag(auth).alias("_auth"),
                   flag(is_static).alias("is_static"))
    signal = level.isin("error", "warn") | F.col("slow")
    retain = (src == "cloudtrail") | F.col("_auth")
    never = F.col("is_health") | F.col("is_debug") | F.col("is_static")
    regular = level.isin("error", "warn") | F.col("_auth")
    if offline:
        queried = F.when(regular, "regular").when(never, "never").otherwise("rare")
        dup_key = F.when(kind == "json", zap_signature(pj, profile))
    else:
        queried = (F.when(regular, "regular").when(F.col("slow"), "rare")
                   .when(never, "never").otherwise("rare"))
        dup_key = F.when(kind == "json", zap_signature(pj, profile))

    out = df.select("*", flag(retain).alias("retain"), flag(signal).alias("signal"),
                    dup_key.alias("dup_key"), queried.alias("queried_class"),
                    F.octet_length(F.col("raw")).cast("bigint").alias("raw_bytes"))
    base = [c for c in lines.columns if c not in VERDICT_COLUMNS]
    extra = [c for c in WORK_COLUMNS if c != "src"] + ["service", "duration_ms", "path", "_auth"]
    fields = [*VERDICT_COLUMNS, *extra] if keep_work else list(VERDICT_COLUMNS)
    # The verdict leaves through a one-row generator. Filters on verdict
    # columns cannot be pushed below a generator, so a later filter such as
    # lane == 'cold' is evaluated on the computed verdict instead of being
    # rewritten into a second copy of the whole classification under it.
    return out.select(*base, F.inline(F.array(F.struct(*[F.col(c) for c in fields]))))


def tier_lane(profile: str = PIPELINE) -> Column:
    """Lane of a verdict under the tiers policy: hot, cold or dropped.

    Junk (health or debug) is dropped unless retained; the older rules drop it
    even when retained. Then signal is hot, retained is cold, the rest dropped.
    """
    junk = F.col("is_health") | F.col("is_debug")
    if profile != OFFLINE:
        junk = junk & ~F.col("retain")
    return (F.when(junk, "dropped").when(F.col("signal"), "hot")
            .when(F.col("retain"), "cold").otherwise("dropped"))


def audit_service(profile: str = PIPELINE) -> Column:
    """Service written into an audit envelope: the app's service, else the source."""
    if profile == OFFLINE:
        return F.lit("-")
    return F.when(F.col("src") == "app", F.col("service")).otherwise(F.col("src"))
