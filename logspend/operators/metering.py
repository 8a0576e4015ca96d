"""The meter: deliveries per lane, the events they carry, their bytes and cost.

A delivery body may be one JSON event (even pretty-printed over several
lines), a JSON array of events or of strings, or newline-separated raw lines.
Bytes are the whole body, counted once per delivery; events come from
splitting it. Redelivered payloads (same id) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.config import DEFAULT_PRICES, LANES, WINDOW_HOURS, Prices, cut_lineage
from logspend.functions import json as J
from logspend.functions.pricing import annualize, cold_monthly_cost, hot_cost, reduction_pct, share_pct
from logspend.functions.timeparse import iso_timestamp
from logspend.operators.audit import trim_ws
from logspend.operators.sizing import join_small

EVENT_FIELDS_TEXT = ("ts", "site", "service", "level", "kind", "message", "http_target", "dup_key",
                     "compliance")


def judge_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``accepted`` (valid lane, non-blank body) and ``body_trim``."""
    body_trim = trim_ws(F.col("body"))
    ok = F.coalesce(F.col("lane").isin(*LANES) & (body_trim != ""), F.lit(False))
    return payloads.select("*", body_trim.alias("body_trim"), ok.alias("accepted"))


def accept_payloads(payloads: DataFrame) -> DataFrame:
    """One judged row per payload id.

    The repeated ids are found without the bodies. All other deliveries stay where they are.
    """
    repeated = payloads.groupBy(F.col("payload_id").alias("again")).count().where("count > 1").select("again")
    repeated, same = cut_lineage(repeated), F.col("payload_id").eqNullSafe(F.col("again"))
    copies = join_small(payloads, repeated, same, "left_semi").dropDuplicates(["payload_id"])
    return judge_payloads(join_small(payloads, repeated, same, "left_anti").unionByName(copies))


def payload_sizes(judged: DataFrame) -> DataFrame:
    """What the meter needs of each payload: its lane, whether it counts, its bytes and its number of events."""
    events = F.when(F.col("accepted"), F.size(_events_of(F.col("body"), F.col("body_trim"))))
    return judged.select("payload_id", "received_at", "lane", "accepted", F.octet_length("body").alias("bytes"),
                         events.alias("events"))


def _events_of(body: Column, body_trim: Column) -> Column:
    """Array of event texts carried by an accepted body."""
    listed = J.parse_listed(body_trim, objects_only=False)
    doc = J.single_value(body_trim, listed)
    is_obj = doc.isNotNull() & body_trim.startswith("{")
    is_arr = doc.isNotNull() & body_trim.startswith("[")
    items = F.try_variant_get(doc, "$", "array<variant>")
    texts = F.from_json(body_trim, "array<string>")
    # Objects and arrays keep their written key order; strings keep their quotes.
    array_events = F.zip_with(items, texts, lambda v, s: F.when(
        J.kind(v).isin("STRING", "VOID"), F.to_json(v)).otherwise(s))
    lines = F.transform(F.split(body, "\n"), lambda x: trim_ws(F.regexp_replace(x, "\r", "")))
    line_events = F.filter(lines, lambda x: x != "")
    return (F.when(is_obj, F.array(body_trim))
            .when(is_arr, array_events)
            .otherwise(line_events))


def split_payloads(accepted: DataFrame) -> DataFrame:
    """One row per event of every accepted payload: payload_id, lane, pos, event (+ received_at, body size)."""
    ok = accepted.filter("accepted")
    staged = ok.select("payload_id", "lane", "received_at",
                       F.octet_length("body").cast("bigint").alias("body_bytes"),
                       _events_of(F.col("body"), F.col("body_trim")).alias("_events"))
    return staged.select("payload_id", "lane", "received_at", "body_bytes",
                         F.posexplode("_events").alias("pos", "event")) \
        .withColumn("pos", F.col("pos").cast("int"))


def event_object(event: Column) -> Column:
    """The event as a JSON object: itself, or the object a JSON string holds; else null."""
    listed = J.parse_listed(event, objects_only=False)
    value = J.single_value(event, listed)
    inner = F.when(J.is_string(value), value.cast("string"))
    inner_obj = J.single_value(inner, J.parse_listed(inner))
    return F.when(J.is_object(value), value).otherwise(inner_obj)


def decode_events(events: DataFrame) -> DataFrame:
    """Typed structured events; events that are neither an object nor a string holding one give no row."""
    staged = events.select("payload_id", "pos", event_object(F.col("event")).alias("_obj"))
    obj = F.col("_obj")
    dur = J.field(obj, "duration_ms")
    queried = J.field(obj, "ever_queried")
    cols = [J.string_field(obj, f).alias(f) for f in EVENT_FIELDS_TEXT]
    return staged.filter(obj.isNotNull()).select(
        "payload_id", "pos", *cols,
        F.when(J.kind(dur).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
               F.try_variant_get(dur, "$", "bigint")).alias("duration_ms"),
        F.when(J.kind(queried) == "BOOLEAN", F.try_variant_get(queried, "$", "boolean")).alias("ever_queried"))


def lane_meter(payloads: DataFrame) -> DataFrame:
    """Payloads, events and whole-body bytes per lane; raw, hot and cold always present.

    Each delivery is reduced to its sizes before redeliveries are dropped, so no body is shuffled.
    """
    once = payload_sizes(judge_payloads(payloads)).dropDuplicates(["payload_id"]).filter("accepted")
    return every_lane(once.groupBy("lane").agg(F.count(F.lit(1)).alias("payloads"), F.sum("events").alias("events"),
                                               F.sum("bytes").alias("bytes")))


def every_lane(totals: DataFrame) -> DataFrame:
    """Totals per lane with zeros for lanes that received nothing."""
    lanes = totals.sparkSession.createDataFrame([(lane,) for lane in LANES], "lane string")
    return lanes.join(F.broadcast(totals), "lane", "left").select(
        "lane", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("payloads", "events", "bytes")])


def hot_levels(events: DataFrame) -> DataFrame:
    """Hot events counted by their own top-level string ``level``, case kept; others are RAW."""
    hot = events.filter(F.col("lane") == "hot")
    obj = J.single_value(F.col("event"), J.parse_listed(F.col("event")))
    key = F.coalesce(J.string_field(obj, "level"), F.lit("RAW"))
    return hot.groupBy(key.alias("level_key")).agg(F.count(F.lit(1)).cast("bigint").alias("events"))


def _lane_totals(meter: DataFrame) -> DataFrame:
    """One row holding ``<lane>_bytes`` and ``<lane>_events`` of every lane, in one pass."""
    return meter.agg(*[F.sum(F.when(F.col("lane") == lane, F.col(c))).alias(f"{lane}_{c}")
                       for lane in LANES for c in ("bytes", "events")])


def lane_costs(meter: DataFrame, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """One row: hot cost, cold monthly cost, and the cost of shipping the raw lane hot."""
    return _lane_totals(meter).select(
        hot_cost(F.col("hot_bytes"), F.col("hot_events"), prices).alias("hot_cost_usd"),
        cold_monthly_cost(F.col("cold_bytes"), prices).alias("cold_monthly_usd"),
        hot_cost(F.col("raw_bytes"), F.col("raw_events"), prices).alias("raw_cost_usd"))


def volume_reduction(meter: DataFrame) -> DataFrame:
    raw, hot, cold = (F.col(f"{lane}_bytes") for lane in LANES)
    return _lane_totals(meter).select(reduction_pct(hot, raw).alias("reduction_pct"),
                                      share_pct(hot, raw).alias("hot_share_pct"),
                                      share_pct(cold, raw).alias("cold_share_pct"))


def annual_cost(costs: DataFrame, window_hours: float = WINDOW_HOURS) -> DataFrame:
    hot, cold = annualize(F.col("hot_cost_usd"), F.col("cold_monthly_usd"), window_hours)
    return costs.select(hot.alias("hot_annual_usd"), cold.alias("cold_annual_usd"),
                        (hot + cold).alias("annual_usd"))


def metered_costs(meter: DataFrame, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """The meter rows with their dollar figure: hot cost, cold monthly cost, raw shipped hot."""
    cost = (F.when(F.col("lane") == "cold", cold_monthly_cost(F.col("bytes"), prices))
            .otherwise(hot_cost(F.col("bytes"), F.col("events"), prices)))
    return meter.select("lane", "payloads", "events", "bytes", cost.alias("cost_usd"))


def cold_event_hours(events: DataFrame) -> DataFrame:
    """Cold events as archive lines (``raw``) with their hour: their own ISO ``ts`` string, else the receive hour.

    An event written over several lines becomes one line; in JSON, line ends stand only between tokens.
    """
    cold = events.filter(F.col("lane") == "cold")
    obj = J.single_value(F.col("event"), J.parse_listed(F.col("event")))
    own = iso_timestamp(J.string_field(obj, "ts"))
    return (cold.withColumn("raw", F.regexp_replace("event", r"[\r\n]+", " "))
            .withColumn("hour", F.date_trunc("hour", F.coalesce(own, F.col("received_at")))))
