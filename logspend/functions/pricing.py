"""Dollar formulas on byte and event counts (GB is 10^9 bytes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logspend.config import DEFAULT_PRICES, HOURS_PER_YEAR, MONTHS_PER_YEAR, Prices


def _price(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def hot_cost(bytes_: Column, events: Column, prices: Prices = DEFAULT_PRICES,
             per_gb: Column | None = None, per_million: Column | None = None) -> Column:
    """Hot ingest cost: bytes / 1e9 x GB price + events / 1e6 x event price."""
    gb = _price(per_gb if per_gb is not None else prices.hot_per_gb_ingest)
    ev = _price(per_million if per_million is not None else prices.hot_per_million_events)
    return bytes_.cast("double") / 1e9 * gb + events.cast("double") / 1e6 * ev


def cold_monthly_cost(bytes_: Column, prices: Prices = DEFAULT_PRICES,
                      per_gb_month: Column | None = None) -> Column:
    """Cold storage per month on uncompressed bytes."""
    gb = _price(per_gb_month if per_gb_month is not None else prices.cold_per_gb_month)
    return bytes_.cast("double") / 1e9 * gb


def annualize(hot_cost_usd: Column, cold_monthly_usd: Column, window_hours: float) -> tuple[Column, Column]:
    """Hot cost scaled from the window to a year; the window's cold bytes kept for twelve months."""
    return (hot_cost_usd * F.lit(float(HOURS_PER_YEAR)) / F.lit(float(window_hours)),
            cold_monthly_usd * F.lit(float(MONTHS_PER_YEAR)))


def reduction_pct(hot_bytes: Column, raw_bytes: Column) -> Column:
    """(1 - hot / raw) x 100; 0 when raw is 0; negative when hot exceeds raw."""
    return F.when(raw_bytes == 0, F.lit(0.0)).otherwise(
        (F.lit(1.0) - hot_bytes.cast("double") / raw_bytes.cast("double")) * 100.0)


def share_pct(part_bytes: Column, raw_bytes: Column) -> Column:
    """100 x part / raw, capped at 100; 0 when raw is 0."""
    return F.when(raw_bytes == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(100.0), part_bytes.cast("double") * 100.0 / raw_bytes.cast("double")))
