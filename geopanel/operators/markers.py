"""Marker sizes and colour positions for maps and animated plots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_min_max(value: Column, lo: Column, hi: Column) -> Column:
    """Position of ``value`` in [lo, hi] as a fraction; 0.5 when hi = lo."""
    span = hi - lo
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        span == 0, F.lit(0.5)).otherwise((value - lo).cast("double") / span.cast("double"))


def marker_radius(n: Column, divisor: float) -> Column:
    """Radius sqrt(n) / divisor."""
    return F.sqrt(n.cast("double")) / F.lit(float(divisor))


def marker_size(value: Column, lo: Column, hi: Column, low: float = 4.0, high: float = 20.0) -> Column:
    """Area-true size in [low, high]: low + (high - low) * sqrt(scaled value)."""
    return F.lit(low) + F.lit(high - low) * F.sqrt(scale_min_max(value, lo, hi))


def clip_to_limits(bounds: dict[str, tuple[float, float]]) -> Column:
    """True for rows inside every [lo, hi]; NULL values fall outside."""
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        cond = cond & F.coalesce(F.col(col).between(lo, hi), F.lit(False))
    return cond
