"""Small column helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum0(col: str | Column) -> Column:
    """Sum that skips NULLs and gives 0 when nothing is left to add."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    if scale != 1.0:
        n = n * F.lit(float(scale))
    return F.try_divide(n.cast("double"), d.cast("double"))


def clean_zero(col: Column) -> Column:
    """Turn -0.0 into 0.0 so equal values compare and hash alike."""
    return col + F.lit(0.0)
