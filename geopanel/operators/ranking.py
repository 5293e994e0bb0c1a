"""Top-k selection with deterministic ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break: str = "area",
          rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_break`` ascending.

    NULLs rank last, and measures equal to nine places are ties.  The sort and limit plan as one TakeOrderedAndProject,
    which keeps only k rows per task; the 1-based rank is numbered over
    those k rows alone.
    """
    order = [F.round(measure, 9).desc_nulls_last(), F.asc_nulls_last(tie_break)]
    chosen = df.orderBy(*order).limit(k)
    return chosen.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
