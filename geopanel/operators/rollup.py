"""Roll-ups over the panel and filters that depend on whole groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel import PANEL_MEASURES
from geopanel.functions.columns import ratio, sum0


def sum_measures(df: DataFrame, keys: list[str], measures=PANEL_MEASURES) -> DataFrame:
    """Sum each measure per group; NULLs are skipped and an empty sum is 0.

    Spark aggregates partially on the map side, so a hot group (one area
    holding a large share of all rows) reaches the reducers as one row per
    map task and key.
    """
    return df.groupBy(*keys).agg(*[sum0(m).alias(m) for m in measures])


def keep_active_groups(df: DataFrame, keys: list[str], measure: str | Column,
                       name: str = "_group_total") -> DataFrame:
    """Keep every row of the groups whose ``measure`` sums above 0.

    Used on roll-ups (one row per group and date), so a window partition
    holds at most one row per date.  Totals are rounded to nine places first:
    rates are fractions, and whether a sum that is really 0 comes out as 0 or a
    trace above depends on the order of rows.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    total = F.sum(m).over(Window.partitionBy(*keys))
    return df.withColumn(name, total).where(F.round(name, 9) > 0).drop(name)


def latest_per_group(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    """Rows on each group's own last date."""
    last = F.max(order).over(Window.partitionBy(*keys))
    return df.withColumn("_last", last).where(F.col(order) == F.col("_last")).drop("_last")


def latest_snapshot(df: DataFrame, order: str = "date") -> DataFrame:
    """Rows on the last date of the whole table (a scalar subquery)."""
    return df.where(F.col(order) == df.select(F.max(order)).scalar())


def focus_bucket(col: str, focus: str, rest: str) -> Column:
    """``focus`` where the label equals it exactly, ``rest`` for other labels."""
    c = F.col(col)
    return F.when(c == F.lit(focus), F.lit(focus)).when(c != F.lit(focus), F.lit(rest))


def pooled_ratio(num: str, den: str, scale: float = 1.0) -> Column:
    """Ratio of two sums over a group (NULL when the denominator sums to 0)."""
    return ratio(sum0(num), sum0(den), scale)


def step_intervals(df: DataFrame, keys: list[str], order: str = "date") -> DataFrame:
    """Add ``valid_to``: the next date of the same series (exclusive), NULL at the end."""
    return df.withColumn("valid_to", F.lead(order).over(Window.partitionBy(*keys).orderBy(order)))


def measure_extents(df: DataFrame, keys: list[str], measures) -> DataFrame:
    """Least and greatest value of each measure per group and over all groups.

    Returns ``<keys>, measure, lo, hi``; the rows with NULL keys give the
    range over all groups (fixed chart scales), the others per group (free
    scales).  One pass: the measures are stacked and rolled up together.
    """
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    long = df.select(*keys, F.expr(f"stack({len(measures)}, {stack}) AS (measure, value)"))
    return (long.rollup("measure", *keys)
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
            .where(F.col("measure").isNotNull())
            .select(*keys, "measure", "lo", "hi"))
