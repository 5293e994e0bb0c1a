"""Series shaped for drawing: directed tracks and resampled frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def track_segments(df: DataFrame, keys: list[str], order: str = "date",
                   lat: str = "com_lat", long: str = "com_long",
                   drift: str | None = "drift_long_per_week") -> DataFrame:
    """Pair each position with the next one of its series.

    Adds ``next_<order>``, ``next_<lat>``, ``next_<long>`` and, when
    ``drift`` is given, the longitude drift per week: 7 * delta / days
    between, with delta wrapped into [-180, 180).  The window runs over a
    per-date series (one row per date), not over the panel.
    """
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    out = df.withColumns({
        f"next_{order}": F.lead(order).over(w),
        f"next_{lat}": F.lead(lat).over(w),
        f"next_{long}": F.lead(long).over(w)})
    if drift:
        delta = F.pmod(F.col(f"next_{long}") - F.col(long) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
        days = F.datediff(F.col(f"next_{order}"), F.col(order)).cast("double")
        out = out.withColumn(drift, F.try_divide(F.lit(7.0) * delta, days))
    return out


def interpolate_series(df: DataFrame, keys: list[str], t: str, values: list[str],
                       steps_per_day: int = 4, time: str = "time") -> DataFrame:
    """Resample each series linearly onto a grid of 1/steps_per_day days.

    Between consecutive rows (t1, v1) and (t2, v2) the times t1 + j/s for
    j = 0 .. (t2 - t1)*s - 1 are emitted with v1 + (v2 - v1)(time - t1)/(t2 - t1);
    a NULL end gives NULL.  The last row of a series is emitted once.
    """
    s = int(steps_per_day)
    w = Window.partitionBy(*keys).orderBy(t)
    nxt = {f"_next_{v}": F.lead(v).over(w) for v in values}
    with_next = df.withColumns({"_t2": F.lead(t).over(w), **nxt})
    gap = (F.col("_t2") - F.col(t)).cast("int")
    steps = F.when(F.col("_t2").isNull(), F.lit(1)).otherwise(gap * F.lit(s))
    grid = with_next.withColumn("_j", F.explode(F.sequence(F.lit(0), steps - 1)))
    frac = F.col("_j").cast("double") / (gap.cast("double") * F.lit(float(s)))
    cols = {time: F.col(t).cast("double") + F.col("_j").cast("double") / F.lit(float(s))}
    for v in values:
        cols[v] = F.when(F.col("_t2").isNull(), F.col(v).cast("double")).otherwise(
            F.col(v).cast("double") + (F.col(f"_next_{v}").cast("double") - F.col(v).cast("double")) * frac)
    return grid.select(*keys, *[c.alias(n) for n, c in cols.items()])
