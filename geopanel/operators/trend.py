"""Exponential trend of a positive series: ln y = m * day + c.

The fit is ordinary unweighted least squares, run as SQL aggregates
(``regr_slope`` / ``regr_intercept``), so one pass fits any number of
series at once when grouped by a key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31: the range of
# dates a crossing may fall on.
FIRST_EPOCH_DAY = -719162
LAST_EPOCH_DAY = 2932896


def log_linear_fit(df: DataFrame, keys: list[str], y: str = "d", x: str = "day",
                   date: str = "date", start: str | None = None,
                   min_value: float = 1e-12) -> DataFrame:
    """Fit ln y on x per group over rows with ``date >= start`` and y > min_value.

    Returns ``<keys>, m, c, n_points, first_date, first_day, last_date,
    last_day``; m and c are NULL with fewer than two distinct x.  Groups
    with no fitted row keep one row with n_points 0.
    """
    fitted = F.col(y) > F.lit(min_value)
    if start is not None:
        fitted = fitted & (F.col(date) >= F.to_date(F.lit(start)))
    fitted = F.coalesce(fitted, F.lit(False))
    ly = F.when(fitted, F.log(F.col(y)))
    lx = F.when(fitted, F.col(x).cast("double"))
    agg = df.groupBy(*keys).agg(
        F.regr_slope(ly, lx).alias("_m"), F.regr_intercept(ly, lx).alias("_c"),
        F.count(F.when(fitted, F.lit(1))).alias("n_points"),
        F.count_distinct(F.when(fitted, F.col(x))).alias("_nx"),
        F.min(F.when(fitted, F.col(date))).alias("first_date"),
        F.min(F.when(fitted, F.col(x))).alias("first_day"),
        F.max(F.when(fitted, F.col(date))).alias("last_date"),
        F.max(F.when(fitted, F.col(x))).alias("last_day"))
    ok = F.col("_nx") >= 2
    return agg.select(*keys, F.when(ok, F.col("_m")).alias("m"), F.when(ok, F.col("_c")).alias("c"),
                      "n_points", "first_date", "first_day", "last_date", "last_day")


def threshold_crossing(fit: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Add ``crossing_day`` = floor((ln threshold - c) / m) and its date.

    On a rising curve the floor is the last day at or below the threshold.
    The date is the first fitted date plus (crossing day - first fitted
    day).  Both are NULL when m or c is NULL, m <= 0, or the date falls
    outside years 1-9999.
    """
    m, c = F.col("m"), F.col("c")
    q = F.try_divide(F.lit(math.log(threshold)) - c, m)
    offset = F.floor(q) - F.col("first_day").cast("double")
    epoch = F.unix_date(F.col("first_date")).cast("double") + offset
    ok = (m > 0) & c.isNotNull() & q.isNotNull() & \
        epoch.between(float(FIRST_EPOCH_DAY), float(LAST_EPOCH_DAY))
    day = F.when(ok, F.floor(q).cast("int"))
    when_date = F.when(ok, F.date_add(F.col("first_date"), offset.cast("int")))
    return fit.withColumns({"crossing_day": day, "crossing_date": when_date})


def trend_points(fit: DataFrame, keys: list[str]) -> DataFrame:
    """Points on the fitted curve: first and last fitted day, and crossing + 1.

    Returns ``<keys>, date, day, d`` with d = exp(m * day + c); the
    crossing point is left out when the crossing is NULL, and a group with
    no slope gives no rows.
    """
    point = lambda dt, dy: F.struct(dt.alias("date"), dy.cast("int").alias("day"))
    pts = F.array(
        point(F.col("first_date"), F.col("first_day")),
        point(F.col("last_date"), F.col("last_day")),
        point(F.date_add(F.col("crossing_date"), 1), F.col("crossing_day") + 1))
    exploded = (fit.where(F.col("m").isNotNull())
                .select(*keys, "m", "c", F.inline(pts))
                .where(F.col("date").isNotNull()))
    return (exploded.dropDuplicates([*keys, "date", "day"])
            .select(*keys, "date", "day",
                    F.exp(F.col("m") * F.col("day") + F.col("c")).alias("d")))
