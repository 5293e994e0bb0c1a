"""From wide feed rows to long cells.

A feed may repeat a location's row exactly (counted once) or carry two
differing rows for one location (the location is left out of that feed
and reported).  Both are decided by one aggregation per location: the
least and greatest row, compared as arrays of day texts, are equal
exactly when all the location's rows are equal.  Partial aggregation
collapses copies before the shuffle, so a location repeated millions of
times costs one row per map task, and the output stays hash-partitioned
by location for everything that follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.sources.feeds import KEY_COLUMNS, WideFeed


def collapse_rows(feed: WideFeed) -> DataFrame:
    """One row per location: ``n_rows``, ``cells`` and ``agree``.

    ``cells`` holds the day texts in date order; ``agree`` is false when
    the location has rows that differ anywhere, NULL cells included.
    """
    return (feed.text_rows()
            .groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("cells").alias("lo"),
                 F.max("cells").alias("hi"))
            .select(*KEY_COLUMNS, "n_rows", F.col("lo").alias("cells"),
                    F.col("lo").eqNullSafe(F.col("hi")).alias("agree")))


def days_of(feeds: dict[str, WideFeed]) -> list:
    """All days that any of the feeds has, in order."""
    return sorted({d for feed in feeds.values() for d in feed.headers.dates})


def location_rows(feeds: dict[str, WideFeed], more: DataFrame | None = None) -> tuple[DataFrame, list]:
    """One row per location with every feed's day texts side by side.

    Returns the rows ``<location>, <measure>...`` and the shared list of
    days.  Each ``<measure>`` column is an array of day texts aligned with
    that list; it is NULL where the location is absent from that feed or
    has differing rows there.  All feeds go through a single shuffle of
    wide rows keyed by location; as in ``collapse_rows``, the least and
    greatest row per feed decide agreement, and partial aggregation
    collapses copies before the shuffle.

    ``more`` has at most one row per location, with further columns to put
    beside the days, also for locations that no feed has.  It goes through the
    same shuffle, so the wide rows are neither joined nor moved again.
    """
    dates = days_of(feeds)
    tagged = [feed.text_rows(dates).withColumn("_feed", F.lit(m)) for m, feed in feeds.items()]
    aggs = []
    for m in feeds:
        mine = F.when(F.col("_feed") == m, F.col("cells"))
        aggs += [F.min(mine).alias(f"_lo_{m}"), F.max(mine).alias(f"_hi_{m}")]
    added = [c for c in more.columns if c not in KEY_COLUMNS] if more is not None else []
    if added:
        tagged.append(more)
        aggs += [F.first(c, ignorenulls=True).alias(c) for c in added]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    grouped = together.groupBy(*KEY_COLUMNS).agg(*aggs)
    picks = [F.when(F.col(f"_lo_{m}").eqNullSafe(F.col(f"_hi_{m}")), F.col(f"_lo_{m}")).alias(m)
             for m in feeds]
    return grouped.select(*KEY_COLUMNS, *picks, *added), dates


def conflicting_locations(feed: WideFeed) -> DataFrame:
    """Locations whose rows in this feed differ, with their row count."""
    return collapse_rows(feed).where(~F.col("agree")).select(*KEY_COLUMNS, "n_rows")


def explode_cells(rows: DataFrame, feed: WideFeed, measure: str) -> DataFrame:
    """Long cells ``measure, <location>, date, text`` of non-NULL day cells."""
    return (rows.select(*KEY_COLUMNS, F.posexplode("cells").alias("pos", "text"))
            .where(F.col("text").isNotNull())
            .select(F.lit(measure).alias("measure"), *KEY_COLUMNS,
                    F.element_at(feed.dates_literal(), F.col("pos") + 1).alias("date"), "text"))


def feed_cells(feed: WideFeed, measure: str) -> DataFrame:
    """Non-NULL cells of the locations whose rows agree."""
    return explode_cells(collapse_rows(feed).where("agree"), feed, measure)


def count_value(text: Column) -> Column:
    """Text to a whole count, truncating any fraction toward zero.

    Whole-number text is cast exactly; other text (fractions, exponents)
    goes through double.  Choosing the path first avoids a failing cast
    per cell, which costs far more than the cast itself.
    """
    t = F.trim(text)
    fractional = t.contains(".") | t.contains("e") | t.contains("E")
    return F.when(fractional, t.try_cast("double").try_cast("bigint")).otherwise(t.try_cast("bigint"))


def decimal_value(text: Column) -> Column:
    """Text to a double, fractions kept."""
    return text.try_cast("double")


def typed_cells(cells: DataFrame, counts: str = "integer") -> DataFrame:
    """Replace ``text`` by a numeric ``value``; cells that are not numbers drop."""
    cast = count_value if counts == "integer" else decimal_value
    return (cells.withColumn("value", cast(F.col("text"))).drop("text")
            .where(F.col("value").isNotNull()))
