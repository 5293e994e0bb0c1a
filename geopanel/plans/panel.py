"""Panel jobs: the long counts, the panel and its exploratory variant."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import MEASURES, RATES
from geopanel.operators.cells import count_value, decimal_value, feed_cells, location_rows, typed_cells
from geopanel.operators.panel import panel_from_location_rows
from geopanel.sources.feeds import KEY_COLUMNS, WideFeed
from geopanel.sources.tables import read_aliases, read_feeds


@dataclass(frozen=True)
class StoredPanel:
    """A panel written by the ``build-panel`` job.

    Every analysis of the panel takes one in place of the folder of feeds, and then reads no feed.
    ``totals`` is where its area-by-date totals are stored, if they are; analyses of
    whole areas then don't sum all locations again.
    """

    path: str
    totals: str | None = None


def cells_of_feeds(feeds: dict[str, WideFeed], counts: str = "integer") -> DataFrame:
    """Typed non-NULL cells of all feeds, one row per (measure, location, date)."""
    parts = [typed_cells(feed_cells(feed, measure), counts) for measure, feed in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def panel_from_feeds(feeds: dict[str, WideFeed], aliases: DataFrame | None,
                     counts: str = "integer") -> DataFrame:
    """The panel of the three feeds, one shuffle of wide rows keyed by location."""
    rows, dates = location_rows(feeds)
    cast = count_value if counts == "integer" else decimal_value
    return panel_from_location_rows(rows, dates, cast, aliases, tuple(feeds))


def build_panel(spark: SparkSession, folder: str | StoredPanel) -> DataFrame:
    """The panel: whole counts, aliased areas, day number and daily rates."""
    if isinstance(folder, StoredPanel):
        return spark.read.parquet(folder.path).select(
            "sub_area", "area", "lat", "long", "date", *MEASURES, "day", *RATES)
    return panel_from_feeds(read_feeds(spark, folder), read_aliases(spark, folder), "integer")


def build_panel_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory panel: counts as delivered (double), areas unaliased."""
    if isinstance(folder, StoredPanel):
        raise ValueError("a stored panel has whole counts and aliased areas; exploratory jobs start from the feeds")
    return panel_from_feeds(read_feeds(spark, folder), None, "decimal")


def long_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every reported cell of the three feeds as (measure, location, date, value)."""
    cells = cells_of_feeds(read_feeds(spark, folder), "decimal")
    return cells.select(
        "measure", F.col("province_state").alias("sub_area"),
        F.col("country_region").alias("area"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("long").try_cast("double").alias("long"),
        "date", "value")


__all__ = ["StoredPanel", "build_panel", "build_panel_raw", "long_counts", "cells_of_feeds",
           "panel_from_feeds", "KEY_COLUMNS"]
