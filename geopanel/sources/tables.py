"""Named tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.sources.feeds import WideFeed, read_wide_feed
from geopanel.sources.sinks import write_table

FEED_TABLES = {
    "confirmed": "confirmed_feed",
    "deaths": "deaths_feed",
    "recovered": "recovered_feed",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_feeds(spark: SparkSession, folder: str) -> dict[str, WideFeed]:
    """The three wide feeds of a folder, keyed by measure name."""
    return {m: read_wide_feed(spark, table_path(folder, t)) for m, t in FEED_TABLES.items()}


def import_csv(spark: SparkSession, source: str, folder: str) -> None:
    """Store the feeds and area names published as ``<source>/<name>.csv`` as the tables of ``folder``.

    All columns stay text, which the feed reader casts itself; a rerun replaces the tables.
    """
    for name in (*FEED_TABLES.values(), "area_aliases"):
        rows = spark.read.csv(f"{source.rstrip('/')}/{name}.csv", header=True, nullValue="NA", escape='"')
        write_table(rows, table_path(folder, name))


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_revisions")


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "area_aliases")
