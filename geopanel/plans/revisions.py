"""Jobs that apply later corrections to the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.columns import ratio
from geopanel.operators.cells import collapse_rows, count_value, location_rows
from geopanel.operators.panel import first_day, panel_of_counts, recode_labels
from geopanel.operators.revisions import (CELL, apply_revisions, asked_cells, beside_days, count_versions, lag_days,
                                          latest_revisions, revised_day_counts, revision_rows, slot_cells,
                                          unknown_locations, with_feed_values)
from geopanel.plans.panel import cells_of_feeds
from geopanel.sources.feeds import KEY_COLUMNS
from geopanel.sources.sinks import staged, write_table
from geopanel.sources.tables import read_aliases, read_feeds, read_revisions

LONG_COLUMNS = ["measure", "sub_area", "area", "lat", "long", "date"]


def _located(df: DataFrame) -> list:
    return [F.col("measure"), F.col("province_state").alias("sub_area"),
            F.col("country_region").alias("area"),
            F.col("lat").try_cast("double").alias("lat"),
            F.col("long").try_cast("double").alias("long"), F.col("date")]


def current_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The correction that holds for each cell."""
    return latest_revisions(revision_rows(read_revisions(spark, folder)))


def apply_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Long counts after the latest correction of each cell is upserted."""
    merged = apply_revisions(read_feeds(spark, folder), current_revisions(spark, folder))
    return merged.select(*_located(merged), "value", "source", "revision_id")


def count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every count with the time it was current, to reproduce reports of any past moment."""
    feeds, rows = read_feeds(spark, folder), revision_rows(read_revisions(spark, folder))
    located = beside_days(feeds, rows.select(*CELL).distinct())
    revised = asked_cells(located).withColumnRenamed("feed_value", "value").where(F.col("value").isNotNull())
    others = slot_cells(located.select(*KEY_COLUMNS, "texts", F.col("asked.slot").alias("revised")), feeds, "revised").where(
        F.col("feed_value").isNotNull() & ~F.coalesce(F.array_contains("revised", F.col("slot")), F.lit(False)))
    versions = count_versions(revised, rows).unionByName(others.select(
        *CELL, F.col("feed_value").alias("value"), F.lit("feed").alias("source")), allowMissingColumns=True)
    return versions.select(*_located(versions), "valid_from", "valid_to", "value", "source", "revision_id")


def panel_with_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The panel rebuilt from the revised counts: rates and totals use revised numbers."""
    feeds, winners = read_feeds(spark, folder), current_revisions(spark, folder)
    # A correction never takes a count away, so the first day is that of the feed or of a correction.
    rows, dates = location_rows({"confirmed": feeds["confirmed"]})
    corrected = winners.where("measure = 'confirmed' AND value IS NOT NULL").select(F.min("date")).scalar()
    origin = F.least(first_day(rows, dates, count_value, ("confirmed",)), corrected)
    return panel_of_counts(revised_day_counts(feeds, winners), read_aliases(spark, folder), origin)


def revision_impact_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure and aliased area: revised cells, new cells and net change of the counts."""
    revised = current_revisions(spark, folder).where(F.col("value").isNotNull()).select(*CELL, "value")
    named = recode_labels(with_feed_values(read_feeds(spark, folder), revised).withColumnRenamed("country_region", "area"),
                          read_aliases(spark, folder))
    return named.groupBy("measure", "area").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("feed_value").isNull(), F.lit(1))).alias("n_new"),
        F.sum(F.col("value") - F.coalesce(F.col("feed_value"), F.lit(0))).cast("bigint")
        .alias("net_change"))


def revision_settling(spark: SparkSession, folder: str, ages: tuple[int, ...] = (1, 3, 7, 14, 30, 90)) -> DataFrame:
    """How many of each area's revised counts still differ from their final value so many days after the report date.

    The count at an age follows from the corrections fetched before the end of
    that day (UTC).
    """
    rows = revision_rows(read_revisions(spark, folder))
    fetch = F.struct("fetched_at", "revision_id", "value")
    day = F.unix_date("date").cast("bigint")
    known = [F.max(F.when(F.unix_seconds("fetched_at") < (day + 1 + a) * 86400, fetch))["value"] for a in ages]
    revised = rows.groupBy(*CELL).agg(F.max(fetch)["value"].alias("last"), F.array(*known).alias("known"))
    cells = with_feed_values(read_feeds(spark, folder), revised).select(
        "measure", F.col("country_region").alias("area"), "last", "feed_value", F.explode(F.arrays_zip(F.array(*map(F.lit, ages)).alias("age_days"), F.col("known").alias("known"))).alias("then"))
    final, then = F.coalesce("last", "feed_value"), F.coalesce("then.known", "feed_value")
    n, still_open = F.count(F.lit(1)), F.count(F.when(~final.eqNullSafe(then), 1))
    return (recode_labels(cells, read_aliases(spark, folder)).groupBy("measure", "area", F.col("then.age_days").alias("age_days"))
            .agg(n.alias("n_revised"), still_open.alias("n_open"),
                 F.sum(F.coalesce(final, F.lit(0)) - F.coalesce(then, F.lit(0))).cast("bigint").alias("change_to_come"),
                 (F.lit(1.0) - still_open / n).alias("share_settled")))


def _deltas_by_age(spark: SparkSession, folder: str, as_of: Column, oldest: int) -> DataFrame:
    """What corrections had changed in each area's counts of a date when it was so many days old.

    Returns ``measure, area, date, age_days, delta, n_new`` (cells that no feed has)
    for ages up to ``oldest`` before ``as_of``.  A correction counts from the first
    midnight after it came until that after the next one for the same cell.
    """
    day = F.unix_date("date").cast("bigint")
    rows = revision_rows(read_revisions(spark, folder)).where(
        (F.unix_seconds("fetched_at") < F.unix_date(as_of).cast("bigint") * 86400) & (F.col("date") < as_of))
    known_at = F.greatest(F.floor(F.unix_seconds("fetched_at") / 86400) - day, F.lit(0))
    later = Window.partitionBy(*CELL).orderBy("fetched_at", "revision_id")
    last_age = F.least(F.datediff(as_of, "date") - 1, F.lit(oldest))
    held = rows.withColumn("from_age", known_at).withColumn("until", F.coalesce(F.lead("from_age").over(later) - 1, last_age))
    held = held.withColumn("until", F.least("until", last_age)).where("from_age <= until AND value IS NOT NULL")
    cells = with_feed_values(read_feeds(spark, folder), held.select(*CELL, "value", "from_age", "until")).select(
        "measure", F.col("country_region").alias("area"), "date", (F.col("value") - F.coalesce("feed_value", F.lit(0))).alias("delta"),
        F.col("feed_value").isNull().cast("int").alias("new"), F.explode(F.sequence(F.col("from_age").cast("int"), F.col("until").cast("int"))).alias("age_days"))
    return cells.groupBy("measure", "area", "date", "age_days").agg(F.sum("delta").alias("delta"), F.sum("new").alias("n_new"))


def count_nowcast(spark: SparkSession, folder: str, as_of: str | None = None, settled: int = 90) -> DataFrame:
    """What each area's newest counts will probably become once corrections are in, with a range.

    Dates at least ``settled`` days old tell by which factor counts of each age still
    grew.  ``as_of`` is a day, by default that after the latest count; nothing
    that came later is used.  The range holds the factors of nine in ten old dates.
    """
    cells = cells_of_feeds(read_feeds(spark, folder), "integer")
    sums = staged(cells.groupBy("measure", F.col("country_region").alias("area"), "date").agg(
        F.sum("value").alias("total"), F.count("*").alias("n")), "feed-sums")
    latest = sums.agg(F.date_add(F.max("date"), 1)).first()[0]
    now = F.lit(as_of or latest).cast("date")
    deltas = staged(_deltas_by_age(spark, folder, now, settled), "corrections-by-age")
    sums = sums.where(F.col("date") < now)
    age = F.datediff(now, "date") - 1
    every_age = F.explode(F.sequence(F.lit(0), F.lit(settled))).alias("age_days")
    old = (sums.where(age >= settled).select("measure", "date", every_age, F.col("total").alias("count"))
           .unionByName(deltas.where(age >= settled).select("measure", "date", "age_days", F.col("delta").alias("count")))
           .groupBy("measure", "date", "age_days").agg(F.sum("count").alias("then")))
    final = old.where(F.col("age_days") == settled).select("measure", "date", F.col("then").alias("final"))
    by_date = old.join(final, ["measure", "date"], "left").withColumn("final", F.coalesce("final", F.lit(0)))
    ranked = (by_date.where("then <> 0").groupBy("measure", "age_days")
              .agg(F.sort_array(F.collect_list(F.col("final") / F.col("then"))).alias("single")))
    at = {name: F.element_at("single", F.greatest(F.ceil(F.size("single") * part / 100), F.lit(1)).cast("int")).alias(name)
          for name, part in (("low", F.lit(5)), ("high", F.lit(95)))}
    factors = (by_date.groupBy("measure", "age_days").agg(ratio(F.sum("final"), F.sum("then")).alias("factor"))
               .join(ranked.select("measure", "age_days", *at.values()), ["measure", "age_days"], "left"))
    young = (sums.where(age < settled).select("measure", "area", "date", F.col("total").alias("count"), "n")
             .unionByName(deltas.where((age < settled) & (F.col("age_days") == age))
                          .select("measure", "area", "date", F.col("delta").alias("count"), F.col("n_new").alias("n"))))
    named = recode_labels(young, read_aliases(spark, folder)).groupBy("measure", "area", "date").agg(
        F.sum("count").alias("known_count"), F.sum("n").alias("n")).where("n > 0").withColumn("age_days", age.cast("int"))
    return named.join(factors, ["measure", "age_days"], "left").select(
        "measure", "area", "date", "age_days", "known_count", (F.col("known_count") * F.col("factor")).alias("expected_count"),
        (F.col("known_count") * F.col("low")).alias("low"), (F.col("known_count") * F.col("high")).alias("high"))


def late_revisions(spark: SparkSession, folder: str, threshold: int = 14) -> DataFrame:
    """Corrections fetched more than ``threshold`` whole days after the day they revise."""
    revs = read_revisions(spark, folder).dropDuplicates(["revision_id"])
    return (revs.withColumn("lag_days", lag_days())
            .where(F.col("lag_days") > threshold)
            .select("revision_id", "measure", "province_state", "country_region", "report_date",
                    "fetched_at", "value", "lag_days"))


def revisions_of_unknown_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Side output of the merge: corrections naming a location no feed has."""
    feeds = read_feeds(spark, folder)
    locations = reduce(DataFrame.unionByName,
                       [collapse_rows(f).select(*KEY_COLUMNS) for f in feeds.values()]).distinct()
    rows = revision_rows(read_revisions(spark, folder))
    return unknown_locations(rows, locations)


def merge_revisions_into(spark: SparkSession, folder: str, path: str,
                         unknown_path: str | None = None) -> int:
    """Bring the revised long counts stored at ``path`` up to the feeds and corrections.

    Every feed carries its full history, so the table is written anew from them,
    partitioned by measure and date: new days come in, and a withdrawn correction
    gives way to the feed's value or, without one, to no row.  Running twice
    gives the same table, and a run that failed is repaired by the next.
    Corrections of unknown locations are written to ``unknown_path`` when given;
    their number is returned.
    """
    unknown = revisions_of_unknown_locations(spark, folder)
    if unknown_path:
        write_table(unknown, unknown_path)
        unknown = spark.read.schema(unknown.schema).parquet(unknown_path)
    n_unknown = unknown.count()
    write_table(apply_count_revisions(spark, folder), path, ["measure", "date"], files_per_partition=1)
    return n_unknown
