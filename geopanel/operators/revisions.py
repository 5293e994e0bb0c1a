"""Later corrections to single cells of the feeds.

A correction names a cell by measure, location and report date.  Several
may arrive for one cell, out of time order and re-delivered; the current
one has the latest ``fetched_at``, ties broken by the larger id.  A
current correction without a value withdraws nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.operators.cells import count_value, days_of, location_rows
from geopanel.operators.panel import MEASURE_NAMES, align_measures
from geopanel.sources.feeds import KEY_COLUMNS, WideFeed, dates_literal

CELL = ("measure", *KEY_COLUMNS, "date")


def revision_rows(revisions: DataFrame) -> DataFrame:
    """Corrections with location keys spelled as the feed cells spell them.

    Coordinates become text the same way the feed reader writes them, so
    cells match exactly; re-deliveries (same ``revision_id``) count once.
    """
    return (revisions.dropDuplicates(["revision_id"])
            .select("revision_id", "fetched_at", "measure", "province_state", "country_region",
                    F.col("lat").cast("string").alias("lat"),
                    F.col("long").cast("string").alias("long"),
                    F.col("report_date").alias("date"), "value"))


def latest_revisions(rows: DataFrame) -> DataFrame:
    """Per cell: the current correction and the number of distinct corrections.

    ``max`` over (fetched_at, revision_id, value) picks the latest fetch and,
    among equal fetch times, the larger id; partial aggregation keeps a cell
    with very many corrections from landing on one task whole.
    """
    best = F.max(F.struct("fetched_at", "revision_id", "value"))
    return (rows.groupBy(*CELL)
            .agg(best.alias("_w"), F.count(F.lit(1)).alias("n_revisions"))
            .select(*CELL, F.col("_w.revision_id").alias("revision_id"),
                    F.col("_w.fetched_at").alias("fetched_at"),
                    F.col("_w.value").alias("value"), "n_revisions"))


def beside_days(feeds: dict[str, WideFeed], cells: DataFrame) -> DataFrame:
    """Put ``cells (measure, <location>, date, ...)`` beside the day texts of their location.

    Returns one row per location with ``texts``, the texts of all days of the
    first feed, then those of the next, and ``asked``, the location's cells with the
    ``slot`` of each in ``texts`` (NULL where the feeds have no such day or measure).
    The cells of a location travel as one array, so it must not have more of
    them than fit in one row: a few for each day.
    """
    dates = days_of(feeds)
    start = F.coalesce(*[F.when(F.col("measure") == m, k * len(dates)) for k, m in enumerate(feeds)])
    position = F.array_position(dates_literal(dates), F.col("date"))
    slot = F.when(position > 0, start + position - 1).cast("int").alias("slot")
    others = [c for c in cells.columns if c not in KEY_COLUMNS]
    rows, _ = location_rows(feeds, cells.groupBy(*KEY_COLUMNS).agg(F.collect_list(F.struct(*others, slot)).alias("asked")))
    nothing = F.array_repeat(F.lit(None).cast("string"), len(dates))
    return rows.select(*KEY_COLUMNS, F.concat(*[F.coalesce(m, nothing) for m in feeds]).alias("texts"), "asked")


def asked_cells(rows: DataFrame) -> DataFrame:
    """The cells given to :func:`beside_days`, with the feed's own whole count as ``feed_value``."""
    asked = rows.select(*KEY_COLUMNS, "texts", F.explode("asked").alias("asked"))
    return asked.select(*KEY_COLUMNS, "asked.*", count_value(F.get("texts", F.col("asked.slot"))).alias("feed_value")).drop("slot")


def with_feed_values(feeds: dict[str, WideFeed], cells: DataFrame) -> DataFrame:
    """Add ``feed_value``, the feed's own whole count or NULL, to ``cells``; see :func:`beside_days`."""
    return asked_cells(beside_days(feeds, cells))


def slot_cells(rows: DataFrame, feeds: dict[str, WideFeed], *others: str) -> DataFrame:
    """Every slot of ``texts`` as a row ``measure, <location>, date, slot, feed_value, <others>``."""
    dates = days_of(feeds)
    measure = F.element_at(F.array(*map(F.lit, feeds)), F.expr(f"CAST(slot DIV {max(len(dates), 1)} AS INT) + 1"))
    date = F.element_at(dates_literal(dates), F.col("slot") % max(len(dates), 1) + 1)
    return rows.select(*KEY_COLUMNS, *others, F.posexplode("texts").alias("slot", "text")).select(
        measure.alias("measure"), *KEY_COLUMNS, date.alias("date"), "slot", count_value(F.col("text")).alias("feed_value"), *others)


def _fixes() -> Column:
    """The corrections with a value among ``asked``, by slot."""
    valid = F.filter("asked", lambda a: a.slot.isNotNull() & a.value.isNotNull())
    return F.map_from_entries(F.transform(valid, lambda a: F.struct(a.slot, F.struct(a.value.alias("value"), a.revision_id.alias("id"))))).alias("fixes")


def _without_slot(rows: DataFrame) -> DataFrame:
    """Current corrections of days or measures that no feed has."""
    return rows.select(*KEY_COLUMNS, F.explode("asked").alias("a")).where("a.slot IS NULL AND a.value IS NOT NULL").select(
        "a.measure", *KEY_COLUMNS, "a.date", "a.value", F.lit("revision").alias("source"), "a.revision_id")


def apply_revisions(feeds: dict[str, WideFeed], winners: DataFrame) -> DataFrame:
    """Upsert the current corrections into the feeds' whole counts.

    ``winners`` is the output of :func:`latest_revisions`.  Returns one row per
    cell with ``value``, ``source`` ('revision' or 'feed') and ``revision_id``.
    Corrections of cells the feeds lack create rows.  Each location's row looks
    its corrections up while its days are spread, so no long row is sorted,
    grouped or shuffled.
    """
    rows = beside_days(feeds, winners.select(*CELL, "value", "revision_id"))
    fix = F.element_at("fixes", F.col("slot"))
    cells = slot_cells(rows.select(*KEY_COLUMNS, "texts", _fixes()), feeds, "fixes").select(
        *CELL, F.coalesce(fix["value"], "feed_value").alias("value"),
        F.when(fix.isNotNull(), "revision").otherwise("feed").alias("source"), fix["id"].alias("revision_id"))
    return cells.where(F.col("value").isNotNull()).unionByName(_without_slot(rows))


def revised_day_counts(feeds: dict[str, WideFeed], winners: DataFrame, only_revised: bool = False) -> DataFrame:
    """``<location>, date`` and the revised count of each measure, wherever there is a confirmed one.

    With ``only_revised``, only locations with any correction.  The rows of a
    location stay together, as the daily rates need them.
    """
    rows = beside_days(feeds, winners.select(*CELL, "value", "revision_id"))
    if only_revised:
        rows = rows.where(F.col("asked").isNotNull())
    dates = days_of(feeds)
    # What stands beside a generator is computed for each row it makes, so the corrections are put in order before.
    days = rows.select(*KEY_COLUMNS, "texts", _fixes()).select("*", F.posexplode(dates_literal(dates)).alias("pos", "date"))
    slots = {MEASURE_NAMES[m]: F.col("pos") + k * len(dates) for k, m in enumerate(feeds)}
    counts = days.select(*KEY_COLUMNS, "date", *[
        F.coalesce(F.element_at("fixes", s)["value"], count_value(F.get("texts", s))).alias(m) for m, s in slots.items()])
    n = int(winners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = align_measures(_without_slot(rows)).repartition(n, *KEY_COLUMNS)
    return counts.where(F.col("n_cases").isNotNull()).unionByName(more)


def count_versions(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Every value that a corrected cell had, with the time from which and until which it was current.

    ``cells`` are typed feed cells, best only those that were ever corrected, since all are sorted; ``rows`` the output of :func:`revision_rows`.
    Of corrections fetched at the same moment the largest id holds.  One without a
    value brings the feed's count back, or leaves the cell without one.
    ``valid_from`` is NULL for the feed's own count before any correction changed
    it, ``valid_to`` for what still holds.
    """
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    feed = cells.select(*CELL, F.lit(None).cast("timestamp").alias("valid_from"), F.col("value").cast("bigint").alias("feed_value"),
                        F.lit(None).cast("bigint").alias("rev_value"), F.lit(None).cast("bigint").alias("rev_id"))
    fetched = (rows.groupBy(*CELL, "fetched_at").agg(F.max(F.struct("revision_id", "value")).alias("_w"))
               .select(*CELL, F.col("fetched_at").alias("valid_from"), F.lit(None).cast("bigint").alias("feed_value"),
                       F.col("_w.value").cast("bigint").alias("rev_value"), F.col("_w.revision_id").alias("rev_id"))
               .repartition(n, *KEY_COLUMNS))
    by_time = Window.partitionBy(*CELL).orderBy(F.asc_nulls_first("valid_from"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revised = F.col("rev_value").isNotNull()
    states = feed.unionByName(fetched).select(
        *CELL, "valid_from", F.coalesce("rev_value", F.first("feed_value", ignorenulls=True).over(so_far)).alias("value"),
        F.when(revised, "revision").otherwise("feed").alias("source"), F.when(revised, F.col("rev_id")).alias("revision_id"))
    as_before = (F.col("value").eqNullSafe(F.lag("value").over(by_time))
                 & F.col("revision_id").eqNullSafe(F.lag("revision_id").over(by_time)))
    changes = states.withColumn("same", as_before).where(~F.col("same")).drop("same")
    return changes.withColumn("valid_to", F.lead("valid_from").over(by_time)).where(F.col("value").isNotNull())


def unknown_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Corrections whose location is in none of the feeds (NULL equals NULL)."""
    cond = [rows[k].eqNullSafe(locations[k]) for k in KEY_COLUMNS]
    return rows.join(locations, cond, "left_anti")


def lag_days(fetched_at: str = "fetched_at", report_date: str = "report_date"):
    """Whole days from UTC midnight of the report date to the fetch, rounded down."""
    seconds = F.unix_seconds(F.col(fetched_at)) - F.unix_date(F.col(report_date)).cast("bigint") * 86400
    return F.floor(seconds / F.lit(86400)).cast("int")
