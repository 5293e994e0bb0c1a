"""Assemble the location-by-date panel.

From wide feeds, each location's day arrays are zipped and exploded in
place (``panel_from_location_rows``).  From long cells, the cells of all
measures are unioned and
pivoted by one aggregation on (location, date) (``assemble_panel``).
Either way the daily rates come from one window per location that reuses
the hash partitioning by location produced when the feeds were
de-duplicated, so the long table is never shuffled.  Location keys stay
text until the final projection: grouping on raw doubles would make Spark
normalise them inside the window and re-shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel import MEASURES, RATES
from geopanel.sources.feeds import KEY_COLUMNS, dates_literal

MEASURE_NAMES = {"confirmed": "n_cases", "deaths": "n_deaths", "recovered": "n_recovered"}


def align_measures(cells: DataFrame, keys=KEY_COLUMNS) -> DataFrame:
    """One row per (location, date) with a confirmed value.

    ``n_deaths`` and ``n_recovered`` are NULL where that feed has no cell.
    Grouping matches NULL key parts to each other, which a plain equi-join
    would not.
    """
    picks = [F.max(F.when(F.col("measure") == m, F.col("value"))).alias(out)
             for m, out in MEASURE_NAMES.items()]
    return (cells.groupBy(*keys, "date").agg(*picks)
            .where(F.col("n_cases").isNotNull()))


def daily_rates(df: DataFrame, keys=KEY_COLUMNS, measures=MEASURES, rates=RATES,
                order: str = "date") -> DataFrame:
    """Change per elapsed day against the previous row of the same series.

    The first row of a series is 0 for every measure; otherwise the rate
    is (value - previous value) / days between, NULL when either value is
    NULL.  Decreases are kept.  All rates share one window.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(order).over(w)
    gap = F.datediff(F.col(order), prev).cast("double")
    cols = {}
    for m, r in zip(measures, rates):
        change = (F.col(m) - F.lag(m).over(w)).cast("double")
        cols[r] = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(change, gap))
    return df.withColumns(cols)


def day_index(df: DataFrame, origin: Column, name: str = "day") -> DataFrame:
    """Whole days since ``origin`` (a scalar column such as a subquery)."""
    return df.withColumn(name, F.datediff(F.col("date"), origin).cast("int"))


def panel_origin(cells: DataFrame) -> Column:
    """Earliest date with a confirmed value, as a scalar subquery."""
    return (cells.where((F.col("measure") == "confirmed") & F.col("value").isNotNull())
            .select(F.min("date")).scalar())


def recode_labels(df: DataFrame, aliases: DataFrame, col: str = "area",
                  name_col: str = "area_name", alias_col: str = "alias") -> DataFrame:
    """Replace exact matches of ``col`` by their alias; others pass through.

    The alias list is de-duplicated on its name column, so the join never
    multiplies rows.  It is left to the planner's size check whether the
    list is broadcast: below ``spark.sql.autoBroadcastJoinThreshold`` (as
    estimated from the files, and re-checked by adaptive execution on the
    real size) it is, otherwise the join shuffles.
    """
    lookup = (aliases.where(F.col(name_col).isNotNull())
              .groupBy(name_col).agg(F.min(alias_col).alias("_alias")))
    joined = df.join(lookup, df[col] == lookup[name_col], "left")
    return joined.withColumn(col, F.coalesce(F.col("_alias"), df[col])).drop(name_col, "_alias")


def assemble_panel(cells: DataFrame, aliases: DataFrame | None = None,
                   origin: Column | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Typed long cells (``measure, <location>, date, value``) to the panel.

    ``origin`` fixes the date of day 0 (default: the earliest confirmed
    date of ``cells``); ``extra`` adds columns computed from the original
    location keys, such as a storage bucket.
    """
    return panel_of_counts(align_measures(cells), aliases, origin if origin is not None else panel_origin(cells), extra)


def panel_of_counts(counts: DataFrame, aliases: DataFrame | None = None,
                    origin: Column | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
    """The panel from one row per location and date with the count of each measure."""
    if origin is None:
        origin = counts.select(F.min("date")).scalar()
    return label_panel(day_index(daily_rates(counts), origin), aliases, extra)


def label_panel(df: DataFrame, aliases: DataFrame | None = None,
                extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows keyed by the original location to the panel's columns and area names."""
    extra = extra or {}
    if extra:
        df = df.withColumns(extra)
    out = df.withColumnRenamed("country_region", "area")
    if aliases is not None:
        out = recode_labels(out, aliases)
    return out.select(
        F.col("province_state").alias("sub_area"), "area",
        F.col("lat").try_cast("double").alias("lat"),
        F.col("long").try_cast("double").alias("long"),
        "date", *MEASURES, "day", *RATES, *extra)


def panel_from_location_rows(rows: DataFrame, dates, cast, aliases: DataFrame | None = None,
                             feeds=("confirmed", "deaths", "recovered")) -> DataFrame:
    """The panel from one row per location holding each feed's day texts; see :func:`day_counts`."""
    cells = day_counts(rows, dates, cast, feeds)
    return label_panel(day_index(daily_rates(cells), first_day(rows, dates, cast, feeds)), aliases)


def day_counts(rows: DataFrame, dates, cast, feeds=("confirmed", "deaths", "recovered")) -> DataFrame:
    """``<location>, date`` and the count of each measure, wherever there is a confirmed one.

    ``rows`` has the location keys and, per feed, an array of day texts
    aligned with ``dates`` (as made by ``location_rows``); ``cast`` turns a
    text into a count.  The three arrays are zipped and exploded in place,
    so the long table is never shuffled: the rate window needs rows
    clustered by location, which the de-duplication already produced, and
    only sorts each partition by date.  Every step is a built-in
    expression with generated code.
    """
    n_days = len(dates)
    # A feed without the location gives a day-long array of NULLs, since
    # zipping with a NULL array would drop the location.
    filled = [F.coalesce(F.col(f), F.array_repeat(F.lit(None).cast("string"), n_days)).alias(m)
              for f, m in zip(feeds, MEASURES)]
    zipped = (rows.where(F.col(feeds[0]).isNotNull())
              .select(*KEY_COLUMNS, F.arrays_zip(*filled).alias("cells")))
    texts = (zipped.select(*KEY_COLUMNS, F.posexplode("cells").alias("pos", "cell"))
             .where(F.col("cell")[MEASURES[0]].isNotNull()))
    cells = texts.select(*KEY_COLUMNS, F.element_at(dates_literal(dates), F.col("pos") + 1).alias("date"),
                         *[cast(F.col("cell")[m]).alias(m) for m in MEASURES])
    return cells.where(F.col(MEASURES[0]).isNotNull())


def first_day(rows: DataFrame, dates, cast, feeds=("confirmed", "deaths", "recovered")) -> Column:
    """Earliest date with a confirmed count in ``location_rows``, as a scalar subquery.

    The subquery reads every feed column of ``rows``, so its plan keeps the
    panel's shuffle unchanged and adaptive execution reuses that shuffle
    instead of reading and shuffling the feeds a second time.
    """
    first, *others = feeds
    position = F.array_position(F.transform(first, lambda t: cast(t).isNotNull()), True)
    everything_read = reduce(lambda a, b: a & b,
                             [F.coalesce(F.size(f), F.lit(0)) >= 0 for f in others], F.lit(True))
    earliest = F.min(F.when(everything_read & (position > 0), position))
    return rows.select(F.element_at(dates_literal(dates), earliest.cast("int"))).scalar()
