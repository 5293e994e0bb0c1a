"""Regular surveillance of the panel: the weekly bulletin, and days on which reported numbers can't be real."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel import MEASURES
from geopanel.functions.columns import ratio
from geopanel.operators.curves import moving_median, side_by_side
from geopanel.plans.panel import build_panel
from geopanel.sources.sinks import staged

LOCATION = ["sub_area", "area", "lat", "long"]
NEW = {"n_cases": "new_cases", "n_deaths": "new_deaths", "n_recovered": "new_recovered"}
#: Locations whose medians are taken together; more of them need more memory and are no faster.
SIDE_BY_SIDE = 32


def _weekly_growth(panel: DataFrame) -> DataFrame:
    """``area, week`` and how much each measure grew, for weeks in which the area has rows.

    Each location is reduced to its first and last count of a week before rows are
    ordered, so only a seventh of the panel is shuffled.
    """
    edge = lambda pick, m: pick(F.when(F.col(m).isNotNull(), F.struct("date", m)))[m]
    weeks = panel.withColumn("week", F.trunc("date", "week")).groupBy(*LOCATION, "week").agg(
        *[edge(F.min, m).alias(f"first_{m}") for m in MEASURES], *[edge(F.max, m).alias(f"last_{m}") for m in MEASURES])
    before = Window.partitionBy(*LOCATION).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda m: F.coalesce(F.last(f"last_{m}", ignorenulls=True).over(before), F.col(f"first_{m}"))
    grown = weeks.select("area", "week", *[(F.col(f"last_{m}") - known(m)).alias(NEW[m]) for m in MEASURES])
    return grown.groupBy("area", "week").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in NEW.values()])


def weekly_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """New cases, deaths and recoveries of every area and of the world (area NULL) in every week from Monday to Sunday.

    A location's growth is its last count of the week less the last one before it,
    or less its first one.  ``change`` compares new cases with the week before, and
    areas with equal new cases share a rank.
    """
    grown = staged(_weekly_growth(build_panel(spark, folder)), "weekly-growth")
    first, last = grown.agg(F.min("week"), F.max("week")).first()
    by_week = Window.partitionBy("area").orderBy("week")
    # Weeks without rows get zeros: each row also stands for the gap before it, and the last one for the rest.
    start = F.coalesce(F.date_add(F.lag("week").over(by_week), 7), F.lit(first).cast("date"))
    stop = F.when(F.lead("week").over(by_week).isNull(), F.lit(last).cast("date")).otherwise(F.col("week"))
    spans = grown.withColumns({"start": start, "stop": stop}).withColumn(
        "day", F.explode(F.sequence("start", "stop", F.expr("INTERVAL 7 DAYS"))))
    areas = spans.select(F.col("day").alias("week"), "area", *[
        F.when(F.col("day") == F.col("week"), F.col(c)).otherwise(0).alias(c) for c in NEW.values()])
    ranked = areas.withColumn("rank", F.rank().over(Window.partitionBy("week").orderBy(F.desc("new_cases"))))
    world = areas.groupBy("week").agg(*[F.sum(c).alias(c) for c in NEW.values()]).withColumns(
        {"area": F.lit(None).cast("string"), "rank": F.lit(None).cast("int")})
    previous = F.lag("new_cases").over(by_week)
    change = F.when(previous > 0, ratio(F.col("new_cases") - previous, previous))
    return ranked.unionByName(world).select("week", "area", *NEW.values(), change.alias("change"), "rank",
                                            F.format_number("new_cases", 0).alias("cases_label"))


def _odd_days(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """The days of each location's ``days (date, n_cases_per_day)`` that are far from what is expected."""
    for batch in batches:
        for start in range(0, batch.num_rows, SIDE_BY_SIDE):
            part = batch.slice(start, SIDE_BY_SIDE)
            rows = part.column("days").flatten()
            series = np.repeat(np.arange(part.num_rows), part.column("days").value_lengths().to_numpy())
            day, new = side_by_side(series, rows.field("date").cast(pa.int32()).to_numpy(),
                                    rows.field("n_cases_per_day").to_numpy(zero_copy_only=False))
            level = moving_median(day, new, 10)
            expected = level + moving_median(day, new - level, 28, step=7)
            rest = new - expected
            # The spread is at least 1, so only days beyond that many can be odd.
            spread = np.maximum(1.4826 * moving_median(day, np.abs(rest), 28, wanted=np.abs(rest) > threshold), 1)
            odd = np.nonzero(np.abs(rest) > threshold * spread + 1e-9)
            kind = np.where(new[odd] < 0, "correction", np.where(rest[odd] > 0, "backlog", "shortfall"))
            yield pa.RecordBatch.from_arrays(
                [part.column(c).take(pa.array(odd[0])) for c in LOCATION] + [pa.array(day[odd[1]].astype(np.int32)).cast(pa.date32()),
                 pa.array(new[odd]), pa.array(expected[odd]), pa.array((rest / spread)[odd]), pa.array(kind.tolist(), pa.string())],
                [*LOCATION, "date", "n_cases_per_day", "expected", "score", "kind"])


def reporting_anomalies(spark: SparkSession, folder: str, threshold: float = 6.0) -> DataFrame:
    """Days on which a location's new cases are far from its level and weekday pattern.

    Level, weekday pattern and the usual spread are medians over the days around, so
    single odd days don't move them and plain weekend dips are expected.  A day counts
    when it is more than ``threshold`` spreads away: as a ``correction`` if new cases
    are negative, a ``backlog`` if there are too many, otherwise a ``shortfall``.
    Each location is one row with all its days, so many are compared at once.
    """
    days = build_panel(spark, folder).groupBy(*LOCATION).agg(F.collect_list(F.struct("date", "n_cases_per_day")).alias("days"))
    return days.mapInArrow(
        lambda batches: _odd_days(batches, threshold), "sub_area string, area string, lat double, long double, date date,"
        " n_cases_per_day double, expected double, score double, kind string")
