"""Area and worldwide roll-ups of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import PANEL_MEASURES
from geopanel.operators.rollup import (focus_bucket, keep_active_groups, latest_per_group,
                                       measure_extents, step_intervals, sum_measures)
from geopanel.functions.columns import sum0
from geopanel.plans.panel import StoredPanel, build_panel


def area_daily_totals_of(panel: DataFrame) -> DataFrame:
    """Area-by-date sums of the six panel measures."""
    return sum_measures(panel, ["area", "date"])


def area_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Area-by-date totals of all six panel measures, the shared roll-up."""
    if isinstance(folder, StoredPanel) and folder.totals:
        return spark.read.parquet(folder.totals).select("area", "date", *PANEL_MEASURES)
    return area_daily_totals_of(build_panel(spark, folder))


def global_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide totals per date of the six panel measures."""
    return sum_measures(build_panel(spark, folder), ["date"])


def area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, the six measures summed over all locations and dates (pooled)."""
    return sum_measures(build_panel(spark, folder), ["area"])


def latest_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's totals on its own latest date; ``stopped`` when that is before the panel's end."""
    daily = area_daily_totals(spark, folder)
    end = daily.select(F.max("date")).scalar()
    return (latest_per_group(daily, ["area"])
            .select("area", "date", "n_cases", "n_deaths", "n_recovered", "n_cases_per_day",
                    (F.col("date") < end).alias("stopped")))


def cumulative_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Area-date totals for areas that ever had cases (all their dates kept)."""
    return keep_active_groups(area_daily_totals(spark, folder), ["area"], "n_cases")


def cumulative_focus_vs_rest(spark: SparkSession, folder: str, focus: str = "China",
                             rest: str = "Everywhere Else") -> DataFrame:
    """Cumulative cases per date for one focus area and for all other areas together."""
    panel = build_panel(spark, folder)
    return (panel.withColumn("area", focus_bucket("area", focus, rest))
            .groupBy("area", "date").agg(sum0("n_cases").alias("n_cases")))


def new_cases_focus_vs_rest(spark: SparkSession, folder: str, focus: str = "China",
                            rest: str = "Everywhere Else") -> DataFrame:
    """Daily new cases for the focus area and everywhere else; a bucket stays if its rates sum above 0.

    The rates come from each location before aliasing and roll-up, so a
    location's opening count is never counted as new.
    """
    panel = build_panel(spark, folder)
    daily = (panel.withColumn("area", focus_bucket("area", focus, rest))
             .groupBy("area", "date").agg(sum0("n_cases_per_day").alias("n_cases_per_day")))
    return keep_active_groups(daily, ["area"], "n_cases_per_day")


def case_step_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's cumulative cases as [valid_from, valid_to) steps; open at the end."""
    daily = area_daily_totals(spark, folder).select("area", "date", "n_cases")
    return (step_intervals(daily, ["area"])
            .select("area", F.col("date").alias("valid_from"), "valid_to", "n_cases"))


def area_measure_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Range of each measure per area (free scales) and over all areas (area NULL)."""
    return measure_extents(area_daily_totals(spark, folder), ["area"], list(PANEL_MEASURES))


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: span and count of panel days, first case date and missing deaths."""
    panel = build_panel(spark, folder)
    return panel.groupBy("sub_area", "area", "lat", "long").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.min(F.when(F.col("n_cases") > 0, F.col("date"))).alias("first_case_date"),
        F.count(F.when(F.col("n_deaths").isNull(), F.lit(1))).alias("n_deaths_missing"))


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest panel date, the latest day number and a one-line label."""
    panel = build_panel(spark, folder)
    out = panel.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                    F.max("day").alias("last_day"))
    label = F.concat(F.lit("latest date: "), F.date_format("last_date", "yyyy-MM-dd"),
                     F.lit(", day "), F.col("last_day").cast("string"))
    return out.withColumn("label", label)
