"""Outcome ratios: mortality and recovery, pooled and per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.columns import ratio, sum0
from geopanel.operators.rollup import keep_active_groups, pooled_ratio, sum_measures
from geopanel.plans.panel import build_panel
from geopanel.plans.rollups import area_daily_totals


def mortality_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, 100 * deaths / cases with both summed over all rows and dates.

    This pooled figure sums cumulative counts across dates; it is not the
    latest rate.  Highest first, NULLs last.
    """
    totals = sum_measures(build_panel(spark, folder), ["area"], ["n_cases", "n_deaths"])
    return (totals.select("area", ratio("n_deaths", "n_cases", 100.0).alias("percent_mortality"),
                          "n_cases", "n_deaths")
            .orderBy(F.desc_nulls_last("percent_mortality"), F.asc("area")))


def global_mortality_of(panel: DataFrame) -> DataFrame:
    return panel.agg(pooled_ratio("n_deaths", "n_cases").alias("mortality"))


def global_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """All deaths over all cases, pooled over every date, with a percent label such as '3.29%'."""
    out = global_mortality_of(build_panel(spark, folder))
    label = F.when(F.col("mortality").isNotNull(), F.concat(
        F.format_string("%.2f", F.bround(F.col("mortality") * 100.0, 2)), F.lit("%")))
    return out.withColumn("label", label)


def global_rates_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Worldwide mortality and recovery fractions per date, beside the pooled mortality."""
    panel = build_panel(spark, folder)
    pooled = global_mortality_of(panel).scalar()
    daily = sum_measures(panel, ["date"], ["n_cases", "n_deaths", "n_recovered"])
    return daily.select(
        "date", "n_cases", "n_deaths", "n_recovered",
        ratio("n_deaths", "n_cases").alias("percent_deaths"),
        ratio("n_recovered", "n_cases").alias("percent_recovered"),
        pooled.alias("global_mortality"))


def global_rates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The row of global_rates_daily on the panel's latest date."""
    daily = global_rates_daily(spark, folder)
    return daily.where(F.col("date") == daily.select(F.max("date")).scalar())


def global_rates_long(spark: SparkSession, folder: str) -> DataFrame:
    """The two worldwide daily fractions as (name, value) rows."""
    daily = global_rates_daily(spark, folder)
    return daily.unpivot(["date", "n_cases", "n_deaths", "n_recovered"],
                         ["percent_deaths", "percent_recovered"], "name", "value")


def _rate_by_area(spark: SparkSession, folder: str, measure: str, name: str) -> DataFrame:
    daily = area_daily_totals(spark, folder).select("area", "date", "n_cases", measure)
    kept = keep_active_groups(daily, ["area"], measure)
    return kept.withColumn(name, ratio(measure, "n_cases"))


def mortality_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and date, deaths over cases, for areas that ever reported deaths."""
    return _rate_by_area(spark, folder, "n_deaths", "percent_deaths")


def recovery_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and date, recoveries over cases, for areas that ever reported recoveries."""
    return _rate_by_area(spark, folder, "n_recovered", "percent_recovered")


__all__ = ["mortality_by_area", "global_mortality", "global_rates_daily", "global_rates_latest",
           "global_rates_long", "mortality_rate_by_area", "recovery_rate_by_area", "sum0"]
