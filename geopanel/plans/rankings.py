"""Top areas on their own latest date, their histories and outcome paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.columns import ratio
from geopanel.operators.markers import clip_to_limits, marker_size
from geopanel.operators.ranking import top_k
from geopanel.operators.rollup import keep_active_groups, latest_per_group, sum_measures
from geopanel.operators.series import interpolate_series
from geopanel.plans.panel import build_panel
from geopanel.plans.rollups import area_daily_totals


def eligible_latest(daily: DataFrame, exclude: str = "Others") -> DataFrame:
    """Each eligible area's row on its own latest date.

    Eligible: not ``exclude`` (exact match) and with daily new cases that
    sum above 0 over the whole history.  The growth test runs before the
    latest-date cut, so an area that stopped reporting can still rank.
    """
    kept = keep_active_groups(daily.where(F.col("area") != F.lit(exclude)), ["area"],
                              "n_cases_per_day")
    return latest_per_group(kept, ["area"])


def top_areas_by_new_cases_of(daily: DataFrame, k: int = 6, exclude: str = "Others") -> DataFrame:
    ranked = top_k(eligible_latest(daily, exclude), "n_cases_per_day", k)
    return ranked.select("area", "date", "n_cases", "n_cases_per_day", "rank")


def top_areas_by_cases_of(daily: DataFrame, k: int = 6, exclude: str = "Others") -> DataFrame:
    ranked = top_k(eligible_latest(daily, exclude), "n_cases", k)
    return ranked.select("area", "date", "n_cases", "rank")


def top_areas_by_new_cases(spark: SparkSession, folder: str, k: int = 6,
                           exclude: str = "Others") -> DataFrame:
    """The k areas with the most new cases on their own latest date."""
    return top_areas_by_new_cases_of(area_daily_totals(spark, folder), k, exclude)


def top_areas_by_cases(spark: SparkSession, folder: str, k: int = 6,
                       exclude: str = "Others") -> DataFrame:
    """The k areas with the most cumulative cases on their own latest date."""
    return top_areas_by_cases_of(area_daily_totals(spark, folder), k, exclude)


def _members(daily: DataFrame, chosen: DataFrame) -> DataFrame:
    # ``chosen`` holds at most k rows, so broadcasting it is always safe.
    return daily.join(F.broadcast(chosen.select("area")), "area", "left_semi")


def new_cases_top_areas(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Full daily new-case series of the areas chosen by top_areas_by_new_cases."""
    daily = area_daily_totals(spark, folder)
    return _members(daily, top_areas_by_new_cases_of(daily, k)).select(
        "area", "date", "n_cases_per_day")


def outcome_trajectories_of(daily: DataFrame, k: int = 6, carried: tuple[str, ...] = ()) -> DataFrame:
    """Outcome fractions of the top areas by cases, with the ``carried`` columns of ``daily``."""
    rows = _members(daily, top_areas_by_cases_of(daily, k))
    pr, pd_ = ratio("n_recovered", "n_cases"), ratio("n_deaths", "n_cases")
    return rows.select("area", "date", *carried, "n_cases", "n_deaths", "n_recovered",
                       pr.alias("percent_recovered"), pd_.alias("percent_deaths"),
                       (F.lit(1.0) - pr - pd_).alias("percent_ongoing"))


def outcome_trajectories(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Cases, recovery and mortality fractions per date for the top areas by cases."""
    return outcome_trajectories_of(area_daily_totals(spark, folder), k)


def outcome_frames(spark: SparkSession, folder: str, steps_per_day: int = 4, k: int = 6,
                   deaths_limits: tuple[float, float] = (0.0, 0.06),
                   recovered_limits: tuple[float, float] = (0.0, 0.9)) -> DataFrame:
    """Animation frames of outcome_trajectories.

    Each area's series is resampled linearly on a grid of 1/steps_per_day
    days (day numbers count from the earliest panel date), sized 4-20 by
    cases over all frames, and rows outside the plot limits are dropped.
    The frames number at most k * days * steps_per_day, so their case range
    is taken with one window over all of them.
    """
    daily = sum_measures(build_panel(spark, folder), ["area", "date", "day"])
    frames = interpolate_series(outcome_trajectories_of(daily, k, ("day",)), ["area"], "day",
                                ["n_cases", "percent_recovered", "percent_deaths"], steps_per_day)
    everything = Window.partitionBy()
    lo, hi = F.min("n_cases").over(everything), F.max("n_cases").over(everything)
    sized = frames.withColumn("size", marker_size(F.col("n_cases"), lo, hi))
    keep = clip_to_limits({"percent_deaths": deaths_limits, "percent_recovered": recovered_limits})
    return sized.where(keep).select("area", "time", "n_cases", "percent_recovered",
                                    "percent_deaths", "size")
