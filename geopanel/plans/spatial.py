"""Centre of the outbreak, its dispersion and exponential trend, map markers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators.markers import marker_radius, scale_min_max
from geopanel.operators.rollup import latest_snapshot
from geopanel.operators.series import track_segments
from geopanel.operators.spatial import spherical_centroid
from geopanel.operators.trend import log_linear_fit, threshold_crossing, trend_points
from geopanel.plans.panel import build_panel

CENTROID_COLUMNS = ["date", "day", "com_x", "com_y", "com_z", "n_cases", "com_lat", "com_long", "r", "d"]

# Start dates of the published analysis: the dispersion series is drawn
# from 2020-02-15 and its exponential trend fitted from 2020-02-20.
SERIES_START = "2020-02-15"
FIT_START = "2020-02-20"
# Day after which the published centroid track is cut.
TRACK_LAST_DAY = 48


def centroid_daily_of(panel: DataFrame, axes: str) -> DataFrame:
    return spherical_centroid(panel, ["date", "day"], axes=axes).select(*CENTROID_COLUMNS)


def centroid_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Case-weighted spherical centre and dispersion per date, swapped axes as published."""
    return centroid_daily_of(build_panel(spark, folder), "swapped")


def centroid_daily_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Case-weighted spherical centre and dispersion per date, standard axes."""
    return centroid_daily_of(build_panel(spark, folder), "standard")


def centroid_by_area_daily_of(panel: DataFrame) -> DataFrame:
    return spherical_centroid(panel, ["area", "date", "day"], axes="standard")


def centroid_by_area_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Standard-axes centre and dispersion of each area's cases per date."""
    return centroid_by_area_daily_of(build_panel(spark, folder)).select(
        "area", "date", "n_cases", "com_lat", "com_long", "d")


def _track(centre: DataFrame, last_day: int | None) -> DataFrame:
    if last_day is not None:
        centre = centre.where(F.col("day") <= last_day)
    rows = centre.select("date", "day", "n_cases", "com_lat", "com_long",
                         marker_radius(F.col("n_cases"), 30).alias("radius"))
    return track_segments(rows, [])


def centroid_track(spark: SparkSession, folder: str, last_day: int | None = TRACK_LAST_DAY) -> DataFrame:
    """Swapped-axes centre path up to ``last_day`` as directed segments with drift."""
    return _track(centroid_daily(spark, folder), last_day)


def centroid_track_standard(spark: SparkSession, folder: str, last_day: int | None = None) -> DataFrame:
    """Standard-axes centre path over all dates (or up to ``last_day``)."""
    return _track(centroid_daily_standard(spark, folder), last_day)


def centroid_latest_label(spark: SparkSession, folder: str, last_day: int = TRACK_LAST_DAY) -> DataFrame:
    """Last swapped-axes position within the day cut, with its date spelled out."""
    rows = centroid_daily(spark, folder).where(F.col("day") <= last_day)
    last = rows.where(F.col("day") == rows.select(F.max("day")).scalar())
    return last.select("date", "day", "com_lat", "com_long",
                       F.date_format("date", "MMMM dd yyyy").alias("label"))


def dispersion_series(spark: SparkSession, folder: str, start: str | None = SERIES_START) -> DataFrame:
    """Dispersion per date from ``start`` on, with its base-10 logarithm."""
    rows = centroid_daily(spark, folder)
    if start is not None:
        rows = rows.where(F.col("date") >= F.to_date(F.lit(start)))
    log10 = F.when(F.col("d") > 0, F.log10(F.col("d")))
    return rows.select("date", "day", "n_cases", "d", log10.alias("log10_d"))


def _fit(centre: DataFrame, keys: list[str], start: str | None) -> DataFrame:
    return threshold_crossing(log_linear_fit(centre, keys, start=start))


def _fit_output(fit: DataFrame, keys: list[str]) -> DataFrame:
    return fit.select(*keys, "m", "c", "crossing_day", "crossing_date",
                      F.date_format("crossing_date", "MMM dd yyyy").alias("label"), "n_points")


def dispersion_fit(spark: SparkSession, folder: str, start: str | None = FIT_START) -> DataFrame:
    """Slope and intercept of ln d on day, and the day the trend reaches d = 1."""
    return _fit_output(_fit(centroid_daily(spark, folder), [], start), [])


def dispersion_fit_standard(spark: SparkSession, folder: str, start: str | None = FIT_START) -> DataFrame:
    """The dispersion trend fitted on the standard-axes centroid."""
    return _fit_output(_fit(centroid_daily_standard(spark, folder), [], start), [])


def dispersion_fit_by_area(spark: SparkSession, folder: str, start: str | None = FIT_START) -> DataFrame:
    """The dispersion trend fitted separately on each area's own centroid series."""
    fit = _fit(centroid_by_area_daily_of(build_panel(spark, folder)), ["area"], start)
    return fit.select("area", "m", "c", "crossing_day", "crossing_date", "n_points")


def dispersion_projection(spark: SparkSession, folder: str, start: str | None = FIT_START) -> DataFrame:
    """First and last fitted day and the day after the crossing, on the fitted curve."""
    return trend_points(_fit(centroid_daily(spark, folder), [], start), []).orderBy("day")


def dispersion_projection_standard(spark: SparkSession, folder: str,
                                   start: str | None = FIT_START) -> DataFrame:
    """As dispersion_projection, on the standard-axes fit."""
    return trend_points(_fit(centroid_daily_standard(spark, folder), [], start), []).orderBy("day")


def latest_case_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Markers for every location on the panel's latest date, by cases descending.

    Radius sqrt(n) / 5; the colour position scales cases by their range
    over all panel rows of all dates.
    """
    panel = build_panel(spark, folder)
    lo = panel.select(F.min("n_cases")).scalar()
    hi = panel.select(F.max("n_cases")).scalar()
    latest = latest_snapshot(panel)
    return (latest.select("sub_area", "area", "lat", "long", "date", "n_cases",
                          marker_radius(F.col("n_cases"), 5).alias("radius"),
                          scale_min_max(F.col("n_cases"), lo, hi).alias("intensity"))
            .orderBy(F.desc("n_cases"), "area", "sub_area", "lat", "long"))


def marker_pyramid(spark: SparkSession, folder: str, deepest: int = 18) -> DataFrame:
    """Markers for a zoomable map of the latest counts: in each cell of each zoom level, locations are one marker.

    Cells are quarters of quarters of the usual square map tiles.  Locations are summed
    in the cells of the deepest zoom first; those sums alone go into the levels
    above.  A marker stands at the mean place of its cases.
    """
    latest = latest_snapshot(build_panel(spark, folder)).where("lat IS NOT NULL AND long IS NOT NULL")
    east = F.pmod(F.col("long") + 180, F.lit(360.0)) - 180
    phi = F.radians(F.greatest(F.least(F.col("lat"), F.lit(85.0511)), F.lit(-85.0511)))
    n = F.lit(float(2 ** (deepest + 2)))
    x = F.floor(n * (F.col("east") + 180) / 360)
    y = F.floor(n * (1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2)
    cases = F.coalesce("n_cases", F.lit(0))
    weight = F.greatest(cases, F.lit(0))
    sums = {"n_locations": F.lit(1), "n_cases": cases, "n_deaths": F.coalesce("n_deaths", F.lit(0)), "weight": weight,
            "lat_cases": F.col("lat") * weight, "long_cases": F.col("east") * weight, "lat_all": F.col("lat"), "long_all": F.col("east")}
    finest = latest.withColumn("east", east).groupBy(x.alias("x"), F.greatest(F.least(y, n - 1), F.lit(0)).cast("bigint").alias("y")).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()])
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = F.pow(F.lit(2.0), F.lit(deepest) - F.col("zoom"))
    merged = levels.groupBy("zoom", F.floor(F.col("x") / up).alias("cell_x"), F.floor(F.col("y") / up).alias("cell_y")).agg(
        *[F.sum(name).alias(name) for name in sums])
    place = [F.when(F.col("weight") > 0, F.col(f"{c}_cases") / F.col("weight")).otherwise(F.col(f"{c}_all") / F.col("n_locations")).alias(c)
             for c in ("lat", "long")]
    return merged.select("zoom", "cell_x", "cell_y", *place, "n_locations", "n_cases", "n_deaths",
                         marker_radius(F.greatest("n_cases", F.lit(0)), 5).alias("radius"))
