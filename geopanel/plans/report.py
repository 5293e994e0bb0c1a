"""One run from the feeds to the points of every published line chart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.plans import rankings, rates, rollups, spatial
from geopanel.plans.panel import StoredPanel, build_panel
from geopanel.plans.revisions import panel_with_revisions
from geopanel.session import scratch_path
from geopanel.sources.sinks import write_table

#: Each chart's analyses, with the columns that it draws.
CHARTS = {
    "cases_country": [(rollups.cumulative_focus_vs_rest, ["n_cases"])],
    "cases_country_facet": [(rollups.cumulative_by_area, ["n_cases"])],
    "cases_per_day_country": [(rollups.new_cases_focus_vs_rest, ["n_cases_per_day"])],
    "cases_per_day_country_facet": [(rankings.new_cases_top_areas, ["n_cases_per_day"])],
    "both_mortality_recovered": [(rates.global_rates_daily, ["percent_deaths", "percent_recovered", "global_mortality"])],
    "mortality_facet": [(rates.mortality_rate_by_area, ["percent_deaths"])],
    "recovered_facet": [(rates.recovery_rate_by_area, ["percent_recovered"])],
    "com": [(spatial.centroid_track, ["com_lat", "com_long"]), (spatial.centroid_daily, ["d"])],
    "com_proj": [(spatial.dispersion_projection, ["d"])],
}
POINT = ["chart", "series", "date", "measure"]
#: Dispersions below this are rounding noise of a single place.
LEAST_DISPERSION = 1e-9


def chart_points(spark: SparkSession, panel: StoredPanel) -> DataFrame:
    """``chart, series, date, measure, value`` of all charts; a chart without areas has the series ``world``."""
    parts = []
    for chart, analyses in CHARTS.items():
        for analysis, measures in analyses:
            rows = analysis(spark, panel)
            series = F.col("area") if "area" in rows.columns else F.lit("world")
            wide = rows.select(F.lit(chart).alias("chart"), series.alias("series"), "date",
                               *[F.col(m).cast("double").alias(m) for m in measures])
            parts.append(wide.unpivot(POINT[:3], measures, "measure", "value"))
    noise = (F.col("measure") == "d") & (F.col("value") < LEAST_DISPERSION)
    return reduce(DataFrame.unionByName, parts).withColumn("value", F.when(noise, 0.0).otherwise(F.col("value")))


def publish_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The points of every chart on the delivered counts (``value``) and on the corrected ones (``revised_value``).

    Both panels are stored first, as ``panel`` and ``revised_panel`` below
    ``out``, and every chart starts from them.  Their totals by area and date are
    stored beside them, since most charts need those.  The points are stored as
    ``charts/chart=NAME``.  A rerun replaces all of it.  Without ``out`` the
    tables go to a new folder below the checkpoint folder.  A point found on one
    side only is NULL on the other; rankings are made anew on each side.
    """
    out = (out or scratch_path(spark, "report")).rstrip("/")
    sides = []
    for name, build, value in (("panel", build_panel, "value"), ("revised_panel", panel_with_revisions, "revised_value")):
        path, totals = f"{out}/{name}", f"{out}/{name}_totals"
        write_table(build(spark, folder), path)
        write_table(rollups.area_daily_totals(spark, StoredPanel(path)), totals)
        sides.append(chart_points(spark, StoredPanel(path, totals)).select(*POINT, F.lit(value).alias("side"), "value"))
    points = sides[0].unionByName(sides[1]).groupBy(*POINT).agg(
        *[F.max(F.when(F.col("side") == v, F.col("value"))).alias(v) for v in ("value", "revised_value")])
    charts = f"{out}/charts"
    write_table(points, charts, ["chart"])
    return spark.read.parquet(charts).select(*POINT, "value", "revised_value")
