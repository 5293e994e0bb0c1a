"""The report of all charts on small made-up feeds."""

import datetime as dt

from geopanel.jobs import main
from geopanel.plans import rankings, rates, rollups, spatial
from geopanel.plans.panel import StoredPanel
from geopanel.plans.revisions import panel_with_revisions

HEADER = "Province/State,Country/Region,Lat,Long,1/1/24,1/2/24,1/3/24"
LAST = dt.date(2024, 1, 3)


def test_report_from_csv_has_both_sides(spark, tmp_path):
    source, tables, out = tmp_path / "csv", tmp_path / "tables", str(tmp_path / "out")
    source.mkdir()
    feeds = {"confirmed_feed": [",Here,10,20,10,20,40", ",There,-10,50,0,1,1"],
             "deaths_feed": [",Here,10,20,0,1,2"], "recovered_feed": [",Here,10,20,0,0,8"]}
    for name, lines in feeds.items():
        (source / f"{name}.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    (source / "area_aliases.csv").write_text("area_name,alias\nThere,Away\n")
    # Corrections made up for the test: one of a known count, and one of a place that no feed has.
    at = dt.datetime(2024, 2, 1)
    spark.createDataFrame(
        [(1, at, "confirmed", None, "There", -10.0, 50.0, LAST, 101), (2, at, "confirmed", None, "New", 0.5, 1.0, LAST, 5)],
        "revision_id bigint, fetched_at timestamp, measure string, province_state string, country_region string,"
        " lat double, long double, report_date date, value bigint").write.parquet(str(tables / "count_revisions.parquet"))

    for _ in range(2):  # the second run replaces the first
        main(["report", "--csv", str(source), "--tables", str(tables), "--out", out])
    rows = spark.read.parquet(f"{out}/charts").collect()
    points = {(r.chart, r.series, r.date, r.measure): (r.value, r.revised_value) for r in rows}
    assert len(points) == len(rows)
    assert points["cases_country_facet", "Away", LAST, "n_cases"] == (1.0, 101.0)
    assert points["cases_country_facet", "Here", LAST, "n_cases"] == (40.0, 40.0)
    assert points["cases_per_day_country_facet", "Away", LAST, "n_cases_per_day"] == (0.0, 100.0)
    assert points["mortality_facet", "Here", LAST, "percent_deaths"] == (0.05, 0.05)
    assert points["com", "world", dt.date(2024, 1, 1), "d"] == (0.0, 0.0)
    revised = {r.area for r in panel_with_revisions(spark, str(tables)).collect()}
    assert (("cases_country_facet", "New", LAST, "n_cases") in points) == ("New" in revised)

    want = {(r.date, "percent_deaths"): r.percent_deaths for r in rates.global_rates_daily(spark, str(tables)).collect()}
    assert want == {(d, m): v for (c, _, d, m), (v, _) in points.items()
                    if c == "both_mortality_recovered" and m == "percent_deaths"}
    assert {r.date for r in spatial.dispersion_projection(spark, str(tables)).collect()} <= {
        d for c, _, d, _ in points if c == "com_proj"}


def test_analyses_of_areas_read_stored_totals(spark, tmp_path):
    totals = str(tmp_path / "totals")
    daily = [("A", dt.date(2024, 1, k), 5 * k, 0, 0, 5.0, 0.0, 0.0) for k in (1, 2)]
    spark.createDataFrame(daily, "area string, date date, n_cases bigint, n_deaths bigint, n_recovered bigint, n_cases_per_day double,"
                          " n_deaths_per_day double, n_recovered_per_day double").write.parquet(totals)
    panel = StoredPanel(str(tmp_path / "not-read"), totals)
    assert [tuple(r) for r in rankings.top_areas_by_cases(spark, panel).collect()] == [("A", dt.date(2024, 1, 2), 10, 1)]
    assert rollups.cumulative_by_area(spark, panel).count() == 2


def test_days_count_from_the_earliest_corrected_count(spark, data_dir, tmp_path):
    for table in ("confirmed_feed", "deaths_feed", "recovered_feed", "area_aliases"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_dir}/sf0.001/{table}.parquet")
    # Two corrections made up for the test; the earlier day's has no value, so no row comes from it.
    rows = [(k, dt.datetime(2024, 2, 1), "confirmed", None, "Made-up place", 1.0, 2.0, dt.date(2000 + k, 1, 1), value)
            for k, value in ((0, None), (1, 3))]
    spark.createDataFrame(rows, "revision_id bigint, fetched_at timestamp, measure string, province_state string, country_region string,"
                          " lat double, long double, report_date date, value bigint").write.parquet(str(tmp_path / "count_revisions.parquet"))
    first = panel_with_revisions(spark, str(tmp_path)).orderBy("date").first()
    assert (first.date, first.day, first.n_cases) == (dt.date(2001, 1, 1), 0, 3)
