"""Feed checks, key repairs, forecasts and stored panels on small made-up feeds."""

import datetime as dt

import pytest

from geopanel.jobs import main
from geopanel.plans.growth import case_forecast
from geopanel.plans.panel import StoredPanel, build_panel
from geopanel.plans.rollups import area_daily_totals

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(30)]
HEADER = "Province/State,Country/Region,Lat,Long," + ",".join(f"{d.month}/{d.day}/{d:%y}" for d in DAYS)


def _line(sub, area, lat, long, counts):
    return ",".join(map(str, [sub, area, lat, long, *counts, *[""] * (len(DAYS) - len(counts))]))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Feeds published as CSV, imported through the command line."""
    source, tables = tmp_path_factory.mktemp("csv"), str(tmp_path_factory.mktemp("tables"))
    steady = [10 * k for k in range(30)]
    feeds = {
        "confirmed_feed": [_line("", "Old", 1, 2, steady), _line("North", "New", 3, 4, steady[:20]),
                           _line("A", "Twin", 5, 5, [1]), _line("a ", "Twin", 5.001, 5, [1]),
                           _line("x", "Bad", 9, 9, [4, 3, 2.5]), _line("x", "Bad", 9, 9, [4, "n/a"])],
        "deaths_feed": [_line(" ", "OLD", 1.004, 2, [1, 7.9, 3]), _line("north", "New", 3, "", [2]),
                        _line("A", "twin", 5, 5, [5]), _line("North", "New", 3.02, 4, [])],
        "recovered_feed": [_line("", "Old", 1, 2, [0])]}
    for name, lines in feeds.items():
        (source / f"{name}.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    (source / "area_aliases.csv").write_text("area_name,alias\nOld,New\n")
    main(["import-csv", "--csv", str(source), "--tables", tables])
    return tables


def test_forecast_stays_near_the_known_level(spark, folder):
    """20 new cases a day, and 10 on the last days, which the backtest must not know."""
    rows = case_forecast(spark, folder).where("area = 'New'").collect()
    ahead = {r.date: r for r in rows if r.kind == "forecast"}
    assert sorted(ahead) == [DAYS[-1] + dt.timedelta(k) for k in range(1, 15)]
    assert {r.actual for r in ahead.values()} == {None} and all(5 < r.predicted < 20 for r in ahead.values())
    tested = {r.date: r for r in rows if r.kind == "backtest"}
    assert sorted(tested) == DAYS[-14:] and all(19 < r.predicted < 23 for r in tested.values())
    assert tested[DAYS[-1]].actual == 10.0


def test_analyses_of_a_stored_panel_read_no_feed(spark, folder, tmp_path):
    path, out = str(tmp_path / "panel"), str(tmp_path / "totals")
    main(["build-panel", "--tables", folder, "--out", path])
    main(["query", "area_daily_totals", "--panel", path, "--out", out])
    want = area_daily_totals(spark, folder)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want.collect()))
    assert build_panel(spark, StoredPanel(path)).schema == build_panel(spark, folder).schema
    assert all("_feed.parquet" not in f for f in area_daily_totals(spark, StoredPanel(path)).inputFiles())
