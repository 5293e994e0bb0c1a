"""Golden panel from three small hand-written CSV feeds.

The rows are made up for the test; they exercise NULL keys, gaps,
downward revisions, missing feeds, all-zero series and ties.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geopanel.operators.panel import assemble_panel
from geopanel.plans.panel import cells_of_feeds
from geopanel.plans.rankings import top_areas_by_new_cases_of
from geopanel.plans.rollups import area_daily_totals_of
from geopanel.sources.feeds import read_wide_feed

CONFIRMED = """Province/State,Country/Region,Lat,Long,2/19/20,2/20/20,2/21/20,2/23/20
Hubei,Mainland China,31,112,100,120,150,190
Beijing,Mainland China,40,116,10,,16,14
,Italy,43,12,0,2,6,20
,"Korea, South",36,128,1,3,7,21
"King County, WA",US,47.5,-122,1,1,4,
Ship,Others,35.5,139.5,5,10,20,60
,Nepal,28,84,0,0,0,0
"""
DEATHS = """Province/State,Country/Region,Lat,Long,2/19/20,2/20/20,2/21/20,2/23/20
Hubei,Mainland China,31,112,2,3,5,9
Beijing,Mainland China,40,116,0,0,1,1
,Italy,43,12,0,0,NA,2
,"Korea, South",36,128,0,0,0,1
"King County, WA",US,47.5,-122,,0,1,1
Ship,Others,35.5,139.5,0,0,0,0
,Nepal,28,84,0,0,0,0
,Atlantis,0,0,7,7,7,7
"""
RECOVERED = """Province/State,Country/Region,Lat,Long,2/19/20,2/20/20,2/21/20,2/23/20
Hubei,Mainland China,31,112,10,20,40,80
Beijing,Mainland China,40,116,1,2,3,5
,Italy,43,12,0,0,1,3
"King County, WA",US,47.5,-122,0,0,0,0
Ship,Others,35.5,139.5,0,0,0,2
,Nepal,28,84,0,0,0,0
"""


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    feeds = {}
    for name, text in (("confirmed", CONFIRMED), ("deaths", DEATHS), ("recovered", RECOVERED)):
        path = folder / f"{name}.csv"
        path.write_text(text)
        feeds[name] = read_wide_feed(spark, str(path), fmt="csv")
    aliases = spark.createDataFrame([("Mainland China", "China"), ("US", "USA")], "area_name string, alias string")
    return assemble_panel(cells_of_feeds(feeds), aliases).cache()


def series(panel, area, sub=None, col="n_cases_per_day"):
    df = panel.where(F.col("area") == area)
    df = df.where(F.col("sub_area").isNull()) if sub is None else df.where(F.col("sub_area") == sub)
    return [r[0] for r in df.orderBy("date").select(col).collect()]


def test_rows_and_days(panel):
    assert panel.count() == 26
    assert sorted({r.day for r in panel.select("day").collect()}) == [0, 1, 2, 4]
    assert panel.where(F.col("area") == "Atlantis").count() == 0


def test_null_key_keeps_deaths(panel):
    assert series(panel, "Italy", col="n_deaths")[-1] == 2


def test_gap_and_downward_revision(panel):
    assert series(panel, "China", "Beijing") == [0.0, 3.0, -1.0]
    assert series(panel, "Italy", col="n_deaths_per_day") == [0.0, 0.0, None, None]
    assert series(panel, "USA", "King County, WA", col="n_deaths_per_day") == [0.0, None, 1.0]
    assert series(panel, "Korea, South", col="n_recovered") == [None] * 4


def test_daily_totals(panel):
    daily = area_daily_totals_of(panel)
    world = {r.date: r for r in daily.groupBy("date").agg(
        F.sum("n_cases").alias("c"), F.sum("n_deaths").alias("d"), F.sum("n_recovered").alias("r"),
        F.sum("n_cases_per_day").alias("nc")).collect()}
    expected = {dt.date(2020, 2, 19): (117, 2, 11, 0), dt.date(2020, 2, 20): (136, 3, 20, 29),
                dt.date(2020, 2, 21): (203, 7, 44, 54), dt.date(2020, 2, 23): (305, 13, 90, 53)}
    for day, (c, d, r, nc) in expected.items():
        row = world[day]
        assert (row.c, row.d, row.r, row.nc) == (c, d, r, nc)


def test_top_new_cases_ties_by_area(panel):
    top = top_areas_by_new_cases_of(area_daily_totals_of(panel), k=2)
    assert [(r.area, r.rank) for r in top.orderBy("rank").collect()] == [("China", 1), ("Italy", 2)]
