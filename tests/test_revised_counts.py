"""Corrections beside the feeds' days, on small feeds made up for the test."""

import datetime as dt
import re

import pytest

from geopanel.operators.revisions import revised_day_counts
from geopanel.plans.revisions import (apply_count_revisions, count_history, count_nowcast, current_revisions,
                                      panel_with_revisions, revision_impact_by_area, revision_settling)
from geopanel.sources.tables import read_feeds

DAY = dt.date(2024, 1, 1)
KEYS = "province_state string, country_region string, lat double, long double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A has all feeds; B's confirmed rows differ; C is known from corrections alone."""
    out = str(tmp_path_factory.mktemp("tables"))
    days = ", ".join(f"`1/{1 + k}/24` int" for k in range(3))
    feeds = {"confirmed_feed": [(None, "A", 1.0, 2.0, 10, None, 30), ("x", "B", 3.0, 4.0, 1, 2, 3), ("x", "B", 3.0, 4.0, 1, 2, 4)],
             "deaths_feed": [(None, "A", 1.0, 2.0, 1, 1, 2), ("x", "B", 3.0, 4.0, 0, 0, 1)],
             "recovered_feed": [(None, "A", 1.0, 2.0, 0, 5, 5)]}
    for name, rows in feeds.items():
        spark.createDataFrame(rows, f"{KEYS}, {days}").write.parquet(f"{out}/{name}.parquet")
    row = lambda i, measure, place, day, value, fetched=5: (
        i, dt.datetime(2024, 1, fetched), measure, *place, DAY + dt.timedelta(day), value)
    a, b, c = (None, "A", 1.0, 2.0), ("x", "B", 3.0, 4.0), (None, "C", None, None)
    revisions = [row(1, "confirmed", a, 0, 11), row(2, "confirmed", a, 0, 12, 6), row(3, "confirmed", a, 1, 20), row(4, "deaths", a, 2, None),
                 row(5, "confirmed", b, 1, 7), row(6, "confirmed", c, 2, 9), row(6, "confirmed", c, 2, 9), row(7, "confirmed", a, 9, 90, 20)]
    spark.createDataFrame(revisions, f"revision_id bigint, fetched_at timestamp, measure string, {KEYS}, report_date date, value bigint"
                          ).write.parquet(f"{out}/count_revisions.parquet")
    spark.createDataFrame([("C", "See")], "area_name string, alias string").write.parquet(f"{out}/area_aliases.parquet")
    return out


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def wide_joins(df):
    """Joins in whose inputs the days of a feed still stand side by side."""
    found = [line for line in plan_of(df).split("\n") if "Join" in line]
    return [line for line in found if "province_state" in line]


def test_nowcast_looks_up_feed_counts_without_sending_wide_rows_around(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr("geopanel.plans.revisions.staged", lambda df, purpose: plans.append(df) or df)
    rows = {(r.measure, r.area, r.date.day): r.known_count for r in count_nowcast(spark, folder, as_of="2024-01-12").collect()}
    assert rows == {("confirmed", "A", 1): 12, ("confirmed", "A", 2): 20, ("confirmed", "A", 3): 30, ("confirmed", "B", 2): 7,
                    ("confirmed", "See", 3): 9, ("deaths", "A", 1): 1, ("deaths", "A", 2): 1, ("deaths", "A", 3): 2, ("deaths", "B", 1): 0,
                    ("deaths", "B", 2): 0, ("deaths", "B", 3): 1, ("recovered", "A", 1): 0, ("recovered", "A", 2): 5, ("recovered", "A", 3): 5}
    assert len(plans) == 2 and not any(wide_joins(df) for df in plans)


def test_settling_looks_up_feed_counts_without_sending_wide_rows_around(spark, folder):
    found = revision_settling(spark, folder, ages=(3, 4, 30))
    rows = {(r.measure, r.area, r.age_days): (r.n_revised, r.n_open, r.change_to_come) for r in found.collect()}
    assert rows == {
        ("confirmed", "A", 3): (3, 2, 12 - 10 + 90), ("confirmed", "A", 4): (3, 2, 12 - 11 + 90), ("confirmed", "A", 30): (3, 0, 0),
        ("confirmed", "B", 3): (1, 0, 0), ("confirmed", "B", 4): (1, 0, 0), ("confirmed", "B", 30): (1, 0, 0),
        ("confirmed", "See", 3): (1, 0, 0), ("confirmed", "See", 4): (1, 0, 0), ("confirmed", "See", 30): (1, 0, 0),
        ("deaths", "A", 3): (1, 0, 0), ("deaths", "A", 4): (1, 0, 0), ("deaths", "A", 30): (1, 0, 0)}
    assert not wide_joins(found)


def steps_after_spreading(df):
    """The steps that every single day of every location goes through once the days are long rows."""
    lines = plan_of(df).split("\n")
    depth = [len(re.match("[ :]*", line).group()) for line in lines]
    at = next(i for i, line in enumerate(lines) if "posexplode(" in line)
    found, least = [], depth[at]
    for i in range(at - 1, -1, -1):
        if depth[i] < least:
            least = depth[i]
            found.append(lines[i])
    return [line for line in found if re.search("Aggregate|Sort|Window|Exchange", line)]


def test_counts_are_merged_without_sorting_or_grouping_every_day(spark, folder):
    found = apply_count_revisions(spark, folder)
    rows = {(r.measure, r.area, r.date.day): (r.value, r.revision_id) for r in found.where("measure = 'confirmed'").collect()}
    assert rows == {("confirmed", "A", 1): (12, 2), ("confirmed", "A", 2): (20, 3), ("confirmed", "A", 3): (30, None),
                    ("confirmed", "A", 10): (90, 7), ("confirmed", "B", 2): (7, 5), ("confirmed", "C", 3): (9, 6)}
    assert found.where("measure <> 'confirmed' AND source = 'feed'").count() == 9
    assert not steps_after_spreading(found)


def test_revised_days_are_put_together_without_grouping(spark, folder):
    rows = {(r.area, r.date.day): (r.n_cases, r.n_deaths, r.day, r.n_cases_per_day) for r in panel_with_revisions(spark, folder).collect()}
    assert rows == {("A", 1): (12, 1, 0, 0.0), ("A", 2): (20, 1, 1, 8.0), ("A", 3): (30, 2, 2, 10.0), ("A", 10): (90, None, 9, 60 / 7),
                    ("B", 2): (7, 0, 1, 0.0), ("See", 3): (9, None, 2, 0.0)}
    assert not steps_after_spreading(revised_day_counts(read_feeds(spark, folder), current_revisions(spark, folder)))


def test_impact_spreads_no_day_without_a_correction(spark, folder):
    found = revision_impact_by_area(spark, folder)
    assert {tuple(r) for r in found.collect()} == {
        ("confirmed", "A", 3, 2, 2 + 20 + 90), ("confirmed", "B", 1, 1, 7), ("confirmed", "See", 1, 1, 9)}
    assert "posexplode(" not in plan_of(found)


def test_history_sorts_only_corrected_days(spark, folder):
    found = count_history(spark, folder)
    rows = sorted((r.date.day, r.value, r.revision_id or 0, r.valid_to is None) for r in found.where("area = 'A' AND measure = 'confirmed'").collect())
    assert rows == [(1, 10, 0, False), (1, 11, 1, False), (1, 12, 2, True), (2, 20, 3, True), (3, 30, 0, True), (10, 90, 7, True)]
    assert found.where("measure = 'deaths' AND valid_from IS NULL AND valid_to IS NULL").count() == 6
    assert not steps_after_spreading(found)
