"""Versions of counts and odd reporting days, on small series made up here."""

import datetime as dt
import statistics

import numpy as np
from pyspark.sql import functions as F

from geopanel.operators.curves import moving_median, side_by_side
from geopanel.operators.revisions import count_versions, revision_rows
from geopanel.plans.revisions import apply_count_revisions, count_history

DAY = dt.date(2024, 1, 1)


def noon(day):
    return dt.datetime(2024, 2, day, 12)


def test_versions_of_counts(spark):
    """Cell A has a feed value, B has none; corrections are delivered again, tie, and are withdrawn."""
    cells = spark.createDataFrame([("confirmed", None, "A", "1.0", "2.0", DAY, 10)],
                                  "measure string, province_state string, country_region string, lat string, long string, date date, value bigint")
    row = lambda i, day, area, value: (i, noon(day), "confirmed", None, area, 1.0, 2.0, DAY, value)
    rows = [row(1, 1, "A", None), row(2, 2, "A", 12), row(3, 2, "A", 13), row(3, 2, "A", 13), row(4, 5, "A", None),
            row(5, 9, "A", None), row(6, 1, "B", None), row(7, 3, "B", 4), row(8, 4, "B", None), row(9, 6, "B", 4)]
    revisions = spark.createDataFrame(rows[::-1], "revision_id bigint, fetched_at timestamp, measure string, province_state string,"
                                      " country_region string, lat double, long double, report_date date, value bigint")
    found = count_versions(cells, revision_rows(revisions)).orderBy("country_region", "valid_from").collect()
    assert [(r.country_region, r.valid_from, r.valid_to, r.value, r.source, r.revision_id) for r in found] == [
        ("A", None, noon(2), 10, "feed", None), ("A", noon(2), noon(5), 13, "revision", 3), ("A", noon(5), None, 10, "feed", None),
        ("B", noon(3), noon(4), 4, "revision", 7), ("B", noon(6), None, 4, "revision", 9)]


def test_what_still_holds_equals_the_merged_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    now = count_history(spark, folder).where(F.col("valid_to").isNull()).drop("valid_from", "valid_to")
    merged = apply_count_revisions(spark, folder)
    assert now.exceptAll(merged).isEmpty() and merged.exceptAll(now).isEmpty()


def test_moving_medians():
    rng = np.random.default_rng(3)
    day = np.sort(rng.choice(120, 70, replace=False))
    values = rng.normal(0, 5, 70)
    for reach, step in ((10, 1), (28, 7), (0, 1)):
        plain = [statistics.median(v for e, v in zip(day, values) if abs(e - d) <= reach and (e - d) % step == 0) for d in day]
        assert np.allclose(moving_median(day, values, reach, step), plain)


def test_medians_of_many_series_at_once():
    """Each series lacks other days, and one has a day twice."""
    rng = np.random.default_rng(5)
    alone = [np.sort(rng.choice(90, n, replace=False)) for n in (1, 40, 70, 90)] + [np.array([3, 4, 4, 11])]
    values = [rng.normal(0, 5, len(day)) for day in alone]
    days, table = side_by_side(np.repeat(np.arange(5), [len(d) for d in alone]), np.concatenate(alone), np.concatenate(values))
    for reach, step in ((10, 1), (28, 7)):
        together = moving_median(days, table, reach, step)
        for k, (day, own) in enumerate(zip(alone, values)):
            assert np.array_equal(together[k][~np.isnan(table[k])], moving_median(day, own, reach, step))
