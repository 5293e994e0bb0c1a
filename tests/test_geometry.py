"""Centroids, dispersion, fits and resampling on known inputs."""

import math

import pytest

from geopanel.operators.series import interpolate_series
from geopanel.operators.spatial import planar_centroid, spherical_centroid
from geopanel.operators.trend import log_linear_fit, threshold_crossing, trend_points


def centre(spark, points, axes):
    rows = [(1, w, float(lat), float(lon)) for lat, lon, w in points]
    df = spark.createDataFrame(rows, "day int, n_cases bigint, lat double, long double")
    return spherical_centroid(df, ["day"], axes=axes).first()


@pytest.mark.parametrize("axes,points,lat,lon,d", [
    ("standard", [(31, 112, 1)], 31, 112, 0.0),
    ("standard", [(-34, 151, 1)], -34, 151, 0.0),
    ("standard", [(43, 12, 1)], 43, 12, 0.0),
    ("standard", [(47.5, -122, 1)], 47.5, -122, 0.0),
    ("standard", [(0, 90, 1), (60, 90, 1)], 30, 90, 0.133975),
    ("standard", [(0, 170, 1), (0, -170, 1)], 0, 180, 0.015192),
    ("swapped", [(31, 112, 1)], 31, 112, 0.0),
    ("swapped", [(43, 12, 1)], -137, 168, 0.0),
    ("swapped", [(47.5, -122, 1)], 47.5, 238, 0.0),
    ("swapped", [(0, 170, 1), (0, -170, 1)], 0, 180, 0.015192),
])
def test_known_centres(spark, axes, points, lat, lon, d):
    row = centre(spark, points, axes)
    assert row.com_lat == pytest.approx(lat, abs=1e-6)
    assert row.com_long == pytest.approx(lon, abs=1e-6)
    assert row.d == pytest.approx(d, abs=1e-6)


def test_opposite_points_have_dispersion_one(spark):
    for axes in ("standard", "swapped"):
        assert centre(spark, [(0, 0, 1), (0, 180, 1)], axes).d == pytest.approx(1.0, abs=1e-9)


def test_zero_weight_gives_nulls(spark):
    row = centre(spark, [(10, 10, 0)], "standard")
    assert row.n_cases == 0
    assert (row.com_x, row.com_lat, row.com_long, row.r, row.d) == (None,) * 5


def test_scaling_weights_changes_nothing(spark):
    a = centre(spark, [(10, 20, 1), (30, 40, 3), (-5, 100, 2)], "standard")
    b = centre(spark, [(10, 20, 10), (30, 40, 30), (-5, 100, 20)], "standard")
    assert a.com_lat == pytest.approx(b.com_lat) and a.d == pytest.approx(b.d)


def test_planar_centroid(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0, 10.0), (1, 3.0, 4.0, 20.0), (2, 0.0, 1.0, 1.0)],
                               "day int, n_cases double, lat double, long double")
    rows = {r.day: r for r in planar_centroid(df, ["day"]).collect()}
    assert rows[1].com_lat == pytest.approx(3.0) and rows[1].com_long == pytest.approx(17.5)
    assert rows[2].com_lat is None and rows[2].n_cases == 0.0


def test_exact_exponential_is_recovered(spark):
    import datetime as dt
    base = dt.date(2020, 2, 20)
    rows = [(base + dt.timedelta(days=t), t, math.exp(0.2 * t - 3.1)) for t in range(10)]
    df = spark.createDataFrame(rows, "date date, day int, d double")
    fit = threshold_crossing(log_linear_fit(df, [], start="2020-02-20")).first()
    assert fit.m == pytest.approx(0.2) and fit.c == pytest.approx(-3.1)
    # ln d = 0.2 t - 3.1 reaches 0 at t = 15.5, so the last day at or below 1 is 15.
    assert fit.crossing_day == 15 and fit.crossing_date == base + dt.timedelta(days=15)
    pts = trend_points(threshold_crossing(log_linear_fit(df, [], start="2020-02-20")), []).orderBy("day").collect()
    assert [p.day for p in pts] == [0, 9, 16]


def test_degenerate_fits(spark):
    import datetime as dt
    one = spark.createDataFrame([(dt.date(2020, 3, 1), 5, 0.5)], "date date, day int, d double")
    fit = threshold_crossing(log_linear_fit(one, [])).first()
    assert fit.m is None and fit.crossing_day is None and fit.n_points == 1
    falling = spark.createDataFrame([(dt.date(2020, 3, 1), 1, 0.5), (dt.date(2020, 3, 2), 2, 0.4)],
                                    "date date, day int, d double")
    fit = threshold_crossing(log_linear_fit(falling, [])).first()
    assert fit.m < 0 and fit.crossing_day is None and fit.crossing_date is None
    zero = spark.createDataFrame([(dt.date(2020, 3, 1), 1, 0.0)], "date date, day int, d double")
    assert log_linear_fit(zero, []).first().n_points == 0


def test_interpolation_grid(spark):
    df = spark.createDataFrame([("a", 0, 10.0), ("a", 2, 16.0), ("a", 4, 14.0)], "k string, t int, v double")
    out = interpolate_series(df, ["k"], "t", ["v"], steps_per_day=2).orderBy("time").collect()
    assert [r.v for r in out] == [10, 11.5, 13, 14.5, 16, 15.5, 15, 14.5, 14]
    assert [r.time for r in out] == [0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4]
