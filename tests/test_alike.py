"""Areas with alike outbreaks, against a plain comparison of all pairs."""

import datetime as dt

import numpy as np
import pytest

from geopanel.operators.curves import most_alike, warped_bounds, warped_distances
from geopanel.plans import growth
from geopanel.plans.growth import alike_outbreaks, outbreak_curves
from geopanel.plans.rollups import area_daily_totals

DAY = dt.date(2024, 1, 1)


def plain_distance(a, b, reach):
    cost = {(-1, -1): 0.0}
    for i in range(len(a)):
        for j in range(max(0, i - reach), min(len(b), i + reach + 1)):
            cost[i, j] = abs(a[i] - b[j]) + min(cost.get(c, np.inf) for c in ((i - 1, j - 1), (i - 1, j), (i, j - 1)))
    return cost[len(a) - 1, len(b) - 1]


@pytest.mark.parametrize("days, reach", [(1, 3), (2, 0), (9, 2), (20, 5), (6, 28)])
def test_warped_distances(days, reach):
    a, b = np.random.default_rng(days).random((2, 12, days))
    found = warped_distances(a, b, reach)
    assert np.allclose(found, [plain_distance(x, y, reach) for x, y in zip(a, b)], atol=1e-12)
    assert (found == warped_distances(b, a, reach)).all()
    assert (np.diag(warped_bounds(a, b, reach)) <= found + 1e-12).all()


def test_search_skips_pairs_but_loses_none():
    """Curves that rise at different times, some of them equal."""
    start = np.random.default_rng(1).integers(0, 150, 60)
    curves = 1 / (1 + np.exp((start[:, None] - np.arange(200)) / 5.0))
    row, other, distance, compared = most_alike(curves, curves, np.eye(60, dtype=bool), 5, 10)
    full = np.array([warped_distances(np.repeat(c[None], 60, 0), curves, 10) for c in curves])
    np.fill_diagonal(full, np.inf)
    for k in range(60):
        assert np.allclose(np.sort(distance[row == k])[:5], np.sort(full[k])[:5])
        assert set(np.flatnonzero(full[k] <= np.sort(full[k])[4])) <= set(other[row == k])
    assert compared < 60 * 59 / 2


def test_curves_fill_days_without_rows(spark):
    rows = [("A", 1, 2), ("A", 3, 8), ("A", 4, 4), ("B", 0, 0), ("B", 5, 0), ("C", 5, 3)]
    daily = spark.createDataFrame([(a, DAY + dt.timedelta(d), n) for a, d, n in rows], "area string, date date, n_cases bigint")
    assert {r.area: r.curve for r in outbreak_curves(daily).collect()} == {
        "A": [0, .25, .25, 1, .5, .5], "C": [0, 0, 0, 0, 0, 1]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alike_areas_equal_a_comparison_of_all(spark, data_dir, scale, monkeypatch):
    monkeypatch.setattr(growth, "BLOCK_AREAS", 30)
    curves = {r.area: np.array(r.curve) for r in outbreak_curves(area_daily_totals(spark, f"{data_dir}/{scale}")).collect()}
    names, want = sorted(curves, key=lambda n: n.encode()), []
    values = np.stack([curves[n] for n in names])
    for name in names:
        distance = np.round(warped_distances(np.repeat(curves[name][None], len(names), 0), values, 28), 9)
        best = sorted((d, n.encode(), n) for d, n in zip(distance, names) if n != name)[:5]
        want += [(name, rank, other, pytest.approx(d, abs=2e-9)) for rank, (d, _, other) in enumerate(best, 1)]
    found = sorted(map(tuple, alike_outbreaks(spark, f"{data_dir}/{scale}").collect()), key=lambda r: (r[0].encode(), r[1]))
    assert found == want
