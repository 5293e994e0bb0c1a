"""Numeric work on single curves against exhaustive search, exact sums and planted patterns."""

import itertools
import math

import numpy as np
import pytest

from geopanel.operators.curves import gamma_below, gamma_quantile, renewal, smoothed_forecast, steady_phases
from geopanel.plans.growth import serial_interval


def line_cost(x, y):
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


@pytest.mark.parametrize("seed", range(6))
def test_phases_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(40, 14, replace=False)).astype(float)
    y = np.cumsum(rng.normal(0, 1, 14))
    splits = [cuts for k in range(4) for cuts in itertools.combinations(range(1, 14), k)]
    bounds = [[0, *c, 14] for c in splits if all(b - a >= 3 for a, b in zip([0, *c], [*c, 14]))]
    best = min(bounds, key=lambda c: sum(line_cost(x[a:b], y[a:b]) + .5 for a, b in zip(c, c[1:])))
    found = steady_phases(x, y, 3, .5)
    assert [(a, b) for a, b, *_ in found] == list(zip(best, best[1:]))
    for a, b, m, c in found:
        assert np.allclose((m, c), np.polyfit(x[a:b], y[a:b], 1))


def test_planted_breaks_are_found():
    x = np.arange(60.0)
    y = np.concatenate([.3 * x[:20], 6.5 + .05 * (x[20:45] - 20), 9 - .1 * (x[45:] - 45)])
    assert [p[:2] for p in steady_phases(x, y, 7, .01)] == [(0, 20), (20, 45), (45, 60)]
    assert steady_phases(x, np.zeros(60), 7, 1) == [(0, 60, 0.0, 0.0)]


def test_gamma_quantiles():
    """For whole shapes the chance is a sum of Poisson terms; large shapes join on smoothly."""
    shapes = np.array([1.0, 2, 7, 50, 400])
    for chance in (.025, .975):
        for a, x in zip(shapes, gamma_quantile(chance, shapes)):
            above = sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(int(a)))
            assert abs(1 - above - chance) < 1e-10
        every = np.array([1e-3, .3, 999.9, 1000.1, 5e4, 1e7])
        assert np.allclose(gamma_below(every, np.maximum(gamma_quantile(chance, every), 1e-300))[1:], chance, atol=1e-10)
        below, beyond = gamma_quantile(chance, np.array([999.999999, 1000.000001]))
        assert abs(beyond - below) < 1e-5
    assert gamma_quantile(.025, np.zeros(2)).tolist() == [0, 0]


def test_known_reproduction_number():
    """Cases made by the renewal equation itself, with a day missing from the rows."""
    weights = np.array(serial_interval())
    cases = [100.0]
    for _ in range(60):
        past = np.array(cases[::-1][:21])
        cases.append(1.3 * float((past * weights[:len(past)]).sum()))
    new, pressure = renewal(np.arange(61), np.array(cases), weights)
    assert np.allclose(new[10:] / pressure[10:], 1.3)
    rows = np.delete(np.arange(61), 30)
    gap = renewal(rows, np.array(cases)[rows], weights)[0]
    assert gap[30] == pytest.approx(new[31] - cases[30] + cases[31]) and gap[0] == 100
    assert renewal(np.array([5]), np.array([-3.0]), weights)[0].tolist() == [0]


def test_forecast_follows_a_trend_and_ignores_corrections():
    rising = 100 + 3.0 * np.arange(90)
    ahead = smoothed_forecast(rising, 14)
    assert np.abs(ahead - (370 + 3 * np.arange(14))).mean() < 15
    odd = rising.copy()
    odd[80], odd[81] = -2000, 2700
    assert np.abs(smoothed_forecast(odd, 14) - ahead).mean() < 15
    assert smoothed_forecast(np.array([np.nan, 5.0]), 3).tolist() == [5, 5, 5]
    assert (smoothed_forecast(np.array([9.0, 5, 3, 1, 0, 0]), 14) >= 0).all()
