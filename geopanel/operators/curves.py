"""Numeric work on the curve of one area, a few hundred daily values, as numpy arrays."""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Smoothing of the level and of the trend, and how much of the trend lasts from day to day.
SMOOTHINGS = [(level, trend, lasting) for level in (0.05, 0.1, 0.2, 0.3) for trend in (0.02, 0.05, 0.1, 0.2) for lasting in (0.9, 0.95, 0.98)]
TESTS, TEST_EVERY = 11, 7
#: The lower incomplete gamma function is summed up to this shape, and expanded beyond.
SUMMED_SHAPES = 1000.0


def steady_phases(day: np.ndarray, y: np.ndarray, least: int, penalty: float) -> list[tuple[int, int, float, float]]:
    """The cheapest split of a series into straight pieces of at least ``least`` values: (start, end, slope, intercept).

    Each piece costs its squared residuals and ``penalty``.  Costs less than 1e-7
    apart are equal; then fewer pieces win, then a longer first piece, and so on.
    Running sums give the residuals of any piece at once.
    """
    n = len(y)
    x0, y0 = day.mean(), y.mean()
    x, v = day - x0, y - y0
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, v, x * x, x * v, v * v], axis=1)], 1)
    cost, pieces, end = np.full(n + 1, np.inf), np.full(n + 1, n + 1), np.zeros(n + 1, int)
    cost[n], pieces[n] = 0, 0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        size = ends - i
        sx, sy, sxx, sxy, syy = sums[:, ends] - sums[:, i:i + 1]
        vx = sxx - sx * sx / size
        residual = np.maximum(syy - sy * sy / size - (sxy - sx * sy / size) ** 2 / vx, 0)
        total = residual + penalty + cost[ends]
        if not np.isfinite(total.min()):
            continue
        equal = np.flatnonzero(total < total.min() + 1e-7)
        fewest = equal[pieces[ends[equal]] == pieces[ends[equal]].min()]
        best = fewest[-1]
        cost[i], pieces[i], end[i] = total[best], pieces[ends[best]] + 1, ends[best]
    out, i = [], 0
    while i < n:
        part = slice(i, end[i])
        dx = day[part] - day[part].mean()
        slope = float((dx * (y[part] - y[part].mean())).sum() / (dx * dx).sum())
        slope = 0.0 if abs(slope) < 1e-9 else slope
        out.append((i, int(end[i]), slope, float(y[part].mean() - slope * day[part].mean())))
        i = end[i]
    return out


def within_usual(values: np.ndarray, half: int = 7, width: float = 4) -> np.ndarray:
    """Values limited to what is usual within ``half`` days, so that backlogs and corrections don't count as a trend."""
    around = sliding_window_view(np.pad(values, half, constant_values=np.nan), 2 * half + 1)
    around = np.where(np.isnan(values)[:, None], 0, around)
    middle = np.nanmedian(around, 1)
    spread = np.maximum(1.4826 * np.nanmedian(np.abs(around - middle[:, None]), 1), np.sqrt(np.maximum(middle, 1)))
    return np.maximum(np.clip(values, middle - width * spread, middle + width * spread), 0)


def smoothed_forecast(values: np.ndarray, horizon: int) -> np.ndarray:
    """The next ``horizon`` values of a daily series (NaN: no value), by exponential smoothing with a damped trend.

    All ``SMOOTHINGS`` run side by side.  Each forecast counts by how well the same
    smoothing foretold earlier weeks of this series.
    """
    known = values[np.argmax(~np.isnan(values)):] if (~np.isnan(values)).any() else np.zeros(1)
    usual = within_usual(known)
    by_level, by_trend, lasting = np.array(SMOOTHINGS).T
    level, trend = np.full(len(lasting), usual[0]), np.zeros(len(lasting))
    ahead = np.cumsum(lasting[:, None] ** np.arange(horizon), 1)
    states = [(level, trend)]
    for value in usual[1:]:
        if not np.isnan(value):
            new = by_level * value + (1 - by_level) * (level + lasting * trend)
            trend = by_trend * (new - level) + (1 - by_trend) * lasting * trend
            level = new
        states.append((level, trend))
    errors = np.zeros(len(lasting))
    for k in range(TESTS):
        at = len(usual) - horizon - k * TEST_EVERY
        if at > 0:
            past_level, past_trend = states[at - 1]
            guess = np.maximum(past_level[:, None] + past_trend[:, None] * ahead, 0)
            errors += np.nansum(np.abs(usual[at:at + horizon] - guess), 1)
    weight = np.exp(-16 * (errors / max(errors.min(), 1e-9) - 1)) if errors.any() else np.ones(len(lasting))
    return weight @ np.maximum(level[:, None] + trend[:, None] * ahead, 0) / weight.sum()


_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


def gamma_below(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The chance that a gamma variable of rate 1 is at most ``x``."""
    out = np.empty(len(x))
    large = shape > SUMMED_SHAPES
    a, v = shape[~large], x[~large]
    term = np.exp(a * np.log(v) - v - _log_gamma(a + 1)) if len(a) else v
    total, k = term.copy(), 0
    while len(a) and (term > 1e-17 * total).any():
        k += 1
        term = term * v / (a + k)
        total += term
    out[~large] = np.minimum(total, 1)
    a, m = shape[large], x[large] / shape[large] - 1
    m = np.where(np.abs(m) < 1e-9, 1e-9, m)
    eta = np.sign(m) * np.sqrt(2 * (m - np.log1p(m)))
    rest = np.exp(-a * eta * eta / 2) / np.sqrt(2 * np.pi * a) * (1 / m - 1 / eta + (1 / eta ** 3 - 1 / m ** 3 - 1 / m ** 2 - 1 / (12 * m)) / a)
    out[large] = _erfc(-eta * np.sqrt(a / 2)) / 2 - rest
    return out


def gamma_quantile(chance: float, shape: np.ndarray) -> np.ndarray:
    """The value that a gamma variable of rate 1 stays below with this chance; 0 for shape 0.

    The logarithm of the chance is concave in that of the value, so Newton's
    steps from below never pass the solution.
    """
    out = np.zeros(len(shape))
    a = shape[shape > 0]
    normal = math.copysign(1.959963984540054, chance - 0.5)
    rough = a * (1 - 1 / (9 * a) + normal / (3 * np.sqrt(a))) ** 3
    log_x = np.where((a > 2) & (rough > 0), np.log(np.maximum(rough, 1e-300)), (np.log(chance) + _log_gamma(a + 1)) / a)
    for _ in range(60):
        x = np.exp(np.maximum(log_x, -690))
        below = np.maximum(gamma_below(a, x), 1e-300)
        slope = np.exp(a * np.log(x) - x - _log_gamma(a)) / below
        step = np.clip((np.log(chance) - np.log(below)) / np.maximum(slope, 1e-300), -1, 1)
        log_x = log_x + np.where(log_x > -690, step, 0)
        if (np.abs(step[log_x > -690]) < 1e-13).all():
            break
    out[shape > 0] = np.exp(log_x)
    return out


def renewal(dates: np.ndarray, new: np.ndarray, weights: np.ndarray, span: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """For each date, new cases and infection pressure summed over the last ``span`` days.

    ``dates`` are ascending day numbers.  A day without a value takes the next
    one's; before the first there are no cases.  Pressure is what earlier cases,
    weighted by the time since, should infect on a day if each infected one person.
    """
    days = np.arange(dates[0], dates[-1] + 1)
    filled = np.maximum(new, 0)[np.searchsorted(dates, days)]
    pressure = np.convolve(filled, np.concatenate([[0], weights]))[:len(days)]
    at = dates - dates[0]

    def last_days(x: np.ndarray) -> np.ndarray:
        return sliding_window_view(np.concatenate([np.zeros(span - 1), x]), span).sum(1)[at]
    return last_days(filled), last_days(pressure)


def moving_median(day: np.ndarray, values: np.ndarray, reach: int, step: int = 1, wanted: np.ndarray | None = None) -> np.ndarray:
    """For each of the ascending days, the median over rows at most ``reach`` days away, and a multiple of ``step`` days.

    ``values`` may hold many series, one a row, that share the days; NaN stands where a series has no row.
    Only ``wanted`` places are computed (default: all with a row), the others give NaN.
    """
    low, high = np.searchsorted(day, day - reach, "left"), np.searchsorted(day, day + reach, "right")
    at = low[:, None] + np.arange((high - low).max(initial=1))
    inside = at < high[:, None]
    at = np.minimum(at, len(day) - 1)
    inside &= (day[at] - day[:, None]) % step == 0
    inner = np.argsort(~inside, 1, kind="stable")[:, :inside.sum(1).max(initial=1)]
    at, inside = np.take_along_axis(at, inner, 1), np.take_along_axis(inside, inner, 1)
    out = np.full(values.shape, np.nan)
    places = np.nonzero(~np.isnan(values) if wanted is None else wanted)
    around = values[(*[k[:, None] for k in places[:-1]], at[places[-1]])]
    around[~inside[places[-1]]] = np.nan
    around.sort(1)
    n, row = (~np.isnan(around)).sum(1), np.arange(len(around))
    out[places] = (around[row, (n - 1) // 2] + around[row, np.minimum(n // 2, around.shape[1] - 1)]) / 2
    return out


def side_by_side(series: np.ndarray, day: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The days that any series has, and a table of all series with a column for each of them (NaN: no row).

    A day that a series has several times gets several columns.
    """
    order = np.lexsort((day, series))
    series, day, values = series[order], day[order].astype(np.int64), values[order]
    at = np.arange(len(day))
    first = np.ones(len(day), bool)
    first[1:] = (series[1:] != series[:-1]) | (day[1:] != day[:-1])
    nth = at - np.maximum.accumulate(np.where(first, at, 0))
    most = nth.max(initial=0) + 1
    slots, column = np.unique(day * most + nth, return_inverse=True)
    table = np.full((series.max(initial=-1) + 1, len(slots)), np.nan)
    table[series, column] = values
    return slots // most, table


def warped_distances(a: np.ndarray, b: np.ndarray, reach: int) -> np.ndarray:
    """The least sum of gaps between rows of ``a`` and of ``b`` (both pairs x days) if days may be matched up to ``reach`` apart.

    All pairs go along the diagonals of their day-by-day tables together.  One line
    by the difference of days is kept: it holds the last two diagonals in turn.
    """
    n, (early, late) = a.shape[1], (np.ascontiguousarray(a.T), np.ascontiguousarray(b.T[::-1]))
    cost = np.full((2 * reach + 3, len(a)), np.inf)
    cost[reach + 1] = 0
    for both in range(2 * n - 1):
        most = min(reach, both, 2 * (n - 1) - both)
        most -= (most - both) % 2
        i, j, at = (both - most) // 2, n - 1 - (both + most) // 2, reach + 1 - most
        gap = np.abs(early[i:i + most + 1] - late[j:j + most + 1])
        here, around = slice(at, at + 2 * most + 1, 2), slice(at - 1, at + 2 * most + 2, 2)
        beside = cost[around]
        cost[here] = gap + np.minimum(np.minimum(beside[:-1], beside[1:]), cost[here])
    return cost[reach + 1]


def warped_bounds(a: np.ndarray, b: np.ndarray, reach: int) -> np.ndarray:
    """For every row of ``a`` and every one of ``b``, a sum that their warped distance never falls below.

    Each day is matched with one at most ``reach`` days away, so it costs at least
    its gap to the range of values there.
    """
    def outside(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        low, high = (sliding_window_view(np.pad(y, ((0, 0), (reach, reach)), constant_values=end), 2 * reach + 1, 1)
                     for end in (np.inf, -np.inf))
        low, high = low.min(2), high.max(2)
        return np.array([np.maximum(np.maximum(row - high, low - row), 0).sum(1) for row in x]).reshape(len(x), len(y))
    return np.maximum(outside(a, b), outside(b, a).T)


def most_alike(a: np.ndarray, b: np.ndarray, same: np.ndarray, k: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """For each row of ``a`` its ``k`` nearest rows of ``b`` by warped distance, and all as near as the last of them.

    Pairs marked in ``same`` (rows x rows) are left out.  Others are compared in
    order of their lower bounds, until the bounds pass the ``k``-th distance.  Returns
    rows of ``a``, rows of ``b``, distances, and how many pairs were compared.
    """
    bounds = np.where(same, np.inf, warped_bounds(a, b, reach))
    order, found = np.argsort(bounds, 1, kind="stable"), np.full(bounds.shape, np.inf)
    reached, compared = np.full(len(a), np.inf), 0
    for start in range(0, len(b), k):
        column = order[:, start:start + k]
        near = np.take_along_axis(bounds, column, 1)
        row, at = np.nonzero(np.isfinite(near) & (near <= reached[:, None] + 1e-8))
        if not len(row):
            break
        other = column[row, at]
        found[row, other] = warped_distances(a[row], b[other], reach)
        compared += len(row)
        if len(b) >= k:
            reached = np.partition(found, k - 1, 1)[:, k - 1]
    row, other = np.nonzero(np.isfinite(found) & (found <= reached[:, None] + 1e-8))
    return row, other, found[row, other], compared
