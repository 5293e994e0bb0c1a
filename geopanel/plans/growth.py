"""How each area's counts develop: growth and its phases, reproduction number, a short forecast, and how outcomes trail cases."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.columns import ratio, sum0
from geopanel.operators.curves import gamma_quantile, most_alike, renewal, smoothed_forecast, steady_phases
from geopanel.plans.panel import build_panel
from geopanel.plans.rollups import area_daily_totals
from geopanel.sources.sinks import staged

OUTCOMES = {"deaths": "n_deaths", "recovered": "n_recovered"}
#: Areas are compared in blocks of about so many.
BLOCK_AREAS = 128


def area_case_growth(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Growth factor of each area's cumulative cases over ``days`` calendar days, and its rank on each date.

    The factor is NULL where the area has no row exactly ``days`` earlier or had
    no cases then.  Equal factors share a rank.
    """
    by_day = Window.partitionBy("area").orderBy(F.unix_date("date")).rangeBetween(-days, -days)
    grown = (area_daily_totals(spark, folder).select("area", "date", "n_cases")
             .withColumn("n_cases_before", F.max("n_cases").over(by_day))
             .withColumn("growth_factor", ratio("n_cases", "n_cases_before")))
    rank = F.rank().over(Window.partitionBy("date").orderBy(F.desc_nulls_last("growth_factor")))
    return grown.withColumn("rank", F.when(F.col("growth_factor").isNotNull(), rank))


def case_forecast(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    """Daily new cases of every area for the next ``horizon`` days, and a backtest on the last known ones.

    Each area's series is smoothed with a damped trend, after backlogs and
    corrections are limited to what is usual around them; settings that foretold the
    area's earlier weeks better count more.  Backtest rows use only dates before the tested span.
    """
    daily = area_daily_totals(spark, folder).select("area", "date", F.round("n_cases_per_day", 9).alias("new"))
    dated = daily.withColumn("last", F.unix_date(daily.select(F.max("date")).scalar()))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        day, last = pd.to_datetime(rows.date).to_numpy().astype("datetime64[D]").astype(int), int(rows["last"].iloc[0])
        series = np.full(last - day.min() + 1, np.nan)
        series[day - day.min()] = rows.new
        ahead = np.arange(last + 1, last + horizon + 1)
        out = [(d, "forecast", p, None) for d, p in zip(ahead, smoothed_forecast(series, horizon))]
        if day.min() <= last - horizon:
            tested = smoothed_forecast(series[:-horizon], horizon)
            out += [(d, "backtest", p, a) for d, p, a in zip(ahead - horizon, tested, series[-horizon:]) if not np.isnan(a)]
        return pd.DataFrame([(rows.area.iloc[0], np.datetime64(int(d), "D").item(), *r) for d, *r in out],
                            columns=["area", "date", "kind", "predicted", "actual"])

    return dated.groupBy("area").applyInPandas(forecast, "area string, date date, kind string, predicted double, actual double")


def growth_phases(spark: SparkSession, folder: str, penalty: float = 1.0, least_dates: int = 7) -> DataFrame:
    """Each area's cumulative cases split into phases of steady exponential growth, with their doubling times.

    The logarithm of the counts is cut where straight lines fit best; every phase
    costs ``penalty`` and has ``least_dates`` dates at least.  Areas with fewer dates
    with cases are left out.
    """
    panel = build_panel(spark, folder)
    series = panel.groupBy("area", "date", "day").agg(F.sum("n_cases").alias("n_cases")).where(F.col("n_cases") > 0)

    def phases(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        found = steady_phases(rows.day.to_numpy(float), np.log(rows.n_cases.to_numpy(float)), least_dates, penalty) \
            if len(rows) >= least_dates else []
        return pd.DataFrame([(rows.area.iloc[0], k + 1, rows.date.iloc[i], rows.date.iloc[j - 1], j - i, m, c,
                              np.log(2) / m if m > 0 else None) for k, (i, j, m, c) in enumerate(found)],
                            columns=["area", "phase", "start_date", "end_date", "n_dates", "m", "c", "doubling_days"])

    return series.groupBy("area").applyInPandas(
        phases, "area string, phase int, start_date date, end_date date, n_dates bigint, m double, c double, doubling_days double")


def serial_interval(days: int = 21, scale: float = 2.5) -> list[float]:
    """Shares of infections that happen 1, 2, ... days after the infecting case, proportional to s exp(-s / scale)."""
    parts = [s * math.exp(-s / scale) for s in range(1, days + 1)]
    return [p / sum(parts) for p in parts]


def reproduction_number(spark: SparkSession, folder: str, weights: list[float] | None = None) -> DataFrame:
    """How many people each case infects, per area and date, with a 95 % range.

    New cases of seven days are compared with the infection pressure of earlier
    cases, weighted by the serial interval (``weights``, from one day on).  Negative
    days count as 0, and a day without a row takes the next one's value.
    """
    shares = np.array(weights or serial_interval())
    daily = area_daily_totals(spark, folder).select("area", "date", F.round("n_cases_per_day", 9).alias("new"))

    def numbers(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        day = pd.to_datetime(rows.date).to_numpy().astype("datetime64[D]").astype(int)
        new, pressure = renewal(day, rows.new.to_numpy(float), shares)
        under_pressure = np.where(pressure > 0, pressure, np.nan)
        r, low, high = (np.where(v < 1e-9, 0.0, v) for v in (
            new / under_pressure, gamma_quantile(0.025, new) / under_pressure, gamma_quantile(0.975, new + 1) / under_pressure))
        return pd.DataFrame({"area": rows.area, "date": rows.date, "new_cases": new, "pressure": pressure, "r": r, "r_low": low, "r_high": high})

    found = daily.groupBy("area").applyInPandas(
        numbers, "area string, date date, new_cases double, pressure double, r double, r_low double, r_high double")
    return found.select("area", "date", "new_cases", "pressure", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("r", "r_low", "r_high")])


def outcome_lag_by_area(spark: SparkSession, folder: str, max_lag: int = 30, least_dates: int = 30) -> DataFrame:
    """The lag at which each area's deaths and recoveries follow its new cases best, and rates corrected for it.

    For each lag the outcome's daily rate is correlated with the new cases of so
    many days before; the highest correlation wins, and of equal ones the
    smallest lag.  Lags with fewer than ``least_dates`` dates or a constant
    series are left out.  Rates are rounded to nine places first, since sums of
    fractions depend on row order in their last digits.
    """
    panel = build_panel(spark, folder)
    daily = panel.groupBy("area", "date").agg(
        sum0("n_cases").alias("n_cases"), F.round(sum0("n_cases_per_day"), 9).alias("new_cases"),
        *[sum0(m).alias(m) for m in OUTCOMES.values()], *[F.count(m).alias(f"has_{m}") for m in OUTCOMES.values()],
        *[F.round(sum0(f"{m}_per_day"), 9).alias(f"{m}_per_day") for m in OUTCOMES.values()])
    series = reduce(DataFrame.unionByName, [
        daily.where(F.col(f"has_{m}") > 0).select(
            "area", F.lit(name).alias("outcome"), "date", F.col(m).alias("total"), F.col(f"{m}_per_day").alias("per_day"),
            "n_cases")
        for name, m in OUTCOMES.items()])
    cases = daily.select("area", F.col("date").alias("case_date"), "new_cases", F.col("n_cases").alias("cases_then"))
    shifted = (series.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
               .withColumn("case_date", F.date_sub("date", F.col("lag"))).join(cases, ["area", "case_date"]))
    fits = (shifted.groupBy("area", "outcome", "lag")
            .agg(F.try_divide(F.covar_pop("per_day", "new_cases"), F.stddev_pop("per_day") * F.stddev_pop("new_cases"))
                 .alias("correlation"), F.count(F.lit(1)).alias("n_dates"),
                 *[(F.max(c) > F.min(c)).alias(f"{c}_vary") for c in ("per_day", "new_cases")])
            .where((F.col("n_dates") >= least_dates) & F.col("per_day_vary") & F.col("new_cases_vary")))
    best = (fits.groupBy("area", "outcome")
            .agg(F.max(F.struct(F.round("correlation", 9).alias("rounded"), (-F.col("lag")).alias("nearest"),
                                "correlation", "n_dates")).alias("b"))
            .select("area", "outcome", (-F.col("b.nearest")).alias("lag_days"), "b.correlation", "b.n_dates"))
    latest = (series.groupBy("area", "outcome").agg(F.max(F.struct("date", "total", "n_cases")).alias("l"))
              .select("area", "outcome", "l.*"))
    return (latest.join(best, ["area", "outcome"], "left")
            .withColumn("case_date", F.date_sub("date", F.col("lag_days")))
            .join(cases, ["area", "case_date"], "left")
            .select("area", "outcome", "lag_days", "correlation", "n_dates", "date",
                    ratio("total", "n_cases").alias("rate"), ratio("total", "cases_then").alias("lagged_rate")))


def outbreak_curves(daily: DataFrame) -> DataFrame:
    """``area, curve`` of every area that ever had cases: its share of its own greatest count on each day of the whole span.

    ``daily`` holds ``area, date, n_cases``.  A day without a row keeps the value
    before it; before an area's first row there are no cases.
    """
    first, last = daily.agg(F.min(F.unix_date("date")), F.max(F.unix_date("date"))).first()

    def curve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        known = np.concatenate([[0], rows.n_cases.to_numpy(float)])
        filled = known[np.searchsorted(rows.day, np.arange(first, last + 1), "right")]
        found = [(rows.area.iloc[0], filled / known.max())] if known.max() > 0 else []
        return pd.DataFrame(found, columns=["area", "curve"])

    return daily.select("area", F.unix_date("date").alias("day"), "n_cases").groupBy("area").applyInPandas(
        curve, "area string, curve array<double>")


def alike_outbreaks(spark: SparkSession, folder: str, k: int = 5, days: int = 28) -> DataFrame:
    """For every area, the ``k`` others whose outbreaks ran most alike, even if up to ``days`` earlier or later.

    Curves of cumulative cases, each as a share of its greatest value, are compared
    by the least sum of gaps when days may shift against each other.  Distances are
    rounded to nine places, and equal ones are ordered by name.  Blocks of areas meet
    in tasks of bounded size, each of which passes on the nearest of its own.
    """
    daily = staged(area_daily_totals(spark, folder).select("area", "date", "n_cases"), "area-cases")
    curves = staged(outbreak_curves(daily), "outbreak-curves")
    n_blocks = 1 + curves.count() // BLOCK_AREAS
    block, every = F.pmod(F.xxhash64("area"), F.lit(n_blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def nearest(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"area": [], "alike_area": [], "distance": []})
        same = own.area.to_numpy()[:, None] == others.alike_area.to_numpy()
        row, other, distance, _ = most_alike(np.stack(own.curve), np.stack(others.alike_curve), same, k, days)
        return pd.DataFrame({"area": own.area.to_numpy()[row], "alike_area": others.alike_area.to_numpy()[other], "distance": distance})

    own = curves.select("*", block.alias("own"), every.alias("other"))
    others = curves.select(F.col("area").alias("alike_area"), F.col("curve").alias("alike_curve"), block.alias("other"), every.alias("own"))
    found = own.groupBy("own", "other").cogroup(others.groupBy("own", "other")).applyInPandas(
        nearest, "area string, alike_area string, distance double").withColumn("distance", F.round("distance", 9))
    place = F.row_number().over(Window.partitionBy("area").orderBy("distance", "alike_area"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("area", "rank", "alike_area", "distance")
