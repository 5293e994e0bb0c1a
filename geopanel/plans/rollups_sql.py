"""Reference SQL (DuckDB) for the roll-up, rate, ranking and exploratory jobs.

Each statement starts from the panel common table expressions and restates
one job's rule in plain SQL; the tests compare it with the Spark job.
"""

from __future__ import annotations

from geopanel.plans.panel_sql import PANEL_CTE_SQL

COUNTS = ("n_cases", "n_deaths", "n_recovered")
RATES = ("n_cases_per_day", "n_deaths_per_day", "n_recovered_per_day")


def _sums(counts=COUNTS, rates=RATES, count_type="BIGINT") -> str:
    parts = [f"CAST(coalesce(sum({c}), 0) AS {count_type}) AS {c}" for c in counts]
    parts += [f"CAST(coalesce(sum({r}), 0) AS DOUBLE) AS {r}" for r in rates]
    return ", ".join(parts)


def _frac(num: str, den: str, scale: str = "1.0") -> str:
    return f"CAST({scale} AS DOUBLE) * {num} / CAST(NULLIF({den}, 0) AS DOUBLE)"


_ADT = f""",
adt AS (SELECT area, date, {_sums()} FROM panel GROUP BY area, date),
gdt AS (SELECT date, {_sums()} FROM panel GROUP BY date)
"""
BASE = PANEL_CTE_SQL.rstrip() + _ADT

AREA_DAILY_TOTALS_SQL = BASE + "SELECT * FROM adt"
GLOBAL_DAILY_TOTALS_SQL = BASE + "SELECT * FROM gdt"
AREA_TOTALS_SQL = BASE + f"SELECT area, {_sums()} FROM panel GROUP BY area"

LATEST_PER_AREA_SQL = BASE + """
SELECT area, date, n_cases, n_deaths, n_recovered, n_cases_per_day,
       date < (SELECT max(date) FROM panel) AS stopped
FROM adt WHERE (area, date) IN (SELECT (area, max(date)) FROM adt GROUP BY area)
"""

CUMULATIVE_BY_AREA_SQL = BASE + """
SELECT * FROM adt WHERE area IN (SELECT area FROM adt GROUP BY area HAVING sum(n_cases) > 0)
"""

CUMULATIVE_FOCUS_VS_REST_SQL = BASE + """
SELECT CASE WHEN area = 'China' THEN 'China' ELSE 'Everywhere Else' END AS area, date,
       CAST(coalesce(sum(n_cases), 0) AS BIGINT) AS n_cases
FROM panel GROUP BY 1, 2
"""

NEW_CASES_FOCUS_VS_REST_SQL = BASE + """,
b AS (SELECT CASE WHEN area = 'China' THEN 'China' ELSE 'Everywhere Else' END AS area, date,
             CAST(coalesce(sum(n_cases_per_day), 0) AS DOUBLE) AS n_cases_per_day
      FROM panel GROUP BY 1, 2)
SELECT * FROM b WHERE area IN (SELECT area FROM b GROUP BY area HAVING sum(n_cases_per_day) > 0)
"""

CASE_STEP_INTERVALS_SQL = BASE + """
SELECT area, date AS valid_from, lead(date) OVER (PARTITION BY area ORDER BY date) AS valid_to, n_cases
FROM adt
"""

AREA_MEASURE_EXTENTS_SQL = BASE + """,
l AS (UNPIVOT (SELECT area, CAST(n_cases AS DOUBLE) AS n_cases, CAST(n_deaths AS DOUBLE) AS n_deaths,
                      CAST(n_recovered AS DOUBLE) AS n_recovered, n_cases_per_day, n_deaths_per_day,
                      n_recovered_per_day FROM adt)
      ON n_cases, n_deaths, n_recovered, n_cases_per_day, n_deaths_per_day, n_recovered_per_day
      INTO NAME measure VALUE value)
SELECT area, measure, min(value) AS lo, max(value) AS hi FROM l GROUP BY area, measure
UNION ALL
SELECT NULL, measure, min(value), max(value) FROM l GROUP BY measure
"""

LOCATION_COVERAGE_SQL = BASE + """
SELECT sub_area, area, lat, long, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_days, min(CASE WHEN n_cases > 0 THEN date END) AS first_case_date,
       count(*) FILTER (WHERE n_deaths IS NULL) AS n_deaths_missing
FROM panel GROUP BY sub_area, area, lat, long
"""

DATA_FRESHNESS_SQL = BASE + """
SELECT min(date) AS first_date, max(date) AS last_date, max(day) AS last_day,
       'latest date: ' || strftime(max(date), '%Y-%m-%d') || ', day ' || CAST(max(day) AS VARCHAR) AS label
FROM panel
"""

MORTALITY_BY_AREA_SQL = BASE + f""",
t AS (SELECT area, CAST(coalesce(sum(n_cases), 0) AS BIGINT) AS n_cases,
             CAST(coalesce(sum(n_deaths), 0) AS BIGINT) AS n_deaths FROM panel GROUP BY area)
SELECT area, {_frac('n_deaths', 'n_cases', '100.0')} AS percent_mortality, n_cases, n_deaths
FROM t ORDER BY percent_mortality DESC NULLS LAST, area
"""

_GLOBAL = """,
g AS (SELECT CAST(sum(n_deaths) AS DOUBLE) / CAST(NULLIF(sum(n_cases), 0) AS DOUBLE) AS mortality FROM panel)
"""

GLOBAL_MORTALITY_SQL = BASE + _GLOBAL + """
SELECT mortality, CASE WHEN mortality IS NOT NULL
                       THEN printf('%.2f', round_even(mortality * 100, 2)) || '%' END AS label
FROM g
"""

_RATES_DAILY = BASE + _GLOBAL + f""",
rd AS (SELECT date, n_cases, n_deaths, n_recovered,
              {_frac('n_deaths', 'n_cases')} AS percent_deaths,
              {_frac('n_recovered', 'n_cases')} AS percent_recovered,
              (SELECT mortality FROM g) AS global_mortality FROM gdt)
"""
GLOBAL_RATES_DAILY_SQL = _RATES_DAILY + "SELECT * FROM rd"
GLOBAL_RATES_LATEST_SQL = _RATES_DAILY + "SELECT * FROM rd WHERE date = (SELECT max(date) FROM rd)"
GLOBAL_RATES_LONG_SQL = _RATES_DAILY + """
SELECT date, n_cases, n_deaths, n_recovered, 'percent_deaths' AS name, percent_deaths AS value FROM rd
UNION ALL
SELECT date, n_cases, n_deaths, n_recovered, 'percent_recovered', percent_recovered FROM rd
"""

MORTALITY_RATE_BY_AREA_SQL = BASE + f"""
SELECT area, date, n_cases, n_deaths, {_frac('n_deaths', 'n_cases')} AS percent_deaths FROM adt
WHERE area IN (SELECT area FROM adt GROUP BY area HAVING sum(n_deaths) > 0)
"""

RECOVERY_RATE_BY_AREA_SQL = BASE + f"""
SELECT area, date, n_cases, n_recovered, {_frac('n_recovered', 'n_cases')} AS percent_recovered FROM adt
WHERE area IN (SELECT area FROM adt GROUP BY area HAVING sum(n_recovered) > 0)
"""

_TOP = BASE + """,
elig AS (SELECT * FROM adt WHERE area <> 'Others'
         AND area IN (SELECT area FROM adt WHERE area <> 'Others' GROUP BY area HAVING sum(n_cases_per_day) > 0)),
last AS (SELECT * FROM elig WHERE (area, date) IN (SELECT (area, max(date)) FROM elig GROUP BY area)),
top_new AS (SELECT area, date, n_cases, n_cases_per_day,
                   CAST(row_number() OVER (ORDER BY n_cases_per_day DESC NULLS LAST, area) AS INT) AS rank
            FROM last ORDER BY rank LIMIT 6),
top_cases AS (SELECT area, date, n_cases,
                     CAST(row_number() OVER (ORDER BY n_cases DESC NULLS LAST, area) AS INT) AS rank
              FROM last ORDER BY rank LIMIT 6)
"""
TOP_AREAS_BY_NEW_CASES_SQL = _TOP + "SELECT * FROM top_new"
TOP_AREAS_BY_CASES_SQL = _TOP + "SELECT * FROM top_cases"
NEW_CASES_TOP_AREAS_SQL = _TOP + \
    "SELECT area, date, n_cases_per_day FROM adt WHERE area IN (SELECT area FROM top_new)"
OUTCOME_TRAJECTORIES_SQL = _TOP + f"""
SELECT area, date, n_cases, n_deaths, n_recovered,
       {_frac('n_recovered', 'n_cases')} AS percent_recovered,
       {_frac('n_deaths', 'n_cases')} AS percent_deaths,
       1.0 - {_frac('n_recovered', 'n_cases')} - {_frac('n_deaths', 'n_cases')} AS percent_ongoing
FROM adt WHERE area IN (SELECT area FROM top_cases)
"""

OUTCOME_FRAMES_SQL = _TOP + f""",
tr AS (SELECT area, date_diff('day', (SELECT min(date) FROM panel), date) AS t,
              CAST(n_cases AS DOUBLE) AS n_cases,
              {_frac('n_recovered', 'n_cases')} AS pr, {_frac('n_deaths', 'n_cases')} AS pd
       FROM adt WHERE area IN (SELECT area FROM top_cases)),
nx AS (SELECT *, lead(t) OVER w AS t2, lead(n_cases) OVER w AS n2, lead(pr) OVER w AS pr2,
              lead(pd) OVER w AS pd2
       FROM tr WINDOW w AS (PARTITION BY area ORDER BY t)),
g AS (SELECT nx.*, j FROM nx,
      LATERAL (SELECT unnest(generate_series(0, CASE WHEN t2 IS NULL THEN 0 ELSE (t2 - t) * 4 - 1 END)) AS j)),
fr AS (SELECT area, t + j / 4.0 AS time,
              CASE WHEN t2 IS NULL THEN n_cases ELSE n_cases + (n2 - n_cases) * (j / ((t2 - t) * 4.0)) END AS n_cases,
              CASE WHEN t2 IS NULL THEN pr ELSE pr + (pr2 - pr) * (j / ((t2 - t) * 4.0)) END AS percent_recovered,
              CASE WHEN t2 IS NULL THEN pd ELSE pd + (pd2 - pd) * (j / ((t2 - t) * 4.0)) END AS percent_deaths
       FROM g),
lim AS (SELECT min(n_cases) AS lo, max(n_cases) AS hi FROM fr)
SELECT area, CAST(time AS DOUBLE) AS time, n_cases, percent_recovered, percent_deaths,
       4.0 + 16.0 * sqrt(CASE WHEN hi = lo THEN 0.5 ELSE (n_cases - lo) / (hi - lo) END) AS size
FROM fr, lim
WHERE percent_deaths BETWEEN 0 AND 0.06 AND percent_recovered BETWEEN 0 AND 0.9
"""

# Exploratory panel: delivered doubles and original area names.
BASE_RAW = BASE

SINGLE_AREA_SERIES_SQL = BASE_RAW + f"""
SELECT area, date, {_sums(count_type='DOUBLE')} FROM panel_raw WHERE area = 'Mainland China'
GROUP BY area, date
"""

DEATHS_BY_AREA_SQL = BASE_RAW + """,
d AS (SELECT area, date, CAST(coalesce(sum(n_deaths), 0) AS DOUBLE) AS n_deaths FROM panel_raw GROUP BY area, date)
SELECT * FROM d WHERE area IN (SELECT area FROM d GROUP BY area HAVING sum(n_deaths) > 0)
"""

NEW_CASES_BY_AREA_SQL = BASE_RAW + """
SELECT area, date, CAST(coalesce(sum(n_cases_per_day), 0) AS DOUBLE) AS n_cases_per_day
FROM panel_raw GROUP BY area, date
"""

NEW_CASES_GLOBAL_SQL = BASE_RAW + """
SELECT date, CAST(coalesce(sum(n_cases), 0) AS DOUBLE) AS n_cases,
       CAST(coalesce(sum(n_cases_per_day), 0) AS DOUBLE) AS n_cases_per_day
FROM panel_raw GROUP BY date
"""

MORTALITY_BY_AREA_RAW_SQL = BASE_RAW + f""",
t AS (SELECT area, CAST(coalesce(sum(n_cases), 0) AS DOUBLE) AS n_cases,
             CAST(coalesce(sum(n_deaths), 0) AS DOUBLE) AS n_deaths FROM panel_raw GROUP BY area)
SELECT area, {_frac('n_deaths', 'n_cases', '100.0')} AS percent_mortality, n_cases, n_deaths
FROM t ORDER BY percent_mortality DESC NULLS LAST, area
"""

GLOBAL_MORTALITY_RAW_SQL = BASE_RAW + """,
g AS (SELECT 100.0 * CAST(coalesce(sum(n_deaths), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(n_cases), 0) AS DOUBLE), 0) AS percent
      FROM panel_raw)
SELECT CAST(percent AS DOUBLE) AS percent,
       CASE WHEN percent IS NOT NULL THEN 'Global average mortality rate is: ' ||
            rtrim(rtrim(CAST(CAST(round_even(percent, 3) AS DECIMAL(38, 3)) AS VARCHAR), '0'), '.') || '%' END AS label
FROM g
"""


def _percent_raw(measure: str, name: str) -> str:
    return BASE_RAW + f""",
d AS (SELECT area, date, CAST(coalesce(sum(n_cases), 0) AS DOUBLE) AS n_cases,
             CAST(coalesce(sum({measure}), 0) AS DOUBLE) AS {measure} FROM panel_raw GROUP BY area, date),
p AS (SELECT *, {_frac(measure, 'n_cases', '100.0')} AS {name} FROM d)
SELECT * FROM p WHERE area IN (SELECT area FROM p GROUP BY area HAVING sum({name}) > 0)
"""


RECOVERY_PERCENT_BY_AREA_RAW_SQL = _percent_raw("n_recovered", "percent_recovered")
MORTALITY_PERCENT_BY_AREA_RAW_SQL = _percent_raw("n_deaths", "percent_deaths")

LATEST_DEATH_MARKERS_SQL = BASE_RAW + """,
lim AS (SELECT min(n_deaths) AS lo, max(n_deaths) AS hi FROM panel_raw)
SELECT sub_area, area, lat, long, date, n_cases, n_deaths, sqrt(n_cases) / 5.0 AS radius,
       CASE WHEN n_deaths IS NULL THEN NULL WHEN hi = lo THEN 0.5 ELSE (n_deaths - lo) / (hi - lo) END AS intensity
FROM panel_raw, lim WHERE date = (SELECT max(date) FROM panel_raw)
"""

LATEST_CASE_MARKERS_SQL = BASE + """,
lim AS (SELECT min(n_cases) AS lo, max(n_cases) AS hi FROM panel)
SELECT sub_area, area, lat, long, date, n_cases, sqrt(n_cases) / 5.0 AS radius,
       CASE WHEN hi = lo THEN 0.5 ELSE CAST(n_cases - lo AS DOUBLE) / (hi - lo) END AS intensity
FROM panel, lim WHERE date = (SELECT max(date) FROM panel)
ORDER BY n_cases DESC
"""
