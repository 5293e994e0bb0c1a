"""Reference SQL (DuckDB) for the surveillance jobs."""

from __future__ import annotations

from geopanel.plans.panel_sql import PANEL_CTE_SQL


def _growth(measure: str) -> str:
    """Changes between known counts that follow each other, by area and week."""
    return f"""SELECT area, CAST(date_trunc('week', date) AS DATE) AS week, '{measure}' AS measure,
      {measure} - lag({measure}) OVER (PARTITION BY sub_area, area, lat, long ORDER BY date) AS n
      FROM panel WHERE {measure} IS NOT NULL"""


WEEKLY_BULLETIN_SQL = PANEL_CTE_SQL + f""",
steps AS ({' UNION ALL '.join(_growth(m) for m in ('n_cases', 'n_deaths', 'n_recovered'))}),
weeks AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(date)), date_trunc('week', max(date)), INTERVAL 7 DAYS)) AS DATE) AS week
          FROM panel),
grid AS (SELECT week, area FROM weeks CROSS JOIN (SELECT DISTINCT area FROM panel)),
areas AS (SELECT g.week, g.area, {', '.join(
    f"CAST(coalesce(sum(n) FILTER (WHERE measure = '{m}'), 0) AS BIGINT) AS {new}"
    for m, new in (('n_cases', 'new_cases'), ('n_deaths', 'new_deaths'), ('n_recovered', 'new_recovered')))}
  FROM grid g LEFT JOIN steps s ON s.week = g.week AND s.area = g.area GROUP BY ALL),
every AS (
  SELECT *, CAST(rank() OVER (PARTITION BY week ORDER BY new_cases DESC) AS INT) AS rank FROM areas
  UNION ALL SELECT week, NULL, sum(new_cases), sum(new_deaths), sum(new_recovered), NULL FROM areas GROUP BY week)
SELECT week, area, new_cases, new_deaths, new_recovered,
       CASE WHEN lag(new_cases) OVER w > 0 THEN CAST(new_cases - lag(new_cases) OVER w AS DOUBLE) / lag(new_cases) OVER w END AS change,
       rank, format('{{:,}}', CAST(new_cases AS BIGINT)) AS cases_label
FROM every WINDOW w AS (PARTITION BY area ORDER BY week)
"""


def _around(days: int) -> str:
    return f"ORDER BY date RANGE BETWEEN INTERVAL {days} DAYS PRECEDING AND INTERVAL {days} DAYS FOLLOWING"


REPORTING_ANOMALIES_SQL = PANEL_CTE_SQL + f""",
l AS (SELECT sub_area, area, lat, long, date, n_cases_per_day AS x,
             median(n_cases_per_day) OVER (PARTITION BY sub_area, area, lat, long {_around(10)}) AS level FROM panel),
e AS (SELECT *, level + median(x - level) OVER (PARTITION BY sub_area, area, lat, long, dayofweek(date) {_around(28)}) AS expected FROM l),
s AS (SELECT *, greatest(1, 1.4826 * median(abs(x - expected)) OVER (PARTITION BY sub_area, area, lat, long {_around(28)})) AS spread FROM e)
SELECT sub_area, area, lat, long, date, x AS n_cases_per_day, expected, (x - expected) / spread AS score,
       CASE WHEN x < 0 THEN 'correction' WHEN x > expected THEN 'backlog' ELSE 'shortfall' END AS kind
FROM s WHERE abs(x - expected) > 6 * spread + 1e-9
"""
