"""Reference SQL (DuckDB) for the growth and lag jobs."""

from __future__ import annotations

from geopanel.plans.rollups_sql import BASE

AREA_CASE_GROWTH_SQL = BASE + """,
g AS (SELECT a.area, a.date, a.n_cases, b.n_cases AS n_cases_before,
             CAST(a.n_cases AS DOUBLE) / NULLIF(b.n_cases, 0) AS growth_factor
      FROM adt a LEFT JOIN adt b ON a.area = b.area AND b.date = a.date - 7)
SELECT *, CASE WHEN growth_factor IS NOT NULL
               THEN CAST(rank() OVER (PARTITION BY date ORDER BY growth_factor DESC NULLS LAST) AS INT) END AS rank
FROM g
"""


def _outcome(name: str, measure: str) -> str:
    return f"""SELECT area, date, '{name}' AS outcome, CAST(sum({measure}) AS DOUBLE) AS total,
      round(coalesce(sum({measure}_per_day), 0), 9) AS per_day
      FROM panel GROUP BY area, date HAVING count({measure}) > 0"""


OUTCOME_LAG_BY_AREA_SQL = BASE + f""",
c AS (SELECT area, date, n_cases, round(n_cases_per_day, 9) AS new_cases FROM adt),
s AS ({_outcome('deaths', 'n_deaths')} UNION ALL {_outcome('recovered', 'n_recovered')}),
lags AS (SELECT s.area, s.outcome, l.lag, corr(s.per_day, c.new_cases) AS r, count(*) AS n
         FROM s CROSS JOIN (SELECT CAST(unnest(range(31)) AS INT) AS lag) l
         JOIN c ON c.area = s.area AND c.date = s.date - l.lag
         GROUP BY s.area, s.outcome, l.lag
         HAVING count(*) >= 30 AND min(s.per_day) < max(s.per_day) AND min(c.new_cases) < max(c.new_cases)),
best AS (SELECT * FROM lags
         QUALIFY row_number() OVER (PARTITION BY area, outcome ORDER BY round(r, 9) DESC, lag) = 1),
latest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY area, outcome ORDER BY date DESC) = 1)
SELECT t.area, t.outcome, b.lag AS lag_days, b.r AS correlation, b.n AS n_dates, t.date,
       t.total / NULLIF(c0.n_cases, 0) AS rate, t.total / NULLIF(c1.n_cases, 0) AS lagged_rate
FROM latest t LEFT JOIN best b ON b.area = t.area AND b.outcome = t.outcome
LEFT JOIN c c0 ON c0.area = t.area AND c0.date = t.date
LEFT JOIN c c1 ON c1.area = t.area AND c1.date = t.date - b.lag
"""
