"""Reference SQL (DuckDB) for the correction jobs and their streaming forms."""

from __future__ import annotations

from geopanel.plans.panel_sql import FEED_CELLS_SQL, _panel

_KEYS = ("province_state", "country_region", "lat", "long")
_MATCH = " AND ".join(f"c.{k} IS NOT DISTINCT FROM w.{k}" for k in _KEYS)

WINNERS_SQL = """,
revs AS (SELECT * FROM count_revisions QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY fetched_at) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY measure, province_state, country_region, lat, long, report_date
                                        ORDER BY fetched_at DESC, revision_id DESC) AS rk,
                  count(*) OVER (PARTITION BY measure, province_state, country_region, lat, long, report_date) AS n_revisions
           FROM revs),
winners AS (SELECT * FROM ranked WHERE rk = 1)
"""

_MERGED = "WITH " + FEED_CELLS_SQL + WINNERS_SQL + f""",
feed_cells AS (
  SELECT 'confirmed' AS measure, province_state, country_region, lat, long, date, CAST(trunc(v) AS BIGINT) AS v FROM conf_cells
  UNION ALL SELECT 'deaths', province_state, country_region, lat, long, date, CAST(trunc(v) AS BIGINT) FROM dead_cells
  UNION ALL SELECT 'recovered', province_state, country_region, lat, long, date, CAST(trunc(v) AS BIGINT) FROM recv_cells),
valued AS (SELECT * FROM winners WHERE value IS NOT NULL),
merged AS (
  SELECT CASE WHEN c.measure IS NOT NULL THEN c.measure ELSE w.measure END AS measure,
         CASE WHEN c.measure IS NOT NULL THEN c.province_state ELSE w.province_state END AS province_state,
         CASE WHEN c.measure IS NOT NULL THEN c.country_region ELSE w.country_region END AS country_region,
         CASE WHEN c.measure IS NOT NULL THEN c.lat ELSE w.lat END AS lat,
         CASE WHEN c.measure IS NOT NULL THEN c.long ELSE w.long END AS long,
         CASE WHEN c.measure IS NOT NULL THEN c.date ELSE w.report_date END AS date,
         coalesce(w.value, c.v) AS value,
         CASE WHEN w.value IS NOT NULL THEN 'revision' ELSE 'feed' END AS source,
         w.revision_id AS revision_id, c.v AS feed_value
  FROM feed_cells c FULL OUTER JOIN valued w
    ON c.measure = w.measure AND {_MATCH} AND c.date = w.report_date)
"""

APPLY_COUNT_REVISIONS_SQL = _MERGED + """
SELECT measure, province_state AS sub_area, country_region AS area, lat, long, date, value, source, revision_id
FROM merged
"""

#: The count at every moment at which a correction of the cell came, and before the first one.
COUNT_HISTORY_SQL = _MERGED + f""",
moments AS (
  SELECT measure, {', '.join(_KEYS)}, date, NULL AS moment, NULL AS value, NULL AS revision_id FROM feed_cells
  UNION ALL
  SELECT measure, {', '.join(_KEYS)}, report_date, fetched_at, value, revision_id FROM revs
  QUALIFY row_number() OVER (PARTITION BY measure, {', '.join(_KEYS)}, report_date, fetched_at ORDER BY revision_id DESC) = 1),
states AS (
  SELECT w.*, coalesce(w.value, c.v) AS now_value, CASE WHEN w.value IS NOT NULL THEN w.revision_id END AS now_id
  FROM moments w LEFT JOIN feed_cells c ON c.measure = w.measure AND {_MATCH} AND c.date = w.date),
changes AS (
  SELECT * FROM states
  WINDOW cell AS (PARTITION BY measure, {', '.join(_KEYS)}, date ORDER BY moment NULLS FIRST)
  QUALIFY now_value IS DISTINCT FROM lag(now_value) OVER cell OR now_id IS DISTINCT FROM lag(now_id) OVER cell),
spans AS (SELECT *, lead(moment) OVER (PARTITION BY measure, {', '.join(_KEYS)}, date ORDER BY moment NULLS FIRST) AS until FROM changes)
SELECT measure, province_state AS sub_area, country_region AS area, lat, long, date, moment AS valid_from, until AS valid_to,
       now_value AS value, CASE WHEN now_id IS NULL THEN 'feed' ELSE 'revision' END AS source, now_id AS revision_id
FROM spans WHERE now_value IS NOT NULL
"""

PANEL_WITH_REVISIONS_SQL = _MERGED + """,
rconf AS (SELECT province_state, country_region, lat, long, date, CAST(value AS DOUBLE) AS v FROM merged WHERE measure = 'confirmed'),
rdead AS (SELECT province_state, country_region, lat, long, date, CAST(value AS DOUBLE) AS v FROM merged WHERE measure = 'deaths'),
rrecv AS (SELECT province_state, country_region, lat, long, date, CAST(value AS DOUBLE) AS v FROM merged WHERE measure = 'recovered')
""" + _panel("integer", True, "rpanel", "rconf", "rdead", "rrecv") + "\nSELECT * FROM rpanel"

REVISION_IMPACT_BY_AREA_SQL = _MERGED + """
SELECT m.measure, coalesce(a.alias, m.country_region) AS area, count(*) AS n_cells,
       count(*) FILTER (WHERE feed_value IS NULL) AS n_new,
       CAST(sum(value - coalesce(feed_value, 0)) AS BIGINT) AS net_change
FROM merged m LEFT JOIN (SELECT area_name, min(alias) AS alias FROM area_aliases GROUP BY area_name) a
  ON m.country_region = a.area_name
WHERE source = 'revision' GROUP BY 1, 2
"""

_SAME_CELL = " AND ".join(f"w.{k} IS NOT DISTINCT FROM k.{k}" for k in ("measure", *_KEYS, "report_date"))
REVISION_SETTLING_SQL = _MERGED + f""",
ages AS (SELECT CAST(unnest([1, 3, 7, 14, 30, 90]) AS INT) AS age_days),
known AS (SELECT r.*, age_days FROM revs r, ages
          WHERE epoch(fetched_at) < epoch(CAST(report_date + 1 + age_days AS TIMESTAMP))
          QUALIFY row_number() OVER (PARTITION BY age_days, measure, province_state, country_region, lat, long, report_date
                                     ORDER BY fetched_at DESC, revision_id DESC) = 1),
states AS (SELECT w.measure, w.country_region, g.age_days, coalesce(w.value, c.v) AS final, coalesce(k.value, c.v) AS then_
           FROM winners w CROSS JOIN ages g
           LEFT JOIN feed_cells c ON c.measure = w.measure AND {_MATCH} AND c.date = w.report_date
           LEFT JOIN known k ON k.age_days = g.age_days AND {_SAME_CELL})
SELECT s.measure, coalesce(a.alias, s.country_region) AS area, s.age_days, count(*) AS n_revised,
       count(*) FILTER (WHERE final IS DISTINCT FROM then_) AS n_open,
       CAST(sum(coalesce(final, 0) - coalesce(then_, 0)) AS BIGINT) AS change_to_come,
       1.0 - count(*) FILTER (WHERE final IS DISTINCT FROM then_) / count(*) AS share_settled
FROM states s LEFT JOIN (SELECT area_name, min(alias) AS alias FROM area_aliases GROUP BY area_name) a
  ON s.country_region = a.area_name
GROUP BY 1, 2, 3
"""

LATE_REVISIONS_SQL = """
SELECT revision_id, measure, province_state, country_region, report_date, fetched_at, value, lag_days FROM (
  SELECT *, CAST(floor((epoch(fetched_at) - epoch(CAST(report_date AS TIMESTAMP))) / 86400) AS INT) AS lag_days
  FROM count_revisions QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY fetched_at) = 1)
WHERE lag_days > 14
"""

STREAM_LATEST_REVISIONS_SQL = "WITH dummy AS (SELECT 1)" + WINNERS_SQL + """
SELECT measure, province_state, country_region, lat, long, report_date, revision_id, fetched_at, value,
       CAST(n_revisions AS BIGINT) AS n_revisions
FROM winners
"""

STREAM_PANEL_WITH_REVISIONS_SQL = PANEL_WITH_REVISIONS_SQL

#: Every revised cell at every age of up to 90 days; cells never revised keep their feed's count.
COUNT_NOWCAST_SQL = _MERGED + f""",
today AS (SELECT max(date) + 1 AS d FROM feed_cells),
r AS (SELECT revs.* FROM revs, today WHERE epoch(fetched_at) < epoch(CAST(d AS TIMESTAMP)) AND report_date < d),
w AS (SELECT DISTINCT measure, {', '.join(_KEYS)}, report_date FROM r),
g AS (SELECT CAST(unnest(range(91)) AS INT) AS age),
k AS (SELECT r.*, age FROM r, g WHERE epoch(fetched_at) < epoch(CAST(report_date + 1 + age AS TIMESTAMP))
      QUALIFY row_number() OVER (PARTITION BY age, measure, province_state, country_region, lat, long, report_date
                                 ORDER BY fetched_at DESC, revision_id DESC) = 1),
s AS (SELECT c.measure, c.country_region, c.date, g.age, c.v AS v FROM feed_cells c
      ANTI JOIN w ON c.measure = w.measure AND {_MATCH} AND c.date = w.report_date CROSS JOIN g
      UNION ALL
      SELECT w.measure, w.country_region, w.report_date, g.age, coalesce(k.value, c.v) FROM w CROSS JOIN g
      LEFT JOIN feed_cells c ON c.measure = w.measure AND {_MATCH} AND c.date = w.report_date
      LEFT JOIN k ON k.age = g.age AND {_SAME_CELL}),
old AS (SELECT measure, date, age, coalesce(sum(v), 0) AS n FROM s, today WHERE d - date - 1 >= 90 GROUP BY ALL),
f AS (SELECT o.measure, o.age, CAST(sum(z.n) AS DOUBLE) / nullif(sum(o.n), 0) AS factor,
             list_sort(list(CAST(z.n AS DOUBLE) / o.n) FILTER (WHERE o.n <> 0)) AS each
      FROM old o JOIN old z ON o.measure = z.measure AND o.date = z.date AND z.age = 90 GROUP BY ALL),
young AS (SELECT measure, coalesce(alias, country_region) AS area, date, age AS age_days, CAST(sum(v) AS BIGINT) AS known_count
          FROM s JOIN today ON age = d - date - 1 AND age < 90
          LEFT JOIN (SELECT area_name, min(alias) AS alias FROM area_aliases GROUP BY area_name) ON country_region = area_name
          GROUP BY ALL HAVING count(v) > 0)
SELECT y.measure, area, date, age_days, known_count, known_count * factor AS expected_count,
       known_count * each[CAST(ceil(len(each) * 5 / 100) AS INT)] AS low, known_count * each[CAST(ceil(len(each) * 95 / 100) AS INT)] AS high
FROM young y LEFT JOIN f ON f.measure = y.measure AND f.age = y.age_days
"""
