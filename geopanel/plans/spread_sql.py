"""Reference SQL (DuckDB) for the spread of the outbreak, comparing all pairs of locations."""

from __future__ import annotations

from geopanel.plans.panel_sql import PANEL_CTE_SQL

_KM = ("2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)"
       " + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2))))")

FIRST_CASES = PANEL_CTE_SQL.rstrip() + """,
f AS (SELECT sub_area, area, lat, long, min(date) AS first_case_date FROM panel WHERE n_cases > 0 GROUP BY ALL),
l AS (SELECT *, row_number() OVER () AS id, lat + long IS NOT NULL AND NOT (abs(lat) <= 0.001 AND abs(long) <= 0.001) AS placed FROM f)
"""

CASE_ORIGINS_SQL = FIRST_CASES + f""",
p AS (SELECT a.id, b.sub_area, b.area, b.lat, b.long, round({_KM}, 9) AS km, b.first_case_date AS began
      FROM l a JOIN l b ON a.placed AND b.placed AND b.first_case_date < a.first_case_date),
o AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, began DESC, sub_area NULLS FIRST,
                                                 area NULLS FIRST, lat, long) = 1)
SELECT l.sub_area, l.area, l.lat, l.long, first_case_date, o.sub_area AS origin_sub_area, o.area AS origin_area,
       o.lat AS origin_lat, o.long AS origin_long, km AS distance_km, CAST(first_case_date - began AS INT) AS days_after
FROM l LEFT JOIN o USING (id)
"""

#: Pairs of linked locations; what they connect is not for SQL to say.
LINKED_LOCATIONS = FIRST_CASES + f"""
SELECT a.sub_area, a.area, a.lat, a.long, b.sub_area, b.area, b.lat, b.long
FROM l a JOIN l b ON a.placed AND b.placed AND a.id < b.id AND abs(a.first_case_date - b.first_case_date) <= 14 AND {_KM} <= 250
"""
