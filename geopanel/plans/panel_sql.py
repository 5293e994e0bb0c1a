"""Reference SQL (DuckDB dialect) for the panel jobs.

These statements restate the panel rules in plain SQL over the input
tables, registered as views under their own names; the test suite runs
them in DuckDB and compares the results with the Spark jobs.  They are
written from the rules, not from the Spark code: feeds are de-duplicated
with DISTINCT, conflicting locations dropped with a window count, cells
unpivoted with UNPIVOT and the measures aligned with null-safe joins.
"""

from __future__ import annotations

_HEADER_DATE = (
    "make_date(CASE WHEN length(split_part(h, '_', 4)) = 2 "
    "THEN 2000 + CAST(split_part(h, '_', 4) AS INT) ELSE CAST(split_part(h, '_', 4) AS INT) END, "
    "CAST(split_part(h, '_', 2) AS INT), CAST(split_part(h, '_', 3) AS INT))"
)


def _feed_cells(table: str, name: str) -> str:
    return f"""
{name}_rows AS (SELECT DISTINCT * FROM {table}),
{name}_ok AS (
  SELECT * FROM {name}_rows
  QUALIFY count(*) OVER (PARTITION BY province_state, country_region, lat, long) = 1
),
{name}_cells AS (
  SELECT province_state, country_region, lat, long, {_HEADER_DATE} AS date,
         CAST(v AS DOUBLE) AS v
  FROM (UNPIVOT {name}_ok ON COLUMNS('^d_[0-9]+_[0-9]+_[0-9]+$') INTO NAME h VALUE v)
  WHERE v IS NOT NULL
)"""


_SAME_CELL = (
    "{a}.province_state IS NOT DISTINCT FROM {b}.province_state "
    "AND {a}.country_region IS NOT DISTINCT FROM {b}.country_region "
    "AND {a}.lat IS NOT DISTINCT FROM {b}.lat "
    "AND {a}.long IS NOT DISTINCT FROM {b}.long AND {a}.date = {b}.date"
)

FEED_CELLS_SQL = ",".join([
    _feed_cells("confirmed_feed", "conf"),
    _feed_cells("deaths_feed", "dead"),
    _feed_cells("recovered_feed", "recv"),
])


def _panel(count: str, alias: bool, name: str, conf: str = "conf_cells",
           dead: str = "dead_cells", recv: str = "recv_cells") -> str:
    val = (lambda x: f"CAST(trunc({x}) AS BIGINT)") if count == "integer" else (lambda x: x)
    area = "coalesce(al.alias, j.country_region)" if alias else "j.country_region"
    alias_join = ("LEFT JOIN (SELECT area_name, min(alias) AS alias FROM area_aliases GROUP BY area_name) al "
                  "ON j.country_region = al.area_name") if alias else ""
    rate = ("CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE "
            "CAST({m} - lag({m}) OVER w AS DOUBLE) / date_diff('day', lag(j.date) OVER w, j.date) END")
    return f""",
{name}_joined AS (
  SELECT c.province_state, c.country_region, c.lat, c.long, c.date,
         {val('c.v')} AS n_cases, {val('d.v')} AS n_deaths, {val('r.v')} AS n_recovered
  FROM {conf} c
  LEFT JOIN {dead} d ON {_SAME_CELL.format(a='c', b='d')}
  LEFT JOIN {recv} r ON {_SAME_CELL.format(a='c', b='r')}
),
{name} AS (
  SELECT j.province_state AS sub_area, {area} AS area, j.lat, j.long, j.date,
         j.n_cases, j.n_deaths, j.n_recovered,
         CAST(date_diff('day', min(j.date) OVER (), j.date) AS INT) AS day,
         {rate.format(m='j.n_cases')} AS n_cases_per_day,
         {rate.format(m='j.n_deaths')} AS n_deaths_per_day,
         {rate.format(m='j.n_recovered')} AS n_recovered_per_day
  FROM {name}_joined j {alias_join}
  WINDOW w AS (PARTITION BY j.province_state, j.country_region, j.lat, j.long ORDER BY j.date)
)"""


# Common table expressions ending in ``panel`` (whole counts, aliased) and
# ``panel_raw`` (delivered doubles, original names); queries append a SELECT.
PANEL_CTE_SQL = "WITH " + FEED_CELLS_SQL + _panel("integer", True, "panel") + \
    _panel("decimal", False, "panel_raw") + "\n"

BUILD_PANEL_SQL = PANEL_CTE_SQL + "SELECT * FROM panel"

BUILD_PANEL_RAW_SQL = PANEL_CTE_SQL + "SELECT * FROM panel_raw"

LONG_COUNTS_SQL = "WITH " + FEED_CELLS_SQL + """
SELECT 'confirmed' AS measure, province_state AS sub_area, country_region AS area, lat, long, date, v AS value FROM conf_cells
UNION ALL
SELECT 'deaths', province_state, country_region, lat, long, date, v FROM dead_cells
UNION ALL
SELECT 'recovered', province_state, country_region, lat, long, date, v FROM recv_cells
"""
