"""Reference SQL (DuckDB) for the centroid, dispersion and trend jobs."""

from __future__ import annotations

from geopanel.plans.panel_sql import PANEL_CTE_SQL
from geopanel.plans.rollups_sql import BASE


def _vectors(axes: str) -> tuple[str, str, str]:
    phi, lam = "radians(lat)", "radians(long)"
    if axes == "standard":
        return f"cos({phi}) * cos({lam})", f"cos({phi}) * sin({lam})", f"sin({phi})"
    return f"cos({phi}) * cos({lam})", f"sin({phi}) * cos({lam})", f"sin({lam})"


def _positions(axes: str) -> tuple[str, str]:
    flat = "sqrt(com_x * com_x + com_y * com_y)"
    if axes == "standard":
        return (f"degrees(atan2(com_z + 0.0, {flat}))", "degrees(atan2(com_y + 0.0, com_x + 0.0))")
    raw = "(degrees(atan2(com_y + 0.0, com_x + 0.0)) + 180.0)"
    return (f"CASE WHEN {raw} >= 180.0 THEN {raw} - 360.0 ELSE {raw} END",
            f"180.0 - degrees(atan2(com_z + 0.0, {flat}))")


def centroid_cte(name: str, axes: str, keys: str = "date, day") -> str:
    x, y, z = _vectors(axes)
    lat, long = _positions(axes)
    return f""",
{name}_s AS (SELECT {keys}, sum(n_cases * {x}) AS sx, sum(n_cases * {y}) AS sy,
                    sum(n_cases * {z}) AS sz, coalesce(sum(n_cases), 0) AS w
             FROM panel GROUP BY {keys}),
{name}_m AS (SELECT {keys}, CASE WHEN w <> 0 THEN coalesce(sx, 0) / w END AS com_x,
                    CASE WHEN w <> 0 THEN coalesce(sy, 0) / w END AS com_y,
                    CASE WHEN w <> 0 THEN coalesce(sz, 0) / w END AS com_z,
                    CAST(w AS BIGINT) AS n_cases FROM {name}_s),
{name} AS (SELECT {keys}, com_x, com_y, com_z, n_cases, {lat} AS com_lat, {long} AS com_long,
                  sqrt(com_x * com_x + com_y * com_y + com_z * com_z) AS r,
                  1.0 - sqrt(com_x * com_x + com_y * com_y + com_z * com_z) AS d
           FROM {name}_m)
"""


SWAPPED = BASE.rstrip() + centroid_cte("cen", "swapped")
STANDARD = BASE.rstrip() + centroid_cte("cen", "standard")

CENTROID_DAILY_SQL = SWAPPED + "SELECT * FROM cen"
CENTROID_DAILY_STANDARD_SQL = STANDARD + "SELECT * FROM cen"
CENTROID_BY_AREA_DAILY_SQL = BASE.rstrip() + centroid_cte("cen", "standard", "area, date, day") + \
    "SELECT area, date, n_cases, com_lat, com_long, d FROM cen"


def _track(last_day: int | None) -> str:
    cut = f"WHERE day <= {last_day}" if last_day is not None else ""
    return f"""
SELECT date, day, n_cases, com_lat, com_long, sqrt(n_cases) / 30.0 AS radius,
       lead(date) OVER w AS next_date, lead(com_lat) OVER w AS next_com_lat,
       lead(com_long) OVER w AS next_com_long,
       7.0 * ((((lead(com_long) OVER w - com_long + 180.0) % 360.0) + 360.0) % 360.0 - 180.0)
           / date_diff('day', date, lead(date) OVER w) AS drift_long_per_week
FROM cen {cut} WINDOW w AS (ORDER BY date)
"""


CENTROID_TRACK_SQL = SWAPPED + _track(48)
CENTROID_TRACK_STANDARD_SQL = STANDARD + _track(None)

CENTROID_LATEST_LABEL_SQL = SWAPPED + """
SELECT date, day, com_lat, com_long, strftime(date, '%B %d %Y') AS label
FROM cen WHERE day = (SELECT max(day) FROM cen WHERE day <= 48)
"""

DISPERSION_SERIES_SQL = SWAPPED + """
SELECT date, day, n_cases, d, CASE WHEN d > 0 THEN log10(d) END AS log10_d
FROM cen WHERE date >= DATE '2020-02-15'
"""


def _fit(keys: str = "") -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f""",
fit_rows AS (SELECT * FROM cen WHERE date >= DATE '2020-02-20' AND d > 1e-12),
fit_raw AS (SELECT {sel}regr_slope(ln(d), day) AS m0, regr_intercept(ln(d), day) AS c0,
                   count(*) AS n_points, count(DISTINCT day) AS nx,
                   min(date) AS fd, min(day) AS fday, max(date) AS ld, max(day) AS lday
            FROM fit_rows {group}),
fit AS (SELECT *, CASE WHEN nx >= 2 THEN m0 END AS m, CASE WHEN nx >= 2 THEN c0 END AS c FROM fit_raw),
cross_ AS (SELECT *, CASE WHEN m > 0 AND date_diff('day', DATE '1970-01-01', fd) + (floor(-c / m) - fday)
                               BETWEEN -719162 AND 2932896
                          THEN CAST(floor(-c / m) AS INT) END AS crossing_day FROM fit),
crossed AS (SELECT *, fd + CAST(crossing_day - fday AS INT) AS crossing_date FROM cross_)
"""


DISPERSION_FIT_SQL = SWAPPED + _fit() + """
SELECT m, c, crossing_day, crossing_date, strftime(crossing_date, '%b %d %Y') AS label, n_points FROM crossed
"""
DISPERSION_FIT_STANDARD_SQL = STANDARD + _fit() + """
SELECT m, c, crossing_day, crossing_date, strftime(crossing_date, '%b %d %Y') AS label, n_points FROM crossed
"""
DISPERSION_FIT_BY_AREA_SQL = BASE.rstrip() + centroid_cte("cen_all", "standard", "area, date, day") + """,
areas AS (SELECT DISTINCT area FROM cen_all),
cen AS (SELECT * FROM cen_all)""" + _fit("area") + """
SELECT a.area, m, c, crossing_day, crossing_date, coalesce(n_points, 0) AS n_points
FROM areas a LEFT JOIN crossed f ON a.area = f.area
"""

_PROJECTION = """
SELECT date, day, exp(m * day + c) AS d FROM (
  SELECT fd AS date, fday AS day, m, c FROM crossed WHERE m IS NOT NULL
  UNION
  SELECT ld, lday, m, c FROM crossed WHERE m IS NOT NULL
  UNION
  SELECT crossing_date + 1, crossing_day + 1, m, c FROM crossed WHERE m IS NOT NULL AND crossing_day IS NOT NULL
) ORDER BY day
"""
DISPERSION_PROJECTION_SQL = SWAPPED + _fit() + _PROJECTION
DISPERSION_PROJECTION_STANDARD_SQL = STANDARD + _fit() + _PROJECTION

PLANAR_CENTROID_TRACK_SQL = BASE + """,
p AS (SELECT date, coalesce(sum(n_cases), 0) AS n_cases,
             CASE WHEN coalesce(sum(n_cases), 0) <> 0 THEN coalesce(sum(n_cases * lat), 0) / sum(n_cases) END AS com_lat,
             CASE WHEN coalesce(sum(n_cases), 0) <> 0 THEN coalesce(sum(n_cases * long), 0) / sum(n_cases) END AS com_long
      FROM panel_raw GROUP BY date)
SELECT date, CAST(n_cases AS DOUBLE) AS n_cases, com_lat, com_long, sqrt(n_cases) / 20.0 AS radius,
       lead(date) OVER w AS next_date, lead(com_lat) OVER w AS next_com_lat,
       lead(com_long) OVER w AS next_com_long
FROM p WINDOW w AS (ORDER BY date) ORDER BY date
"""


MARKER_PYRAMID_SQL = PANEL_CTE_SQL.rstrip() + """,
l AS (SELECT *, (long + 180) - 360 * floor((long + 180) / 360) - 180 AS east, coalesce(n_cases, 0) AS c, greatest(coalesce(n_cases, 0), 0) AS w,
             radians(greatest(least(lat, 85.0511), -85.0511)) AS phi
      FROM panel WHERE date = (SELECT max(date) FROM panel) AND lat IS NOT NULL AND long IS NOT NULL),
z AS (SELECT CAST(unnest(range(19)) AS INT) AS zoom),
t AS (SELECT *, pow(2, zoom + 2) AS n FROM l CROSS JOIN z)
SELECT zoom, CAST(floor(n * (east + 180) / 360) AS BIGINT) AS cell_x,
       CAST(greatest(least(floor(n * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2), n - 1), 0) AS BIGINT) AS cell_y,
       CASE WHEN sum(w) > 0 THEN sum(lat * w) / sum(w) ELSE avg(lat) END AS lat,
       CASE WHEN sum(w) > 0 THEN sum(east * w) / sum(w) ELSE avg(east) END AS long,
       count(*) AS n_locations, CAST(sum(c) AS BIGINT) AS n_cases, CAST(sum(coalesce(n_deaths, 0)) AS BIGINT) AS n_deaths,
       sqrt(greatest(sum(c), 0)) / 5 AS radius
FROM t GROUP BY zoom, cell_x, cell_y
"""
