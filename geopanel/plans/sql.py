"""All reference SQL statements (DuckDB), by job name."""

from __future__ import annotations

from geopanel.plans import growth_sql, panel_sql, revisions_sql, rollups_sql, spatial_sql, spread_sql, surveillance_sql


def all_statements() -> dict[str, str]:
    """Map each job name to the SQL that states its result over the input tables."""
    out = {}
    for module in (panel_sql, rollups_sql, growth_sql, spatial_sql, revisions_sql, spread_sql, surveillance_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name not in ("PANEL_CTE_SQL", "FEED_CELLS_SQL", "WINNERS_SQL"):
                out[name[:-4].lower()] = value
    return out
