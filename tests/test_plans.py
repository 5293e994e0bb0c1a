"""Plan shape: no Python in the hot path, no cross products, few shuffles."""

import re

from geopanel.plans.panel import build_panel
from geopanel.plans.rankings import new_cases_top_areas
from geopanel.plans.revisions import panel_with_revisions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_shuffles_the_feeds_once(spark, data_dir):
    text = plan(build_panel(spark, f"{data_dir}/sf0.001"))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    # The three feeds share one shuffle of wide rows keyed by location (the
    # day-0 subquery lists that exchange again; it is reused at run time).
    # No exchange is keyed by date: the long cells are never shuffled.
    location = [h for h in hashed if h.startswith("province_state")]
    assert 1 <= len(location) <= 2, hashed
    assert not any("date" in h for h in hashed), hashed


def test_revised_panel_does_not_reshuffle_cells(spark, data_dir):
    text = plan(panel_with_revisions(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "PythonUDF" not in text
    keys = re.findall(r"Exchange hashpartitioning\(([^,)]*)", text)
    assert not any(k.startswith("measure") and "date" in k for k in keys)


def test_top_k_is_taken_ordered(spark, data_dir):
    text = plan(new_cases_top_areas(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text and "CartesianProduct" not in text
