import pytest

from geopanel.plans import panel as P
from geopanel.plans import panel_sql as S
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_build_panel_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(P.build_panel(spark, folder), duck(folder, S.BUILD_PANEL_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_build_panel_raw_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(P.build_panel_raw(spark, folder), duck(folder, S.BUILD_PANEL_RAW_SQL))


def test_long_counts_matches_sql(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert_same(P.long_counts(spark, folder), duck(folder, S.LONG_COUNTS_SQL))
