"""Feed headers, repeated and conflicting rows, table writes and upserts."""

import datetime as dt

from pyspark.sql import functions as F

from geopanel.functions.dates import classify_headers, parse_date_header
from geopanel.operators.cells import collapse_rows, feed_cells
from geopanel.sources.feeds import read_wide_feed


def test_header_parsing():
    assert parse_date_header("d_2_19_20") == (True, dt.date(2020, 2, 19))
    assert parse_date_header("2/19/20") == (True, dt.date(2020, 2, 19))
    assert parse_date_header("d_8_26_2024") == (True, dt.date(2024, 8, 26))
    assert parse_date_header("d_2_30_24") == (True, None)
    assert parse_date_header("lat") == (False, None)
    h = classify_headers(["lat", "d_1_3_24", "d_1_2_24", "d_2_30_24", "d_01_02_24"])
    assert h.columns == ["d_1_2_24", "d_1_3_24"] and h.bad == ["d_2_30_24", "d_01_02_24"]


def _feed(spark, tmp_path, text, name="feed.csv"):
    path = tmp_path / name
    path.write_text(text)
    return read_wide_feed(spark, str(path), fmt="csv")


# Made-up rows: location A repeated exactly, B with two differing rows, C
# with a bad header column, a fraction and a downward correction.
FEED = """province_state,country_region,lat,long,d_1_1_24,d_1_2_24,d_2_30_24,d_1_3_24
,A,1,2,1,2,9,3
,A,1,2,1,2,9,3
x,B,3,4,1,,9,3
x,B,3,4,1,5,9,3
,C,5.0,6,4,2.5,9,1
"""


def test_repeated_rows_count_once_and_conflicts_drop(spark, tmp_path):
    feed = _feed(spark, tmp_path, FEED)
    rows = {r.country_region: r for r in collapse_rows(feed).collect()}
    assert rows["A"].n_rows == 2 and rows["A"].agree
    assert rows["B"].n_rows == 2 and not rows["B"].agree
    cells = feed_cells(feed, "confirmed")
    assert sorted(r.country_region for r in cells.select("country_region").distinct().collect()) == ["A", "C"]
    assert cells.where(F.col("country_region") == "A").count() == 3
    assert feed.headers.bad == ["d_2_30_24"]
    # "5.0" and "5" name the same coordinate.
    assert rows["C"].lat == "5.0"


def test_merge_revisions_twice_gives_same_table(spark, data_dir, tmp_path):
    from geopanel.plans.revisions import apply_count_revisions, merge_revisions_into
    folder = f"{data_dir}/sf0.001"
    path = str(tmp_path / "revised")
    merge_revisions_into(spark, folder, path)
    first = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    merge_revisions_into(spark, folder, path)
    second = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    assert first == second
    want = apply_count_revisions(spark, folder)
    got = spark.read.parquet(path).select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_panel_job_writes_date_partitions(spark, data_dir, tmp_path):
    from geopanel.jobs import main
    out = str(tmp_path / "panel")
    for _ in range(2):
        main(["build-panel", "--tables", f"{data_dir}/sf0.001", "--out", out, "--files-per-date", "2"])
    from geopanel.plans.panel import build_panel
    stored = spark.read.parquet(out)
    assert stored.count() == build_panel(spark, f"{data_dir}/sf0.001").count()
    assert "date" in stored.columns


def test_feed_in_several_files_is_combined_by_day(spark, tmp_path):
    """Days of all files count; only a day on which two files differ is a conflict."""
    (tmp_path / "1.csv").write_text("province_state,country_region,lat,long,d_1_1_24,d_1_2_24\n,A,1,2,1,2\n,B,3,4,1,2\n")
    (tmp_path / "2.csv").write_text("province_state,country_region,lat,long,d_1_2_24,d_1_3_24\n,A,1,2,2,3\n,B,3,4,5,6\n,C,5,6,7,8\n")
    feed = read_wide_feed(spark, [str(tmp_path / "1.csv"), str(tmp_path / "2.csv")], fmt="csv")
    cells = {(r.country_region, r.date.day): r.text for r in feed_cells(feed, "confirmed").collect()}
    assert cells == {("A", 1): "1", ("A", 2): "2", ("A", 3): "3", ("C", 2): "7", ("C", 3): "8"}
    assert {r.country_region: r.agree for r in collapse_rows(feed).collect()} == {"A": True, "B": False, "C": True}
