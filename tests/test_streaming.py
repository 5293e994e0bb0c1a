"""Streams over corrections split into several files, with a restart in between."""

import pyarrow.parquet as pq

from geopanel.plans.panel import build_panel
from geopanel.plans.revisions import panel_with_revisions
from geopanel.streaming.revisions import (keep_latest_revisions, keep_panel_with_revisions, read_latest_revisions,
                                          read_revised_panel)
from geopanel.operators.revisions import latest_revisions, revision_rows
from geopanel.sources.tables import read_revisions, table_path
from pyspark.sql import functions as F


def _split(folder, landing, parts):
    """Write the corrections as several files in shuffled order, copies included."""
    table = pq.read_table(table_path(folder, "count_revisions"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunk = (n + parts - 1) // parts
    files = []
    for p in range(parts):
        idx = order[p * chunk:(p + 1) * chunk]
        if idx:
            path = landing / f"part-{p}.parquet"
            pq.write_table(table.take(idx), path)
            files.append(path)
    return files


def _rows(df):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    return sorted((tuple(r) for r in df.collect()), key=key)


def test_latest_revisions_stream_resumes(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    landing = tmp_path / "landing"
    landing.mkdir()
    hold = tmp_path / "hold"
    hold.mkdir()
    files = _split(folder, hold, 4)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for f in files[:2]:
        f.rename(landing / f.name)
    keep_latest_revisions(spark, str(landing), state, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        f.rename(landing / f.name)
    keep_latest_revisions(spark, str(landing), state, ckpt, max_files_per_trigger=1)
    # The same file delivered again gives an empty batch, which changes nothing.
    (landing / "again.parquet").write_bytes((landing / files[0].name).read_bytes())
    keep_latest_revisions(spark, str(landing), state, ckpt, max_files_per_trigger=1)
    got = read_latest_revisions(spark, state)
    want = latest_revisions(revision_rows(read_revisions(spark, folder))).select(
        "measure", "province_state", "country_region", F.col("lat").cast("double"),
        F.col("long").cast("double"), F.col("date").alias("report_date"),
        "revision_id", "fetched_at", "value", "n_revisions")
    assert _rows(got) == _rows(want)


def test_revised_panel_stream_equals_batch(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    hold = tmp_path / "hold"
    hold.mkdir()
    files = _split(folder, hold, 3)
    panel, state, ckpt = str(tmp_path / "panel"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    files[0].rename(landing / files[0].name)
    keep_panel_with_revisions(spark, folder, panel, state, ckpt, max_files_per_trigger=1,
                              revisions_source=str(landing))
    for f in files[1:]:
        f.rename(landing / f.name)
    keep_panel_with_revisions(spark, folder, panel, state, ckpt, max_files_per_trigger=1,
                              revisions_source=str(landing))
    want = panel_with_revisions(spark, folder)
    got = read_revised_panel(spark, panel)
    assert _rows(got) == _rows(want)


def test_withdrawn_correction_removes_its_location(spark, data_dir, tmp_path):
    """A location known only from one correction goes when a later one withdraws it."""
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(table_path(folder, "count_revisions")).limit(1).select(
        F.lit(1).cast("bigint").alias("revision_id"), "fetched_at", F.lit("confirmed").alias("measure"),
        F.lit("Made-up place").alias("province_state"), "country_region", "lat", "long", "report_date",
        F.lit(7).cast("bigint").alias("value")).toPandas()
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = [str(tmp_path / x) for x in ("panel", "state", "ckpt")]
    here = F.col("sub_area") == "Made-up place"
    rows.to_parquet(landing / "a.parquet", coerce_timestamps="us")
    keep_panel_with_revisions(spark, folder, *paths, revisions_source=str(landing))
    assert read_revised_panel(spark, paths[0]).where(here).count() == 1
    later = rows.assign(revision_id=2, value=None).astype({"value": "Int64"})
    later.to_parquet(landing / "b.parquet", coerce_timestamps="us")
    keep_panel_with_revisions(spark, folder, *paths, revisions_source=str(landing))
    assert read_revised_panel(spark, paths[0]).where(here).count() == 0


def test_each_location_is_stored_once_at_the_start(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    panel, state, ckpt = str(tmp_path / "panel"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    keep_panel_with_revisions(spark, folder, panel, state, ckpt)
    assert spark.read.parquet(panel).count() == panel_with_revisions(spark, folder).count()


def test_panel_without_any_correction(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    read_revisions(spark, folder).limit(0).write.parquet(landing)
    keep_panel_with_revisions(spark, folder, *[str(tmp_path / x) for x in ("panel", "state", "ckpt")], revisions_source=landing)
    assert _rows(read_revised_panel(spark, str(tmp_path / "panel"))) == _rows(build_panel(spark, folder))
