"""Corrections as a stream.

Corrections arrive in any order, re-delivered, and arbitrarily late, so
no watermark may drop them: re-deliveries are removed by a de-duplication
on ``revision_id`` whose state is kept in the checkpoint, and the current
correction per cell is a streaming aggregation in update mode.  Each
micro-batch therefore carries the complete new state of every cell it
touched.

A batch is written once, to a folder of its own below the stored table,
and never changed.  Readers take the newest batch of each cell or
location.  A batch that is replayed after a crash replaces its own folder
alone, so no other stored row is ever at risk, and an empty batch is an
empty folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel import MEASURES, RATES
from geopanel.operators.cells import count_value, location_rows
from geopanel.operators.panel import day_counts, day_index, panel_of_counts
from geopanel.operators.revisions import revised_day_counts
from geopanel.session import scratch_path
from geopanel.sources.feeds import KEY_COLUMNS
from geopanel.sources.sinks import staged, table_exists
from geopanel.sources.tables import read_aliases, read_feeds, table_path

STATE_KEYS = ["measure", "province_state", "country_region", "lat", "long", "report_date"]
STATE_COLUMNS = STATE_KEYS + ["revision_id", "fetched_at", "value", "n_revisions"]
PANEL_COLUMNS = ["sub_area", "area", "lat", "long", "date", *MEASURES, "day", *RATES]
LOCATION = ["sub_area", "source_area", "lat", "long"]

STATE_SCHEMA = ("measure string, province_state string, country_region string, lat double, long double,"
                " report_date date, revision_id bigint, fetched_at timestamp, value bigint, n_revisions bigint")
PANEL_SCHEMA = ("sub_area string, source_area string, area string, lat double, long double, date date, "
                + ", ".join([f"{m} bigint" for m in MEASURES] + [f"{r} double" for r in RATES]))
#: The batch that holds every location, as it was when the panel was first stored.
WHOLE_PANEL = -1


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch, replacing an earlier attempt at the same batch."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/batch={batch_id}"))


def newest_rows(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The rows of the latest batch of each key, with the column ``batch``."""
    stored = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    newest = F.max("batch").over(Window.partitionBy(*keys))
    return stored.withColumn("_newest", newest).where("batch = _newest").drop("_newest")


def read_latest_revisions(spark: SparkSession, state_path: str) -> DataFrame:
    """The current correction of each cell, as kept by :func:`keep_latest_revisions`."""
    return newest_rows(spark, state_path, STATE_SCHEMA, STATE_KEYS).select(*STATE_COLUMNS)


def read_revised_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The panel as kept by :func:`keep_panel_with_revisions`.

    Day numbers count from the earliest date stored now, so a correction that
    moves it changes no stored row.  Only the list of the locations that were
    stored again is grouped; the panel's own rows are read where they lie.
    """
    stored = spark.read.schema(f"{PANEL_SCHEMA}, batch bigint").parquet(panel_path)
    again = staged(stored.where("date IS NULL").groupBy(*[F.col(c).alias(f"_{c}") for c in LOCATION])
                   .agg(F.max("batch").alias("_newest")), "locations-stored-again")
    rows = (stored.where("date IS NOT NULL").join(again, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LOCATION], "left")
            .where(F.col("batch") == F.coalesce("_newest", F.lit(WHOLE_PANEL))))
    return day_index(rows, rows.select(F.min("date")).scalar()).select(*PANEL_COLUMNS)


def revision_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``count_revisions`` read as a stream with the stored schema.

    ``path`` is normally a landing folder that new files arrive in; a
    single file is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def current_revisions(stream: DataFrame) -> DataFrame:
    """Streaming state per cell: current correction and count of distinct corrections."""
    best = F.max(F.struct("fetched_at", "revision_id", "value"))
    return (stream.dropDuplicates(["revision_id"])
            .groupBy(*STATE_KEYS)
            .agg(best.alias("_w"), F.count(F.lit(1)).alias("n_revisions"))
            .select(*STATE_KEYS, F.col("_w.revision_id").alias("revision_id"),
                    F.col("_w.fetched_at").alias("fetched_at"),
                    F.col("_w.value").alias("value"), "n_revisions"))


def _run(updates: DataFrame, handler, checkpoint: str, trigger_once: bool):
    writer = (updates.writeStream.outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return query
    return writer.trigger(processingTime="10 seconds").start()


def keep_latest_revisions(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                          trigger_once: bool = True, max_files_per_trigger: int | None = None):
    """Keep the current correction per cell at ``state_path``; see :func:`read_latest_revisions`."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*STATE_COLUMNS), state_path, batch_id)

    updates = current_revisions(revision_stream(spark, source, max_files_per_trigger))
    return _run(updates, handler, checkpoint, trigger_once)


def stream_latest_revisions(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the correction stream over everything available and return the stored state."""
    work = work or scratch_path(spark, "latest-revisions")
    state = f"{work}/state"
    keep_latest_revisions(spark, table_path(folder, "count_revisions"), state, f"{work}/checkpoint")
    return read_latest_revisions(spark, state)


def _text_keys(df: DataFrame) -> DataFrame:
    return df.select("province_state", "country_region",
                     F.col("lat").cast("string").alias("lat"),
                     F.col("long").cast("string").alias("long"))


def keep_panel_with_revisions(spark: SparkSession, folder: str, panel_path: str, state_path: str,
                              checkpoint: str, trigger_once: bool = True,
                              max_files_per_trigger: int | None = None,
                              revisions_source: str | None = None):
    """Keep the revised panel at ``panel_path`` current while corrections stream in.

    Feeds are static.  Each batch stores the touched cells' current corrections.
    The first one then stores the whole panel with them, so that no location is
    stored twice at the start; later ones store the panel rows of the touched
    locations (a correction also changes the rates of the following dates).
    A touched location also gets a row without a date, so that one left without
    any panel row is known to have none.  Without any correction, and before a
    stream that goes on for good, the panel of the feeds alone is stored.
    """
    aliases, feeds = read_aliases(spark, folder), read_feeds(spark, folder)
    stored_columns = [c.split()[0] for c in PANEL_SCHEMA.split(", ")]

    def panel_rows(counts: DataFrame) -> DataFrame:
        # Day numbers are added on reading; any fixed origin will do here.
        return panel_of_counts(counts, aliases, origin=F.lit("2000-01-01").cast("date"),
                              extra={"source_area": F.col("country_region")}).select(*stored_columns)

    def is_stored() -> bool:
        return table_exists(spark, f"{panel_path}/batch={WHOLE_PANEL}/_SUCCESS")

    def store_feeds() -> None:
        if not is_stored():
            rows, dates = location_rows(feeds)
            write_batch(panel_rows(day_counts(rows, dates, count_value, tuple(feeds))), panel_path, WHOLE_PANEL)

    def handler(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*STATE_COLUMNS), state_path, batch_id)
        touched = _text_keys(spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/batch={batch_id}")).distinct()
        winners = read_latest_revisions(spark, state_path).select(
            "measure", "province_state", "country_region", F.col("lat").cast("string").alias("lat"),
            F.col("long").cast("string").alias("long"), F.col("report_date").alias("date"), "revision_id", "value")
        if not is_stored():
            write_batch(panel_rows(revised_day_counts(feeds, winners)), panel_path, WHOLE_PANEL)
            return
        of_touched = winners.join(touched, [winners[k].eqNullSafe(touched[k]) for k in KEY_COLUMNS], "left_semi")
        marks = touched.select(F.col("province_state").alias("sub_area"), F.col("country_region").alias("source_area"),
                               F.col("lat").try_cast("double").alias("lat"), F.col("long").try_cast("double").alias("long"))
        rows = panel_rows(revised_day_counts(feeds, of_touched, only_revised=True))
        write_batch(rows.unionByName(marks, allowMissingColumns=True), panel_path, batch_id)

    if not trigger_once:
        store_feeds()
    source = revisions_source or table_path(folder, "count_revisions")
    updates = current_revisions(revision_stream(spark, source, max_files_per_trigger))
    query = _run(updates, handler, checkpoint, trigger_once)
    if trigger_once:
        store_feeds()
    return query


def stream_panel_with_revisions(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the revised-panel stream over everything available and return the stored panel."""
    work = work or scratch_path(spark, "panel-revisions")
    panel = f"{work}/panel"
    keep_panel_with_revisions(spark, folder, panel, f"{work}/state", f"{work}/checkpoint")
    return read_revised_panel(spark, panel)
