"""Wide cumulative feeds, read as text.

Every column of a feed is read as a string and cast only after the
reshape.  Inferring types file by file breaks on empty day columns, and
reading several files with differing headers in one scan aligns them by
position, silently shifting dates; so each path is read on its own, by
its own header, and its day cells are placed by date into one array per
row that is shared by all paths.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.functions.dates import DateHeaders, classify_headers, parse_date_header

# Location key columns under their stored names, with the spellings used
# by the published CSV files.
KEY_SPELLINGS = {
    "province_state": ("province_state", "Province/State"),
    "country_region": ("country_region", "Country/Region"),
    "lat": ("lat", "Lat"),
    "long": ("long", "Long"),
}
KEY_COLUMNS = tuple(KEY_SPELLINGS)


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class FeedPart:
    """One path of a feed: its scan and where its columns are."""

    df: DataFrame
    keys: dict[str, str]
    day_columns: dict = field(default_factory=dict)
    bad: list[str] = field(default_factory=list)


@dataclass
class WideFeed:
    """A feed read from one or more paths, with the union of their day headers."""

    parts: list[FeedPart]
    headers: DateHeaders

    def text_rows(self, dates=None) -> DataFrame:
        """``<location keys>, cells``: all columns as text, cells in date order.

        ``dates`` (default: the feed's own days) sets the positions of
        ``cells``, so that feeds with different days line up; a day the
        feed lacks is a NULL cell.  The cast to text happens in the
        projection right above each scan, so the scan still prunes columns;
        one SQL expression per column keeps plan construction cheap for
        feeds with hundreds of days.
        """
        dates = self.headers.dates if dates is None else list(dates)
        frames = []
        for part in self.parts:
            exprs = []
            for key in KEY_COLUMNS:
                src = quote(part.keys[key])
                text = f"CAST({src} AS STRING)"
                if key in ("lat", "long") and isinstance(part.df.schema[part.keys[key]].dataType,
                                                         T.StringType):
                    # One spelling per coordinate, so "31" and "31.0" match.
                    text = f"coalesce(CAST(try_cast({src} AS DOUBLE) AS STRING), {src})"
                exprs.append(f"{text} AS {key}")
            types = {part.df.schema[c].dataType for c in part.day_columns.values()}
            if len(types) == 1 and all(d in part.day_columns for d in dates):
                # One type and every day present: a single cast of the whole
                # array keeps the plan small (one expression, not one per day).
                cells = [quote(part.day_columns[d]) for d in dates]
            else:
                cells = [f"CAST({quote(part.day_columns[d])} AS STRING)" if d in part.day_columns
                         else "CAST(NULL AS STRING)" for d in dates]
            exprs.append(f"CAST(array({', '.join(cells)}) AS ARRAY<STRING>) AS cells")
            frames.append(part.df.selectExpr(*exprs))
        return frames[0] if len(frames) == 1 else merge_parts(frames)

    def dates_literal(self):
        """The feed's dates as one array literal, aligned with ``cells``."""
        return dates_literal(self.headers.dates)


def merge_parts(frames: list[DataFrame]) -> DataFrame:
    """One feed's rows from several files, each location's days put together.

    Files report the days they have; a day that several of them report must
    agree.  A location whose files, or whose rows within a file, disagree keeps
    two differing rows, which marks it as conflicting; copies within a file stay.
    """
    tagged = reduce(DataFrame.unionByName, [f.withColumn("_part", F.lit(k)) for k, f in enumerate(frames)])
    mine = [F.when(F.col("_part") == k, F.col("cells")) for k in range(len(frames))]
    found = tagged.groupBy(*KEY_COLUMNS).agg(
        *[F.min(m).alias(f"_lo{k}") for k, m in enumerate(mine)],
        *[F.max(m).alias(f"_hi{k}") for k, m in enumerate(mine)],
        *[F.count(m).alias(f"_n{k}") for k, m in enumerate(mine)])
    pairs = [(F.col(f"_lo{k}"), F.col(f"_hi{k}")) for k in range(len(frames))]

    def by_day(pick):
        """``pick`` of the days' texts over all files; a file without the location has none."""
        return reduce(lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.zip_with(a, b, pick)),
                      [lo for lo, _ in pairs])

    # least and greatest pass over NULL, so they differ only where two files report different texts.
    across = F.array(by_day(lambda a, b: F.least(a, b)), by_day(lambda a, b: F.greatest(a, b)))
    within = F.coalesce(*[F.when(lo != hi, F.array(lo, hi)) for lo, hi in pairs])
    copies = F.greatest(*[F.col(f"_n{k}") for k in range(len(frames))]).cast("int")
    rows = F.coalesce(within, F.when(across[0] == across[1], F.array_repeat(across[0], copies)).otherwise(across))
    return found.select(*KEY_COLUMNS, F.explode(rows).alias("cells"))


def dates_literal(dates):
    """A list of dates as one array literal."""
    items = ", ".join(f"DATE'{d.isoformat()}'" for d in dates)
    return F.expr(f"CAST(array({items}) AS ARRAY<DATE>)")


def _read_one(spark: SparkSession, path: str, fmt: str, options: dict) -> FeedPart:
    if fmt == "csv":
        # Without inference every CSV column is a string.
        df = spark.read.options(**options).csv(path, header=True, inferSchema=False)
    else:
        df = spark.read.format(fmt).options(**options).load(path)
    keys = {}
    for target, spellings in KEY_SPELLINGS.items():
        for name in spellings:
            if name in df.columns:
                keys[target] = name
                break
    missing = [k for k in KEY_COLUMNS if k not in keys]
    if missing:
        raise ValueError(f"{path}: no location column {missing}")
    others = [c for c in df.columns if c not in keys.values()]
    own = classify_headers(others)
    return FeedPart(df=df, keys=keys, day_columns=dict(zip(own.dates, own.columns)), bad=own.bad)


def read_wide_feed(spark: SparkSession, paths: str | list[str], fmt: str = "parquet",
                   options: dict | None = None) -> WideFeed:
    """Read one feed from one or more paths, every column as text.

    ``fmt`` is any Spark source (``parquet``, ``csv``, ``orc``...).  Headers
    that have the shape of a date but name no real day are rejected and
    listed in ``headers.bad``; other non-key columns are ignored.
    """
    if isinstance(paths, str):
        paths = [paths]
    opts = {"nullValue": "NA", "escape": '"'} if fmt == "csv" else {}
    opts.update(options or {})
    parts = [_read_one(spark, p, fmt, opts) for p in paths]
    dates = sorted({d for part in parts for d in part.day_columns})
    bad = [b for part in parts for b in part.bad]
    headers = DateHeaders(columns=[], dates=dates, bad=bad)
    return WideFeed(parts=parts, headers=headers)


__all__ = ["KEY_COLUMNS", "WideFeed", "read_wide_feed", "parse_date_header", "quote", "dates_literal"]
