"""Locations whose key is spelled or placed slightly differently from one feed to another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.sources.feeds import KEY_COLUMNS, WideFeed

#: Keys as delivered, and how results name them.
NAMES = dict(zip(KEY_COLUMNS, ("sub_area", "area", "lat", "long")))


def plain_name(col: str) -> Column:
    """A name without outer white space and letter case; NULL and blank are equal."""
    return F.lower(F.regexp_replace(F.coalesce(F.col(col), F.lit("")), r"(?U)^\s+|\s+$", ""))


def key_repairs(feeds: dict[str, WideFeed], base: str = "confirmed", degrees: float = 0.01) -> DataFrame:
    """For each location of the other feeds that ``base`` lacks, the ``base`` location it seems to mean.

    Candidates aren't in that feed themselves, have the same plain names and lie
    less than ``degrees`` away in both coordinates; a missing coordinate fits any.
    A match is given only where neither side has another choice.  ``max_count``
    is the highest count that would be lost.
    """
    top = F.expr("array_max(transform(cells, t -> try_cast(t AS DOUBLE)))")
    rows = [f.text_rows().select(*KEY_COLUMNS, F.lit(m).alias("_feed"), top.alias("top")) for m, f in feeds.items()]
    located = reduce(DataFrame.unionByName, rows).groupBy(*KEY_COLUMNS).agg(
        *[F.count(F.when(F.col("_feed") == m, 1)).alias(f"in_{m}") for m in feeds],
        *[F.max(F.when(F.col("_feed") == m, F.col("top"))).alias(f"top_{m}") for m in feeds])
    others = [m for m in feeds if m != base]

    def sides(keep: Column, top: str) -> Column:
        """The feeds for which a location is on this side, with its highest count there."""
        return F.explode(F.filter(F.array(*[
            F.when(keep(m), F.struct(F.lit(m).alias("feed"), F.col(top.format(m)).alias("top"))) for m in others]),
            lambda x: x.isNotNull())).alias("f")

    known = F.col(f"in_{base}") > 0
    names = [plain_name("province_state").alias("sub"), plain_name("country_region").alias("name")]
    place = {c: F.col(c).try_cast("double") for c in ("lat", "long")}
    key = F.struct(F.col("province_state").alias("sub_area"), F.col("country_region").alias("area"),
                   *[p.alias(c) for c, p in place.items()])
    strays = located.select(*names, key.alias("stray"), sides(lambda m: ~known & (F.col(f"in_{m}") > 0), "top_{}")).select(
        "f.feed", "sub", "name", "stray", "f.top")
    free = located.select(*names, key.alias("meant"), sides(lambda m: known & (F.col(f"in_{m}") == 0), f"top_{base}")).select(
        "f.feed", "sub", "name", "meant")

    # Places fall into squares of the allowed distance; a stray looks into the nine around it, and
    # into the square of those without a coordinate.  Strays without one are compared by name alone.
    def square(c: str, at: str) -> Column:
        return F.floor(F.col(f"{at}.{c}") / degrees)

    def around(c: str) -> Column:
        return F.explode(F.array(*[square(c, "stray") + k for k in (-1, 0, 1)], F.lit(None).cast("bigint"))).alias(c)

    near = reduce(lambda a, b: a & b, [
        F.coalesce(F.abs(F.col(f"stray.{c}") - F.col(f"meant.{c}")) < degrees, F.lit(True)) for c in ("lat", "long")])
    nowhere = F.lit(-1 << 40)
    placed = F.col("stray.lat").isNotNull() & F.col("stray.long").isNotNull()
    looking = (strays.where(placed).select("*", around("lat")).select("*", around("long"))
               .withColumns({c: F.coalesce(c, nowhere) for c in ("lat", "long")}))
    squares = free.select("*", *[F.coalesce(square(c, "meant"), nowhere).alias(c) for c in ("lat", "long")])
    same = ["feed", "sub", "name"]
    pairs = looking.join(squares, [*same, "lat", "long"]).where(near).select("feed", "stray", "meant").unionByName(
        strays.where(~placed).join(free, same).where(near).select("feed", "stray", "meant"))
    rivals = F.count(F.lit(1)).over(Window.partitionBy("feed", "meant"))
    choices = pairs.withColumn("rivals", rivals).groupBy("feed", "stray").agg(
        F.count(F.lit(1)).alias("n"), F.max("rivals").alias("rivals"), F.max("meant").alias("meant"))
    only = F.when((F.col("n") == 1) & (F.col("rivals") == 1), F.col("meant"))
    return strays.join(choices, ["feed", "stray"], "left").select(
        "feed", "stray.*", F.coalesce("n", F.lit(0)).alias("n_candidates"),
        *[only[c].alias(f"confirmed_{c}") for c in NAMES.values()], F.col("top").cast("bigint").alias("max_count"))
