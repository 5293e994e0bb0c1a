"""URL filtering by host and path rules.

A URL is expanded into pairs of a host suffix and a path prefix, as short as
the rules need them.  Their digests meet those of the rules in an equi-join on
a short prefix; full digests and then precedence decide.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.sources.tables import read_table

#: Host, path, verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
PREFIX_HEX = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages (page_id, url)``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    where the URL's path starts with the rule's.  The longest rule wins, then the
    one with the longer host, then ``block``.  ``rule`` is NULL and the verdict
    ``default`` where none fits, as for NULL URLs.  Rows may repeat; each is
    judged.  Rules with a NULL are ignored.
    """
    rules = rules.dropna().select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
        F.size(F.split("host", "\\.")).alias("labels"),
        (F.size(F.split("path", "/")) - 1).alias("depth"))
    directory = F.regexp_extract("rule_path", "^(?:.*/)?", 0)
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), directory).cast("binary"), 256))
    shapes = [tuple(r) for r in rules.select("labels", "depth").distinct().collect()]
    url = F.col("url").cast("string")
    rows = pages.select("page_id", url.alias("url"), F.monotonically_increasing_id().alias("row"))
    host, path = split_url(F.col("url"))
    rows = rows.select("row", "page_id", host.alias("host"), path.alias("path"))
    labels, slashes = F.size(F.split("host", "\\.")), F.size(F.split("path", "/")) - 1
    parts = [F.when((labels >= n) & (slashes >= d), F.concat(
        F.substring_index("host", ".", -n), F.lit("\n"),
        F.concat(F.substring_index("path", "/", d), F.lit("/")) if d else F.lit(""))) for n, d in shapes]
    expressions = F.filter(F.array(*parts), lambda x: x.isNotNull()) if parts else F.array().cast("array<string>")
    digests = F.transform(expressions, lambda x: F.sha2(x.cast("binary"), 256))
    expanded = rows.withColumn("digest", F.explode_outer(digests)).withColumn(
        "short", F.substring("digest", 1, PREFIX_HEX))
    rules = rules.select("rule_host", "rule_path", "verdict", F.col("digest").alias("rule_digest"),
                         F.substring("digest", 1, PREFIX_HEX).alias("short"))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))
    rank = F.when(fits, F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("n"), F.length("rule_host").alias("m"),
        F.col("verdict"), F.concat("rule_host", "rule_path").alias("rule")))
    best = expanded.join(rules, "short", "left").groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max(rank).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages"), rules)
