"""Secrets in texts: known formats, and strings that pass a battery of randomness tests.

Long runs of key-like characters get an encoding by their alphabet.  Under the
hypothesis that the symbols are drawn at random, three tests give p-values:
chi-squared uniformity of the symbols, runs of high and low symbols, and serial
correlation.  Random keys have even p-values, ordinary names and words very
small ones.  The share of ordinary strings among those beyond a cut is
estimated for each encoding and length class over the whole corpus, and the
cut is set where it falls below a false-discovery rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.blocks import staged
from geopanel.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: A run may follow "=" directly, as values in settings and URL parameters do.
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Every hex run and every key-like run holds this.
LONG_RUN = r"[A-Za-z0-9+/_-]{20}"
ASSIGN_LEAST = 6

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encoding, the pattern that all its symbols match, and its alphabet in order.  The first that fits is taken.
ENCODINGS = [
    ("decimal", "^[0-9]+$", DIGITS),
    ("hex", "^[0-9a-f]+$", DIGITS + "abcdef"),
    ("hex", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^[A-Z2-7]+$", UPPER + "234567"),
    ("base64", "^[A-Za-z0-9+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", "^", UPPER + LOWER + DIGITS + "-_"),
]
FALSE_DISCOVERY_RATE = 0.05
BINS = 100
KINDS = ["assign", "access", "hex", "random"]


def matches(text: Column, pattern: str, where: Column) -> Column:
    """Every match with its place in code points: ``array<struct<start, stop, found>>``.

    The texts between the matches give the places.  ``where`` is a cheap
    condition that every text with a match fulfils; others aren't searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<start:bigint,stop:bigint,found:string>>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        stop = begin + F.length(x["hit"])
        span = F.struct(begin.cast("bigint").alias("start"), stop.cast("bigint").alias("stop"), x["hit"].alias("found"))
        return F.struct(stop.cast("bigint").alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda h, g: F.struct(g.alias("gap"), h.alias("hit")))
    return F.when(where, F.aggregate(pairs, start, step, lambda s: s["out"])).otherwise(none)


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def normal_tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a rational approximation of the error function (within 1e-7)."""
    terms = [1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592]

    def tail(z: Column) -> Column:
        x = F.abs(z) / F.sqrt(F.lit(2.0))
        half = let(1 / (1 + 0.3275911 * x), lambda t: 0.5 * t * reduce(
            lambda acc, c: acc * t + c, terms[1:], F.lit(terms[0]))) * F.exp(-x * x)
        return let(half, lambda h: F.greatest(F.when(z >= 0, h).otherwise(1 - h), F.lit(1e-12)))

    return let(z, tail)


def fisher(p_values: list[Column]) -> Column:
    """Three p-values combined: the chi-squared tail of six degrees at minus twice their log sum."""
    half = -reduce(lambda a, b: a + b, [F.log(F.least(p, F.lit(1.0))) for p in p_values])
    return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))


def battery(v: Column, k: Column) -> Column:
    """The combined p-value of symbol numbers ``v`` as random draws from ``k`` symbols."""
    n = F.size(v).cast("double")
    # The chi-squared statistic has this mean and variance for n draws, which a scaled distribution matches.
    squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda s, x: s + F.pow(
        F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)))
    scale = 1 - 1 / n
    spread = 2 * scale / (9 * (k - 1))
    cube = F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3))
    uniform = normal_tail((cube - (1 - spread)) / F.sqrt(spread))
    steps = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(steps, lambda s: (s["a"] >= k / 2) != (s["b"] >= k / 2)))
    runs = 2 * normal_tail(F.abs((changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)))
    middle = (k - 1) / 2
    products = F.aggregate(steps, F.lit(0.0), lambda s, x: s + (x["a"] - middle) * (x["b"] - middle))
    serial = 2 * normal_tail(F.abs(products / ((k * k - 1) / 12) / F.sqrt(n - 1)))
    return fisher([uniform, runs, serial])


def randomness(found: Column) -> Column:
    """``struct<encoding, p>``: the combined p-value of a string as random symbols of its encoding."""
    body = F.regexp_replace(found, "=+$", "")
    encoding = None
    for name, pattern, alphabet in ENCODINGS:
        own = F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"))
        fits = F.regexp_like(body, F.lit(pattern))
        encoding = F.when(fits, own) if encoding is None else encoding.when(fits, own)

    def judge(e: Column) -> Column:
        symbols = F.filter(F.transform(F.split(body, ""), lambda c: F.instr(e["alphabet"], c) - 1), lambda v: v >= 0)
        p = let(symbols, lambda v: let(F.length(e["alphabet"]).cast("double"), lambda k: battery(v, k)))
        return F.struct(e["name"].alias("encoding"), p.alias("p"))

    return let(encoding, judge)


def stratum(x: Column) -> Column:
    """Encoding and length class (doubling lengths) of a candidate."""
    return F.concat_ws(":", x["encoding"], F.floor(F.log2((x["stop"] - x["start"]).cast("double"))).cast("string"))


def bin_of(x: Column) -> Column:
    return F.least(F.floor(x["p"] * BINS), F.lit(BINS - 1)).cast("int")


def acceptance_cuts(candidates: DataFrame, rate: float) -> DataFrame:
    """``stratum, cut``: the lowest p-value bin from which on at most ``rate`` of the strings are ordinary.

    Random strings fill all bins evenly, so those above one half tell how many
    there are; what exceeds that number beyond a cut, by more than two standard
    errors, is ordinary.  Up to four random strings can all lie below one half by
    chance, so the error is never taken for less than that: a key that is alone in
    its stratum counts as random wherever it lies.  The lowest bin is always left out.
    """
    counts = candidates.groupBy("stratum", "bin").count()
    totals = counts.groupBy("stratum").agg((2 * F.sum(F.when(F.col("bin") >= BINS // 2, F.col("count")).otherwise(0))
                                            ).alias("n_random"))
    cuts = counts.select("stratum", F.col("bin").alias("cut")).distinct()
    beyond = cuts.join(counts, "stratum").where("bin >= cut").groupBy("stratum", "cut").agg(F.sum("count").alias("n"))
    ordinary = F.col("n") - (1 - F.col("cut") / BINS) * F.col("n_random") - 2 * F.sqrt(2 * F.col("n_random") + 4)
    return (beyond.join(totals, "stratum").where(ordinary <= rate * F.col("n"))
            .where("cut > 0").groupBy("stratum").agg(F.min("cut").alias("cut")))


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``doc_id, spans`` of every row, ``spans`` being ``array<struct<kind, start, stop>>``.

    Kinds are ``assign`` (a value of 6 or more characters given to a password,
    secret, token or API key), ``access`` (access key ids), ``hex`` (24 or more
    digits) and ``random``: other strings of 20 or more characters that look
    like random keys.  Decimal numbers are never taken for keys.  Places are code
    points, the end exclusive, sorted by start and then kind.  NULL and empty
    texts have no spans; repeated rows are each searched.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    value = lambda x: F.length(F.regexp_extract(x["found"], ASSIGN, 2)) >= ASSIGN_LEAST
    text_rows = docs.select("doc_id", text.alias("text")).withColumn("long_run", F.regexp_like("text", F.lit(LONG_RUN)))
    text, long_run = F.col("text"), F.col("long_run")
    sets_value = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    base = text_rows.select(
        "doc_id", F.filter(matches(text, ASSIGN, sets_value), value).alias("assign"),
        matches(text, ACCESS, F.contains(text, F.lit("AKIA"))).alias("access"),
        matches(text, HEX, long_run).alias("hex"), matches(text, KEY_LIKE, long_run).alias("keys"))
    plain = lambda name, rank: F.transform(name, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), x["stop"].alias("stop")))
    known = F.concat(*(plain(kind, rank) for rank, kind in enumerate(KINDS[:3])))
    new = F.filter("keys", lambda x: ~F.exists("known", lambda k: (k["start"] < x["stop"]) & (x["start"] < k["stop"])))
    judged = F.transform(new, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"),
                                                 randomness(x["found"]).alias("r")))
    flat = F.transform(judged, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"),
                                                  x["r"]["encoding"].alias("encoding"), x["r"]["p"].alias("p")))
    tested = F.filter(flat, lambda x: x["encoding"] != "decimal")
    found = staged(base.withColumn("known", known).select("doc_id", "known", tested.alias("tested")), "key-like")
    candidates = found.select(F.explode("tested").alias("x")).select(
        stratum(F.col("x")).alias("stratum"), bin_of(F.col("x")).alias("bin"))
    # At most one row for each encoding and doubling of length.
    cuts = {r["stratum"]: r["cut"] for r in acceptance_cuts(candidates, rate).collect()}
    table = F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair)) if cuts else F.lit(None).cast("map<string,int>")
    random = F.filter("tested", lambda x: F.coalesce(bin_of(x) >= F.try_element_at(table, stratum(x)), F.lit(False)))
    spans = F.array_sort(F.concat("known", F.transform(random, lambda x: F.struct(
        x["start"].alias("start"), F.lit(3).alias("rank"), x["stop"].alias("stop")))))
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(spans, lambda s: F.struct(
        names[s["rank"]].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, as counts and places."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), count("random").alias("n_random"))
