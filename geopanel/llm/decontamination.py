"""Benchmark decontamination with suffix arrays over blocks of the training texts.

Each block of documents gets a suffix array of its words: the positions
where a passage of the test set can begin, sorted by the words that follow.
Every test suffix is looked up in it by binary search, neighbouring hits are
joined to longest verbatim matches with their places, and a document with
such a match is contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import blocks
from geopanel.sources.tables import read_table

WINDOW = 10
TEST_BYTES = 16 << 20
LEAD = 4

MATCHES = "array<struct<item_id:bigint,doc_start:bigint,item_start:bigint,n_words:bigint>>"


class TestSuffixes:
    """The sorted suffixes of a block of test items, cut to ``window`` words.

    An item of fewer words is one suffix that matches only as a whole.
    """

    __test__ = False

    def __init__(self, ids: list, texts: list, window: int = WINDOW):
        values, offsets = blocks.column_bytes(pa.array(texts, pa.string()))
        words = blocks.words_of(values, offsets, blocks.ALPHANUMERIC)
        counts = np.diff(words.bounds)
        self.window = window
        self.ids = ids
        row = words.row_of_word()
        place = np.arange(len(row)) - words.bounds[row]
        begins = (place + window <= counts[row]) | (place == 0)
        self.item, self.place = row[begins], place[begins]
        self.length = np.minimum(counts[self.item], window)
        self.lead = int(min(LEAD, self.length.min())) if len(self.length) else 0
        at = np.flatnonzero(begins)
        self.low = suffix_keys(words.hashes, at, self.length, window, 0)
        self.high = suffix_keys(words.hashes, at, self.length, window, 2 ** 64 - 1)
        leads = np.unique(lead_hashes(words.hashes, self.lead)[at]) if len(at) else np.zeros(0, np.uint64)
        self.leads = leads
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(leads >> np.uint64(44)).astype(np.int64)] = True


def lead_hashes(hashes: np.ndarray, lead: int) -> np.ndarray:
    """One hash of the next ``lead`` words for each position; past the end, missing words count as 0."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(lead):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out[:len(hashes) - k] += hashes[k:]
    return out * np.uint64(0xD6E8FEB86659FD93)


def suffix_keys(hashes: np.ndarray, at: np.ndarray, length: np.ndarray, window: int, fill: int) -> np.ndarray:
    """The next ``length`` words from each position as one byte string that sorts like the words."""
    steps = np.arange(window)
    index = np.minimum(at[:, None] + steps, max(len(hashes) - 1, 0))
    keys = np.where(steps < length[:, None], hashes[index] if len(hashes) else np.uint64(0), np.uint64(fill))
    return np.ascontiguousarray(keys.astype(">u8")).view(f"V{8 * window}").ravel()


def longest_matches(words: blocks.Words, test: TestSuffixes) -> np.ndarray:
    """Longest verbatim matches as rows (document row, word in it, item, word in it, words)."""
    none = np.zeros((0, 5), np.int64)
    if not test.lead or not len(words.hashes):
        return none
    leads = lead_hashes(words.hashes, test.lead)
    at = np.flatnonzero(test.filter[(leads >> np.uint64(44)).astype(np.int64)])
    at = at[np.isin(leads[at], test.leads)]
    if not len(at):
        return none
    row = np.searchsorted(words.bounds, at, "right") - 1
    room = np.minimum(words.bounds[row + 1] - at, test.window)
    suffixes = suffix_keys(words.hashes, at, room, test.window, 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes, at, row, room = suffixes[order], at[order], row[order], room[order]
    low = np.searchsorted(suffixes, test.low, "left")
    high = np.searchsorted(suffixes, test.high, "right")
    many = np.maximum(high - low, 0)
    suffix = np.repeat(np.arange(len(many)), many)
    hit = np.arange(len(suffix)) - np.repeat(np.cumsum(many) - many, many) + low[suffix]
    fits = room[hit] >= test.length[suffix]
    suffix, hit = suffix[fits], hit[fits]
    item, item_start, n = test.item[suffix], test.place[suffix], test.length[suffix]
    start = at[hit]
    order = np.lexsort((start, start - item_start, item))
    item, item_start, n, start, row = item[order], item_start[order], n[order], start[order], row[hit][order]
    new = np.ones(len(start), bool)  # hits that follow each other in both texts are one longer match
    new[1:] = (np.diff(start) != 1) | (np.diff(item_start) != 1) | (np.diff(item) != 0) | (np.diff(row) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return np.stack([row[first], start[first] - words.bounds[row[first]], item[first], item_start[first],
                     start[last] - start[first] + n[last]], 1) if len(start) else none


def _match_blocks(batches: Iterator[pa.RecordBatch], id_column: str, test: TestSuffixes):
    for batch in blocks.by_bytes(batches):
        words = blocks.words_of(*blocks.column_bytes(batch.column("text")), blocks.ALPHANUMERIC)
        found = longest_matches(words, test)
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        ends = np.searchsorted(found[:, 0], np.arange(len(batch) + 1)).astype(np.int32)
        ids = pa.array(test.ids, pa.int64()).take(pa.array(found[:, 2]))
        parts = pa.StructArray.from_arrays(
            [ids, *(pa.array(found[:, k]) for k in (1, 3, 4))], ["item_id", "doc_start", "item_start", "n_words"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(id_column), pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(ends), parts)],
            [id_column, "doc_words", "matches"])


def verbatim_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                     test_bytes: int = TEST_BYTES) -> DataFrame:
    """``id, doc_words, matches``: each document's longest verbatim matches with test items.

    ``items`` has ``item_id`` and ``text``.  A match has at least ``window``
    words, or is a whole item of fewer.  Words are runs of ASCII letters and
    digits and of all characters beyond ASCII, with A-Z lower-cased.  NULL and
    empty texts have no words and no matches; an item without words matches
    nothing; repeated items each count; repeated documents each get a row.

    The test set is sent to the tasks in blocks of about ``test_bytes``; a
    larger set takes one pass over the documents for each block, and the
    matches of each document are then put together.
    """
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + int(total // test_bytes)
    kind = docs.schema[id_column].dataType.simpleString()
    key, key_type = F.col(id_column), kind
    if n_blocks > 1:  # ids may repeat or be missing, so each row gets a number of its own
        key = F.struct(key.alias("id"), F.monotonically_increasing_id().alias("row")).alias(id_column)
        key_type = f"struct<id:{kind},row:bigint>"
    schema = f"`{id_column}` {key_type}, doc_words bigint, matches {MATCHES}"
    texts = docs.select(key, F.col("text").cast("string").alias("text"))
    if n_blocks > 1:
        texts = blocks.staged(texts, "numbered-texts")
    passes = []
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).select("item_id", "text").collect()
        test = spark.sparkContext.broadcast(TestSuffixes([r[0] for r in rows], [r[1] for r in rows], window))
        passes.append(texts.mapInArrow(lambda it, test=test: _match_blocks(it, id_column, test.value), schema))
    if n_blocks == 1:
        return passes[0]
    union = passes[0]
    for other in passes[1:]:
        union = union.unionByName(other)
    return union.groupBy(id_column).agg(
        F.max("doc_words").alias("doc_words"), F.flatten(F.collect_list("matches")).alias("matches")).select(
        F.col(id_column)["id"].alias(id_column), "doc_words", "matches")


def covered_words(matches: str = "matches"):
    """How many words of the document lie in its matches, each counted once."""
    ends = F.transform(F.array_sort(F.transform(F.col(matches), lambda m: F.struct(
        m.doc_start.alias("a"), (m.doc_start + m.n_words).alias("b")))), lambda m: m)
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to"))
    return F.aggregate(ends, zero, lambda s, m: F.struct(
        (s.n + F.greatest(m.b - F.greatest(m.a, s.to), F.lit(0))).cast("bigint").alias("n"),
        F.greatest(s.to, m.b).alias("to")), lambda s: s.n)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no passage with a test item, with all their columns.

    A document whose ``doc_id`` is NULL can't be told from others and stays.
    """
    found = verbatim_matches(docs, items, window).where(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it and which test items it repeats verbatim."""
    found = verbatim_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    return found.select(
        "doc_id", F.col("doc_words").alias("n_words"), covered_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), "matches")
