"""Word-level views of Arrow text columns, as numpy arrays.

Operators that run inside Arrow batches work on a whole block of texts at
once: the column's UTF-8 bytes lie in one buffer, word edges are found with
byte tables, and every word becomes a 64-bit hash.  Blocks are cut by bytes
and not by rows, so that memory stays bounded when some texts are long.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.session import scratch_path

BLOCK_BYTES = 2 << 20
#: For operators whose arrays take many times the bytes of a block; Python workers keep that memory between tasks.
SMALL_BLOCK_BYTES = 512 << 10

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE = b" \t\n\x0b\x0c\r"

#: Lower-cases A-Z and keeps every other byte, so UTF-8 sequences stay whole.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space.
NOT_WHITE = np.ones(256, bool)
NOT_WHITE[list(WHITE)] = False

#: Bytes of words made of digits, letters and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64, kept between blocks."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full((1 + n // SMALL_BLOCK_BYTES) * SMALL_BLOCK_BYTES, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[int(base)] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def free_memory() -> None:
    """Give memory back to the machine: Python workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def then_free(work, *tables: pa.Table) -> pa.Table:
    """What ``work`` makes of a block, once everything else it took is given back."""
    out = work(*tables)
    free_memory()
    return out


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(ends, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return values, offsets - offsets[0]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text",
             limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes (a longer text stands alone).

    What the work on a batch took is given back before the next one comes.
    """
    for batch in batches:
        _, offsets = column_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
        free_memory()


@dataclass
class Words:
    """The words of a block of texts: hash and byte range of each, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words_of(values: np.ndarray, offsets: np.ndarray, letters: np.ndarray, hashed: bool = True) -> Words:
    """The runs of ``letters`` in each text, with their hashes after lower-casing A-Z (0 unless ``hashed``)."""
    n = len(values)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = letters[values]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    finals = offsets[1:][np.diff(offsets) > 0] - 1
    last[finals] = inside[finals]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(LOWER[values], starts, ends) if hashed else np.zeros(len(starts), np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range.

    It is a polynomial in the bytes modulo 2 ** 64, taken as the difference of
    two running sums, so its cost doesn't depend on the length of the ranges.
    """
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    terms = values.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power_table(_BASE, len(values))
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values))[starts])


def span_texts(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges as a string column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                       pa.py_buffer(values[at].tobytes()))


class HashIndex:
    """Numbers distinct 64-bit hashes in the order they are added, in tables of fixed size."""

    def __init__(self, bits: int = 21):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.numbers = np.full(1 << bits, -1, np.int32)
        self.n = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        slots = (hashes >> self.shift).astype(np.int64)
        found = self.numbers[slots]
        open_ = np.flatnonzero((self.keys[slots] != hashes) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            found[open_] = self.numbers[slots[open_]]
            open_ = open_[(self.keys[slots[open_]] != hashes[open_]) & (found[open_] >= 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that aren't known yet."""
        slots = (hashes >> self.shift).astype(np.int64)
        numbers = np.arange(self.n, self.n + len(hashes), dtype=np.int32)
        self.n += len(hashes)
        open_ = np.arange(len(hashes))
        while len(open_):
            free = open_[self.numbers[slots[open_]] < 0]
            self.keys[slots[free]] = hashes[free]  # of two hashes for one slot, the later gets it
            self.numbers[slots[free]] = numbers[free]
            open_ = open_[self.numbers[slots[open_]] != numbers[open_]]
            slots[open_] = (slots[open_] + 1) & self.mask


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's range of them.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(words.bounds)
    h = words.hashes
    runs = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        runs[:len(h) - k] = runs[:len(h) - k] * _BASE + h[k:]
    keep = np.ones(len(h), bool)
    for k in range(1, size):  # the last size - 1 words of a text begin no full run
        tail = words.bounds[1:][counts >= k] - k
        keep[tail] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        whole = np.uint64(0)
        with np.errstate(over="ignore"):
            for x in h[words.bounds[row]:words.bounds[row + 1]]:
                whole = whole * _BASE + x
            runs[words.bounds[row]] = whole + np.uint64(counts[row])
        keep[words.bounds[row]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    return mix(runs[keep]), bounds


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    The plan is cut there: what follows reads files that outlive any executor,
    with column pruning, instead of computing the frame again.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 26


def joined_on(docs: DataFrame, wanted: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``docs`` joined to the few rows of ``wanted`` on ``key``, without moving the texts of all others.

    The wanted keys are first marked in a bit table of fixed size (8 MB), and
    rows of ``docs`` that it doesn't hold are left out before the join's shuffle.
    A full table only lets more rows through; the join decides in any case.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    marks = wanted.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[marks.column("word").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def marked(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy().astype(np.uint64)
        return pd.Series((shared.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1)

    return docs.where(marked(slot)).join(wanted, key, how)
