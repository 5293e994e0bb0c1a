"""Near-duplicate documents from SetSketch registers, verified on full shingle sets.

Each document's word shingles are sketched into registers: minima of hashes,
truncated to exponentially spaced levels.  Sketches merge by taking maxima,
and similar sets agree in many registers.  Documents that agree in a whole
band of registers meet in a bucket; there the likelihood of the registers and
set sizes tells which pairs may be similar enough, and these are compared on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import blocks
from geopanel.llm.components import connected_components
from geopanel.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
LEVEL_BASE = 1.005
#: Pairs whose most likely similarity is this far below the least one are still verified (four standard errors).
MARGIN = 0.16
#: A bucket beyond these totals is split into chunks, and each two chunks are compared in a task of their own.
CHUNK_DOCS, CHUNK_SHINGLES = 1000, 2_000_000

_seeds = np.random.default_rng(20).integers(0, 1 << 32, (2, REGISTERS), np.uint32)
XORS, FACTORS = _seeds[0], _seeds[1] | np.uint32(1)


def distinct_shingles(values: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and each text's range of them."""
    shingles, bounds = blocks.shingles_of(blocks.words_of(values, offsets, blocks.NOT_WHITE), size)
    new = np.ones(len(shingles), bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[a:b].sort()
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def shingle_sets(texts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``distinct_shingles`` for the ``text`` column of a table, block by block, so only the sets grow with it."""
    parts = [distinct_shingles(*blocks.column_bytes(b.column("text")), size)
             for b in blocks.by_bytes(texts.select(["text"]).to_batches(), limit=blocks.SMALL_BLOCK_BYTES)]
    counts = np.concatenate([np.diff(bounds) for _, bounds in parts])
    return np.concatenate([shingles for shingles, _ in parts]), np.concatenate([[0], np.cumsum(counts)])


def registers_of(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each set; all ranges must hold a shingle."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), REGISTERS), np.uint16)
    work = np.empty_like(short)
    for k in range(REGISTERS):
        np.bitwise_xor(short, XORS[k], out=work)
        np.multiply(work, FACTORS[k], out=work)
        least = np.minimum.reduceat(work, starts).astype(np.float64)
        out[:, k] = np.floor(np.log(2.0 ** 32 / (least + 1)) / np.log(LEVEL_BASE))
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks.by_bytes(batches, limit=blocks.SMALL_BLOCK_BYTES):
        shingles, bounds = distinct_shingles(*blocks.column_bytes(batch.column("text")), size)
        counts = np.diff(bounds)
        full = np.flatnonzero(counts)
        registers = np.zeros((len(batch), REGISTERS), np.uint16)
        digests = np.zeros((2, len(batch)), np.uint64)
        if len(full):
            starts = bounds[:-1][full]
            registers[full] = registers_of(shingles, starts)
            digests[0, full] = np.add.reduceat(shingles, starts)
            digests[1, full] = np.add.reduceat(blocks.mix(shingles), starts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), *(pa.array(d.view(np.int64)) for d in digests),
             pa.array([r.tobytes() for r in registers], pa.binary())],
            ["doc_id", "n_shingles", "digest1", "digest2", "registers"])


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and band; the band's registers together are its key."""
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.int64)
        rows = np.repeat(np.arange(len(batch)), BANDS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(batch))), pa.array(keys),
             batch.column("doc_id").take(pa.array(rows)), batch.column("n_shingles").take(pa.array(rows))],
            ["band", "key", "doc_id", "n_shingles"])


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups from batches sorted by ``keys``: a table of them and where each group begins and ends."""
    held: list[pa.RecordBatch] = []
    last = None

    def groups(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        new = np.ones(len(table), bool)
        columns = [table.column(k).to_numpy() for k in keys]
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], 0)
        return table, np.append(np.flatnonzero(new), len(table))

    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        end = tuple(c[-1] for c in columns)
        own = np.flatnonzero(np.any([c != e for c, e in zip(columns, end)], 0))
        cut = int(own[-1]) + 1 if len(own) else 0  # the last group may go on in the next batch
        if held and (cut or last != end):
            yield groups([*held, batch.slice(0, cut)] if cut else held)
            held = []
        elif cut:
            yield groups([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = end
    if held:
        yield groups(held)


def likely_pairs(registers: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of one row of ``left`` and one of ``right`` that may have a similarity of ``least``, and equal registers.

    The registers where either set is ahead, and those that are equal, have a
    joint likelihood with a single peak in the similarity, given both set sizes.
    The peak lies at or above a value exactly if the slope there isn't negative.
    """
    tau = least - MARGIN
    found = []
    for i in left.tolist():
        other = right[right > i] if left is right else right
        n, m = float(sizes[i]), sizes[other].astype(float)
        other = other[np.minimum(n, m) >= least * np.maximum(n, m) - 1e-9]
        if not len(other):
            continue
        m = sizes[other].astype(float)
        ahead = (registers[i] > registers[other]).sum(1)
        equal = (registers[i] == registers[other]).sum(1)
        behind = REGISTERS - ahead - equal
        slope = equal / tau - ahead * m / (n - tau * m) - behind * n / (m - tau * n)
        keep = slope >= 0
        found.append((np.full(int(keep.sum()), i), other[keep], equal[keep]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    return tuple(np.concatenate(x) for x in zip(*found))


def _candidates(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each bucket cell its likely pairs, as a list of partners for each document.

    A pair that meets in several bands is taken in the first of them alone.
    """
    names = ["band", "key", "low", "high", "doc_id", "partners"]
    for table, edges in runs_of(batches, ["band", "key", "low", "high"]):
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        keys = np.ascontiguousarray(registers).view(np.uint64)
        sizes, chunk = table.column("n_shingles").to_numpy(), table.column("chunk").to_numpy()
        ids, band = table.column("doc_id").to_numpy(), table.column("band").to_numpy()
        low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
        lefts, rights, equals = [], [], []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            rows = np.arange(a, b)
            if low[a] == high[a]:
                pairs = likely_pairs(registers, sizes, rows, rows, least)
            else:
                pairs = likely_pairs(registers, sizes, rows[chunk[a:b] == low[a]], rows[chunk[a:b] == high[a]], least)
            first = (keys[pairs[0]] == keys[pairs[1]]).argmax(1) == band[a]
            for out, part in zip((lefts, rights, equals), pairs):
                out.append(part[first])
        if not lefts:
            continue
        left, right, equal = map(np.concatenate, (lefts, rights, equals))
        order = np.lexsort((-equal, left))
        left, right, equal = left[order], right[order], equal[order]
        members = np.union1d(left, right)
        ends = np.append(np.searchsorted(left, members), len(left)).astype(np.int32)
        partners = pa.StructArray.from_arrays([pa.array(ids[right]), pa.array(equal.astype(np.int32))], ["id", "equal"])
        yield pa.RecordBatch.from_arrays(
            [*(table.column(n).combine_chunks().take(pa.array(members)) for n in names[:-1]),
             pa.ListArray.from_arrays(pa.array(ends), partners)], names)


def _verify(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar documents of each cell, confirmed on the full sets of whole texts.

    The most similar pairs come first.  A pair that earlier links connect needs
    no comparison, so a large group of near copies costs few comparisons.
    """
    for table, edges in runs_of(batches, ["band", "key", "low", "high"]):
        links = []
        ids = table.column("doc_id").to_numpy()
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = table.slice(a, b - a)
            shingles, bounds = shingle_sets(part, size)
            partners = part.column("partners").combine_chunks()
            left = np.repeat(np.arange(b - a), partners.value_lengths().to_numpy())
            other, equal = (x.to_numpy() for x in partners.flatten().flatten())
            by_id = np.argsort(ids[a:b])
            right = by_id[np.searchsorted(ids[a:b], other, sorter=by_id)]
            order = np.lexsort((right, left, -equal))
            root = list(range(b - a))

            def find(k: int) -> int:
                while root[k] != k:
                    root[k] = k = root[root[k]]
                return k

            for i, j in zip(left[order].tolist(), right[order].tolist()):
                if find(i) == find(j):
                    continue
                x, y = shingles[bounds[i]:bounds[i + 1]], shingles[bounds[j]:bounds[j + 1]]
                if len(x) > len(y):
                    x, y = y, x
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    root[find(i)] = find(j)
                    links.append((ids[a + i], ids[a + j]))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    share ``percent`` of their union; ``component_id`` is the smallest ``doc_id``
    that links lead to.  Words end at ASCII white space and A-Z are lower-cased.
    A text of fewer words is one shingle; NULL and empty texts have none and are
    linked with nothing.  ``doc_id`` must be a unique integer; rows without one
    are left out.

    Equal sets are one class from the start, so exact copies cost nothing later.
    Pairs exist only inside tasks: large buckets are compared chunk by chunk, and
    each task returns at most one link for each document.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                                          F.col("text").cast("string").alias("text"))
    sketches = blocks.staged(docs.mapInArrow(
        lambda it: _sketch(it, shingle_words),
        "doc_id bigint, n_shingles bigint, digest1 bigint, digest2 bigint, registers binary"), "sketches")
    same = ["n_shingles", "digest1", "digest2"]
    classes = blocks.staged(sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.max("registers").alias("registers")), "classes")
    bands = classes.mapInArrow(_band_keys, "band int, key bigint, doc_id bigint, n_shingles bigint")
    buckets = bands.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
    chunks = F.ceil(F.greatest(F.col("n") / CHUNK_DOCS, F.col("total") / CHUNK_SHINGLES)).cast("int")
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    cell = ["band", "key", "low", "high"]
    cells = (bands.join(buckets.select("band", "key", chunks.alias("chunks")), ["band", "key"])
             .select("band", "key", "doc_id", "chunks", chunk.alias("chunk"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("band", "key", "doc_id", "chunk", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high"))
             .join(classes.select("doc_id", "n_shingles", "registers"), "doc_id"))
    least = percent / 100
    likely = blocks.staged(cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(
        lambda it: _candidates(it, least), "band int, key bigint, low int, high int, doc_id bigint,"
        " partners array<struct<id:bigint,equal:int>>"), "likely-pairs")
    links = blocks.joined_on(docs, likely, "doc_id").repartition(*cell).sortWithinPartitions(*cell).mapInArrow(
        lambda it: _verify(it, shingle_words, percent), "a bigint, b bigint")
    members = connected_components(links).withColumnRenamed("id", "class_id")
    named = classes.select(*same, F.col("doc_id").alias("class_id")).join(members, "class_id", "left").select(
        *same, F.coalesce("component_id", "class_id").alias("component_id"))
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, with all their columns."""
    extra = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, on four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
