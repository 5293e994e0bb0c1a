"""Packing of tokenised documents into training windows by dynamic programming.

The documents of a partition form one stream of tokens, in their order.  The
windows are cut where padding plus the penalties for cut documents is least:
an end of a document costs nothing, an end of a sentence little, any other
place more.  A monotone queue holds the best earlier cuts within reach, so
the work is linear in the number of places where a cut may fall.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import blocks, encoding
from geopanel.sources.tables import read_table

WINDOW = 2048
END_ID = 1
SENTENCE_PENALTY = 4
INNER_PENALTY = 16
INNER_STEP = 64

SCHEMA = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
          " padded_length bigint")


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """The places to cut a stream that starts at 0 and ends at the last place.

    Minimises the sum over windows of ``window - length`` plus the penalties of
    the places cut.  Places ascend, and neighbours are at most ``window`` apart.
    """
    at = [0, *places]
    came = [0]
    # Cost so far plus position: what is added for a later end doesn't depend on the start.
    costs = [0]
    queue, head = [0], 0  # candidates within reach, the cheapest at the head
    for j, end in enumerate(places, 1):
        while at[queue[head]] < end - window:
            head += 1
        best = queue[head]
        came.append(best)
        cost = costs[best] + window + penalties[j - 1]
        costs.append(cost)
        while len(queue) > head and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places)
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    """Where a cut may fall, ascending, and the penalty of each."""
    step = min(INNER_STEP, window)
    total = int(doc_ends[-1])
    penalty = np.full(total + 1, -1, np.int8)
    penalty[sentence_ends] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    known = np.concatenate([[0], np.flatnonzero(penalty >= 0)])
    gaps = np.diff(known)
    wide = np.flatnonzero(gaps > step)  # long sentences may be cut at every few tokens
    many = (gaps[wide] - 1) // step
    inner = np.repeat(known[wide] - step * (np.cumsum(many) - many), many) + step * (1 + np.arange(int(many.sum())))
    penalty[inner] = INNER_PENALTY
    penalty[0] = -1
    places = np.flatnonzero(penalty >= 0)
    return places.tolist(), penalty[places].tolist()


def sentence_end_ids(encoder: encoding.WordEncoder) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    table = np.zeros(encoder.tokens.n_vocab, bool)
    table[[i for token, i in encoder.ranks.items() if token[-1:] in b".!?\n"]] = True
    return table


class Packer:
    """Packs a stream of documents; holds at most a block of tokens and the last open window."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.keys, self.starts, self.totals = [], [], []
        self.parts, self.breaks = [], []
        self.held = 0

    def add(self, key, start: int, total: int, ids: np.ndarray, breaks: np.ndarray) -> None:
        self.keys.append(key)
        self.starts.append(start)
        self.totals.append(total)
        self.parts.append(ids)
        self.breaks.append(breaks)
        self.held += len(ids)

    def flush(self, last: bool) -> list[tuple]:
        """Pieces of all windows that are final; the last window stays open unless ``last``."""
        if not self.held:
            return []
        stream = np.concatenate(self.parts).astype("<u4")
        doc_ends = np.cumsum([len(p) for p in self.parts])
        doc_starts = doc_ends - [len(p) for p in self.parts]
        breaks = np.concatenate([b + s for b, s in zip(self.breaks, doc_starts)]).astype(np.int64)
        cuts = best_cuts(*cut_places(doc_ends, breaks, self.window), self.window)
        if not last:
            cuts.pop()
        done = cuts[-1] if cuts else 0
        edges = np.unique(np.concatenate([[0], doc_starts[doc_starts < done], cuts])).astype(np.int64)
        docs = np.searchsorted(doc_ends, edges[:-1], "right")
        windows = np.searchsorted(cuts, edges[:-1], "right")
        opened = np.concatenate([[0], cuts]).astype(np.int64)
        data = memoryview(stream).cast("B")
        rows = []
        for a, b, d, w in zip(edges[:-1].tolist(), edges[1:].tolist(), docs.tolist(), windows.tolist()):
            size = int(opened[w + 1] - opened[w])
            rows.append((self.keys[d], self.starts[d] + a - int(doc_starts[d]), b - a, zlib.crc32(data[4 * a:4 * b]),
                         self.totals[d], self.sequence + w, a - int(opened[w]),
                         size if size & (size - 1) == 0 else self.window))
        self.sequence += len(cuts)
        rest = [(self.keys[d], self.starts[d] + max(0, done - int(doc_starts[d])), self.totals[d],
                 self.parts[d][max(0, done - int(doc_starts[d])):],
                 self.breaks[d][self.breaks[d] > done - int(doc_starts[d])] - max(0, done - int(doc_starts[d])))
                for d in range(int(np.searchsorted(doc_ends, done, "right")), len(self.keys))]
        self.__init__(self.window, self.sequence)
        for part in rest:
            self.add(*part)
        return rows


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, window: int, end_id: int, names: list[str],
          id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    encoder = encoding.encoder(vocabulary)
    ends_sentence = sentence_end_ids(encoder)
    packer = Packer(window, TaskContext.get().partitionId() << 40)
    types = [id_type] + [pa.int64()] * (len(names) - 1)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in blocks.by_bytes(batches, limit=blocks.BLOCK_BYTES):
        keys = batch.column(0).to_pylist()
        ids, bounds = encoder.encode(*blocks.column_bytes(batch.column("text")))
        stops = np.flatnonzero(ends_sentence[ids]) + 1
        marks = np.searchsorted(stops, bounds, "right")
        for k, key in enumerate(keys):
            a, b = int(bounds[k]), int(bounds[k + 1])
            packer.add(key, 0, b - a + 1, np.append(ids[a:b], np.int32(end_id)), stops[marks[k]:marks[k + 1]] - a)
        yield batch_of(packer.flush(last=False))
    yield batch_of(packer.flush(last=True))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (a ``tokenizers``
    JSON file) on the driver.  Each document is its ids and then ``end_id``;
    NULL and empty texts are that one id.  Returns for each piece ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``padded_length`` of the
    sequence: ``window``, or its own length if that is a power of two.

    Rows keep their order within a partition and nothing is shuffled; repeated
    rows are packed again each, and a NULL ``doc_id`` is kept as it is.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length"]
    id_type = pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda it: _pack(it, vocabulary.value, window, end_id, names, id_type), f"doc_id {kind}, {SCHEMA}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
