"""Language identification that labels spans of mixed-language text.

The script of a word leaves only the languages written in it.  Each of these
scores the word by its byte trigrams, and the Viterbi path over all words,
where every change of language costs a penalty, gives the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import blocks
from geopanel.sources.tables import read_table

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
FOLDS = 5
SLOTS = 1 << 15

#: First and last code point of ranges beyond ASCII and their script; 0 is no script, 1 is Latin.
SCRIPT_RANGES = [
    (0x00C0, 0x024F, 1), (0x0370, 0x03FF, 2), (0x0400, 0x052F, 3), (0x0530, 0x058F, 4), (0x0590, 0x05FF, 5),
    (0x0600, 0x077F, 6), (0x0900, 0x097F, 7), (0x0980, 0x0DFF, 8), (0x0E00, 0x0EFF, 9), (0x10A0, 0x10FF, 10),
    (0x1100, 0x11FF, 11), (0x1E00, 0x1EFF, 1), (0x1F00, 0x1FFF, 2), (0x3040, 0x30FF, 12), (0x3400, 0x9FFF, 13),
    (0xAC00, 0xD7AF, 11),
]
N_SCRIPTS = 14
#: A language is written in a script if at least this share of its words is.
SCRIPT_SHARE = 0.01

def _letter_scripts() -> np.ndarray:
    """The script of each code point up to 0xFFFF that is a letter, else 0: the ranges hold signs and digits too."""
    table = np.zeros(1 << 16, np.int8)
    for low, high, script in SCRIPT_RANGES:
        table[low:high + 1] = [script * chr(point).isalpha() for point in range(low, high + 1)]
    return table


_SCRIPTS = _letter_scripts()
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
#: Lower-case letters; everything that isn't part of a word is one blank.
_FOLDED = np.where(_LETTERS, blocks.LOWER, 32).astype(np.uint32)


def word_scripts(values: np.ndarray, words: blocks.Words) -> np.ndarray:
    """The script of each word: that of its characters beyond ASCII if they have one, else Latin if it has ASCII letters."""
    script = np.where(values < 128, _LETTERS[values], False).astype(np.int8)
    lead = np.flatnonzero(values >= 0xC0)
    b = [values[np.minimum(lead + k, len(values) - 1)].astype(np.int32) for k in range(3)]
    points = np.where(b[0] < 0xE0, (b[0] & 31) << 6 | b[1] & 63, (b[0] & 15) << 12 | (b[1] & 63) << 6 | b[2] & 63)
    points[b[0] >= 0xF0] = 0
    script[lead] = _SCRIPTS[points]
    return np.maximum.reduceat(script, words.starts) if len(words.starts) else script[:0]


def trigram_slots(values: np.ndarray, words: blocks.Words) -> np.ndarray:
    """For each byte the slot of the trigram around it, and ``SLOTS`` outside words."""
    folded = np.full(len(values) + 2, 32, np.uint32)
    folded[1:-1] = _FOLDED[values]
    mixed = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA77) + folded[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    slots = (mixed >> np.uint32(17)).astype(np.int32)
    slots[folded[1:-1] == 32] = SLOTS
    return slots


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, blocks.Words]:
    values, offsets = blocks.column_bytes(batch.column("text"))
    return values, blocks.words_of(values, offsets, _LETTERS, hashed=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language in this partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in blocks.by_bytes(batches, limit=blocks.SMALL_BLOCK_BYTES):
        values, words = _words(batch)
        if not len(words.starts):
            continue
        slots, scripts = trigram_slots(values, words), word_scripts(values, words)
        _, offsets = blocks.column_bytes(batch.column("text"))
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = langs == lang
            counts = totals.setdefault(lang, np.zeros(SLOTS + 1 + N_SCRIPTS, np.int64))
            counts[:SLOTS + 1] += np.bincount(slots[np.repeat(own, np.diff(offsets))], minlength=SLOTS + 1)
            counts[SLOTS + 1:] += np.bincount(scripts[np.repeat(own, np.diff(words.bounds))], minlength=N_SCRIPTS)
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])],
                                         ["lang", "slot", "n"])


@dataclass
class LanguageModel:
    """Log-probabilities of trigram slots (one row a language) and which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray
    common: int


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``text`` and ``lang`` that has both.

    Counts are added up by Spark; the driver gets at most one row for each
    language and trigram slot, however many texts there are.
    """
    texts = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = (texts.mapInArrow(_count, "lang string, slot bigint, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), SLOTS + 1 + N_SCRIPTS))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["slot"]] = counts["n"]
    grams, scripts = table[:, :SLOTS], table[:, SLOTS + 1:]
    weights = np.zeros((len(languages), SLOTS + 1), np.float32)
    weights[:, :SLOTS] = np.log((grams + 0.5) / (grams.sum(1, keepdims=True) + 0.5 * SLOTS))
    writes = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    return LanguageModel(languages, weights, writes, int(grams.sum(1).argmax()) if languages else -1)


def one_language(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best single language, and whether no path with a change can beat it.

    That is certain where no other language gains more than half a penalty over
    it in any run of words: each run of a path but one costs a whole penalty.
    """
    n_texts = len(bounds) - 1
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, 0, dtype=np.float64)])
    best = (sums[bounds[1:]] - sums[bounds[:-1]]).argmax(1)
    rows = np.repeat(np.arange(n_texts), np.diff(bounds))
    own = scores[np.arange(len(scores)), best[rows]]
    sure = np.ones(n_texts, bool)
    for k in range(scores.shape[1]):
        gain = np.cumsum(scores[:, k] - own, dtype=np.float64)
        before = np.concatenate([[0.0], gain[:-1]])
        step = 2 * np.abs(gain).max(initial=0) + 1  # each text starts below all before it, which ends their minima
        lowest = np.minimum.accumulate(before - rows * step) + rows * step
        sure[rows[gain - lowest > penalty / 2]] = False
    return best, sure


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of each text.

    ``scores`` has a row for each word and a column for each language.  All
    texts advance together, word by word, the longest first, so that those
    still running are always the first rows.
    """
    best, sure = one_language(scores, bounds, penalty)
    sizes = np.diff(bounds)
    constant = np.repeat(best, sizes)
    mixed = np.flatnonzero(~sure)
    order = mixed[np.argsort(-sizes[mixed], kind="stable")]
    sizes, starts = sizes[order], bounds[:-1][order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), "left")
    came = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int16)
    own = np.arange(scores.shape[1], dtype=came.dtype)
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(longest):
        n = running[t]
        at = starts[:n] + t
        now = value[:n]
        if t:
            top = now.argmax(1)
            jump = now[np.arange(n), top][:, None] - np.float32(penalty)
            stay = now >= jump
            came[at] = np.where(stay, own, top[:, None])
            now = np.where(stay, now, jump) - jump  # relative, so that sums stay small in long texts
        value[:n] = now + scores[at]
    labels = constant.astype(came.dtype)
    state = value.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def _identify(batches: Iterator[pa.RecordBatch], id_column: str, model: LanguageModel,
              penalty: float) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in blocks.by_bytes(batches, limit=blocks.SMALL_BLOCK_BYTES):
        values, words = _words(batch)
        n, n_langs = len(batch), len(model.languages)
        pred, score = np.full(n, n_langs), np.zeros(n)
        ends, spans = np.zeros(n + 1, np.int64), np.zeros((0, 3), np.int64)
        if len(words.starts) and n_langs:
            slots, scripts = trigram_slots(values, words), word_scripts(values, words)
            known = model.writes.any(0)[scripts] & (scripts > 0)
            scores = np.empty((len(scripts), n_langs), np.float32)
            for k in range(n_langs):
                scores[:, k] = np.add.reduceat(model.weights[k][slots], words.starts)
                scores[known & ~model.writes[k][scripts], k] = -1e4
            scores -= scores.max(1, keepdims=True)
            scores[~known] = 0
            labels = best_path(scores, words.bounds, penalty)
            rows = words.row_of_word()
            letters = (words.ends - words.starts) * (scripts > 0)
            share = np.bincount(rows * n_langs + labels, letters * known, n * n_langs).reshape(n, n_langs)
            total = np.bincount(rows, letters, n)
            pred = np.where(total > 0, np.where(share.any(1), share.argmax(1), model.common), n_langs)
            score = share.max(1) / np.maximum(total, 1)
            new = np.ones(len(labels), bool)
            new[1:] = (np.diff(labels) != 0) | (np.diff(rows) != 0)
            first = np.flatnonzero(new)
            spans = np.stack([labels[first], first - words.bounds[rows[first]],
                              np.diff(np.append(first, len(labels)))], 1)
            ends = np.searchsorted(rows[first], np.arange(n + 1))
            for k in np.flatnonzero(total == 0):  # letters of scripts that aren't listed
                if any(c.isalpha() for c in batch.column("text")[int(k)].as_py() or ""):
                    pred[k] = model.common
        parts = pa.StructArray.from_arrays(
            [pa.array(names[spans[:, 0]], pa.string()), pa.array(spans[:, 1]), pa.array(spans[:, 2])],
            ["lang", "first_word", "n_words"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(id_column), pa.array(names[pred], pa.string()), pa.array(score),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)], [id_column, "lang_pred", "score", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``id, lang_pred, score, spans`` of every row of ``docs``.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    all letters; ``spans`` lists the language of each run of words (runs of
    letters).  NULL texts, texts without a letter, and all texts if the model
    knows no language are ``und`` with score 0.  A text in scripts that no
    learned language uses gets the most common language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col("text").cast("string").alias("text")).mapInArrow(
        lambda it: _identify(it, id_column, shared.value, penalty),
        f"`{id_column}` {kind}, lang_pred string, score double,"
        " spans array<struct<lang:string,first_word:bigint,n_words:bigint>>")


def keep_identified(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents whose main language is found and covers ``least_share`` of their letters.

    The languages are learned from the documents' own ``lang``; without any
    label nothing can be judged and every document with a letter stays out.
    Each row is judged by its text alone, so rows without an id and repeated
    rows stay like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks.by_bytes(batches, limit=blocks.SMALL_BLOCK_BYTES):
            for found in _identify(iter([batch]), "text", shared.value, SWITCH_PENALTY):
                keep = (found.column("lang_pred").to_numpy(False) != UNDETERMINED) & (found.column("score").to_numpy() >= least_share)
                yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
