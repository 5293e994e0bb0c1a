"""Scores of texts under a language model that mixes hashed-context bit predictors.

The model is learned from all training texts.  No task and not the driver ever
holds it whole: documents are dealt into blocks, each block asks for the counts
of the words and contexts that occur in it, and scores its texts with them.
What moves between tasks therefore grows with the corpus, while memory is
bounded by the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopanel.llm import blocks, mixing
from geopanel.sources.tables import read_table

BLOCK_BYTES = 16 << 20
FOLDS = 10
WORD, NODE = 0, 1
#: Stands for the end of a text; no UTF-8 text holds it.
END_BYTE = 0xFF
#: The hash of the token after the last word of each text.
END_TOKEN = np.uint64(1)

#: Shares of a word's chance that come from guessing it whole, and not byte by byte.  A text's chance is the mean over these.
WHOLE_SHARES = (0.1, 0.3, 0.5, 0.7, 0.9)
#: Chances that a whole word is all in lower case, or has only a capital first letter: within a sentence, and at its start.
CASE_CHANCES = np.array([(0.96, 0.04), (0.2, 0.8)])
#: Bytes after which a sentence starts, the end of the text before included.
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[[*b".!?", END_BYTE]] = True
#: Chances of the byte after a whole word: a space, a line feed, the end of the text.
STOP_CHANCES = np.zeros(256)
STOP_CHANCES[[32, 10, END_BYTE]] = 0.96, 0.03, 0.01


def text_grams(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text and then its end, with the bytes before it, and each text's range.

    Before the first byte stand ends, as if of the text before.
    """
    reach, n_texts = mixing.REACH, len(offsets) - 1
    padded = np.full(len(values) + (reach + 1) * n_texts, END_BYTE, np.uint64)
    padded[np.arange(len(values)) + np.repeat((reach + 1) * np.arange(n_texts) + reach, np.diff(offsets))] = values
    grams = padded.copy()
    for k in range(1, reach + 1):
        grams[k:] |= padded[:-k] << np.uint64(8 * k)
    keep = np.ones(len(padded), bool)
    for k in range(reach):
        keep[(reach + 1) * np.arange(n_texts) + offsets[:-1] + k] = False
    return grams[keep], np.arange(n_texts + 1) + offsets


def _sorted_counts(keys: np.ndarray, learned: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with their occurrences in training texts; those of other texts count 0."""
    out = []
    for used in (True, False):
        own = np.sort(keys[learned == used])
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
        out.append((own[new], np.diff(np.append(new, len(own))) * used))
    return out


def _count_block(table: pa.Table) -> pa.Table:
    """The distinct words and context nodes of a block, with their counts in its training texts."""
    words_seen, grams_seen = [], []
    for batch in blocks.by_bytes(iter(table.combine_chunks().to_batches()), limit=blocks.SMALL_BLOCK_BYTES):
        values, offsets = blocks.column_bytes(batch.column("text"))
        learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        words = blocks.words_of(values, offsets, blocks.NOT_WHITE)
        words_seen += _sorted_counts(words.hashes, np.repeat(learned, np.diff(words.bounds)))
        words_seen.append((np.array([END_TOKEN]), np.array([int(learned.sum())])))
        grams, bounds = text_grams(values, offsets)
        grams_seen += _sorted_counts(grams, np.repeat(learned, np.diff(bounds)))
    parts = [(WORD, *mixing.tally(words_seen)), (NODE, *mixing.node_counts(*mixing.tally(grams_seen)))]
    block = table.column("block")[0].as_py()
    return pa.table({
        "block": pa.array(np.full(sum(len(p[1]) for p in parts), block, np.int64)),
        "kind": pa.array(np.concatenate([np.full(len(k), kind, np.int32) for kind, k, _ in parts])),
        "key": pa.array(np.concatenate([k.view(np.int64) for _, k, _ in parts])),
        "n": pa.array(np.concatenate([n for _, _, n in parts]))})


def _sorted_part(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    own = table.column("kind").to_numpy() == kind
    keys = table.column("key").to_numpy()[own].view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column("n").to_numpy()[own][order], table.column("total").to_numpy()[own][order]


def _learn_block(table: pa.Table) -> pa.Table:
    """Mixing weights and refinement counts learned from a block, as one row for each number."""
    keys, own, totals = _sorted_part(table, NODE)
    grams, at = mixing.grams_of_nodes(keys)
    learned = own[at] > 0
    mixer = mixing.learn(grams[learned], own[at][learned], keys, totals)
    size = float(own[at].sum())
    values = np.concatenate([mixer.weights.ravel() * size, mixer.hits.ravel(), mixer.seen.ravel(), [size]])
    return pa.table({"place": pa.array(np.arange(len(values))), "value": pa.array(values)})


def _mixer(numbers: DataFrame) -> mixing.Mixer:
    """The mean of all blocks' weights, by their training bytes, and the sums of their refinement counts."""
    values = np.array([r[1] for r in numbers.groupBy("place").agg(F.sum("value")).orderBy("place").collect()])
    fresh = mixing.Mixer.fresh()
    if not len(values) or not values[-1]:
        return fresh
    a, b = fresh.weights.size, fresh.hits.size
    return mixing.Mixer((values[:a] / values[-1]).reshape(fresh.weights.shape), values[a:a + b].reshape(fresh.hits.shape),
                        values[a + b:a + 2 * b].reshape(fresh.seen.shape))


def text_gains(values: np.ndarray, offsets: np.ndarray, words: blocks.Words, rows: np.ndarray, by_byte: np.ndarray,
               shares: np.ndarray) -> np.ndarray:
    """What is added to each text's log10 probability by guessing whole words too.

    A word and the byte after it are one event; white space and ends that follow
    no word are events of their own, which only bytes can guess.  As a whole, a
    word's chance is its share of all training tokens times the chances of its
    shape: lower case or a capital, and what ends it.  How much of the chance
    comes from whole words is unknown, so the text's chance is the mean over
    ``WHOLE_SHARES``.  All chances of what can follow add up to 1 at most.
    """
    white = np.concatenate([[0], np.cumsum(~blocks.NOT_WHITE[values])])[offsets]
    alone = np.diff(white) + 1 - np.diff(words.bounds)
    as_bytes = as_word = np.zeros(0)
    if len(rows):
        after = np.where(words.ends == offsets[rows + 1], END_BYTE, np.append(values, 0)[words.ends])
        upper = np.concatenate([[0], np.cumsum((values >= 65) & (values <= 90))])
        capitals = upper[words.ends] - upper[words.starts]
        first = upper[words.starts + 1] - upper[words.starts]
        last_byte = np.append(END_BYTE, values[words.ends[:-1] - 1])
        last_byte[words.bounds[:-1][np.diff(words.bounds) > 0]] = END_BYTE
        lower, capital = CASE_CHANCES[SENTENCE_ENDS[last_byte].astype(int)].T
        case = np.where(capitals == 0, lower, np.where(capitals == first, capital, 0.0))
        as_bytes = (by_byte[words.ends + rows + 1] - by_byte[words.starts + rows]) * np.log(10)
        with np.errstate(divide="ignore"):
            as_word = np.log(shares * case * STOP_CHANCES[after])
    gains = [np.bincount(rows, np.logaddexp(as_bytes + np.log(1 - w), as_word + np.log(w)) - as_bytes, len(alone))
             + alone * np.log(1 - w) for w in WHOLE_SHARES]
    return (np.logaddexp.reduce(gains) - np.log(len(gains))) / np.log(10)


def _score_block(texts: pa.Table, counts: pa.Table, mixer: mixing.Mixer, n_tokens: int, n_words: int,
                 id_type: pa.DataType) -> pa.Table:
    keys, _, totals = _sorted_part(counts, NODE)
    grams, _ = mixing.grams_of_nodes(keys)
    chances = mixing.log_chances(mixer, grams, keys, totals) / np.log(10)
    words, _, seen = _sorted_part(counts, WORD)
    logs = np.log10((seen + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
    end = int(np.searchsorted(words, END_TOKEN))
    by_gram, by_word = blocks.HashIndex(max(10, len(grams).bit_length() + 1)), blocks.HashIndex(len(words).bit_length() + 1)
    by_gram.add(blocks.mix(grams))
    by_word.add(words)
    out = []
    for batch in blocks.by_bytes(iter(texts.combine_chunks().to_batches()), limit=blocks.SMALL_BLOCK_BYTES):
        values, offsets = blocks.column_bytes(batch.column("text"))
        own = blocks.words_of(values, offsets, blocks.NOT_WHITE)
        number, rows = by_word.find(own.hashes), own.row_of_word()
        found, bounds = text_grams(values, offsets)
        by_byte = np.concatenate([[0.0], np.cumsum(chances[by_gram.find(blocks.mix(found))])])
        n = len(batch)
        score = np.diff(by_byte[bounds]) + text_gains(values, offsets, own, rows, by_byte, seen[number] / max(n_tokens, 1))
        out.append(pa.table({
            "doc_id": batch.column("doc_id").cast(id_type), "held_out": batch.column("held_out"),
            "n_tokens": pa.array(np.diff(own.bounds) + 1),
            "n_known": pa.array(np.bincount(rows, seen[number] > 0, n).astype(np.int64) + int(seen[end] > 0)),
            "train_tokens": pa.array(np.full(n, n_tokens, np.int64)),
            "base_score": pa.array(np.bincount(rows, logs[number], n) + logs[end]), "score": pa.array(score),
            "bits_per_byte": pa.array(-score * np.log2(10) / np.diff(bounds))}))
    return pa.concat_tables(out)


def score_texts(docs: DataFrame, held_out, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of every row of ``docs (doc_id, text)`` under a model of those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``.  ``score`` is the model's log10 probability of the
    text, from its bytes and its whole words, so all texts' chances add up to 1 at most; ``base_score`` that of its words and end as single
    draws with smoothed counts.  NULL texts are empty: one end.  A NULL
    ``held_out`` (from a NULL id) means the row is learned from.  Repeated rows
    are learned and scored each.  Words are counted by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_blocks = 1 + int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("bigint"))
    counted = rows.groupBy("block").applyInArrow(
        lambda t: blocks.then_free(_count_block, t), "block bigint, kind int, key bigint, n bigint")
    same = Window.partitionBy("kind", "key")
    counts = blocks.staged(counted.select(
        "*", F.sum("n").over(same).alias("total"), (F.min("block").over(same) == F.col("block")).alias("first")), "counts")
    sums = counts.where(F.col("kind") == WORD).agg(
        F.sum("n"), F.count(F.when(F.col("first") & (F.col("total") > 0), 1))).first()
    n_tokens, n_words = int(sums[0] or 0), int(sums[1] or 0)
    nodes = counts.where(F.col("kind") == NODE).select("block", "kind", "key", "n", "total")
    mixer = _mixer(nodes.groupBy("block").applyInArrow(
        lambda t: blocks.then_free(_learn_block, t), "place bigint, value double"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    return rows.groupBy("block").cogroup(counts.drop("first").groupBy("block")).applyInArrow(
        lambda texts, own: blocks.then_free(lambda t, o: _score_block(t, o, mixer, n_tokens, n_words, id_type), texts, own),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double,"
        " score double, bits_per_byte double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, a tenth of which the model doesn't learn from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)
