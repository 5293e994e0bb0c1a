"""Collocations: phrases whose words stand together far more often than alone.

Phrases are counted in suffix trees cut off at the longest phrase, one for each
group of phrase beginnings.  Sorted suffixes are such a tree written down in
order: its leaves are the different suffixes, and the count of a phrase is the sum
of the leaves below it.  A beginning takes in further words until its suffixes fit
a group, so no group grows with the corpus.

A phrase can't be frequent unless each pair of words in it is.  Pairs are counted
first, in blocks of texts; every block then learns which of its own pairs are
frequent, and only suffixes made of these are moved.  Numbers travel in packed
columns, one row for each block and group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.llm import blocks
from geopanel.sources.tables import read_table

BLOCK_BYTES = 16 << 20
#: Texts are cut into words so many bytes at a time.
PART_BYTES = 2 << 20
#: A beginning with more suffixes than this takes in its next word.
GROUP_SUFFIXES = 1 << 20
LONGEST = 5
WORD, PAIR = 0, 1

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
LETTERS = ~BREAKS
LETTERS[[9, 32]] = False
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word and the one after it."""
    return blocks.mix(words[:-1] * _PAIR + words[1:])


def _packed(group: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
    """The columns' rows by group, as one run of bytes for each."""
    order = np.argsort(group, kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    rows = np.stack([c.astype(np.uint64, copy=False)[order] for c in columns])
    return found, [rows[:, a:b].tobytes() for a, b in zip(starts, np.append(starts, len(order))[1:])]


def _unpacked(data: pa.ChunkedArray, n_columns: int) -> list[np.ndarray]:
    """What :func:`_packed` made, for each row."""
    return [np.frombuffer(d.as_buffer(), np.uint64).reshape(n_columns, -1) for d in data]


def _parts(table: pa.Table):
    """The words of a block, part by part: bytes, words, keys (they differ between languages) and piece numbers."""
    for batch in blocks.by_bytes(iter(table.combine_chunks().to_batches()), limit=PART_BYTES):
        values, offsets = blocks.column_bytes(batch.column("text"))
        words = blocks.words_of(values, offsets, LETTERS)
        rows = words.row_of_word()
        langs = batch.column("lang_key").to_numpy().view(np.uint64)[rows]
        breaks = np.concatenate([[0], np.cumsum(BREAKS[values])])
        yield batch, values, words, blocks.mix(words.hashes + langs), breaks[words.starts] + rows, langs


def _count_block(table: pa.Table, n_groups: int) -> pa.Table:
    """The different words and pairs of a block with their counts; a language counts as often as its words.

    Words are given with their language's key and their text.
    """
    words_seen, pairs_seen = [], []
    for _, values, words, keys, pieces, langs in _parts(table):
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        spoken, n_spoken = np.unique(langs, return_counts=True)
        texts = blocks.span_texts(blocks.LOWER[values], words.starts[first], words.ends[first])
        words_seen += [(found, n, langs[first], texts), (spoken, n_spoken, spoken, pa.array([""] * len(spoken), pa.string()))]
        pairs_seen.append(pair_keys(keys)[pieces[1:] == pieces[:-1]] if len(keys) else keys)
    keys, n, langs = (np.concatenate([w[k] for w in words_seen]) for k in range(3))
    found, first, place = np.unique(keys, return_index=True, return_inverse=True)
    groups = found % np.uint64(n_groups)
    texts = pa.concat_arrays([w[3] for w in words_seen]).take(pa.array(first[np.argsort(groups, kind="stable")]))
    numbers, data = _packed(groups, [found, np.bincount(place, n, len(found)), langs[first]])
    bounds = np.append(0, np.cumsum([len(d) // 24 for d in data])).astype(np.int32)
    pairs, n = np.unique(np.concatenate(pairs_seen), return_counts=True)
    pair_numbers, pair_data = _packed(pairs % np.uint64(n_groups), [pairs, n])
    kinds = np.repeat(np.array([WORD, PAIR], np.int32), [len(data), len(pair_data)])
    lists = pa.concat_arrays([pa.ListArray.from_arrays(bounds, texts), pa.nulls(len(pair_data), pa.list_(pa.string()))])
    return pa.table({"kind": pa.array(kinds), "group": pa.array(np.concatenate([numbers, pair_numbers]).astype(np.int64)),
                     "block": pa.repeat(table.column("block")[0], len(kinds)), "data": pa.array(data + pair_data, pa.binary()), "texts": lists})


def _frequent(table: pa.Table, least: int) -> pa.Table:
    """Sums over all blocks: one row of frequent words, or for each block its own frequent pairs."""
    kind = table.column("kind")[0].as_py()
    parts = _unpacked(table.column("data"), 3 if kind == WORD else 2)
    keys, first, place = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
    sums = np.bincount(place, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.uint64)
    often = sums >= least
    keys, sums, first = keys[often], sums[often], first[often]
    if kind == WORD:
        langs = np.concatenate([p[2] for p in parts])[first]
        texts = pa.concat_arrays([c.flatten() for c in table.column("texts").chunks]).take(pa.array(first))
        data, owners = [np.stack([keys, sums, langs]).tobytes()], pa.array([None], pa.int64())
        lists = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    else:
        own = [np.isin(keys, p[0], assume_unique=True) for p in parts]
        data, owners = [np.stack([keys[o], sums[o]]).tobytes() for o in own], table.column("block")
        lists = pa.nulls(len(data), pa.list_(pa.string()))
    return pa.table({"kind": pa.array([kind] * len(data), pa.int32()), "block": owners, "data": pa.array(data, pa.binary()), "texts": lists})


def _word_counts(batches):
    for batch in batches:
        keys, n, langs = np.concatenate([np.zeros((3, 0), np.uint64), *_unpacked(batch.column("data"), 3)], 1).view(np.int64)
        yield pa.record_batch({"key": pa.array(keys), "n": pa.array(n), "lang_key": pa.array(langs), "word": batch.column("texts").flatten()})


def _suffixes(table: pa.Table, frequent: pa.Table, longest: int, n_groups: int, group_suffixes: int) -> pa.Table:
    """The different runs of frequent pairs that begin at each word, up to ``longest`` words.

    A run's beginning has two words, and one more for each pair in a row that is
    too frequent for a group; a beginning occurs at most as often as its last pair.
    """
    known, sums = np.concatenate([np.zeros((2, 0), np.uint64), *_unpacked(frequent.column("data"), 2)], 1)
    order = np.argsort(known)
    known, large = known[order], sums[order] > group_suffixes
    runs_seen = []
    for *_, keys, pieces, _ in _parts(table) if len(known) else ():
        if len(keys) < 2:
            continue
        pairs = pair_keys(keys)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        goes_on = (known[at] == pairs) & (pieces[1:] == pieces[:-1])
        starts, spare = np.flatnonzero(goes_on), np.zeros(longest, bool)
        splits = np.append(goes_on & large[at], spare)
        goes_on, keys = np.append(goes_on, spare), np.append(keys, spare.astype(np.uint64))
        runs = np.zeros((longest + 1, len(starts)), np.uint64)
        runs[0], runs[1], runs[-1] = keys[starts], keys[starts + 1], 2
        going, splitting = np.ones(len(starts), bool), splits[starts]
        for k in range(2, longest):
            going &= goes_on[starts + k - 1]
            runs[k] = np.where(going, keys[starts + k], 0)
            runs[-1] += splitting
            splitting &= going & splits[starts + k - 1]
        runs_seen.append(pa.table({str(k): pa.array(r) for k, r in enumerate(runs)}))
    if not runs_seen:
        return pa.table({"group": pa.array([], pa.int64()), "data": pa.array([], pa.binary())})
    tallied = pa.concat_tables(runs_seen).group_by([str(k) for k in range(longest + 1)]).aggregate([([], "count_all")])
    columns = [tallied.column(k).to_numpy() for k in range(longest + 2)]
    beginning = np.zeros(len(tallied), np.uint64)
    for k in range(longest):
        beginning = np.where(columns[longest] > k, blocks.mix(beginning * _PAIR + columns[k]), beginning)
    groups, data = _packed(beginning % np.uint64(n_groups), columns)
    return pa.table({"group": pa.array(groups.astype(np.int64)), "data": pa.array(data, pa.binary())})


def _phrases(table: pa.Table, longest: int, least: int) -> pa.Table:
    """Counts of the phrases in a group of suffixes, from the leaves below each.

    Phrases shorter than their suffixes' beginning go on in other groups: their
    counts are parts, and given however small they are.
    """
    rows = np.concatenate(_unpacked(table.column("data"), longest + 2), 1)
    rows = rows[:, np.lexsort(rows[:longest][::-1])]
    new, out = np.zeros(rows.shape[1], bool), []
    new[0] = True
    for size in range(1, longest + 1):
        new[1:] |= rows[size - 1, 1:] != rows[size - 1, :-1]
        if size == 1:
            continue
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(rows[-1], starts)
        own = np.flatnonzero(((sums >= least) | (rows[longest, starts] > size)) & (rows[size - 1, starts] != 0))
        flat = pa.array(np.ascontiguousarray(rows[:size, starts[own]].T).ravel().view(np.int64))
        out.append(pa.table({"words": pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * size, flat),
                             "n": pa.array(sums[own].view(np.int64))}))
    return pa.concat_tables(out)


def count_phrases(texts: DataFrame, least: int, longest: int, group_suffixes: int = GROUP_SUFFIXES,
                  block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Counts of words and phrases of up to ``longest`` words that occur ``least`` times in ``texts (lang, text)``.

    Returns ``key, n, lang_key, word`` of frequent words, and of languages as the sum
    of all their words, and ``words, n`` of phrases of two words or more, as arrays of
    keys.  Keys are 64-bit hashes of word and language.
    """
    n_blocks = int(1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    rows = blocks.staged(texts.select("lang", "text", F.xxhash64("lang").alias("lang_key"),
                                      F.floor(F.rand() * n_blocks).alias("block")), "texts-in-blocks")
    merged = blocks.staged(
        rows.groupBy("block").applyInArrow(lambda t: blocks.then_free(lambda b: _count_block(b, n_blocks), t), "kind int, group bigint, block bigint, data binary, texts array<string>")
        .groupBy("kind", "group").applyInArrow(lambda t: blocks.then_free(lambda g: _frequent(g, least), t), "kind int, block bigint, data binary, texts array<string>"), "frequent")
    words = merged.where(F.col("kind") == WORD).select("data", "texts").mapInArrow(
        _word_counts, "key bigint, n bigint, lang_key bigint, word string")
    suffixes = blocks.staged(rows.groupBy("block").cogroup(merged.where(F.col("kind") == PAIR).select("block", "data").groupBy("block")).applyInArrow(
        lambda t, known: blocks.then_free(lambda b, k: _suffixes(b, k, longest, n_blocks, group_suffixes), t, known),
        "group bigint, data binary"), "suffixes")
    phrases = (suffixes.groupBy("group")
               .applyInArrow(lambda t: blocks.then_free(lambda g: _phrases(g, longest, least), t), "words array<bigint>, n bigint")
               .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return words, phrases


def _parts_of(words: Column, least_size: int) -> Column:
    """All shorter contiguous parts of an array, of ``least_size`` elements at least."""
    sizes = F.sequence(F.lit(least_size), F.size(words) - 1)
    return F.flatten(F.transform(sizes, lambda s: F.transform(
        F.sequence(F.lit(1), F.size(words) - s + 1), lambda at: F.slice(words, at, s))))


def find_collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000, **limits) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    ``docs`` has ``lang`` (NULL: ``und``) and ``text`` (NULL: empty); repeated rows
    count each.  Texts are lower-cased (A-Z) and split at sentence marks and line
    ends; phrases don't cross these.  A phrase of 2 to ``longest`` words that occurs
    ``least`` times is scored at its weakest cut: 1000 x its count x all words of
    the language / (count of the first part x count of the rest), rounded down.  A
    phrase inside a longer one that is as frequent is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: counts of the phrase, of
    both parts and of all words.  Ties go to the more frequent phrase, then by text.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words, phrases = count_phrases(texts, least, longest, **limits)
    phrases = blocks.staged(phrases, "phrases")
    counts = phrases.unionByName(words.select(F.array("key").alias("words"), "n"))
    covered = (phrases.where(F.size("words") > 2).select(F.explode(_parts_of(F.col("words"), 2)).alias("words"), "n")
               .groupBy("words").agg(F.max("n").alias("longer")))
    alone = phrases.join(covered, "words", "left").where(F.coalesce(F.col("longer") < F.col("n"), F.lit(True)))

    spelled = (alone.select("words", F.posexplode("words").alias("place", "key")).join(words.drop("n"), "key")
               .groupBy("words").agg(F.min("lang_key").alias("key"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w"))
               .select("words", "key", F.array_join("w.word", " ").alias("phrase")))
    cuts = alone.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = counts.select(F.col("words").alias("first"), F.col("n").alias("l"))
    right = counts.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    cut = (cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k")))
           .withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
           .join(left, "first").join(right, "rest").join(spelled, "words").join(words.select("key", F.col("n").alias("total")), "key")
           .join(texts.select("lang", F.xxhash64("lang").alias("key")).distinct(), "key"))
    # Products of counts pass 64 bits; decimals hold them exactly.
    exact = cut.withColumn("score", F.expr(
        "(CAST(a AS DECIMAL(19, 0)) * 1000 * CAST(total AS DECIMAL(14, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
    weakest = exact.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("c"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("c.a"), "phrase"))
    return weakest.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "c.a", "c.l", "c.r", F.col("c.total").alias("n"), "c.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return find_collocations(read_table(spark, folder, "documents"))
