"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words are cut into grams of variable length.  From each letter a gram goes on for
as long as it is common among the words, so common beginnings give long grams.
One edit touches only the grams around it, and which these are follows for every
place from the word's own grams.  A word one edit away has all others, at the same
distance from the start or the end.  The lists of these grams are merged under one
key for each place, and pairs of words that share a key are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm import blocks

#: Grams that occur in more than one of so many words are common.
COMMON_SHARE = 2000
SHORTEST_GRAM = 2
START, END = "\x02", "\x03"
PART_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Letters, once bytes that follow anything but 0xC3 are taken out: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[0x80:0xC0] = LETTERS[0xC3] = True


def letter_runs(values: np.ndarray, offsets: np.ndarray, hashed: bool = True) -> blocks.Words:
    """The longest runs of letters in each text."""
    after = np.zeros(len(values), bool)
    after[1:] = values[:-1] == 0xC3
    return blocks.words_of(np.where((values & 0xC0 == 0x80) & ~after, 0, values).astype(np.uint8), offsets, LETTERS, hashed)


def _count_words(batches, least_letters: int):
    for batch in blocks.by_bytes(batches, limit=PART_BYTES):
        values, offsets = blocks.column_bytes(batch.column("text"))
        words = letter_runs(values, offsets)
        letters = np.concatenate([[0], np.cumsum(values & 0xC0 != 0x80)])
        long = np.flatnonzero(letters[words.ends] - letters[words.starts] >= least_letters)
        _, first, n = np.unique(words.hashes[long], return_index=True, return_counts=True)
        first = long[first]
        texts = blocks.span_texts(blocks.LOWER[values], words.starts[first], words.ends[first])
        yield pa.record_batch({"word": texts, "n": pa.array(n)})
    blocks.free_memory()


def count_words(docs: DataFrame, least_letters: int = 6, least: int = 5) -> DataFrame:
    """``word, n`` of the lower-cased (A-Z) runs of letters in ``docs (text)``, with so many letters and occurrences."""
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        lambda b: _count_words(b, least_letters), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def common_grams(words: DataFrame, longest: int, share: int = COMMON_SHARE) -> list[str]:
    """Grams shorter than ``longest`` in more than one of ``share`` words.

    As a word of n letters has fewer than n grams of a length, there are at most
    ``share`` x the mean length of a word for each length, however many words there are.
    """
    marked = words.select(F.concat(F.lit(START), "word", F.lit(END)).alias("w"))
    grams = marked.select(F.explode(F.flatten(F.array(*[F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("w") - size + 1), lambda at: F.substring("w", at, F.lit(size))))
        for size in range(SHORTEST_GRAM, longest)]))).alias("gram"))
    enough = words.count() / share
    return [r.gram for r in grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > enough).collect()]


def _hashed(grams: list[str]) -> np.ndarray:
    """Hashes of grams, as :func:`gram_lists` builds them letter by letter."""
    out = np.zeros(len(grams), np.uint64)
    for k in range(max(map(len, grams), default=0)):
        codes = np.array([ord(g[k]) if k < len(g) else 0 for g in grams], np.uint64)
        out = np.where(codes > 0, out * _BASE + codes, out)
    return out


def gram_lists(words: pa.Array, common: np.ndarray, longest: int) -> pa.RecordBatch:
    """``word, size, letter, list``: for each place of an edit, the key of all grams that it leaves as they are.

    ``letter`` says whether the edit takes the place of a letter or falls between
    two.  ``common`` holds the sorted hashes of common grams.
    """
    codes = np.frombuffer("".join(START + w + END for w in words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(codes == ord(END)) + 1
    begins = np.append(0, ends)[:-1]
    word = np.repeat(np.arange(len(words)), ends - begins)
    start = np.flatnonzero(codes != ord(END))
    last = start + 1
    gram = codes[start] * _BASE + codes[last]
    going = np.arange(len(start))
    for _ in range(SHORTEST_GRAM, longest):
        found = np.minimum(np.searchsorted(common, gram[going]), max(len(common) - 1, 0))
        going = going[(common[found] == gram[going] if len(common) else False) & (codes[last[going]] != ord(END))]
        last[going] += 1
        gram[going] = gram[going] * _BASE + codes[last[going]]

    before, after = np.zeros(len(codes) + 1, np.uint64), np.zeros(len(codes) + 1, np.uint64)
    np.add.at(before, last + 1, blocks.mix(gram * _BASE + (start - begins[word[start]]).astype(np.uint64)))
    np.add.at(after, start + 1, blocks.mix(gram * _BASE - (ends[word[start]] - start).astype(np.uint64)))
    before, after = np.cumsum(before), np.cumsum(after)
    out = []
    for letter in (1, 0):  # grams that end before the edit, and those that start behind it
        at = np.flatnonzero((codes != ord(START)) & (codes != ord(END) if letter else True))
        own = word[at]
        left, right = before[at] - before[begins[own]], after[ends[own]] - after[at + letter]
        rest = (ends[own] - begins[own] - letter).astype(np.uint64) << np.uint64(32) | (at - begins[own]).astype(np.uint64)
        out.append((own, np.full(len(at), letter == 1), blocks.mix(blocks.mix(left + rest) * _BASE + right)))
    own, letter, key = map(np.concatenate, zip(*out))
    return pa.record_batch({"word": words.take(pa.array(own)), "size": pa.array((ends - begins - 2)[own].astype(np.int32)),
                            "letter": pa.array(letter), "list": pa.array(key.view(np.int64))})


def near_words(words: DataFrame, longest: int = 4, share: int = COMMON_SHARE) -> DataFrame:
    """Pairs ``a, b`` of ``words (word, n)`` that differ by one inserted, deleted or replaced letter, each pair once."""
    common = np.sort(_hashed(common_grams(words, longest, share)))
    lists = blocks.staged(words.select("word").mapInArrow(
        lambda batches: (gram_lists(b.column("word"), common, longest) for b in batches if len(b)),
        "word string, size int, letter boolean, list bigint"), "gram-lists")
    other = lists.select(F.col("word").alias("b"), F.col("size").alias("b_size"), F.col("letter").alias("b_letter"), "list")
    replaced = F.col("b_letter") & (F.col("size") == F.col("b_size")) & (F.col("word") < F.col("b"))
    deleted = ~F.col("b_letter") & (F.col("size") == F.col("b_size") + 1)
    pairs = lists.where("letter").join(other, "list").where((replaced | deleted) & (F.levenshtein("word", "b", 1) == 1))
    return pairs.select(F.least("word", "b").alias("a"), F.greatest("word", "b").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends.  Every round doubles the steps taken."""
    found = blocks.staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = blocks.staged(found.join(ahead, "root", "left"), "roots")
        found = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return found


def group_variants(words: DataFrame, times: int = 5, longest: int = 4, share: int = COMMON_SHARE) -> DataFrame:
    """Each of ``words (word, n)`` with the form that it is a variant of.

    ``form`` is the most frequent of the words one edit away (of equals the first
    in code-point order), if it is at least ``times`` as frequent; ``root`` is where
    following the forms ends, the word itself if it has none.  Returns ``word, form,
    root, n, n_near, form_n``.  Words are distinct.
    """
    words = blocks.staged(words.select("word", "n"), "words")
    pairs = blocks.staged(near_words(words, longest, share), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = F.min(F.struct((-F.col("n")).alias("below"), "b")).alias("best")
    near = both.join(words.withColumnRenamed("word", "b"), "b").groupBy("a").agg(F.count("*").alias("n_near"), best)
    enough: Column = -F.col("best.below") >= times * F.col("n")
    formed = blocks.staged(words.join(near.withColumnRenamed("a", "word"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("best.b")).alias("form"), F.when(enough, -F.col("best.below")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The words of ``docs (text)`` with at least so many letters and occurrences, grouped by :func:`group_variants`.

    NULL texts have no words; repeated rows count each.
    """
    return group_variants(count_words(docs, least_letters, least), times)
