"""Vector search, spelling variants and collocations against brute-force versions, on small rows made up here."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geopanel.llm import collocations, spelling, vector_search

CLASHING = ("rep", "vector", "ids", "place", "block", "group", "key", "n", "word", "root", "words", "score", "k", "total")


def with_clashing_columns(df):
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors in two lengths, one of them many times over, and unusable ones."""
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(3 if i % 5 else 4)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 360)]
    rows += [rows[0], (360, None), (361, [1.0, None, 2.0]), (362, [1.0, float("nan"), 0.0]), (363, [float("inf"), 0.0, 0.0]),
             (364, []), (None, [1.0, 2.0, 3.0]), (370, [0.5] * 7)]
    return with_clashing_columns(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3))


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_vectors(vectors, k, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 20)
    whole = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in vectors.collect()
             if r.vec_id is not None and r.vec_id < 360 or r.vec_id == 370}
    want = set()
    for q in (i for i in whole if i % 3 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])}
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 3 == 0, k)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert vector_search.nearest_vectors(vectors.limit(0), F.col("vec_id") % 3 == 0, k).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("share", [1, 20, 10 ** 6])
def test_near_words(spark, share):
    """Few letters, so that many words are near and grams repeat within a word."""
    rng = random.Random(share)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)})
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    want = {(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)}
    found = [tuple(r) for r in spelling.near_words(frame, share=share).collect()]
    assert set(found) == want and len(found) == len(want)


def test_variants_follow_forms(spark):
    """Each word is five times as frequent as the one before it; ties go to the first in the alphabet."""
    texts = ["Harbour " * 125 + "harbor; " * 25, "HARBAR·harbar harbar" + " lantern" * 30 + " lanters" * 30, "lanterx " * 6 + "boat " * 90,
             "harbar\nharbar,", None, ""]
    docs = with_clashing_columns(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs, least=4).collect()}
    assert rows == {"harbour": (None, "harbour", 125, 1, None), "harbor": ("harbour", "harbour", 25, 2, 125),
                    "harbar": ("harbor", "harbour", 5, 1, 25), "lantern": (None, "lantern", 30, 2, None),
                    "lanters": (None, "lanters", 30, 2, None), "lanterx": ("lantern", "lantern", 6, 2, 30)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def phrase_table(rows, least, top):
    """The definition, over all phrases of all texts."""
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            found.update(words[i:i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i:i + k]]}
        ranked = []
        for p in often.keys() - inside:
            score, _, left, right = min((1000 * found[p] * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), left, right))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.mark.parametrize("group_suffixes", [1 << 20, 5])
def test_collocations(spark, group_suffixes):
    """With small groups, frequent beginnings are split and their counts come in parts."""
    rng = random.Random(1)
    words = ["the", "of", "Old", "ébène", "boat", "left", "中文", "a"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choices(words, range(8, 0, -1))[0] + rng.choice([" ", " ", "\t ", ", ", "\n"])
                                                      for _ in range(rng.randint(0, 80)))) for _ in range(150)]
    rows += [("en", "out of the blue sky. " * 9)] * 3 + [("en", None), (None, ""), ("de", "ein Wort"), ("fr", "a a a a a a a a a")]
    docs = with_clashing_columns(spark.createDataFrame(rows, "lang string, text string").repartition(4))
    found = collocations.find_collocations(docs, least=8, top=40, group_suffixes=group_suffixes, block_bytes=2000)
    assert {tuple(r) for r in found.collect()} == phrase_table(rows, 8, 40)
    assert collocations.find_collocations(docs.limit(0)).count() == 0
