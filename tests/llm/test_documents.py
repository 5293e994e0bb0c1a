"""Text operators against brute-force versions, on small documents made up here."""

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geopanel.llm import (blocks, components, decontamination, encoding, exact_dedup, language_id, lm_scoring, near_dedup,
                          packing, secrets)

LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(6000))
SCHEMA = "doc_id bigint, text string, lang string, digest string, n bigint"


def words(text, pattern="[^ \t-\r]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def make_texts():
    """Random sentences with copies, near copies, long, empty and missing texts and odd white space."""
    rng = random.Random(5)
    vocabulary = ["river", "stone", "Épée", "walks", "under", "bright", "sky", "notes", "paper", "green", "中文", "it's"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) + "." for _ in range(60)]
    for k in range(8):
        near = texts[k + 20].split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts += [texts[k], texts[k].replace(" ", "  "), " ".join(near)]
    return [*texts, "", " \n\t", None, None, LONG, LONG + " end", "a", "A", "\x85 x　y", "!!! 123"]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond id and text have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "d", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub("[ \t-\r]", "", t or ""), []).append(i)
    want = {(i, min(g, key=lambda k: (-len(TEXTS[k] or ""), k)), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_duplicates(empty).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(docs, empty, size):
    sets = []
    for t in TEXTS:
        w = words(t)
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and sets[i] and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_dedup.near_duplicates(docs, size).collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_buckets_are_compared_in_chunks(docs, monkeypatch):
    want = {tuple(r) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "CHUNK_DOCS", 2)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == want


@pytest.mark.parametrize("test_bytes", [1 << 20, 20])
def test_repeated_and_missing_ids_keep_their_rows(spark, test_bytes):
    docs = spark.createDataFrame([(1, "a river stone"), (1, "a river stone"), (None, "x"), (None, "stone"), (2, None)],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "river stone"), (8, "stone"), (9, "some other text")], "item_id bigint, text string")
    found = decontamination.verbatim_matches(docs, items, test_bytes=test_bytes).collect()
    assert Counter((r.doc_id, r.doc_words, *sorted(m.item_id for m in r.matches)) for r in found) == {
        (1, 3, 7, 8): 2, (None, 1): 1, (None, 1, 8): 1, (2, 0): 1}


def test_signs_and_digits_are_no_letters(spark):
    learned = spark.createDataFrame([("один два три", "ru"), ("naïve déjà vu été", "fr")], "text string, lang string")
    texts = ["3 × 4 ÷ 2", "١٢٣ ۴", "१२३ ।", "๑๒", "déjà ÷", "три"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = language_id.identify_languages(docs, language_id.learn_languages(learned)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und"] * 4 + ["fr", "ru"]


@pytest.mark.parametrize("test_bytes", [1 << 20, 200])
def test_verbatim_matches(spark, docs, test_bytes):
    items = {1: " ".join((TEXTS[0] + " " + TEXTS[3]).split()[:30]), 2: "river stone", 3: None, 4: "...", 5: LONG[500:900]}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    found = decontamination.verbatim_matches(docs, table, test_bytes=test_bytes).select(
        "doc_id", "doc_words", decontamination.covered_words(), "matches.item_id").collect()
    assert len(found) == len(TEXTS)
    for doc_id, n_words, n_hit, ids in found:
        own, hit, seen = words(TEXTS[doc_id], pattern), set(), set()
        for item, text in items.items():
            w = words(text, pattern)
            for k in range(max(1, len(w) - 9) if w else 0):
                window = w[k:k + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        seen.add(item)
        assert (n_words, n_hit, set(ids)) == (len(own), len(hit), seen)


def test_packing_returns_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, window=256).orderBy("doc_id", "start").toPandas()
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    for doc_id, own in rows.groupby("doc_id"):
        ids = np.array([*plain.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, own in rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert packing.pack_documents(empty).count() == 0


def test_texts_with_more_words_than_the_index_holds(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(encoding, "MAX_WORDS", 50)
    texts = ["a short one", LONG, "", TEXTS[0]]
    with open(path, encoding="utf-8") as file:
        ids, bounds = encoding.WordEncoder(file.read()).encode(*blocks.column_bytes(pa.array(texts)))
    plain = Tokenizer.from_file(path)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_state_of_many_links(spark):
    links = spark.range(20_000_000).select(F.col("id").alias("u"), F.col("id").alias("v"))
    assert components._state(links) == components._state(links) != components._state(links.where("u <> 7"))


def test_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(30):
        places = sorted(rng.sample(range(1, 40), 14)) + [40]
        penalties = [rng.choice([0, 2, 5]) for _ in places]
        cost = {0: 0}
        for place, penalty in zip(places, penalties):
            reach = [cost[p] + 12 - (place - p) for p in cost if place - p <= 12]
            if reach:
                cost[place] = min(reach) + penalty
        if max(b - a for a, b in zip([0, *places], places)) > 12:
            continue
        cuts = packing.best_cuts(places, penalties, 12)
        found = sum(12 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(p for x, p in zip(places, penalties) if x in cuts)
        assert found == cost[40]


def test_languages_and_spans(spark):
    one, two = "the cat sat on that mat while it rained", "der hund schlief unter dem alten baum"
    rows = [(1, one, "en"), (2, two, "de"), (3, "дом стоит на горе", "ru"), (4, None, "en"), (5, "123 !", "en"),
            (6, " ".join([one] * 4 + [two] * 3), None), (7, "гора", None), (8, "字", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3, 4, 5, 6, 7)] == ["en", "de", "ru", "und", "und", "en", "ru"]
    assert [s.lang for s in found[6].spans] == ["en", "de"] and 0.5 < found[6].score < 0.7
    assert found[8].lang_pred in ("en", "de", "ru") and found[8].score == 0
    blank = language_id.identify_languages(docs, language_id.learn_languages(docs.where("lang = 'none'"))).collect()
    assert {r.lang_pred for r in blank} == {"und"}


def test_path_of_mixed_texts_is_the_best_one():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(24, 3)).astype(np.float32) * 4
    bounds = np.array([0, 6, 6, 14, 24])
    labels = language_id.best_path(scores, bounds, 5.0)
    for a, b in zip(bounds[:-1], bounds[1:]):
        best = np.zeros(3)
        for k in range(a, b):
            best = (np.maximum(best, best.max() - 5.0) if k > a else best) + scores[k]
        own = scores[np.arange(a, b), labels[a:b]].sum() - 5.0 * (np.diff(labels[a:b]) != 0).sum()
        assert b == a or abs(own - best.max()) < 1e-3


def test_scores_count_all_training_words(spark, docs, empty):
    found = lm_scoring.score_texts(docs, F.col("doc_id") % 5 == 0, block_bytes=20_000).toPandas()
    counts = Counter()
    for i, t in enumerate(TEXTS):
        if i % 5:
            counts.update([*words(t), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(TEXTS) and (found.train_tokens == total).all() and (found.score < 0).all()
    for r in found.itertuples():
        own = [*words(TEXTS[r.doc_id]), "\n"]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own)) and abs(base - r.base_score) < 1e-6 * -base
    assert lm_scoring.score_texts(empty, F.lit(False)).count() == 0


def test_chances_of_all_short_texts(spark):
    """The chances of every text over three characters add up to 1 at most."""
    short = ["".join(t) for n in range(7) for t in itertools.product("aB ", repeat=n)]
    learned = ["a B", "a a", "B a", "a", "aB", "a B a", ""] * 40
    rows = [(k, t) for k, t in enumerate(short)] + [(-1 - k, t) for k, t in enumerate(learned)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = lm_scoring.score_texts(docs, F.col("doc_id") >= 0).where("held_out").toPandas()
    assert len(found) == len(short) and 0.25 < (10 ** found.score).sum() <= 1


def test_secrets(spark):
    """All credentials here are made up for the test."""
    keys = ["".join(random.Random(k).choices(secrets.UPPER + secrets.LOWER + secrets.DIGITS, k=40)) for k in range(60)]
    rows = [(k, f"é here {key} ends") for k, key in enumerate(keys)]
    rows += [(100, 'Password: "abc123", token=x, secret = longer'), (101, "AKIA" + "A1" * 8 + " " + "0a" * 12), (102, None),
             (103, "averyverylongordinarywordwithoutanyspaces and another_ordinary_name_in_some_program"), (104, "")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[100] == [("assign", 0, 17), ("assign", 29, 44)]
    assert found[101] == [("access", 0, 20), ("hex", 21, 45)]
    assert found[102] == found[103] == found[104] == []
    assert sum(found[k] == [("random", 7, 47)] for k in range(60)) >= 50


def test_keys_directly_after_an_equals_sign(spark):
    """All credentials here are made up for the test."""
    keys = ["".join(random.Random(k).choices(secrets.UPPER + secrets.LOWER + secrets.DIGITS, k=40)) for k in range(60)]
    names = ["SIGNING_KEY=", "AWS_SECRET_ACCESS_KEY=", "http://h.org/?page=2&sig="]
    rows = [(k, names[k % 3] + key) for k, key in enumerate(keys)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[k] == [("random", len(names[k % 3]), len(names[k % 3]) + 40)] for k in range(60)) >= 50


def test_keys_alone_in_their_length_class(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(1)
    alphabets = [secrets.UPPER + "234567", secrets.UPPER + secrets.LOWER + secrets.DIGITS + "+/"]
    keys = ["".join(rng.choices(a, k=24 << n)) for a in alphabets for n in range(7)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(keys)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {k: [("random", 0, len(x))] for k, x in enumerate(keys)}
