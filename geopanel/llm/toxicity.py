"""Toxicity as a severity grade, by cumulative-link ordinal regression.

One weighted sum of word features is compared with ordered thresholds, one for
each step of severity, so all steps share the weights.  The model gives the
chance of reaching each grade, and the expected severity is their sum.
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

#: The regression is fitted on at most this many labelled rows, chosen by a hash of their id.
TRAINING_ROWS = 20_000
LEAST_EVIDENCE = 6.0


@dataclass
class OrdinalModel:
    """Word hashes with a weight each, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """For each score the chance of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def word_presence(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text: word hash and row, with repetitions."""
    words = blocks.words_of(*blocks.column_bytes(batch.column("text")), blocks.ALPHANUMERIC)
    return words.hashes, words.row_of_word()


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks.by_bytes(batches):
        hashes, rows = word_presence(batch)
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = np.sort(hashes[a:b])
            sets.append(own[np.append(True, own[1:] != own[:-1])[:len(own)]].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(sets, pa.binary())], ["grade", "words"])


def marker_words(rows: np.ndarray, words: np.ndarray, positive: np.ndarray, least: float) -> np.ndarray:
    """The words whose share differs most between positive and other rows, at ``least`` standard errors apart."""
    names, number = np.unique(words, return_inverse=True)
    inside = np.bincount(number, positive[rows], len(names))
    total = np.bincount(number, minlength=len(names))
    share = positive.mean()
    z = (inside - total * share) / np.sqrt(total * share * (1 - share) + 1e-9)
    chosen = np.flatnonzero((np.abs(z) >= least) & (total >= 5))
    return names[chosen]


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                penalty: float = 0.1, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the penalised likelihood of ordered grades.

    The design has a 1 at each (row, column).  Thresholds are a first one and
    positive gaps; all are found by gradient steps with adaptive sizes.
    """
    n_cuts = int(grades.max(initial=1))
    reached = grades[:, None] > np.arange(n_cuts)
    x = np.zeros(n_features + n_cuts)
    x[n_features] = np.log((len(grades) + 1) / (1 + reached[:, 0].sum()))
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:n_features], np.exp(x[n_features + 1:])
        cuts = x[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], len(grades))
        above = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))  # P(grade > k)
        # P(grade = g) is the difference of neighbouring chances.
        full = np.concatenate([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))], 1)
        slope = full * (1 - full)
        at = np.arange(len(grades))
        chance = np.maximum(full[at, grades] - full[at, grades + 1], 1e-12)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_cut = np.zeros((len(grades), n_cuts + 2))
        by_cut[at, grades] -= slope[at, grades] / chance
        by_cut[at, grades + 1] += slope[at, grades + 1] / chance
        cut_sums = by_cut[:, 1:-1].sum(0)
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows], n_features) - penalty * weights,
            [cut_sums.sum()], np.cumsum(cut_sums[::-1])[::-1][1:] * gaps - 0.01 * x[n_features + 1:]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        x += 0.1 * (1 - step / steps) * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return x[:n_features], x[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(x[n_features + 1:]))])


def severity_grades(toxic: np.ndarray, rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grades 0 to 2 for rows labelled toxic or not, and the marker words they rest on.

    Labels only say whether a text is toxic.  Of toxic texts, those with more
    distinct marker words than the median are grade 2.
    """
    markers = np.sort(marker_words(rows, words, toxic, LEAST_EVIDENCE))
    many = np.bincount(rows[np.isin(words, markers)], minlength=len(toxic))
    middle = np.median(many[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (many > middle), 0), markers


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit the regression on up to ``training_rows`` rows of ``labels (doc_id, toxic)``, taken by a hash of the id."""
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    found = texts.select("grade", "text").mapInArrow(_distinct_words, "grade int, words binary").toArrow()
    toxic = found.column("grade").to_numpy() > 0
    sets = [np.frombuffer(x, np.uint64) for x in found.column("words").to_pylist()]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    words = np.concatenate([*sets, np.zeros(0, np.uint64)])
    if not toxic.any() or toxic.all():
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0, 50.0]) * (1 if not toxic.any() else -1))
    grades, markers = severity_grades(toxic, rows, words)
    known = np.isin(words, markers)
    weights, thresholds = fit_ordinal(rows[known], np.searchsorted(markers, words[known]), grades, len(markers))
    return OrdinalModel(markers, weights, thresholds)


def _grade(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    index = blocks.HashIndex(bits=max(16, len(model.features).bit_length() + 1))
    index.add(model.features)
    n = max(len(model.features), 1)
    for batch in blocks.by_bytes(batches):
        hashes, rows = word_presence(batch)
        number = index.find(hashes)
        pairs = np.unique(rows[number >= 0] * n + number[number >= 0])
        scores = np.bincount(pairs // n, model.weights[pairs % n] if len(pairs) else None, len(batch))
        chances = model.chances(scores.astype(float))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(chances.sum(1)), pa.array((chances >= 0.5).sum(1).astype(np.int32)),
             pa.array(chances[:, 0]), pa.array(chances[:, 0] >= 0.5)],
            ["doc_id", "expected_severity", "grade", "toxic_chance", "toxic"])


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id, expected_severity, grade, toxic_chance, toxic`` of every row.

    Severity runs from 0 (clean) to 2; ``toxic`` is whether grade 1 is more likely
    reached than not.  NULL and empty texts have no words and get the grade of a
    text without any marker; repeated rows are each graded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda it: _grade(it, shared.value),
        f"doc_id {kind}, expected_severity double, grade int, toxic_chance double, toxic boolean")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The severity of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return grade_toxicity(docs, learn_toxicity(docs, read_table(spark, folder, "labels")))
