"""Toxicity grading by cumulative-link ordinal regression on sparse text features.

A single weight vector maps a text's words and word stems to a linear score. The probability that
its grade exceeds ``k`` is ``sigmoid(score - thresholds[k])``, with increasing thresholds
(McCullagh, "Regression Models for Ordinal Data", 1980). These probabilities sum to the expected
severity. Weights are non-negative, so adding benign text cannot mask a toxic passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize, repartition_if_small
from rosterfold.llm.batches import map_text_batches, expand_run_lengths
from rosterfold.llm.documents import select_texts
from rosterfold.llm.training import Adam, sample_labelled_docs, sigmoid
from rosterfold.llm.words import (
    TokenizedTexts,
    hash_strings,
    find_sorted_indices,
    split_words,
)
from rosterfold.operators.skew import first_per_group

_SHORTEST_STEM, _LONGEST_STEM = 3, 7
# Fibonacci hashing multiplier.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The G-test's critical value at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_STEPS = 600
_LEARNING_RATE = 0.2
_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], num_rows)

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values)


class TrainingExamples(NamedTuple):
    """Training data: sorted feature hashes, a document-feature matrix and each document's grade."""

    features: np.ndarray
    matrix: SparseMatrix
    grades: np.ndarray


class OrdinalModel(NamedTuple):
    """Ordinal regression model: sorted feature hashes, their weights and increasing thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each k = 0, 1, ..."""
        words = split_words(texts)
        matrix = _count_features(
            words, find_sorted_indices(self.features, _feature_hashes(words))
        )
        return sigmoid(
            matrix.times(self.weights, len(texts))[:, None] - self.thresholds
        )


def _feature_hashes(words: TokenizedTexts) -> np.ndarray:
    """Hash the vocabulary, returning one row for whole words and one per stem (prefix) length."""
    truncated_words = np.array(words.spellings, f"U{_LONGEST_STEM}")
    running_hash = np.ones(len(truncated_words), np.uint64)
    prefix_hashes = []
    for code_points in truncated_words.view(np.uint32).reshape(-1, _LONGEST_STEM).T:
        running_hash = (running_hash + code_points) * _GOLDEN_RATIO
        running_hash ^= running_hash >> 32
        prefix_hashes.append(running_hash.view(np.int64))
    return np.stack(
        [hash_strings(words.spellings), *prefix_hashes[_SHORTEST_STEM - 1 :]]
    )


def _count_features(words: TokenizedTexts, columns: np.ndarray) -> SparseMatrix:
    """Build a document-feature matrix of ``log2(1 + count)``.

    ``columns`` holds each feature's column index, or -1 to exclude the feature.
    """
    rows, _ = expand_run_lengths(np.diff(words.bounds))
    num_columns = columns.max(initial=0) + 1
    word_columns = (vocab_columns[words.places] for vocab_columns in columns)
    flat_indices = np.concatenate(
        [(rows * num_columns + column)[column >= 0] for column in word_columns]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseMatrix(*np.divmod(flat_indices, num_columns), np.log2(1 + counts))


def _document_frequencies(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    features, columns = np.unique(_feature_hashes(words), return_inverse=True)
    matrix = _count_features(words, columns)
    toxic_columns = matrix.columns[batch["label"].to_numpy()[matrix.rows] > 0]
    return {
        "feature": features,
        "texts": np.bincount(matrix.columns, minlength=len(features)),
        "toxic": np.bincount(toxic_columns, minlength=len(features)),
    }


def _log_likelihood(num_toxic: Column, num_texts: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``num_toxic`` out of ``num_texts``."""
    terms = (
        F.when(n > 0, n * F.log(n / num_texts)).otherwise(0.0)
        for n in (num_toxic, num_texts - num_toxic)
    )
    return sum(terms)


def _select_significant_features(sample: DataFrame, grades: np.ndarray) -> np.ndarray:
    """Select features that are significantly more frequent in toxic texts, using a G-test."""
    schema = "feature long, texts long, toxic long"
    counts = map_text_batches(sample, _document_frequencies, schema).groupBy("feature")
    counts = counts.agg(*(F.sum(name).alias(name) for name in ("texts", "toxic")))
    num_toxic = F.col("toxic")
    num_texts = F.col("texts")
    total_toxic = F.lit(int((grades > 0).sum()))
    total_texts = F.lit(len(grades))
    g_statistic = 2 * (
        _log_likelihood(num_toxic, num_texts)
        + _log_likelihood(total_toxic - num_toxic, total_texts - num_texts)
        - _log_likelihood(total_toxic, total_texts)
    )
    significant = counts.filter(
        (num_toxic * total_texts > total_toxic * num_texts)
        & (g_statistic > _CHI_SQUARED_THRESHOLD)
    )
    return np.sort(significant.select("feature").toArrow()["feature"].to_numpy())


def collect_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> TrainingExamples:
    """Collect training examples from a sample of at most ``max_rows`` full documents.

    ``labels`` contains ``doc_id`` and an ordinal ``label``, where 0 is non-toxic. Null labels are
    ignored. Features are counted on the executors and only the significant ones are collected, with
    no limit on their number. Texts are deduplicated first; otherwise every word of a heavily
    duplicated toxic text would appear significant.
    """
    sampled_docs = sample_labelled_docs(docs, labels, max_rows).withColumn(
        "content", F.xxhash64("text")
    )
    deduped = materialize(
        first_per_group(sampled_docs, ["content", "label"], ["doc_id"])
    )
    label_table = deduped.select("doc_id", "label").toArrow().sort_by("doc_id")
    doc_ids, grades = (column.to_numpy() for column in label_table.columns)
    sample = repartition_if_small(deduped, "doc_id")
    features = _select_significant_features(sample, grades)

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        rows, *columns_and_values = _count_features(
            words, find_sorted_indices(features, _feature_hashes(words))
        )
        return dict(
            zip(
                ("doc_id", "column", "value"),
                (batch["doc_id"].take(rows), *columns_and_values),
            )
        )

    entries = map_text_batches(
        sample, featurize_batch, "doc_id long, column int, value float"
    ).toArrow()
    entries = entries.sort_by([("doc_id", "ascending"), ("column", "ascending")])
    entry_doc_ids, columns, values = (column.to_numpy() for column in entries.columns)
    return TrainingExamples(
        features,
        SparseMatrix(np.searchsorted(doc_ids, entry_doc_ids), columns, values),
        grades,
    )


def fit_ordinal(
    examples: TrainingExamples, l1_penalty: float = 0.05, l2_penalty: float = 0.3
) -> OrdinalModel:
    """Fit an ordinal model by maximum likelihood, with an elastic-net penalty on the weights.

    Thresholds are parameterized by the gaps between them to keep them ordered. If there are no
    toxic examples, the model predicts every text as non-toxic.
    """
    features, matrix, grades = examples
    weights = np.zeros(len(features))
    max_grade = grades.max(initial=0)
    if max_grade == 0:
        return OrdinalModel(features, weights, np.array([np.inf]))
    gaps = np.ones(max_grade)
    optimizer = Adam([weights, gaps], _LEARNING_RATE, _STEPS)
    for _ in range(_STEPS):
        scores = matrix.times(weights, len(grades))
        thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        p_below, p_above = sigmoid(thresholds[grades] - scores), sigmoid(
            scores - thresholds[grades + 1]
        )
        gap_term = 1 / np.expm1(np.diff(thresholds))[grades]
        lower_grad, upper_grad = (
            np.bincount(grades, p_tail + gap_term) for p_tail in (p_below, p_above)
        )
        threshold_grad = lower_grad[1:] - upper_grad[:-1]
        weight_grad = (
            matrix.transposed().times(p_above - p_below, len(weights))
            + l1_penalty
            + l2_penalty * weights
        )
        optimizer.step([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], _MIN_THRESHOLD_GAP, out=gaps[1:])
    return OrdinalModel(features, weights, np.cumsum(gaps))


def assign_severity_grades(
    examples: TrainingExamples, num_grades: int = 3
) -> TrainingExamples:
    """Split the toxic examples into ``num_grades`` severity grades, for use with binary labels.

    A preliminary model scores each toxic example, and the scores are binned by quantile.
    """
    is_toxic = examples.grades > 0
    if not is_toxic.any():
        return examples
    scores = examples.matrix.times(fit_ordinal(examples).weights, len(is_toxic))
    bin_edges = np.unique(
        np.quantile(scores[is_toxic], np.arange(1, num_grades) / num_grades)
    )
    return examples._replace(
        grades=np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)
    )


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability`` and median ``grade`` per row.

    ``is_toxic`` is true when the probability is at least 0.5. Null and empty texts have no features
    and get the lowest possible scores. Rows are scored independently without a shuffle, including
    duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        probabilities = model.exceedance(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "expected_severity": probabilities.sum(axis=1),
            "toxic_probability": probabilities[:, 0],
            "grade": (probabilities >= 0.5).sum(axis=1),
        }

    schema = (
        "doc_id long, expected_severity double, toxic_probability double, grade int"
    )
    return map_text_batches(select_texts(docs), score_batch, schema).withColumn(
        "is_toxic", F.col("grade") > 0
    )
