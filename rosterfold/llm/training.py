"""Shared classifier training utilities: holdout split, bounded labelled sample and optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.llm.documents import text_or_empty
from rosterfold.operators.skew import first_per_group


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the third of ids held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample and materialize up to ``max_rows`` rows of ``doc_id``, full ``text`` and ``label``.

    Sampling is uniform and deterministic. Null ids and labels are ignored. A duplicated id produces
    one row, with its highest label and its first text in sort order.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter by hash to avoid sending ``max_rows`` rows from every partition to the final sort.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    sampled_labels = (
        valid_labels.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(first_per_group(texts, ["doc_id"], ["text"]))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimizer (Kingma and Ba). The learning rate decays to 0 over ``steps``."""

    _DECAYS = 0.9, 0.99

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        first_coeff, second_coeff = (
            (1 - beta) / (1 - beta**self._done) for beta in self._DECAYS
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += first_coeff * (gradient - first_moment)
            second_moment += second_coeff * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
