"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand parameters are
then serialized with the tasks, which score every byte of every text without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterfold.execution import repartition_if_small
from rosterfold.llm.batches import expand_run_lengths, prepare_workers, slice_by_bytes
from rosterfold.llm.byte_cnn import ByteCnn, extract_chunks, count_chunks
from rosterfold.llm.documents import select_texts, text_or_empty
from rosterfold.llm.training import Adam, sample_labelled_docs

_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 4
_LEARNING_RATE = 0.02
_THRESHOLD = 0.5


def fit_network(
    texts: pa.BinaryArray, labels: np.ndarray, steps: int, seed: int
) -> ByteCnn:
    """Fit a new network by stochastic gradient descent.

    Each step estimates a long text's mean chunk score from a stratified sample of its chunks, so the
    cost of a step does not grow with text length.
    """
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(rng)
    optimizer = Adam(network, _LEARNING_RATE, steps)
    chunk_counts = count_chunks(texts)
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        sample_sizes = np.minimum(chunk_counts[batch_indices], _CHUNKS_PER_TEXT)
        rows, strata = expand_run_lengths(sample_sizes)
        num_chunks = chunk_counts[batch_indices][rows]
        chunk_indices = (
            strata * num_chunks + rng.integers(num_chunks)
        ) // sample_sizes[rows]
        chunks = extract_chunks(texts, batch_indices[rows], chunk_indices)
        optimizer.step(network.gradients(chunks, rows, labels[batch_indices]))
    return network


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 * 1024**2,
    steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train on text alone, using ``labels``, a table of ``doc_id`` and a ``label`` of 0 or 1.

    The training sample has at most ``max_rows`` whole documents and ``max_bytes`` of text in total.
    Null labels are ignored. If there are no labels, the network scores every text 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_rows)
    size = F.octet_length("text")
    sizes = sample.select("doc_id", size.alias("size")).filter(
        F.col("size") <= max_bytes
    )
    cumulative_bytes = F.sum("size").over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    sample = (
        sample.join(F.broadcast(within_budget), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    texts = sample["text"].combine_chunks().cast(pa.binary())
    return fit_network(texts, sample["label"].to_numpy(), steps, seed)


def _score_column(spark: SparkSession, network: ByteCnn) -> Column:
    prepare_workers(spark)

    def score(texts: pa.Array) -> pa.Array:
        scores = [network.probabilities(texts[rows]) for rows in slice_by_bytes(texts)]
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")(text_or_empty().cast("binary"))


def score_quality(docs: DataFrame, network: ByteCnn) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5).

    A null text is scored as an empty string, which is a single chunk of padding. Rows are scored
    independently, including duplicates and rows without an id. Other columns are ignored, and empty
    input produces no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", _score_column(docs.sparkSession, network).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= _THRESHOLD).cast("int"))


def filter_by_predicted_quality(docs: DataFrame, network: ByteCnn) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, with all their columns."""
    # Wrap the predicate in a generator to prevent pushdown below the repartition of a small input.
    is_good = F.explode(
        F.array(_score_column(docs.sparkSession, network) >= _THRESHOLD)
    )
    classified = repartition_if_small(docs, "doc_id").select(
        F.struct("*").alias("row"), is_good.alias("is_good")
    )
    return classified.filter("is_good").select("row.*")
