"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``labels`` tables. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import IterationMaterializer
from rosterfold.llm import queries
from rosterfold.llm.line_dedup import drop_recurring_lines
from rosterfold.llm.mixing import cycled_weights, mix_sources
from rosterfold.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rosterfold.llm.quality_classifier import (
    filter_by_predicted_quality,
    train_quality_network,
)
from rosterfold.llm.simhash import drop_near_duplicates
from rosterfold.queries.dataset import Dataset
from rosterfold.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and keep the documents predicted to be high quality.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If there are
    no labels, all documents are kept.
    """
    model = train_quality_network(docs, queries.quality_labels(spark, sf_dir))
    return filter_by_predicted_quality(docs, model)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in an earlier document and recompute ``n_chars``.

    All rows are kept, including duplicates and those left empty. Null text stays null.
    """
    return drop_recurring_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate cluster.

    Duplicate rows share a cluster, and all null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Upsampled documents keep their ID. A null source is treated as its own source, null text counts
    as zero words, and duplicate rows are sampled together.
    """
    weight = cycled_weights(*queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weight, queries.MIX_VOLUME, queries.MAX_EPOCHS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk, with its token ``ids``, ``sequence_id`` and ``offset``.

    Every copy of a duplicate document is packed. Null or empty text yields only the end-of-document
    token.
    """
    capacity = queries.SEQUENCE_TOKENS
    chunks_df = tokenize_and_split(
        docs, queries.tokenizer_path(), capacity, queries.END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, capacity)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = Dataset(spark, sf_dir).table("documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
