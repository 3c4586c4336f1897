"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and, for supervised operators, ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import materialize, semi_join
from rosterfold.functions.nested import alias_columns
from rosterfold.llm.documents import select_texts, text_or_empty
from rosterfold.llm.exact_dedup import mark_exact_duplicates
from rosterfold.llm.line_dedup import dedupe_lines
from rosterfold.llm.lm_scoring import cross_entropy_difference
from rosterfold.llm.mixing import cycled_weights, mix_sources
from rosterfold.llm.packing import tokenize_and_split, pack_pieces
from rosterfold.llm.quality_classifier import score_quality, train_quality_network
from rosterfold.llm.quality_rules import apply_quality_rules
from rosterfold.llm.sharding import assign_shards, link_by_column
from rosterfold.llm.simhash import find_near_duplicates
from rosterfold.llm.toxicity import (
    fit_ordinal,
    collect_training_examples,
    assign_severity_grades,
    score_toxicity,
)
from rosterfold.llm.training import is_holdout
from rosterfold.queries.dataset import Dataset

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .table("labels")
        .select("doc_id", F.col(label_col).alias("label"))
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for training, excluding the one-third holdout set."""
    return _read_labels(spark, data_dir, "quality").filter(~is_holdout())


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: high-quality subset versus full corpus."""
    docs = _read_documents(spark, data_dir)
    high_quality_ids = materialize(
        quality_labels(spark, data_dir).filter("label = 1").select("doc_id").distinct()
    )
    return cross_entropy_difference(docs, semi_join(docs, high_quality_ids, "doc_id"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence, offset and token checksum of each document piece."""
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality, with a holdout flag."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, train_quality_network(docs, quality_labels(spark, data_dir))
    )
    return scored.select("doc_id", is_holdout().alias("held_out"), "score", "predicted")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id to keep."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, linking identical texts."""
    metric_cols = alias_columns(
        size=F.octet_length("text").cast("long") + 1,
        text_crc32=F.crc32("text"),
        digest=F.unhex(F.sha2("text", 256)),
    )
    doc_metrics = materialize(
        select_texts(_read_documents(spark, data_dir)).select("doc_id", *metric_cols)
    )
    sharded = assign_shards(
        doc_metrics.drop("digest"), link_by_column(doc_metrics, "digest"), SHARDS
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document and their position in a 5:2:1 source mix."""
    weight = cycled_weights(*SOURCE_WEIGHTS)
    return mix_sources(
        _read_documents(spark, data_dir), weight, MIX_VOLUME, MAX_EPOCHS
    ).report()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, lines removed by cleaning, and whether it is kept."""
    evaluated = apply_quality_rules(_read_documents(spark, data_dir))
    return evaluated.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "clean_text"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 (non-toxic) to 3 (most toxic)."""
    docs = _read_documents(spark, data_dir)
    examples = assign_severity_grades(
        collect_training_examples(docs, _read_labels(spark, data_dir, "toxic"))
    )
    return score_toxicity(docs, fit_ordinal(examples))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    deduped = dedupe_lines(
        _read_documents(spark, data_dir), min_documents=2, min_length=10
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
