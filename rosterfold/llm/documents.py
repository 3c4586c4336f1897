"""Helpers for the corpus schema: an integer ``doc_id``, a ``text`` column, and any extra columns.

Operators work on narrow tables of IDs, sizes and digests, and only join the text back at the end.
The caller's other columns are nested in one struct to avoid name collisions with operator columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import repartition_if_small

# Words are separated by ASCII whitespace only.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` and null-filled ``text``, repartitioning small inputs across all cores."""
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )
    return repartition_if_small(texts, "doc_id")


def row_key(*extra_cols: str) -> Column:
    """Build a composite ``key`` that distinguishes rows even with a duplicate or null ``doc_id``."""
    key = F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols))
    # Match the type read back from storage. A cast in the join would hide partitioning from Spark.
    return key.cast("struct<doc_id: long, content: long>").alias("key")


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Nest each document in a ``row`` struct and join it to ``decisions`` on ``key``."""
    return docs.select(F.struct("*").alias("row"), key).join(decisions, "key", how)


def flatten_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
