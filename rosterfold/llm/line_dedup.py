"""Line-level deduplication across documents, for boilerplate like menus, footers and licences."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.nested import let, alias_columns, or_empty
from rosterfold.llm.documents import (
    ASCII_WHITESPACE,
    join_decisions,
    row_key,
    select_texts,
    flatten_row,
)
from rosterfold.operators.skew import lookup_join


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the row ``key``, ``position`` and 128-bit hash of each line meeting ``min_length``."""
    lines = (
        select_texts(docs)
        .select(row_key(), "text")
        .select("key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_length)
    )
    normalized = F.translate("line", ascii_uppercase, ascii_lowercase)
    return lines.select(
        "key", "position", F.unhex(F.md5(normalized)).alias("line_hash")
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """Collect the line positions to remove into a ``dropped`` array for each affected row."""
    doc_id = F.col("key.doc_id")
    line_stats = lines.groupBy("line_hash").agg(
        *alias_columns(
            documents=F.count_distinct(F.struct(doc_id)), owner=F.min(doc_id)
        )
    )
    recurring_lines = materialize(
        line_stats.filter(F.col("documents") >= min_documents).drop("documents")
    )
    occurrences = lookup_join(
        lines, recurring_lines, "line_hash", ["key", "position"], "inner"
    )
    duplicates = occurrences.filter(~doc_id.eqNullSafe(F.col("owner")))
    return duplicates.groupBy("key").agg(F.collect_set("position").alias("dropped"))


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(F.sort_array(kept_positions), lambda position: lines[position]),
        "\n",
    )


def _apply_line_dedup(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return each original ``row`` with its ``dropped`` positions and deduplicated ``text``."""
    hashed_lines = materialize(_hash_lines(docs, min_length))
    decisions = materialize(_find_positions_to_drop(hashed_lines, min_documents))
    text = F.col("row.text")
    dropped_positions = F.col("dropped")
    deduped_text = let(
        F.split(text, "\n"),
        lambda lines: _join_remaining_lines(lines, dropped_positions),
    )
    joined = join_decisions(docs, row_key(), decisions, "left")
    return joined.withColumn(
        "text", F.when(dropped_positions.isNull(), text).otherwise(deduped_text)
    )


def dedupe_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove recurring lines, returning ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` per row.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A line of at
    least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only
    in the document with the smallest ``doc_id``, including any repeats there. Lines are shuffled as
    hashes, and each text is rebuilt from its remaining line positions.

    Null or empty text counts as one empty line and is left unchanged. Rows that share a ``doc_id``
    count as one document, as do all rows with a null ID, which rank last. Other columns are ignored,
    and empty input returns no rows.
    """
    n_lines = F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long")
    n_dropped = F.size(or_empty("dropped")).cast("long")
    deduped = _apply_line_dedup(
        docs.select("doc_id", "text"), min_documents, min_length
    )
    return deduped.select(
        "row.doc_id", *alias_columns(n_lines=n_lines, n_dropped=n_dropped), "text"
    )


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove recurring lines from ``text`` as in ``dedupe_lines``, keeping all rows and columns."""
    return flatten_row(
        _apply_line_dedup(docs, min_documents, min_length), text=F.col("text")
    )
