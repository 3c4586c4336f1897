"""Skew-resistant exact deduplication that resolves the most frequent texts without a shuffle.

Each task builds a Misra-Gries sketch of the digests it reads: a fixed number of counters, all
decremented whenever the sketch is full. Spark's ``approx_top_k`` functions implement the mergeable
variant from Anderson et al., "A High-Performance Algorithm for Identifying Frequent Items in
Data Streams" (2017). The heavy hitters it finds are counted exactly, and the IDs to keep are
broadcast. Only the remaining digests are shuffled, and none is frequent enough to overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.nested import alias_columns
from rosterfold.llm.documents import select_texts, text_or_empty
from rosterfold.operators.skew import first_per_group

# The sketch finds every digest that accounts for more than 6 / num_counters of the rows.
DEFAULT_NUM_COUNTERS = 10_000
# Per-task sketches are first merged in this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def _digest() -> Column:
    return F.sha2(text_or_empty(), 256).alias("text_sha256")


def _dedup_aggregates() -> dict[str, Column]:
    return {"keep_id": F.max("doc_id"), "group_size": F.count("*")}


def find_frequent_digests(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return up to ``num_counters`` frequent ``text_sha256`` values from the merged sketch."""
    partial_sketches = (
        digests.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(text_sha256, {num_counters:d}) AS summary")
        )
    )
    # Without a grouping key, a task with no sketch would emit an empty one, which Spark cannot write.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters:d}) AS summary")
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(summary, {num_counters:d}))"
    )
    return estimates.filter("count > 1").select(F.col("item").alias("text_sha256"))


def _aggregate_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Compute exact ``keep_id`` and ``group_size`` for frequent digests, with a broadcast hint."""
    candidates = F.broadcast(find_frequent_digests(digests, num_counters))
    matched = digests.join(candidates, "text_sha256", "left_semi")
    return F.broadcast(
        materialize(
            matched.groupBy("text_sha256").agg(*alias_columns(**_dedup_aggregates()))
        )
    )


def mark_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among identical texts, the largest ``doc_id`` is kept. Null text is treated as empty, and a null
    ID as the smallest. Repeated rows each count towards ``group_size`` and get the same result.
    Other columns are ignored, and empty input returns no rows. ``num_counters`` limits the
    broadcast size and does not affect the result.
    """
    digests = materialize(select_texts(docs).select("doc_id", _digest()))
    joined = digests.join(
        _aggregate_heavy_hitters(digests, num_counters), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    infrequent_rows = joined.filter("group_size IS NULL").withColumns(
        {
            name: aggregate.over(digest_window)
            for name, aggregate in _dedup_aggregates().items()
        }
    )
    decisions = joined.filter("group_size IS NOT NULL").unionByName(infrequent_rows)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return decisions.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one full row per distinct text, chosen as in ``mark_exact_duplicates``.

    Duplicates of frequent texts are filtered out map-side, before the shuffle.
    """
    heavy_hitters = _aggregate_heavy_hitters(
        materialize(select_texts(docs).select("doc_id", _digest())), num_counters
    )
    hashed_docs = docs.select(F.struct("*").alias("row"), "doc_id", _digest())
    joined = hashed_docs.join(heavy_hitters, "text_sha256", "left")
    candidates = joined.filter("group_size IS NULL OR doc_id <=> keep_id")
    return first_per_group(candidates, ["text_sha256"], [F.desc("doc_id")]).select(
        "row.*"
    )
