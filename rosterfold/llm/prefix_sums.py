"""Ranks and running totals within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterfold.execution import get_shuffle_partitions
from rosterfold.functions.nested import alias_columns
from rosterfold.llm.documents import flatten_row

_STRIPES_PER_PARTITION = 4


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("weight").over(cumulative_window) - F.col("weight")


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    group: Column,
    key_columns: Sequence[str],
    weight: Column,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_column``, the exclusive prefix sum of ``weight`` within each non-null ``group``.

    Rows are ordered pseudo-randomly by a hash of ``seed`` and ``key_columns``. The hash's leading
    bits split each group into evenly sized stripes, so a task sums one stripe and adds the totals of
    the preceding stripes. The input is read twice, so it should be materialized, and is shuffled once.
    """
    stripe_bits = (
        _STRIPES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), *key_columns)
    rows = df.select(
        *alias_columns(
            row=F.struct("*"),
            group=group,
            stripe=F.shiftright(sort_hash, 64 - stripe_bits),
            order=sort_hash,
            identity=F.struct(*key_columns),
            weight=weight.cast("long"),
        )
    )
    stripe_totals = rows.groupBy("group", "stripe").agg(F.sum("weight").alias("weight"))
    preceding_total = _exclusive_prefix_sum(
        Window.partitionBy("group").orderBy("stripe")
    )
    stripe_offsets = stripe_totals.select(
        "group", "stripe", preceding_total.alias("start")
    )

    local_sum = _exclusive_prefix_sum(
        Window.partitionBy("group", "stripe").orderBy("order", "identity")
    )
    summed = rows.withColumn("in_stripe", local_sum).join(
        stripe_offsets, ["group", "stripe"]
    )
    return flatten_row(summed, **{output_column: F.col("start") + F.col("in_stripe")})


def with_rank(
    df: DataFrame,
    output_column: str,
    group: Column,
    key_columns: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Add ``output_column``, a zero-based row number per ``group``, in ``with_prefix_sum`` order."""
    return with_prefix_sum(df, output_column, group, key_columns, F.lit(1), seed)
