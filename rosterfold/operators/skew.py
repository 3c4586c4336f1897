"""Joins and window operations that handle data skew.

Adaptive query execution splits some skewed joins, but never a full outer join, a join against an
aggregate on the same key, or a window. These helpers split each hot key into salt buckets instead.
The choice of hot keys affects only partition balance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.execution import (
    LARGEST_SPLIT_BYTES,
    fits_one_task,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
)
from rosterfold.sources.filesystem import input_bytes

# Maps each hot key to its number of salt buckets.
HotKeys = dict[Hashable, int]

_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SALT_BUCKET_ROWS = 50
# Sample size for hot key detection, and the minimum fraction, used when the input size is unknown.
_SAMPLE_BYTES_PER_PARTITION = 256 * 1024
_MIN_SAMPLE_FRACTION = 1e-4


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find keys that would fill more than a quarter of an average shuffle partition."""
    return probe_hot_keys(df, lambda sample_df: sample_df, key)


def probe_hot_keys(
    raw: DataFrame, prepare: Callable[[DataFrame], DataFrame], key: str
) -> HotKeys:
    """Estimate the hot keys of ``prepare(raw)``, transforming and counting only a sample of ``raw``."""
    if fits_one_task(raw):
        return {}
    num_partitions = get_shuffle_partitions(raw.sparkSession)
    fraction = num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(input_bytes(raw), 1)
    sample_df = (
        raw
        if fraction >= 1
        else raw.sample(max(fraction, _MIN_SAMPLE_FRACTION), seed=0)
    )

    counts_df = prepare(sample_df).filter(F.col(key).isNotNull()).rollup(key).count()
    frequent_df = counts_df.filter(F.col("count") > _MIN_SALT_BUCKET_ROWS).orderBy(
        F.desc("count")
    )
    # Fewer than num_buckets keys can exceed the bucket size, so the limit never misses a hot key.
    num_buckets = _SALT_BUCKETS_PER_PARTITION * num_partitions
    top_counts = dict(frequent_df.take(num_buckets + 1))
    bucket_size = max(top_counts.pop(None, 0) / num_buckets, _MIN_SALT_BUCKET_ROWS)
    return {
        value: math.ceil(n / bucket_size)
        for value, n in top_counts.items()
        if n > bucket_size
    }


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    if not hot:
        return F.lit(1)
    bucket_counts = F.create_map(
        *(F.lit(item) for pair in hot.items() for item in pair)
    )
    return F.when(F.col(key).isin(*hot), bucket_counts[F.col(key)]).otherwise(1)


def _row_hash(row_id: Sequence[str]) -> Column:
    """Hash the row ID for salting. Unlike a random value, the hash is stable across task retries.

    Rows without an ID, which may be exact duplicates, use their partition ID instead.
    """
    return F.hash(*row_id) if row_id else F.spark_partition_id()


def _row_salt(key: str, hot: HotKeys, row_id: Sequence[str]) -> Column:
    return F.pmod(_row_hash(row_id), _salt_bucket_count(key, hot))


def _explode_salts(key: str, hot: HotKeys) -> Column:
    return F.explode(F.sequence(F.lit(0), _salt_bucket_count(key, hot) - 1))


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``facts_df`` to a materialized table, or an aggregate of one, with one row per key.

    Broadcasts a small lookup table and falls back to ``salted_join`` for a large one.
    """
    if is_broadcastable(lookup_df):
        return facts_df.join(F.broadcast(lookup_df), key, how)
    return salted_join(facts_df, lookup_df, key, row_id, how)


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, salting fact rows that have a hot or null key by their ``row_id``.

    Only lookup rows with hot keys are replicated. ``how`` must be left, inner, semi or anti.
    """
    hot = find_hot_keys(facts_df, key)
    salt = F.when(F.col(key).isNull(), _row_hash(row_id)).otherwise(
        _row_salt(key, hot, row_id)
    )
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(key, hot))
    return (
        facts_df.withColumn("_salt", salt)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def salted_full_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    row_ids: tuple[str, str],
    hot: tuple[HotKeys, HotKeys],
) -> DataFrame:
    """Perform a full outer join on a non-null key that may be skewed on either or both sides.

    For each side, ``row_ids`` names a non-null column and ``hot`` holds keys that must occur there.
    Each row of a hot key gets one salt, and the other side's rows are replicated for every salt.
    """
    dfs = [left, right]
    salt_cols = []
    keep_condition = F.lit(True)
    for side, other_side in ((0, 1), (1, 0)):
        if not hot[side]:
            continue
        salt_col = f"_salt_{side}"
        salt_cols.append(salt_col)
        dfs[side] = dfs[side].withColumn(
            salt_col, _row_salt(key, hot[side], [row_ids[side]])
        )
        dfs[other_side] = dfs[other_side].withColumn(
            salt_col, _explode_salts(key, hot[side])
        )
        # Drop replicas that land in an empty salt bucket, since their matches are in other buckets.
        keep_condition &= F.col(row_ids[side]).isNotNull() | ~F.col(key).isin(
            *hot[side]
        )
    return (
        dfs[0]
        .join(dfs[1], [key, *salt_cols], "full_outer")
        .filter(keep_condition)
        .drop(*salt_cols)
    )


def add_range_salt(
    df: DataFrame, key: str, order: Sequence[Column], hot: HotKeys
) -> DataFrame:
    """Add a ``slice`` column that splits each hot key into contiguous ranges of ``order``.

    A window can then be partitioned by ``(key, slice)``. Exact duplicates among a hot key's rows
    are dropped, since range partitioning cannot separate them.
    """
    if not hot:
        return df.withColumn("slice", F.lit(0))
    is_hot = F.col(key).isin(*hot)
    partitioned_df = (
        df.filter(is_hot).distinct().repartitionByRange(sum(hot.values()), key, *order)
    )
    # Range bounds are sampled, so materialize the result to keep them stable for downstream use.
    salted_df = materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))
    return df.filter(~is_hot).withColumn("slice", F.lit(0)).unionByName(salted_df)


def add_row_index(df: DataFrame, order_col: str, number: str) -> DataFrame:
    """Add a zero-based index column ``number``, ordered by ``order_col``, which must be unique.

    Large inputs are indexed per range partition, offset by the row count of preceding partitions.
    """
    num_ranges = min(
        input_bytes(df) // LARGEST_SPLIT_BYTES, get_shuffle_partitions(df.sparkSession)
    )
    local_index = (
        F.row_number()
        .over(Window.partitionBy("_range").orderBy(order_col))
        .cast("bigint")
        - 1
    )
    if num_ranges <= 1:
        return (
            df.withColumn("_range", F.lit(0))
            .withColumn(number, local_index)
            .drop("_range")
        )
    partitioned_df = df.repartitionByRange(num_ranges, order_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_shift"))
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumn(number, local_index + F.col("_shift")).drop(
        "_range", "_shift"
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``rank``.

    For ``k`` below 1,000 Spark applies the limit in every task before the shuffle, so a large
    group is never shuffled in full to a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order``."""
    return top_per_group(df, group, order, 1, "_rank").drop("_rank")
