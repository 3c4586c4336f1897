"""Key-based lookups and upserts that avoid scanning or rewriting the whole table.

A large table is hash-partitioned by key. An upsert rewrites the affected partitions
(copy-on-write), so every read remains a plain scan. Existing rows are written by the task that
reads them, and are shuffled by bucket only when needed to avoid small files.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import (
    SORTED_SPLIT_BYTES,
    is_broadcastable,
    keys_of,
    materialized,
    limit_split_size,
)
from rosterfold.operators.skew import lookup_join
from rosterfold.sources.filesystem import input_bytes, input_files
from rosterfold.sources.table import HIGH_COMPRESSION_CODEC, TableManifest, Table

# Buckets start below this size. The table is rebucketed once they average twice this size.
BUCKET_BYTES = 128 * 1024**2
# Rows are shuffled by bucket if the average output file would otherwise be smaller than this.
SMALLEST_FILE_BYTES = 1024**2 // 2
# The partition column name includes the bucket count, as in ``bucket_of_64=17``.
_BUCKET_COLUMN_PREFIX = "bucket_of_"


def _bucket_count(manifest: TableManifest) -> int:
    return (
        int(manifest.partition_by.removeprefix(_BUCKET_COLUMN_PREFIX))
        if manifest.partition_by
        else 1
    )


def _get_bucket_count(size: int) -> int:
    return 1 << (size // BUCKET_BYTES).bit_length()


def _has_enough_rows_per_task(scan_df: DataFrame, num_buckets: int) -> bool:
    """Return whether each scan task has enough data to write every bucket without small files."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(input_bytes(scan_df) / cores, SORTED_SPLIT_BYTES)
    return task_bytes >= 2 * num_buckets * SMALLEST_FILE_BYTES


def _has_large_files(scan_df: DataFrame) -> bool:
    size = input_bytes(scan_df)
    return (
        size >= SMALLEST_FILE_BYTES
        and size >= input_files(scan_df).count() * SMALLEST_FILE_BYTES
    )


class KeyedTable(Table):
    """A table updated by ``key``, which need not be unique. It is readable as a plain ``Table``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, compression=HIGH_COMPRESSION_CODEC)
        self.key = key

    def fill(self, rows: DataFrame) -> KeyedTable:
        """Overwrite the table with ``rows``, bucketing it up front for lookups if it is large."""
        with limit_split_size(self.spark):
            draft = self.draft(rows)
            draft_df = self.read(draft)
            if (num_buckets := _get_bucket_count(input_bytes(draft_df))) > 1:
                draft = self._draft_buckets(
                    num_buckets,
                    (draft_df, _has_enough_rows_per_task(draft_df, num_buckets)),
                )
        return self.replace(draft)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized ``keys``, scanning only their buckets."""
        manifest = self.contents()
        if manifest.partition_by:
            manifest = manifest.only(self._buckets_of(keys, _bucket_count(manifest)))
        return self._join(self.read(manifest), keys, "semi")

    def draft_upsert(
        self, rows: DataFrame, keys: DataFrame, is_stored: bool = False
    ) -> TableManifest:
        """Write a draft in which ``rows`` replace all rows matching the materialized ``keys``.

        ``keys`` must include every key in ``rows``. A key with no new rows is deleted.
        Set ``is_stored`` if ``rows`` is a plain scan, so that a large input can skip the shuffle.
        """
        manifest = self.create_if_missing(rows.schema).contents()
        num_buckets = _bucket_count(manifest)
        affected_buckets = (
            self._buckets_of(keys, num_buckets) if num_buckets > 1 else [0]
        )
        existing_df = self.read(
            manifest.only(affected_buckets) if num_buckets > 1 else manifest
        )
        target_num_buckets = _get_bucket_count(
            input_bytes(existing_df) * num_buckets // max(len(affected_buckets), 1)
        )
        if num_buckets > 1 and target_num_buckets <= 2 * num_buckets:
            unchanged = manifest.only(affected_buckets, keep=False)
            skip_shuffle = _has_large_files(existing_df)
        else:
            num_buckets = target_num_buckets
            existing_df = self.read()
            unchanged = TableManifest(manifest.schema)
            skip_shuffle = _has_enough_rows_per_task(existing_df, num_buckets)
        retained_input = self._join(
            existing_df, keys, "anti"
        ), skip_shuffle and is_broadcastable(keys)
        new_input = rows, is_stored and _has_enough_rows_per_task(rows, num_buckets)
        return unchanged + self._draft_buckets(num_buckets, retained_input, new_input)

    def draft_update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        keys: DataFrame,
        causes_shuffle: bool = False,
    ) -> TableManifest:
        """Write a draft with ``transform`` applied to all rows in the buckets for ``keys``.

        The transform must preserve each row's key. Set ``causes_shuffle`` if it shuffles the rows,
        so that they are repartitioned by bucket.
        """
        manifest = self.contents()
        if (num_buckets := _bucket_count(manifest)) == 1:
            return self.draft(transform(self.read(manifest)))
        affected_buckets = self._buckets_of(keys, num_buckets)
        existing_df = self.read(manifest.only(affected_buckets))
        updated_input = transform(existing_df), not causes_shuffle and _has_large_files(
            existing_df
        )
        return manifest.only(affected_buckets, keep=False) + self._draft_buckets(
            num_buckets, updated_input
        )

    def upsert(
        self, rows: DataFrame, token: str | None = None, delete_if: Column | None = None
    ) -> KeyedTable:
        """Upsert ``rows``, replacing all existing rows with the same non-null key.

        A row matching ``delete_if`` deletes its key and is not inserted. Columns that are not in
        the table's schema are dropped.
        """
        if self.has_applied(token):
            return self
        if not self.exists() or not self.contents().folders:
            return self.replace(self._new_rows(rows, delete_if), token)
        with materialized(rows, large_rows=True) as incoming_df, keys_of(
            incoming_df, self.key
        ) as keys:
            draft = self.draft_upsert(
                self._new_rows(incoming_df, delete_if), keys, is_stored=True
            )
            return self.replace(draft, token)

    def _new_rows(self, rows: DataFrame, delete_if: Column | None) -> DataFrame:
        rows = rows if delete_if is None else rows.filter(~delete_if.eqNullSafe(True))
        return rows.select(*self.contents().schema.names) if self.exists() else rows

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        joined_df = lookup_join(
            rows, keys.select(self.key).distinct(), self.key, how=how
        )
        return joined_df.select(*rows.columns)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(num_buckets))

    def _buckets_of(self, keys: DataFrame, num_buckets: int) -> list[int]:
        return [
            row[0]
            for row in keys.select(self._bucket(num_buckets)).distinct().collect()
        ]

    def _draft_buckets(
        self, num_buckets: int, *inputs: tuple[DataFrame, bool]
    ) -> TableManifest:
        """Write the inputs as one bucketed draft. Each input is a ``(df, skip_shuffle)`` pair."""
        combined_df = reduce(DataFrame.unionByName, (df for df, _ in inputs))
        if num_buckets == 1:
            return self.draft(combined_df)
        bucket_col = f"{_BUCKET_COLUMN_PREFIX}{num_buckets}"
        bucket_expr = self._bucket(num_buckets)
        output_dfs = [
            df.withColumn(bucket_col, bucket_expr)
            for df, skip_shuffle in inputs
            if skip_shuffle
        ]
        if dfs_to_shuffle := [
            df.withColumn(bucket_col, bucket_expr)
            for df, skip_shuffle in inputs
            if not skip_shuffle
        ]:
            output_dfs.append(
                reduce(DataFrame.unionByName, dfs_to_shuffle).hint(
                    "rebalance", bucket_col
                )
            )
        bucketed_df = reduce(DataFrame.unionByName, output_dfs).select(
            *combined_df.columns, bucket_col
        )
        draft = self.draft(
            bucketed_df.sortWithinPartitions(bucket_col, self.key), split_by=bucket_col
        )
        return dataclasses.replace(draft, schema=combined_df.schema)
