"""Canonical table layout optimized for partition pruning by merge date and point lookups by key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import (
    is_broadcastable,
    semi_join,
    single_file_partitions,
    limit_split_size,
)
from rosterfold.functions.dates import to_utc, utc_date
from rosterfold.operators.deliveries import extract_valid_records, with_row_offsets
from rosterfold.plans.records import cluster_by_key
from rosterfold.plans.refresh import merge_delivered
from rosterfold.schemas import KEY
from rosterfold.sources.table import HIGH_COMPRESSION_CODEC, TableManifest, Table

MERGE_DATE = "merge_date"


class PartitionedPeopleTable:
    """One canonical record per person, partitioned by the UTC date of its last merge.

    Within a partition, files have non-overlapping key ranges and each file is sorted by key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, partition_by=MERGE_DATE, compression=HIGH_COMPRESSION_CODEC
        )

    def replace(self, people: DataFrame) -> PartitionedPeopleTable:
        """Overwrite the table with the given records."""
        self._table.replace(self._draft(people))
        return self

    def start_from(self, people: DataFrame) -> PartitionedPeopleTable:
        """Initialize the table with the given records if it does not exist."""
        return self if self._table.exists() else self.replace(people)

    def read(self) -> DataFrame:
        """Return the records, including the ``merge_date`` partition column."""
        return self._table.read()

    def records(self) -> DataFrame:
        """Return the records without the partition column."""
        return self.read().drop(MERGE_DATE)

    def find(self, key: str) -> DataFrame:
        """Look up a record by key. For files whose key range excludes it, only the footer is read."""
        return self.read().filter(F.col(KEY) == key)

    def apply_delivery(
        self,
        files: DataFrame,
        staged_1: DataFrame,
        run_time: datetime,
        merged_at: datetime,
    ) -> PartitionedPeopleTable:
        """Re-merge the people in a delivery's valid files and move them to the new date partition.

        Only affected partitions are rewritten, in one atomic commit. A delivery that is not newer
        than the last one applied is skipped, so reruns are idempotent.
        """
        manifest = self._table.contents()
        merged_at = to_utc(merged_at)
        if manifest.token and merged_at <= datetime.fromisoformat(manifest.token):
            return self
        incoming_records = extract_valid_records(with_row_offsets(files))
        update = merge_delivered(
            incoming_records, staged_1, self.records(), run_time, merged_at
        )
        previous_dates = (
            semi_join(self.read(), update.keys, KEY).select(MERGE_DATE).distinct()
        )
        affected_dates = {
            merged_at.date(),
            *(row[0] for row in previous_dates.collect()),
        }
        # Delete-only partitions keep their key ranges, unless the anti join would need a shuffle.
        delete_only_dates = (
            affected_dates - {merged_at.date()}
            if is_broadcastable(update.keys)
            else set()
        )
        rows_to_recluster = self._table.read(
            manifest.only(affected_dates - delete_only_dates)
        ).drop(MERGE_DATE)
        draft = manifest.only(affected_dates, keep=False) + self._draft(
            update.applied_to(rows_to_recluster)
        )
        if delete_only_dates:
            draft += self._draft_without(manifest.only(delete_only_dates), update.keys)
        self._table.replace(draft, token=merged_at.isoformat())
        return self

    def _draft_without(self, manifest: TableManifest, keys: DataFrame) -> TableManifest:
        """Rewrite each file separately without the given keys, so its key range can only shrink."""
        remaining_rows = self._table.read(manifest).join(
            F.broadcast(keys), KEY, "left_anti"
        )
        sorted_rows = remaining_rows.select(
            *manifest.schema.names
        ).sortWithinPartitions(MERGE_DATE, KEY)
        with single_file_partitions(self._table.spark):
            return self._table.draft(sorted_rows)

    def _draft(self, people: DataFrame) -> TableManifest:
        with_merge_date = people.withColumn(
            MERGE_DATE, utc_date("provenance.last_merged_at")
        )
        with limit_split_size(self._table.spark):
            return self._table.draft(
                cluster_by_key(with_merge_date, MERGE_DATE, "canonical_id")
            )
