"""Sync a canonical table to the serving store, tracking sync state on each record."""

from __future__ import annotations

import logging
import time
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import is_broadcastable, limit_split_size
from rosterfold.functions.dates import timestamp_literal
from rosterfold.functions.nested import struct_of
from rosterfold.operators import sync
from rosterfold.operators.export import with_sync_hash
from rosterfold.operators.pushing import PushPolicy
from rosterfold.plans.outcome import Outcome
from rosterfold.plans.syncing import SyncManager, state_from_results
from rosterfold.schemas import KEY
from rosterfold.sources.document_stores import DocumentStore
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import TableManifest

_log = logging.getLogger(__name__)


class CanonicalSync(SyncManager):
    """Sync manager for a table with one record per person and its state in ``sync_metadata``.

    Change detection needs only a scan, with no join. Batches and receipts are stored under ``root``.
    Deletes are not propagated to the store, because deleting a record also deletes its sync state.
    """

    def __init__(self, people: KeyedTable, root: str):
        super().__init__(people.spark, root)
        self._people = people
        # Sync number and source table manifest of the latest sync planned by this instance.
        self._planned: tuple[int, TableManifest] | None = None

    def run(
        self,
        store: DocumentStore,
        run_time: datetime,
        policy: PushPolicy = PushPolicy(),
    ) -> Outcome:
        """Write the documents that were never synced or whose ``sync_hash`` has changed.

        The result has one row per change, plus counts of written, failed and skipped documents.
        """
        start_time = time.monotonic()
        people = self._people.read()
        result = self.push(people, store, run_time, policy)
        skipped_count = (
            people.count() - result.figures["written"] - result.figures["failed"]
        )
        result.figures |= {
            "skipped": skipped_count,
            "seconds": round(time.monotonic() - start_time, 1),
        }
        _log.info("synced %s: %s", self._people.path, result.figures)
        return result

    def _changes(self, documents: DataFrame) -> DataFrame:
        # Re-read the table, because recovering an interrupted sync may have just modified it.
        manifest = self._people.contents()
        self._planned = self.next_no(), manifest
        return sync.find_unsynced_documents(self._people.read(manifest))

    def _record(self, sync_no: int, results: DataFrame, run_time: datetime) -> None:
        table = self._people
        sync_state = state_from_results(results, run_time)
        new_metadata = F.struct(
            "doc_id", "last_synced_at", F.col("content_hash").alias("sync_hash")
        )
        updates = sync_state.select(
            F.col("doc_id").alias(KEY), new_metadata.alias("held")
        )
        if not updates.isEmpty():
            if is_broadcastable(results):
                update_fn = partial(_update_sync_metadata, F.broadcast(updates))
                needs_shuffle = False
            elif self._wrote_all_due(sync_no, results):
                update_fn = partial(_mark_pending_as_synced, run_time)
                needs_shuffle = False
            else:
                update_fn = partial(_update_sync_metadata, updates)
                needs_shuffle = True
            with limit_split_size(self._spark):
                table.replace(table.draft_update(update_fn, updates, needs_shuffle))
        self.state.replace(self.state.contents(), token=str(sync_no))

    def _wrote_all_due(self, sync_no: int, results: DataFrame) -> bool:
        """Return whether the sync was planned from the current manifest and all writes succeeded."""
        is_current = self._planned == (sync_no, self._people.contents())
        return is_current and results.filter(F.col("error").isNotNull()).isEmpty()


def _update_sync_metadata(noted: DataFrame, people: DataFrame) -> DataFrame:
    joined = people.join(noted, KEY, "left")
    updated = joined.withColumn("sync_metadata", F.coalesce("held", "sync_metadata"))
    return updated.select(*people.columns)


def _mark_pending_as_synced(run_time: datetime, people: DataFrame) -> DataFrame:
    """Mark each pending record as synced using its own hash, which avoids a join."""
    old_metadata = F.col("sync_metadata")
    sync_hash = F.col("sync_hash")
    is_pending = F.col(KEY).isNotNull() & ~old_metadata["sync_hash"].eqNullSafe(
        sync_hash
    )
    new_metadata = struct_of(
        doc_id=F.col(KEY),
        last_synced_at=timestamp_literal(run_time),
        sync_hash=sync_hash,
    )
    metadata = F.when(is_pending, new_metadata).otherwise(old_metadata)
    return (
        with_sync_hash(people)
        .withColumn("sync_metadata", metadata)
        .select(*people.columns)
    )
