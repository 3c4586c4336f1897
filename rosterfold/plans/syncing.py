"""Incrementally sync a serving store by writing only the changed documents."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.execution import materialize, limit_split_size
from rosterfold.functions.dates import timestamp_literal
from rosterfold.operators import sync
from rosterfold.operators.pushing import (
    RECEIPT_SCHEMA,
    UNAVAILABLE,
    PushPolicy,
    push_batches,
)
from rosterfold.plans.outcome import Outcome
from rosterfold.sources.document_stores import DocumentStore
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import HIGH_COMPRESSION_CODEC, Table

# Approximate documents per wave. Receipts are checkpointed per wave, so a crash loses at most one wave's.
WAVE_SIZE = 5_000_000
# Each batch hashes to a bucket within its shard. A wave is a bucket range and scans only its shards.
_BUCKETS_PER_SHARD = 2**14
_NUM_BUCKETS = sync.NUM_SHARDS * _BUCKETS_PER_SHARD

_RESULT_COLUMNS = ("doc_id", "action", "shard", "batch_no", "attempts", "error")
_STATE_SCHEMA = schemas.record(
    doc_id=schemas.TEXT, content_hash=schemas.TEXT, last_synced_at=schemas.INSTANT
)


class SyncManager:
    """Run the syncs for one store and track their state under ``root``.

    A sync persists its batches, writes them to the store, and only then commits them to the state
    table, whose token is the number of the last completed sync. Batches persisted under the next
    number therefore indicate an interrupted run, which is completed before new changes are computed.
    A push compares documents by ``hash_column`` if given, otherwise by their full content.
    """

    def __init__(self, spark: SparkSession, root: str, hash_column: str | None = None):
        self._spark = spark
        self._root = root
        self._hash_column = hash_column
        self.state = KeyedTable(spark, f"{root}/state", "doc_id")

    def start_from(self, existing_documents: DataFrame) -> SyncManager:
        """Bootstrap the state from the documents already in the store, before the first sync."""
        if not self.state.exists():
            self.state.replace(sync.build_sync_state(existing_documents))
        return self

    def next_no(self) -> int:
        """Return the number of the first sync that has not started."""
        sync_no = self._finished_no() + 1
        return sync_no + self._table(sync_no, "batches").exists()

    def export(self, documents: DataFrame, run_time: datetime) -> DataFrame:
        """Write the new and changed documents as JSON batches, partitioned by shard.

        Intended for stores that bulk-load files. Each file is one batch. Returns the batches.
        """

        def run_sync(sync_no: int) -> DataFrame:
            batches = self._table(
                sync_no, "batches", partition_by="shard", file_format="json"
            )
            if not batches.exists():
                delta = sync.compute_sync_delta(documents, self.state.read()).drop(
                    "last_synced_at"
                )
                options = {
                    "maxRecordsPerFile": sync.BATCH_SIZE,
                    "ignoreNullFields": False,
                }
                batches.replace(batches.draft(sync.assign_batches(delta), **options))
            written = batches.read()
            self.state.upsert(_to_sync_state(written, run_time), token=str(sync_no))
            return written

        return self._finish_then_run(run_sync)

    def push(
        self,
        documents: DataFrame,
        store: DocumentStore,
        run_time: datetime,
        policy: PushPolicy = PushPolicy(),
        wave_size: int = WAVE_SIZE,
        sync_no: int | None = None,
    ) -> Outcome:
        """Apply inserts, updates and deletes so that the store matches ``documents`` exactly.

        The result has one row per change. A failed change does not block the others, and its hash
        is not recorded, so the next sync retries it. Pass a saved ``next_no`` value as ``sync_no``
        to run or resume that specific sync, or to get its results again if it has completed.
        """
        send = partial(push_batches, store=store, policy=policy, started_at=time.time())

        def run_sync(sync_no: int) -> DataFrame:
            changes = self._plan(sync_no, documents)
            if sync_no <= self._finished_no():
                results = changes.join(
                    self._table(sync_no, "receipts").read(), "doc_id"
                )
            else:
                receipts = self._send(sync_no, changes, send, run_time, wave_size)
                with_receipts = changes.join(receipts, "doc_id")
                projected = with_receipts.select(
                    *_RESULT_COLUMNS, "content_hash", "last_synced_at"
                )
                results = materialize(projected, large_rows=True)
                self._record(sync_no, results, run_time)
            return results.select(*_RESULT_COLUMNS)

        results = self._finish_then_run(run_sync, sync_no)
        change_count, failed_count = results.agg(F.count("*"), F.count("error")).first()
        job_result = Outcome(
            results, {"written": change_count - failed_count, "failed": failed_count}
        )
        return job_result.fail_if(
            failed_count, f"{failed_count} documents could not be written"
        )

    def _changes(self, documents: DataFrame) -> DataFrame:
        return sync.compute_changeset(documents, self.state.read(), self._hash_column)

    def _plan(self, sync_no: int, documents: DataFrame) -> DataFrame:
        """Return a push's changeset split into batches, computing and persisting it only once.

        Batch boundaries are stored separately to avoid shuffling document content until it is sent.
        """
        changes, boundaries = (
            self._table(sync_no, n, compression=HIGH_COMPRESSION_CODEC)
            for n in ("changes", "batches")
        )
        if not boundaries.exists():
            changeset = sync.with_shard(self._changes(documents))
            with limit_split_size(self._spark):
                changes.replace(changeset.sortWithinPartitions("shard"))
            boundaries.replace(sync.compute_batch_boundaries(changes.read()))
        return sync.with_batches(changes.read(), boundaries.read())

    def _send(
        self,
        sync_no: int,
        changes: DataFrame,
        send: Callable[[DataFrame], DataFrame],
        run_time: datetime,
        wave_size: int,
    ) -> DataFrame:
        """Send the changes that have no receipt yet, one wave at a time, and return all receipts."""
        receipts = self._table(sync_no, "receipts", compression=HIGH_COMPRESSION_CODEC)
        num_waves = math.ceil(changes.count() / wave_size)
        if receipts.exists():
            changes = changes.join(receipts.read(), "doc_id", "left_anti")
        # Scope idempotency tokens to the sync, or a reverted and reapplied change would be ignored.
        metadata_columns = {
            "token": F.format_string("%06d-%s", F.lit(sync_no), "token"),
            "sync_no": F.lit(sync_no),
            "last_synced_at": timestamp_literal(run_time),
        }
        shard = F.col("shard")
        bucket = shard * _BUCKETS_PER_SHARD + F.pmod(
            F.xxhash64("token"), F.lit(_BUCKETS_PER_SHARD)
        )
        for wave in range(num_waves):
            first = wave * _NUM_BUCKETS // num_waves
            last = (wave + 1) * _NUM_BUCKETS // num_waves - 1
            in_shard_range = shard.between(
                first // _BUCKETS_PER_SHARD, last // _BUCKETS_PER_SHARD
            )
            wave_changes = changes.filter(
                in_shard_range & bucket.between(first, last)
            ).withColumns(metadata_columns)
            receipts.append(send(wave_changes.drop("shard", "batch_no")))
        return receipts.create_if_missing(RECEIPT_SCHEMA).read()

    def _record(self, sync_no: int, results: DataFrame, run_time: datetime) -> None:
        """Complete a push by committing its results to the state table."""
        state_updates = state_from_results(results, run_time)
        self.state.upsert(
            state_updates, token=str(sync_no), delete_if=F.col("action") == sync.DELETE
        )

    def _finished_no(self) -> int:
        return int(self.state.create_if_missing(_STATE_SCHEMA).token() or 0)

    def _finish_then_run(
        self, run_sync: Callable[[int], DataFrame], sync_no: int | None = None
    ) -> DataFrame:
        sync_no = sync_no or self.next_no()
        for pending_no in range(self._finished_no() + 1, sync_no):
            run_sync(pending_no)
        return run_sync(sync_no)

    def _table(self, sync_no: int, name: str, **table_options: str) -> Table:
        return Table(
            self._spark, f"{self._root}/syncs/{sync_no:06d}/{name}", **table_options
        )


def build_performance_report(
    results: DataFrame, elapsed_seconds: float
) -> dict[str, float]:
    """Summarize a push's batch count, retried batches, duration and throughput."""
    batch_key = F.struct("shard", "batch_no")
    retried_batch_key = F.when(F.col("attempts") > 1, batch_key)
    totals = results.agg(
        F.count("*"), F.count_distinct(batch_key), F.count_distinct(retried_batch_key)
    )
    change_count, batch_count, retried_batch_count = totals.first()
    return {
        "batches": batch_count,
        "retried_batches": retried_batch_count,
        "seconds": round(elapsed_seconds, 1),
        "changes_per_second": round(change_count / elapsed_seconds, 1),
    }


def _to_sync_state(written: DataFrame, run_time: datetime) -> DataFrame:
    synced_at = timestamp_literal(run_time).alias("last_synced_at")
    return written.select("doc_id", "content_hash", synced_at, "action")


def state_from_results(results: DataFrame, run_time: datetime) -> DataFrame:
    """Derive sync state updates from a push's results."""
    written = _to_sync_state(results.filter(F.isnull("error")), run_time)
    # An unacknowledged write may still have been applied, so invalidate the previous hash.
    unacknowledged = results.filter(F.col("error").startswith(UNAVAILABLE))
    invalidated = unacknowledged.select("doc_id", "last_synced_at")
    return written.unionByName(invalidated, allowMissingColumns=True)
