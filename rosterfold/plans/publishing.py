"""Snapshot storage, validation, promotion and rollback."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df, materialize
from rosterfold.functions.dates import to_utc, timestamp_literal
from rosterfold.operators.churn import is_change_within_tolerance, snapshot_statistics
from rosterfold.operators.gates import NULL_KEY_RATE_THRESHOLD, NULL_NAME_RATE_THRESHOLD
from rosterfold.operators.skew import lookup_join
from rosterfold.sources.table import Table

PROMOTED = "promoted"
PENDING = "pending"
FAILED = "failed"
REJECTED = "rejected"
SERVING_VIEW = "people_serving"
RETAINED_SNAPSHOTS = 4

_CATALOG_SCHEMA = """
    snapshot_id string, snapshot_date date, row_count bigint, baseline_id string,
    validation_status string, high_delta boolean, serving_id string, retained boolean,
    promoted_at timestamp, rolled_back_at timestamp, note string
"""


@dataclass
class _CatalogEntry:
    snapshot_id: str
    snapshot_date: date
    row_count: int
    baseline_id: str | None
    validation_status: str
    high_delta: bool = False
    serving_id: str | None = None
    retained: bool = False
    promoted_at: datetime | None = None
    rolled_back_at: datetime | None = None
    # Reason given for a manual approval, rejection or rollback.
    note: str | None = None


def get_served_snapshot_id(catalog: DataFrame, as_of: datetime) -> str | None:
    """Return the ID of the latest snapshot that was promoted and not rolled back at ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    rolled_back_at = F.col("rolled_back_at")
    live = catalog.filter(
        (F.col("promoted_at") <= as_of_ts)
        & (rolled_back_at.isNull() | (rolled_back_at > as_of_ts))
    )
    return live.agg(
        F.max(F.struct("promoted_at", "snapshot_id"))["snapshot_id"]
    ).first()[0]


def serve(
    snapshots: DataFrame, catalog: DataFrame, as_of: datetime, view: str = SERVING_VIEW
) -> DataFrame:
    """Point the serving view at the snapshot that was live at ``as_of``, without copying data."""
    served = snapshots.filter(
        F.col("snapshot_id") == get_served_snapshot_id(catalog, as_of)
    )
    served.createOrReplaceTempView(view)
    return served


def _validate_snapshot(
    snapshot: Row, baseline: _CatalogEntry | None, run_time: datetime
) -> _CatalogEntry:
    row_count = snapshot.row_count or 0
    baseline_id = baseline and baseline.snapshot_id
    entry = _CatalogEntry(
        snapshot.snapshot_id, snapshot.snapshot_date, row_count, baseline_id, FAILED
    )
    is_valid = (
        row_count > 0
        and snapshot.null_keys / row_count < NULL_KEY_RATE_THRESHOLD
        and snapshot.null_names / row_count < NULL_NAME_RATE_THRESHOLD
        and snapshot.repeats == 0
    )
    is_high_delta = baseline is not None and not is_change_within_tolerance(
        row_count, baseline.row_count
    )
    if is_valid and is_high_delta and not snapshot.approved:
        entry.validation_status = PENDING
    elif is_valid:
        entry.validation_status, entry.high_delta = PROMOTED, is_high_delta
        entry.promoted_at = to_utc(run_time)
    entry.serving_id = entry.snapshot_id if entry.promoted_at else baseline_id
    return entry


def _get_pending_entry(
    entries: dict[str, _CatalogEntry], snapshot_id: str
) -> _CatalogEntry:
    entry = entries.get(snapshot_id)
    if entry is None or entry.validation_status != PENDING:
        raise ValueError(f"{snapshot_id} is not waiting for a decision")
    return entry


class SnapshotArchive:
    """Snapshots stored as partitions under ``root``, with a catalog tracking the status of each.

    The catalog has one row per snapshot and is replaced atomically. It is the source of truth for
    which snapshot is served, so promotions and rollbacks are metadata-only operations.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rows = Table(spark, f"{root}/snapshots", partition_by="snapshot_id")
        self._catalog = Table(spark, f"{root}/catalog")

    def snapshots(self) -> DataFrame:
        """Return the rows of all stored snapshots."""
        # Partition paths cannot distinguish '' from null, and snapshot IDs are never null.
        return self._rows.read().fillna("", "snapshot_id")

    def catalog(self) -> DataFrame:
        """Return the catalog, with one status row per snapshot."""
        return self._catalog.read()

    def store(self, snapshots: DataFrame) -> None:
        """Append new snapshots, skipping any that are already stored or have expired."""
        if self._rows.exists():
            known_ids = self.snapshots().select("snapshot_id")
            if self._catalog.exists():
                promoted = self.catalog().dropna(subset="promoted_at")
                known_ids = known_ids.union(promoted.select("snapshot_id"))
            known_ids = materialize(known_ids.distinct())
            snapshots = lookup_join(snapshots, known_ids, "snapshot_id", how="anti")
        self._rows.append(snapshots)

    def publish(
        self, snapshots: DataFrame, input_catalog: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Store the snapshots, validate those in ``input_catalog`` in order, and serve the result.

        An invalid snapshot fails. A valid one is promoted if it is ``approved`` or its row count is
        within tolerance of the served snapshot's, and is pending otherwise. To handle late-arriving
        deliveries, each run re-evaluates all non-rejected snapshots after the last promoted one.
        """
        self.store(snapshots)
        entries = self._entries()
        promoted = [entry for entry in entries.values() if entry.promoted_at]
        is_candidate = (
            F.col("snapshot_id") > promoted[-1].snapshot_id if promoted else F.lit(True)
        )
        rejected_ids = [
            entry_id
            for entry_id, entry in entries.items()
            if entry.validation_status == REJECTED
        ]
        is_candidate &= ~F.col("snapshot_id").isin(rejected_ids)
        baseline = next(
            (entry for entry in reversed(promoted) if not entry.rolled_back_at), None
        )

        statistics = snapshot_statistics(self.snapshots().filter(is_candidate))
        candidates = input_catalog.select(
            "snapshot_id", "snapshot_date", "approved"
        ).filter(is_candidate)
        # Validate on the driver: each result depends on the last, and there is only one row per snapshot.
        for snapshot in sorted(
            candidates.join(statistics, "snapshot_id", "left").collect()
        ):
            entry = entries[snapshot.snapshot_id] = _validate_snapshot(
                snapshot, baseline, run_time
            )
            baseline = entry if entry.promoted_at else baseline
        return self._save(entries, run_time)

    def approve(self, snapshot_id: str, note: str, run_time: datetime) -> DataFrame:
        """Promote a pending snapshot, recording the reason for its row count change."""
        entries = self._entries()
        entry = _get_pending_entry(entries, snapshot_id)
        if any(
            later_entry.promoted_at
            for entry_id, later_entry in entries.items()
            if entry_id > snapshot_id
        ):
            raise ValueError(
                f"a snapshot after {snapshot_id} has been promoted already"
            )
        entry.validation_status, entry.high_delta, entry.note = PROMOTED, True, note
        entry.serving_id, entry.promoted_at = snapshot_id, to_utc(run_time)
        return self._save(entries, run_time)

    def reject(self, snapshot_id: str, note: str, run_time: datetime) -> DataFrame:
        """Permanently reject a pending snapshot as a bad export, recording the reason."""
        entries = self._entries()
        entry = _get_pending_entry(entries, snapshot_id)
        entry.validation_status, entry.note = REJECTED, note
        return self._save(entries, run_time)

    def roll_back(self, run_time: datetime, note: str | None = None) -> DataFrame:
        """Roll back from the served snapshot to the previous retained one."""
        entries = self._entries()
        servable = [e for e in entries.values() if e.retained and not e.rolled_back_at]
        if len(servable) < 2:
            raise ValueError("there is no retained snapshot to go back to")
        served = servable[-1]
        served.rolled_back_at, served.note = to_utc(run_time), note or served.note
        return self._save(entries, run_time)

    def expire(self) -> list[str]:
        """Expire promoted snapshots past retention, and return the folders that can be deleted."""
        expired_ids = [
            entry_id
            for entry_id, e in self._entries().items()
            if e.promoted_at and not e.retained
        ]
        previous_folders = self._rows.folders()
        self._rows.replace(self._rows.contents().only(expired_ids, keep=False))
        return sorted({*previous_folders} - {*self._rows.folders()})

    def serve(self, as_of: datetime) -> DataFrame:
        """Point the serving view at the snapshot that was live at ``as_of``, and return its rows."""
        return serve(self.snapshots(), self.catalog(), as_of)

    def _entries(self) -> dict[str, _CatalogEntry]:
        rows = self.catalog().toArrow().to_pylist() if self._catalog.exists() else []
        return dict(sorted((row["snapshot_id"], _CatalogEntry(**row)) for row in rows))

    def _save(self, entries: dict[str, _CatalogEntry], run_time: datetime) -> DataFrame:
        promoted_ids = sorted(
            entry_id for entry_id, entry in entries.items() if entry.promoted_at
        )
        for entry_id, entry in entries.items():
            entry.retained = entry_id in promoted_ids[-RETAINED_SNAPSHOTS:]
        rows = map(dataclasses.astuple, entries.values())
        self._catalog.replace(create_local_df(self._spark, rows, _CATALOG_SCHEMA))
        self.serve(run_time)
        return self.catalog()
