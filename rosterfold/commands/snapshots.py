"""Commands to manage the snapshot archive and its change history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfold.plans import records
from rosterfold.plans.outcome import Outcome
from rosterfold.plans.publishing import SnapshotArchive
from rosterfold.sources.table import read_stored


def publish(
    spark: SparkSession,
    snapshots: str,
    announced: str,
    archive: str,
    *,
    run_time: datetime,
) -> DataFrame:
    """Archive new snapshots and mark each announced snapshot as promoted, pending or failed."""
    input_dfs = read_stored(spark, snapshots), read_stored(spark, announced)
    return SnapshotArchive(spark, archive).publish(*input_dfs, run_time)


def approve(
    spark: SparkSession,
    archive: str,
    snapshot_id: str,
    note: str,
    *,
    run_time: datetime,
) -> DataFrame:
    """Promote a pending snapshot and record why its size changed."""
    return SnapshotArchive(spark, archive).approve(snapshot_id, note, run_time)


def reject(
    spark: SparkSession,
    archive: str,
    snapshot_id: str,
    note: str,
    *,
    run_time: datetime,
) -> DataFrame:
    """Reject a pending snapshot so it is never served, and record the reason."""
    return SnapshotArchive(spark, archive).reject(snapshot_id, note, run_time)


def roll_back(
    spark: SparkSession, archive: str, *, run_time: datetime, note: str | None = None
) -> DataFrame:
    """Roll back from the live snapshot to the previous one."""
    return SnapshotArchive(spark, archive).roll_back(run_time, note)


def serve(spark: SparkSession, archive: str, *, as_of: datetime) -> DataFrame:
    """Show person records from the snapshot that is live now or was live at a given time."""
    return SnapshotArchive(spark, archive).serve(as_of)


def expire(spark: SparkSession, archive: str) -> Outcome:
    """Expire all but the latest four promoted snapshots and list the directories to delete."""
    return Outcome(figures={"unused_folders": SnapshotArchive(spark, archive).expire()})


def track_changes(
    spark: SparkSession, snapshots: str, announced: str, output: str
) -> DataFrame:
    """Update the changelog and the version table through the latest snapshot."""
    snapshots_df = read_stored(spark, snapshots)
    records.carry_forward_versions(
        snapshots_df, read_stored(spark, announced), f"{output}/versions"
    )
    changelog_df = records.append_changelog(snapshots_df, f"{output}/changelog")
    group_cols = ["snapshot_id", "change_type"]
    return changelog_df.groupBy(*group_cols).count().sort(*group_cols)
