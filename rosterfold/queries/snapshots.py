"""Queries on the quarterly snapshots: quality gates, serving and change history."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.functions.dates import timestamp_literal
from rosterfold.functions.nested import alias_columns
from rosterfold.operators import churn, export, history, updates
from rosterfold.operators.skew import lookup_join
from rosterfold.plans import publishing, records
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.schemas import CONTENT_FIELDS, KEY
from rosterfold.session import new_scratch_path

# As-of timestamps for ``read_promoted``: one historical and one current.
SERVING_TIMES = (datetime(2024, 10, 1, tzinfo=timezone.utc), RUN_TIME)


def publish_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write and validate each cataloged snapshot, and return the catalog with gate decisions."""
    dataset = Dataset(spark, folder)
    archive = publishing.SnapshotArchive(spark, new_scratch_path(spark, "archive"))
    catalog = archive.publish(
        dataset.snapshots(), dataset.table("snapshot_catalog"), RUN_TIME
    )
    return catalog.drop("promoted_at", "rolled_back_at", "note")


def read_promoted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows served as of each timestamp in ``SERVING_TIMES``."""
    dataset = Dataset(spark, folder)
    snapshots = dataset.snapshots()
    catalog = dataset.table("snapshot_catalog")
    served_snapshots = (
        publishing.serve(snapshots, catalog, as_of).select(
            timestamp_literal(as_of).alias("as_of"),
            "row_id",
            "snapshot_id",
            KEY,
            *CONTENT_FIELDS,
        )
        for as_of in SERVING_TIMES
    )
    return reduce(DataFrame.unionByName, served_snapshots)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write snapshots partitioned by date and clustered by key, and return partition statistics."""
    dataset = Dataset(spark, folder)
    snapshot_dates = dataset.table("snapshot_catalog").select(
        "snapshot_id", F.col("snapshot_date").alias("merge_date")
    )
    dated_snapshots = lookup_join(
        dataset.snapshots(), snapshot_dates, "snapshot_id", ["row_id"]
    )
    partitioned = records.write_partitioned(
        dated_snapshots, new_scratch_path(spark, "by-date")
    )
    return (
        partitioned.withColumn("file_name", F.input_file_name())
        .groupBy("merge_date")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                people=F.count_distinct(KEY),
                min_key=F.min(KEY),
                max_key=F.max(KEY),
                file_count=F.count_distinct("file_name"),
            )
        )
    )


def snapshot_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the null key, row count, null name and duplicate key checks on each snapshot."""
    return churn.snapshot_quality_gate(Dataset(spark, folder).snapshots())


def volume_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count change between consecutive snapshots, overall and per source."""
    return churn.volume_drift(Dataset(spark, folder).snapshots())


def deletion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each snapshot's deletions by country, source, company and job category."""
    return churn.deletion_profile(Dataset(spark, folder).snapshots())


def triage_snapshot_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each snapshot as stable, a bad export or a legitimate drop in volume."""
    return churn.triage_snapshot_drop(Dataset(spark, folder).snapshots())


def sample_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 20 deleted people per snapshot and source for manual review."""
    return churn.sample_missing_ids(Dataset(spark, folder).snapshots())


def key_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the key overlap between each pair of snapshots."""
    return churn.key_overlap_approx(Dataset(spark, folder).snapshots())


def add_content_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each snapshot row's content and group rows with the same hash."""
    return export.group_by_content_hash(Dataset(spark, folder).snapshots())


def snapshot_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Write a changelog of the people inserted, updated or deleted in each snapshot."""
    snapshots = Dataset(spark, folder).snapshots()
    output_path = new_scratch_path(spark, "changelog")
    return records.append_changelog(snapshots, output_path).drop(*CONTENT_FIELDS)


def replay_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the latest snapshot's people by replaying the changelog on the earliest snapshot."""
    snapshots = Dataset(spark, folder).snapshots()
    earliest_id = snapshots.agg(F.min("snapshot_id")).first()[0]
    baseline = history.dedupe_snapshot_people(
        snapshots.filter(F.col("snapshot_id") == earliest_id)
    )
    return history.replay_changelog(baseline, history.snapshot_changelog(snapshots))


def snapshot_except(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows added or removed in each snapshot, without relying on a key."""
    return history.snapshot_except(Dataset(spark, folder).snapshots())


def carry_forward_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each person was first and last seen, and their number of content versions."""
    dataset = Dataset(spark, folder)
    versions = records.carry_forward_versions(
        dataset.snapshots(),
        dataset.table("snapshot_catalog"),
        new_scratch_path(spark, "versions"),
    )
    return versions.drop("snapshot_id", "content_hash")


def person_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all snapshots into validity ranges over which a person's content is unchanged."""
    return history.person_history(Dataset(spark, folder).snapshots())


def field_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's field-level changes from partial updates, with the source of each."""
    return updates.build_field_change_log(
        Dataset(spark, folder).table("profile_updates")
    )
