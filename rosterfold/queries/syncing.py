"""Queries that sync a serving store with the latest snapshot or a new release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import run_concurrently
from rosterfold.operators import sync
from rosterfold.operators.pushing import PushPolicy, RateLimit
from rosterfold.plans.release import ReleaseManager
from rosterfold.plans.syncing import SyncManager
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.schemas import CONTENT_FIELDS
from rosterfold.session import new_scratch_path
from rosterfold.sources.document_stores import FolderStore
from rosterfold.sources.filesystem import Location


def _load_desired_and_served(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, folder)
    return sync.get_latest_documents(dataset.snapshots()), dataset.table(
        "served_documents"
    )


def _create_seeded_store(served: DataFrame) -> tuple[FolderStore, SyncManager]:
    """Create a folder store and its sync manager, both seeded with the served documents."""
    spark = served.sparkSession
    root = Location(spark, new_scratch_path(spark, "sync")).qualified()
    store = FolderStore(f"{root}/store")
    sync_manager = SyncManager(spark, root)
    run_concurrently(
        spark, lambda: store.fill(served), lambda: sync_manager.start_from(served)
    )
    return store, sync_manager


def sync_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that were never synced or whose content has changed."""
    desired, served = _load_desired_and_served(spark, folder)
    return sync.compute_sync_delta(desired, sync.build_sync_state(served)).drop(
        "content_hash"
    )


def write_sync_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write changed documents as sharded JSON batches and return their batch assignments."""
    desired, served = _load_desired_and_served(spark, folder)
    batches = (
        SyncManager(spark, new_scratch_path(spark, "sync"))
        .start_from(served)
        .export(desired, RUN_TIME)
    )
    return batches.select("doc_id", "action", "shard", "batch_no", "token")


def sync_serving_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sync a store and return each document's sync action and resulting content."""
    desired, served = _load_desired_and_served(spark, folder)
    store, sync_manager = _create_seeded_store(served)
    changes = sync_manager.push(desired, store, RUN_TIME).rows_or_raise()
    documents = store.read(spark, served.schema).join(changes, "doc_id", "full_outer")
    action = F.coalesce("action", F.lit(sync.UNCHANGED)).alias("action")
    return documents.select("doc_id", action, *CONTENT_FIELDS, "last_synced_at")


def sync_remote_store(spark: SparkSession, folder: str) -> DataFrame:
    """Push changes under a rate limit and return the attempt count and any error for each.

    This query uses a shared folder as the store. ``SyncManager.push`` also accepts ``HttpStore``.
    """
    desired, served = _load_desired_and_served(spark, folder)
    store, sync_manager = _create_seeded_store(served)
    results = sync_manager.push(
        desired, store, RUN_TIME, PushPolicy(quota=RateLimit())
    ).rows_with_warnings()
    return results.withColumn(
        "status", F.when(F.isnull("error"), "written").otherwise("failed")
    )


def release_people(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all sources, validate, promote and sync, then return each person's sync state."""
    root = Location(spark, new_scratch_path(spark, "release")).qualified()
    release_manager = ReleaseManager(spark, root)
    gate_result = release_manager.publish(
        Dataset(spark, folder).three_sources(), RUN_TIME
    )
    gate_result.rows_with_warnings()
    if not gate_result.failures:
        release_manager.sync(FolderStore(f"{root}/store"), RUN_TIME).rows_or_raise()
    return release_manager.people(gate_result.figures["release_no"]).select(
        "sync_metadata.*",
        F.lit(not gate_result.failures).alias("is_served"),
        "identity.full_name",
        "derived_fields.primary_portfolio",
        "provenance.source_systems",
        "provenance.record_version",
    )
