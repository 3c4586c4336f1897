"""Commands to sync changed documents to a serving store."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import quality
from rosterfold.operators.pushing import PushPolicy, RateLimit
from rosterfold.plans import release as releasing
from rosterfold.plans.build import STAGED_1, STAGED_2
from rosterfold.plans.canonical_sync import CanonicalSync
from rosterfold.plans.outcome import Outcome
from rosterfold.plans.release import ReleaseManager
from rosterfold.plans.syncing import SyncManager, build_performance_report
from rosterfold.schemas import KEY
from rosterfold.sources.document_stores import DocumentStore, FolderStore, HttpStore
from rosterfold.sources.files import read_files, with_delivery
from rosterfold.sources.filesystem import Location
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import read_stored


def _read_unique_rows(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    df = read_stored(spark, path)
    if not quality.count_duplicate_keys(df, key).isEmpty():
        raise SystemExit(
            f"{path} repeats some {key}; use the output of `merge`, which does not"
        )
    return df


def _open_document_store(spark: SparkSession, folder_or_url: str) -> DocumentStore:
    if folder_or_url.startswith(("http://", "https://")):
        return HttpStore(folder_or_url)
    return FolderStore(Location(spark, folder_or_url).qualified())


def sync(
    spark: SparkSession,
    documents: str,
    folder_or_url: str,
    bookkeeping: str,
    *,
    run_time: datetime,
    workers: int | None = None,
    start_rate: float = RateLimit.start,
    rate_limit: float = RateLimit.limit,
) -> Outcome:
    """Push changed documents to a store and show failed writes. Rates are in writes per second."""
    target_store = _open_document_store(spark, folder_or_url)
    policy = PushPolicy(workers, RateLimit(start_rate, rate_limit))
    documents_df = _read_unique_rows(spark, documents)
    start_time = time.monotonic()
    result = SyncManager(spark, bookkeeping).push(
        documents_df, target_store, run_time, policy
    )
    metrics = result.figures | build_performance_report(
        result.rows, time.monotonic() - start_time
    )
    return Outcome(result.rows.dropna(subset="error"), metrics, result.failures)


def sync_canonical(
    spark: SparkSession,
    canonical: str,
    folder_or_url: str,
    bookkeeping: str,
    *,
    run_time: datetime,
) -> Outcome:
    """Push documents whose sync_hash changed and record their sync state in the canonical table."""
    _read_unique_rows(spark, canonical, KEY)
    canonical_sync = CanonicalSync(KeyedTable(spark, canonical, KEY), bookkeeping)
    result = canonical_sync.run(
        _open_document_store(spark, folder_or_url),
        run_time,
        PushPolicy(quota=RateLimit()),
    )
    return Outcome(result.rows.dropna(subset="error"), result.figures, result.failures)


def export_batches(
    spark: SparkSession, documents: str, bookkeeping: str, *, run_time: datetime
) -> DataFrame:
    """Export new and changed documents as sharded JSON batches for bulk loading into a store."""
    batches_df = SyncManager(spark, bookkeeping).export(
        _read_unique_rows(spark, documents), run_time
    )
    return batches_df.groupBy("action").count()


def release(
    spark: SparkSession,
    releases: str,
    folder_or_url: str,
    staged: list[str],
    *,
    run_time: datetime,
    allow_resize: bool,
) -> Outcome:
    """Merge the staging tables of sources 1, 2, ..., then publish and sync the result if valid."""
    sources = {
        f"source_{n}": read_stored(spark, path) for n, path in enumerate(staged, 1)
    }
    manager = ReleaseManager(spark, releases)
    publish_result = manager.publish(sources, run_time, allow_resize=allow_resize)
    if publish_result.failures:
        return publish_result
    sync_result = manager.sync(
        _open_document_store(spark, folder_or_url),
        run_time,
        PushPolicy(quota=RateLimit()),
    )
    return Outcome(
        publish_result.rows,
        publish_result.figures | sync_result.figures,
        sync_result.failures,
    )


def release_deliveries(
    spark: SparkSession,
    releases: str,
    folder_or_url: str,
    build: str,
    deliveries_folder: str,
    *,
    run_time: datetime,
) -> Outcome:
    """Release a build's staging tables, then each dated delivery with no release decision yet."""
    staged_dfs = (
        read_stored(spark, f"{build}/{name}") for name in (STAGED_1, STAGED_2)
    )
    files_df = with_delivery(read_files(spark, deliveries_folder))
    manager = ReleaseManager(spark, releases)
    target_store = _open_document_store(spark, folder_or_url)
    policy = PushPolicy(quota=RateLimit())
    return releasing.release_deliveries(
        manager, *staged_dfs, files_df, target_store, run_time, policy
    )


def withdraw(
    spark: SparkSession, releases: str, folder_or_url: str, *, run_time: datetime
) -> Outcome:
    """Roll back to the previous release and sync it to the store."""
    manager = ReleaseManager(spark, releases)
    log_df = manager.roll_back(run_time)
    sync_result = manager.sync(
        _open_document_store(spark, folder_or_url),
        run_time,
        PushPolicy(quota=RateLimit()),
    )
    return Outcome(log_df, sync_result.figures, sync_result.failures)
