"""Tests for syncing under throttling, rejections and failures, using fake document stores."""

import io
import urllib.error
import urllib.request
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df
from rosterfold.operators import pushing, sync
from rosterfold.operators.pushing import PushPolicy, RateLimit, BatchSender
from rosterfold.plans.syncing import SyncManager, build_performance_report
from rosterfold.queries import syncing as queries
from rosterfold.queries.dataset import RUN_TIME
from rosterfold.sources.document_stores import (
    BatchRejected,
    FolderStore,
    HttpStore,
    StoreUnavailable,
)
from tests.support import assert_same_rows, get_shuffled_columns, collect_tuples

NO_BACKOFF_POLICY = PushPolicy(workers=2, attempts=3, first_backoff_seconds=0)


def documents(spark, **names_by_id):
    return create_local_df(spark, names_by_id.items(), "doc_id string, name string")


def make_documents_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("string(id) doc_id", "'Ada' name")


def make_changes_df(spark, num_rows, changed_id=None):
    content_hash = (
        F.when(F.col("doc_id") == changed_id, "new")
        .otherwise("old")
        .alias("content_hash")
    )
    return make_documents_df(spark, num_rows).select(
        "doc_id", F.lit("insert").alias("action"), content_hash
    )


def test_batches_are_full_balanced_and_independent_of_row_order(spark):
    batches_df = sync.assign_batches(make_changes_df(spark, 12_000), size=50)
    batch_sizes = Counter(collect_tuples(batches_df, "shard", "batch_no", "token"))
    shard_sizes = Counter(shard for (shard,) in collect_tuples(batches_df, "shard"))
    assert set(shard_sizes) == set(range(100)) and max(shard_sizes.values()) < 240
    assert (
        len({token for _, _, token in batch_sizes})
        == len({key[:2] for key in batch_sizes})
        == len(batch_sizes)
    )
    for (shard, batch_no, _), size in batch_sizes.items():
        assert size == min(50, shard_sizes[shard] - 50 * (batch_no - 1))
    assert_same_rows(
        sync.assign_batches(make_changes_df(spark, 12_000).repartition(5), size=50),
        batches_df,
    )


def test_content_change_affects_only_its_batch_token(spark):
    tokens_before, tokens_after = (
        set(
            collect_tuples(
                sync.assign_batches(
                    make_changes_df(spark, 300, changed_id), shards=2, size=50
                ),
                "token",
            )
        )
        for changed_id in (None, "7")
    )
    assert len(tokens_before - tokens_after) == len(tokens_after - tokens_before) == 1


def test_batch_size_limit_holds_for_duplicate_and_null_ids(spark):
    duplicated_id = F.nullif(F.col("doc_id").cast("int") % 3, F.lit(0)).cast("string")
    changes_df = make_changes_df(spark, 23).withColumn("doc_id", duplicated_id)
    batch_sizes = Counter(
        collect_tuples(sync.assign_batches(changes_df, shards=1, size=5), "batch_no")
    )
    assert batch_sizes == {(1,): 5, (2,): 5, (3,): 5, (4,): 5, (5,): 3}


def test_push_shuffles_payload_only_once(spark, tmp_path, shuffled):
    store = FolderStore(f"{tmp_path}/store")
    source_df = documents(spark, a="Ada", b="Bo")
    SyncManager(spark, tmp_path).push(
        source_df, store, RUN_TIME, NO_BACKOFF_POLICY
    ).rows_or_raise()
    assert (shuffled.count("name"), shuffled.count("json")) == (0, 1)
    assert_same_rows(store.read(spark, source_df.schema), source_df)


@pytest.mark.usefixtures("as_if_large")
def test_initial_sync_computes_changeset_without_shuffle(spark):
    source_df = documents(spark, a="Ada", b="Bo").withColumn("digest", F.md5("name"))
    empty_state_df = sync.build_sync_state(
        source_df.withColumn("last_synced_at", F.current_timestamp())
    ).limit(0)
    changes_df = sync.compute_changeset(source_df, empty_state_df, "digest")
    assert get_shuffled_columns(changes_df) == []
    assert collect_tuples(changes_df, "name", "action") == [
        ("Ada", "insert"),
        ("Bo", "insert"),
    ]
    assert collect_tuples(changes_df, "content_hash") == collect_tuples(
        source_df, "digest"
    )


def test_exported_batches_match_sync_delta(spark, awkward_folder):
    exported_df = queries.write_sync_batches(spark, awkward_folder)
    delta_df = queries.sync_delta(spark, awkward_folder)
    assert collect_tuples(exported_df, "doc_id", "action") == collect_tuples(
        delta_df, "doc_id", "action"
    )


def test_interrupted_export_resumes_without_duplicates(spark, tmp_path, stop_after):
    manager = SyncManager(spark, tmp_path)
    source_df = documents(spark, a="Ada", b=None)
    with stop_after(2):
        manager.export(source_df, RUN_TIME)
    assert manager.state.read().isEmpty()
    assert manager.export(source_df, RUN_TIME).isEmpty()

    batches = (path.read_text() for path in tmp_path.rglob("shard=*/*.json"))
    lines = [line for batch in batches for line in batch.splitlines()]
    assert len(lines) == manager.state.read().count() == 2
    assert any('"name":null' in line for line in lines)


def test_store_stays_in_sync_across_changes_and_reverts(spark, tmp_path):
    manager = SyncManager(spark, tmp_path)
    store = FolderStore(f"{tmp_path}/store")
    original_df = documents(spark, a="Ada", b="", c="Cy")
    updated_df = documents(spark, a="Ada", b=None, d="Di")
    for source_df, expected_writes in (
        (original_df, 3),
        (updated_df, 3),
        (original_df, 3),
        (updated_df, 3),
        (updated_df, 0),
    ):
        result = manager.push(source_df, store, RUN_TIME, NO_BACKOFF_POLICY)
        assert result.figures == {"written": expected_writes, "failed": 0}
        assert_same_rows(store.read(spark, source_df.schema), source_df)


def test_failed_batch_is_retried_without_blocking_other_batches(spark, tmp_path):
    backing_store = FolderStore(f"{tmp_path}/store")

    class FlakyStore:
        def __init__(self):
            self.seen = set()

        def write(self, token, batch):
            is_first_attempt = token not in self.seen
            self.seen.add(token)
            if is_first_attempt or "Unlucky" in batch[0]:
                raise StoreUnavailable("busy")
            backing_store.write(token, batch)

    manager = SyncManager(spark, tmp_path)
    source_df = documents(spark, a="Ada", b="Unlucky")
    result = manager.push(source_df, FlakyStore(), RUN_TIME, NO_BACKOFF_POLICY)
    assert collect_tuples(result.rows, "doc_id", "attempts", "error") == [
        ("a", 2, None),
        ("b", 3, "unavailable: busy"),
    ]
    assert result.failures
    expected_report = {
        "batches": 2,
        "retried_batches": 2,
        "seconds": 4,
        "changes_per_second": 0.5,
    }
    assert build_performance_report(result.rows, 4) == expected_report
    assert collect_tuples(
        manager.state.read().dropna(), "doc_id", "last_synced_at"
    ) == [("a", RUN_TIME)]
    assert collect_tuples(
        manager.push(source_df, backing_store, RUN_TIME, NO_BACKOFF_POLICY).rows,
        "doc_id",
    ) == [("b",)]


def test_unacknowledged_writes_are_reconciled_on_next_push(spark, tmp_path):
    backing_store = FolderStore(f"{tmp_path}/store")

    class TimeoutAfterWriteStore:
        def write(self, token, batch):
            backing_store.write(token, batch)
            raise StoreUnavailable("timed out")

    manager = SyncManager(spark, tmp_path)
    original_df = documents(spark, a="Ada", b="Bo")
    manager.push(original_df, backing_store, RUN_TIME, NO_BACKOFF_POLICY)
    manager.push(
        documents(spark, a="Changed", c="Cy"),
        TimeoutAfterWriteStore(),
        RUN_TIME,
        NO_BACKOFF_POLICY,
    )
    manager.push(original_df, backing_store, RUN_TIME, NO_BACKOFF_POLICY)
    assert_same_rows(backing_store.read(spark, original_df.schema), original_df)


def test_interrupted_push_resumes_with_pending_batches(spark, tmp_path, stop_after):
    manager = SyncManager(spark, tmp_path)
    source_df = make_documents_df(spark, 40)
    store_before = FolderStore(f"{tmp_path}/before")
    store_after = FolderStore(f"{tmp_path}/after")
    # Allow four commits: the state, the batches, the empty receipts, then one wave's receipts.
    with stop_after(4):
        manager.push(source_df, store_before, RUN_TIME, NO_BACKOFF_POLICY, wave_size=10)
    assert manager.state.read().isEmpty()
    manager.push(source_df, store_after, RUN_TIME, NO_BACKOFF_POLICY, wave_size=10)

    sent_before, sent_after = (
        store.read(spark, source_df.schema) for store in (store_before, store_after)
    )
    assert 0 < sent_before.count() < 40 and 0 < sent_after.count() < 40
    assert_same_rows(sent_before.union(sent_after).distinct(), source_df)
    assert manager.state.read().count() == 40


def test_task_retry_after_send_writes_no_duplicates(spark, tmp_path):
    backing_store = FolderStore(f"{tmp_path}/store")

    class FailFirstAttemptStore:
        def write(self, token, batch):
            backing_store.write(token, batch)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")

    source_df = make_documents_df(spark, 40)
    result = SyncManager(spark, tmp_path).push(
        source_df, FailFirstAttemptStore(), RUN_TIME, NO_BACKOFF_POLICY
    )
    assert result.figures == {"written": 40, "failed": 0}
    assert spark.read.text(backing_store.folder).count() == 40


def test_folder_store_ignores_duplicate_idempotency_token(tmp_path):
    FolderStore(str(tmp_path)).write("t", ["1"])
    FolderStore(tmp_path.as_uri()).write("t", ["2"])
    assert list(map(Path.read_text, tmp_path.iterdir())) == ["1\n"]


@pytest.fixture
def clock(monkeypatch):
    """Install a fake clock that advances only on sleep, and return the list of sleep durations."""
    delays = []
    monkeypatch.setattr(
        pushing, "time", SimpleNamespace(time=lambda: sum(delays), sleep=delays.append)
    )
    return delays


def make_batch(*doc_ids):
    return [{"doc_id": doc_id, "json": doc_id} for doc_id in doc_ids]


def test_rejected_document_does_not_fail_rest_of_batch(clock):
    written = {}

    def write(token, batch):
        if "bad" in batch:
            raise BatchRejected("too large")
        written[token] = batch

    sender = BatchSender(
        SimpleNamespace(write=write), PushPolicy(), share=1, started_at=0
    )
    receipts = sender.deliver("t", make_batch("a", "b", "bad", "c", "d"))
    assert [r["doc_id"] for r in receipts if r["error"]] == ["bad"]
    assert sorted(payload for batch in written.values() for payload in batch) == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_retries_back_off_exponentially(clock):
    def write(token, batch):
        raise StoreUnavailable

    policy = PushPolicy(attempts=4, first_backoff_seconds=2)
    BatchSender(SimpleNamespace(write=write), policy, share=1, started_at=0).deliver(
        "t", make_batch("a")
    )
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(clock, (2, 4, 8), strict=True)
    )


def test_worker_respects_its_share_of_rate_limit_during_ramp_up(clock):
    policy = PushPolicy(quota=RateLimit(start=4, limit=8, step_seconds=6))
    sender = BatchSender(
        SimpleNamespace(write=lambda *_: None), policy, share=0.5, started_at=0
    )
    for _ in range(8):
        sender.deliver("t", make_batch(*"abcdef"))
    assert clock == [0, 3, 3, 2, 2, 2, 1.5, 1.5]
    assert policy.quota.rate(1e12) == 8


@pytest.mark.parametrize(
    ("status", "raised"),
    [
        (429, StoreUnavailable),
        (503, StoreUnavailable),
        (413, BatchRejected),
        (401, urllib.error.HTTPError),
    ],
)
def test_http_store_maps_status_codes_to_exceptions(monkeypatch, status, raised):
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "no", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(raised):
        HttpStore("https://store.example/bulk").write("t", ["{}"])


def test_http_store_sends_token_as_idempotency_key(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    HttpStore("https://store.example/bulk").write("t", ["{}", "{}"])
    assert (sent_requests[0].data, sent_requests[0].get_header("Idempotency-key")) == (
        b"{}\n{}\n",
        '"t"',
    )
