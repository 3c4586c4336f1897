"""Tests that table writes are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterfold.commands.tables import compact
from rosterfold.execution import create_local_df, materialize, materialized
from rosterfold.session import get_shared_folder
from rosterfold.sources import keyed
from rosterfold.sources.filesystem import Location
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import Table, publish_atomically
from tests.support import get_executed_plan, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, n int")


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Table(spark, tmp_path).replace(pairs(("a", 1)))
    failing_df = spark.range(100).select(
        F.assert_true(F.col("id") < 99).cast("string"), "id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == [("a", 1)]


def test_reads_have_snapshot_isolation(spark, tmp_path, pairs):
    table = Table(spark, tmp_path).replace(pairs(("a", 1)))
    original_df = table.read()
    table.replace(original_df.withColumn("n", F.col("n") + 1))
    assert collect_tuples(original_df) == [("a", 1)]
    assert collect_tuples(table.read()) == [("a", 2)]


def test_write_with_last_committed_token_is_skipped(spark, tmp_path, pairs):
    table = Table(spark, tmp_path)
    for token in ("one", "one", "two", "two"):
        table.append(pairs((token, 0)), token)
    folders_before = table.folders()
    assert compact(spark, tmp_path).figures == {
        "unused_folders": sorted(folders_before)
    }
    assert len(table.folders()) == 1 and all(
        Path(folder).exists() for folder in folders_before
    )
    table.append(pairs(("two", 0)), "two")
    assert collect_tuples(table.read()) == [("one", 0), ("two", 0)]


@pytest.mark.parametrize("bucket_bytes", [100, 10**9])
def test_upsert_replaces_or_deletes_all_rows_for_matching_keys(
    spark, tmp_path, pairs, monkeypatch, as_if_large, bucket_bytes
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", bucket_bytes)
    table = KeyedTable(spark, tmp_path, "key")
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(pairs(("a", 3), ("d", 3), ("d", 4)))
    table.upsert(pairs(("b", 0), ("d", 0), ("a", 5)), delete_if=F.col("n") == 0)
    table.upsert(pairs(("b", 6)), token="last").upsert(pairs(("b", 7)), token="last")
    table.upsert(pairs())
    assert collect_tuples(table.read()) == [(None, 1), ("a", 5), ("b", 6), ("c", 1)]
    plan = get_executed_plan(Table(spark, tmp_path).read())
    assert "Exchange" not in plan and "Join" not in plan


def test_small_upsert_and_key_lookup_prune_unrelated_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 50_000)
    table = KeyedTable(spark, tmp_path, "id")
    table.fill(spark.range(100_000).withColumn("value", F.xxhash64("id")))
    folders_before = table.folders()
    table.upsert(spark.range(2).withColumn("value", F.col("id")))
    assert (
        len(folders_before) >= 16 and len({*folders_before} - {*table.folders()}) <= 2
    )

    matched_df = table.read_keys(materialize(spark.range(2)))
    assert (
        collect_tuples(matched_df) == [(0, 0), (1, 1)]
        and table.read().count() == 100_000
    )
    assert sum("bucket_of" in file for file in matched_df.inputFiles()) <= 2


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path, monkeypatch, shuffled):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(keyed, "SMALLEST_FILE_BYTES", 1)
    table = KeyedTable(spark, tmp_path, "id")
    table.fill(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    assert len(table.folders()) > 1
    deleted_keys_df = materialize(spark.range(100))
    table.replace(table.draft_upsert(table.read().limit(0), deleted_keys_df))
    assert "value" not in shuffled
    assert table.read().count() == 19_900 and table.read_keys(deleted_keys_df).isEmpty()


def test_large_upsert_writes_buckets_without_shuffling_values(
    spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(keyed, "SMALLEST_FILE_BYTES", 1)
    table = KeyedTable(spark, tmp_path, "id")
    table.fill(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    table.upsert(spark.range(10_000, 30_000).withColumn("value", -F.col("id")))
    assert len(table.folders()) > 1 and "value" not in shuffled
    matched_df = table.read_keys(materialize(spark.range(19_999, 20_001)))
    assert collect_tuples(matched_df) == [(19_999, -19_999), (20_000, -20_000)]
    assert table.read().count() == 30_000


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, tmp_path, pairs
):
    table = Table(spark, tmp_path, partition_by="key")
    files_before = (
        table.replace_partitions(pairs(("a/b", 1), ("007", 1), (None, 1)))
        .read()
        .inputFiles()
    )
    files_after = table.replace_partitions(pairs(("007", 2))).read().inputFiles()
    assert len(set(files_before) & set(files_after)) == 2
    assert collect_tuples(Table(spark, tmp_path).read()) == [
        (None, 1),
        ("007", 2),
        ("a/b", 1),
    ]


def test_draft_is_not_visible_until_a_partition_is_committed(spark, tmp_path, pairs):
    table = Table(spark, tmp_path)
    draft = table.draft(pairs(("good", 1), ("bad", 2)), split_by="key")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_tuples(table.replace(draft.part("good", ["n"])).read()) == [(1,)]
    assert collect_tuples(table.replace(draft.part("absent", ["n"])).read()) == []


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_multi_table_publish_is_atomic(spark, tmp_path, stop_after, commits):
    tables = [Table(spark, tmp_path / name) for name in ("known", "new")]
    tables[0].replace(spark.range(1))

    def publish(num_rows):
        publish_atomically(
            {table: table.draft(spark.range(num_rows)) for table in tables}
        )

    with stop_after(commits):
        publish(2)
    assert (tables[0].read().count(), tables[1].exists()) == (1, False)
    publish(3)
    with stop_after(commits):
        publish(4)
    assert [table.read().count() for table in tables] == [3, 3]


def test_write_overwrites_file_when_filesystem_rename_fails(spark, tmp_path):
    file = Location(spark, str(tmp_path / "pointer"))
    file.write(b"first")
    filesystem = file._system
    file._system = SimpleNamespace(
        create=filesystem.create, getConf=filesystem.getConf, rename=lambda *_: False
    )
    file.write(b"second")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["second"]


def test_materialized_data_is_written_to_checkpoint_dir(spark, pairs):
    [file] = materialize(pairs(("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    with materialized(pairs(("a", 1))) as materialized_df:
        file = Location(spark, materialized_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
