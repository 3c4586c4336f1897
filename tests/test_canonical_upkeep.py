"""Tests for applying deliveries to the canonical table: partition layout, syncs and releases."""

import json
from datetime import date
from itertools import groupby, pairwise
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest

from rosterfold.operators.export import build_serving_documents
from rosterfold.operators.gates import IDENTITY_RULES
from rosterfold.operators.pushing import PushPolicy
from rosterfold.plans.canonical_sync import CanonicalSync
from rosterfold.plans.partitioned import PartitionedPeopleTable
from rosterfold.plans.refresh import merge_people
from rosterfold.plans.release import ReleaseManager
from rosterfold.queries import canonical, deliveries
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.sources.document_stores import FolderStore
from rosterfold.sources.keyed import KeyedTable
from tests.support import (
    make_json_rows,
    get_executed_plan,
    rows,
    run_sql_file,
    collect_tuples,
    utc,
    write_rows,
)

NOON_TIMESTAMPS = [utc(2026, 2, day, 12) for day in range(5, 10)]


def person(key, name="Some Name", **fields):
    return {"linkedin_id": key, "name": name, **fields}


def file(day, content, name="1.json", **overrides):
    text = content if isinstance(content, str) else json.dumps(content)
    metadata = {
        "delivery_date": date(2026, 1, day),
        "file_name": name,
        "modified_at": NOON_TIMESTAMPS[0],
    }
    return metadata | {"file_path": f"{day}/{name}", "file_text": text} | overrides


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes source 2 records and files, plus an empty source 1, to a folder."""

    def write_tables(records, files=()):
        rows_by_table = dict(
            raw_source_1=[], raw_source_2=make_json_rows(*records), source_2_files=files
        )
        for name, table_rows in rows_by_table.items():
            write_rows(tmp_path / "tables" / f"{name}.parquet", name, list(table_rows))
        return str(tmp_path / "tables")

    return write_tables


def merged(spark, folder):
    dataset = Dataset(spark, folder)
    return merge_people(dataset.staged_1(), dataset.staged_2(), RUN_TIME)


def test_records_move_to_partition_of_latest_delivery(
    spark, tmp_path, tables, stop_after
):
    files = [
        file(
            1,
            [
                person("back", "Other"),
                person("same"),
                person("new"),
                person("", "Lost"),
            ],
        ),
        file(1, [person("", "Last")], "2.json"),
        file(2, '[{"linkedin_id": "idle", "name": "Cut Off"'),
        file(3, [person("back"), person("new", country_code="XA")]),
    ]
    folder = tables(map(person, ["", "back", "idle", "same"]), files)
    path = f"{tmp_path}/people"
    with stop_after(1):
        canonical.maintain_partitioned_canonical(spark, folder, path)
    assert (
        collect_tuples(PartitionedPeopleTable(spark, path).read(), "merge_date")
        == [(NOON_TIMESTAMPS[0].date(),)] * 4
    )
    with stop_after(1):
        canonical.maintain_partitioned_canonical(spark, folder, path)
    first_partition_files = [
        f
        for f in PartitionedPeopleTable(spark, path).read().inputFiles()
        if "02-05/" in f
    ]

    result_df = canonical.maintain_partitioned_canonical(spark, folder, path)
    assert collect_tuples(result_df.drop("sync_hash", "data_file")) == [
        ("", NOON_TIMESTAMPS[0], NOON_TIMESTAMPS[1], 2, NOON_TIMESTAMPS[1].date()),
        ("back", NOON_TIMESTAMPS[0], NOON_TIMESTAMPS[3], 3, NOON_TIMESTAMPS[3].date()),
        ("idle", NOON_TIMESTAMPS[0], NOON_TIMESTAMPS[0], 1, NOON_TIMESTAMPS[0].date()),
        ("new", NOON_TIMESTAMPS[1], NOON_TIMESTAMPS[3], 1, NOON_TIMESTAMPS[3].date()),
        ("same", NOON_TIMESTAMPS[0], NOON_TIMESTAMPS[1], 1, NOON_TIMESTAMPS[1].date()),
    ]
    assert first_partition_files and set(first_partition_files) < set(
        result_df.inputFiles()
    )
    assert collect_tuples(
        canonical.maintain_partitioned_canonical(spark, folder, path)
    ) == collect_tuples(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_partition_files_are_sorted_with_disjoint_key_ranges(
    spark, tmp_path, awkward_folder, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = canonical.maintain_partitioned_canonical(
        spark, awkward_folder, str(tmp_path)
    )
    key_locations = collect_tuples(result_df, "merge_date", "data_file", "linkedin_id")
    assert len({key for *_, key in key_locations}) == len(key_locations)
    key_ranges = []
    for (merge_date, uri), file_rows in groupby(key_locations, lambda row: row[:2]):
        keys = [key for *_, key in file_rows]
        assert (
            pq.ParquetFile(unquote(urlsplit(uri).path))
            .read()["linkedin_id"]
            .to_pylist()
            == keys
        )
        key_ranges.append(((merge_date, keys[0]), (merge_date, keys[-1])))
    assert len(key_ranges) > 8 and all(
        a[1] < b[0] for a, b in pairwise(sorted(key_ranges))
    )

    lookup_df = PartitionedPeopleTable(spark, tmp_path).find(key_locations[-1][2])
    assert lookup_df.count() == 1 and "EqualTo(linkedin_id," in get_executed_plan(
        lookup_df
    )


def test_partition_rewrite_preserves_file_key_ranges(spark, tmp_path, tables, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [f"{n:02d}" for n in range(80)]
    moved_keys = {*keys[:30], *keys[::7]}
    folder = tables(map(person, keys), [file(1, [person(key) for key in moved_keys])])
    dataset = Dataset(spark, folder)
    people_table = PartitionedPeopleTable(spark, tmp_path / "people")

    def read_first_partition_keys():
        uris = (uri for uri in people_table.read().inputFiles() if "02-05/" in uri)
        arrow_tables = (
            pq.ParquetFile(unquote(urlsplit(uri).path)).read() for uri in uris
        )
        return sorted(
            arrow_table["linkedin_id"].to_pylist() for arrow_table in arrow_tables
        )

    people_table.replace(merged(spark, folder))
    remaining_keys = [
        [key for key in file_keys if key not in moved_keys]
        for file_keys in read_first_partition_keys()
    ]
    # The session's scan and shuffle partitioning settings must not affect the result or be modified.
    set_conf("spark.sql.files.openCostInBytes", "0")
    set_conf("spark.sql.shuffle.partitions", "3")
    people_table.apply_delivery(
        dataset.files(), dataset.staged_1(), RUN_TIME, NOON_TIMESTAMPS[1]
    )
    assert len(remaining_keys) == 8 and read_first_partition_keys() == [
        file_keys for file_keys in remaining_keys if file_keys
    ]
    assert collect_tuples(people_table.read(), "linkedin_id") == [
        (key,) for key in keys
    ]
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "0"


def test_document_is_rewritten_only_when_sync_hash_changes(spark, tables):
    initial_records = [person(""), person("idle"), person("moved", country_code="XA")]
    files = [
        file(1, [person("idle", "Too Old")]),
        file(
            2,
            [person("", "Renamed"), person("moved", country_code="XB"), person("new")],
        ),
    ]
    result_df = canonical.sync_canonical_export(spark, tables(initial_records, files))
    assert collect_tuples(
        result_df, "doc_id", "full_name", "location_country_code", "action"
    ) == [
        ("", "Renamed", None, "update"),
        ("idle", "Some Name", None, "unchanged"),
        ("moved", "Some Name", "XA", "unchanged"),
        ("new", "Some Name", None, "insert"),
    ]
    for row in rows(result_df):
        assert (
            row["recorded_hash"] == row["sync_hash"]
            and row["last_modified_at"] == NOON_TIMESTAMPS[0]
        )
        assert row["last_synced_at"] == NOON_TIMESTAMPS[row["action"] != "unchanged"]


def test_unchanged_store_documents_match_export(spark, sample_folder):
    exported_documents = run_sql_file(sample_folder, "export_serving_view")
    exported_values = {repr(list(document.values())) for document in exported_documents}
    stored_rows = rows(canonical.sync_canonical_export(spark, sample_folder))
    assert {row["action"] for row in stored_rows} == {"insert", "update", "unchanged"}
    existing_ids = {row["doc_id"] for row in stored_rows if row["action"] != "insert"}
    assert existing_ids == {document["doc_id"] for document in exported_documents}
    unchanged_rows = [row for row in stored_rows if row["action"] == "unchanged"]
    assert all(
        repr(list(row.values())[:23]) in exported_values for row in unchanged_rows
    )


@pytest.mark.parametrize("commits", [3, 4, 5])
def test_interrupted_sync_records_each_write_once(
    spark, tmp_path, tables, stop_after, commits
):
    people_table = KeyedTable(spark, tmp_path / "people", "linkedin_id")
    people_table.fill(merged(spark, tables([person("a"), person("b")])))
    sync = CanonicalSync(people_table, tmp_path)
    store = FolderStore(f"{tmp_path}/store")
    with stop_after(commits):
        sync.run(store, NOON_TIMESTAMPS[0])
    sync.run(store, NOON_TIMESTAMPS[0])
    metrics = sync.run(store, NOON_TIMESTAMPS[1]).figures
    assert (metrics["written"], metrics["skipped"]) == (0, 2)
    assert collect_tuples(spark.read.json(store.folder), "doc_id") == [("a",), ("b",)]
    assert (
        collect_tuples(people_table.read(), "sync_metadata.last_synced_at")
        == [(NOON_TIMESTAMPS[0],)] * 2
    )


def test_failed_write_does_not_update_sync_metadata(spark, tmp_path, tables):
    people_table = KeyedTable(spark, tmp_path / "people", "linkedin_id")
    sync = CanonicalSync(
        people_table.fill(merged(spark, tables([person("a")]))), tmp_path
    )
    (tmp_path / "no-folder").touch()
    assert sync.run(
        FolderStore(f"{tmp_path}/no-folder"), NOON_TIMESTAMPS[0], PushPolicy(attempts=1)
    ).failures
    assert collect_tuples(people_table.read(), "sync_metadata.*") == [("a", None, None)]
    retry_df = sync.run(
        FolderStore(f"{tmp_path}/store"), NOON_TIMESTAMPS[1]
    ).rows_or_raise()
    assert collect_tuples(retry_df, "doc_id", "action") == [("a", "insert")]


@pytest.mark.usefixtures("as_if_large")
def test_large_sync_updates_metadata_without_shuffling_records(
    spark, tmp_path, tables, shuffled
):
    people_table = KeyedTable(spark, tmp_path / "people", "linkedin_id")
    sync = CanonicalSync(people_table, tmp_path)
    store = FolderStore(f"{tmp_path}/store")
    for key, now in zip("ab", NOON_TIMESTAMPS):
        people_table.upsert(merged(spark, tables([person(key)])))
        shuffled.clear()
        sync.run(store, now).rows_or_raise()
        assert "experience" not in shuffled
    documents_df = store.read(
        spark, build_serving_documents(people_table.read()).schema
    )
    (_, hash_a), (_, hash_b) = collect_tuples(documents_df, "doc_id", "sync_hash")
    sync_metadata = collect_tuples(people_table.read(), "sync_metadata.*")
    assert sync_metadata == [
        ("a", NOON_TIMESTAMPS[0], hash_a),
        ("b", NOON_TIMESTAMPS[1], hash_b),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_record_updated_during_interrupted_sync_is_synced(
    spark, tmp_path, tables, stop_after
):
    people_table = KeyedTable(spark, tmp_path / "people", "linkedin_id")
    people_table.fill(merged(spark, tables([person("a")])))
    sync = CanonicalSync(people_table, tmp_path)
    store = FolderStore(f"{tmp_path}/store")
    with stop_after(4):
        sync.run(store, NOON_TIMESTAMPS[0])
    people_table.upsert(merged(spark, tables([person("a", "Renamed")])))
    assert collect_tuples(
        sync.run(store, NOON_TIMESTAMPS[1]).rows_or_raise(), "action"
    ) == [("update",)]
    documents_df = build_serving_documents(people_table.read())
    assert collect_tuples(store.read(spark, documents_df.schema), "full_name") == [
        ("Renamed",)
    ]


def test_each_release_step_is_gated_synced_and_logged_once(
    spark, tmp_path, tables, stop_after
):
    files = [
        file(1, [person("0", "Renamed"), person("a tenth more")]),
        file(2, [person("1", "Beside A Bad File")]),
        file(2, "cut off", "2.json"),
        file(3, [person("too"), person("many")]),
        file(4, [person("2", None)]),
    ]
    folder = tables([person(str(n)) for n in range(10)], files)
    root = f"{tmp_path}/releases"
    for commits in (4, 5, 8):
        with stop_after(commits):
            canonical.release_canonical(spark, folder, root)
    steps = collect_tuples(canonical.release_canonical(spark, folder, root))
    assert steps == [
        (0, None, 10, 0, "promoted", 0, 10, 0, 0),
        (1, date(2026, 1, 1), 11, 0, "promoted", 1, 1, 1, 0),
        (2, date(2026, 1, 2), 11, 0, "failed", 1, 0, 0, 0),
        (3, date(2026, 1, 3), 13, 0, "pending", 1, 0, 0, 0),
        (4, date(2026, 1, 4), 11, 1, "failed", 1, 0, 0, 0),
        (5, None, None, None, "rollback", 0, 0, 1, 1),
    ]
    assert collect_tuples(canonical.release_canonical(spark, folder, root)) == steps
    assert spark.read.text(f"{root}/store").count() == 14
    serving_df = ReleaseManager(spark, root).documents()
    assert collect_tuples(
        FolderStore(f"{root}/store").read(spark, serving_df.schema)
    ) == collect_tuples(serving_df)


def test_delivery_can_repair_failed_initial_build(spark, tables):
    folder = tables([person("a", None)], [file(1, [person("a"), person("b")])])
    assert collect_tuples(canonical.release_canonical(spark, folder)) == [
        (0, None, 1, 1, "failed", None, 0, 0, 0),
        (1, date(2026, 1, 1), 2, 0, "promoted", 1, 2, 0, 0),
        (2, None, None, None, "rollback", 1, 0, 0, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_hash_based_release_sync_records_each_write(spark, tmp_path, tables):
    manager = ReleaseManager(spark, tmp_path, "sync_hash")
    store = FolderStore(f"{tmp_path}/store")
    for name, now in zip(("Some Name", "Renamed"), NOON_TIMESTAMPS):
        people_df = merged(spark, tables([person("a"), person("b", name)]))
        manager.submit(people_df, IDENTITY_RULES, now).rows_or_raise()
        manager.sync(store, now).rows_or_raise()
    (_, hash_a), (_, hash_b) = collect_tuples(
        manager.documents(), "doc_id", "sync_hash"
    )
    sync_metadata = collect_tuples(manager.people(), "sync_metadata.*")
    assert sync_metadata == [
        ("a", NOON_TIMESTAMPS[0], hash_a),
        ("b", NOON_TIMESTAMPS[1], hash_b),
    ]


def test_only_last_four_promoted_releases_can_be_served(spark, tmp_path, tables):
    manager = ReleaseManager(spark, tmp_path)
    people_df = merged(spark, tables([person("a")]))
    for release_no in range(5):
        manager.submit(
            people_df, IDENTITY_RULES, NOON_TIMESTAMPS[release_no]
        ).rows_or_raise()
        people_df = manager.version(release_no).records()
    assert manager.expired_folders() == [f"{tmp_path}/releases/000000"]
    for expected_release_no in (3, 2, 1):
        manager.roll_back(NOON_TIMESTAMPS[4])
        assert manager.serving_no() == expected_release_no
    with pytest.raises(ValueError, match="no earlier release"):
        manager.roll_back(NOON_TIMESTAMPS[4])


def test_deduplicates_file_names_by_latest_mtime_then_greatest_path(answer):
    files = [
        file(1, "123456", file_path="1/a/1.json"),
        file(1, "12", file_path="1/b/1.json"),
        file(2, "123", file_path="2/a/1.json", modified_at=NOON_TIMESTAMPS[1]),
        file(2, "12345", file_path="2/b/1.json"),
    ]
    columns = "size_bytes previous_bytes status"
    drift = answer(deliveries.file_manifest_drift, columns, source_2_files=files)
    assert drift == [(3, 2, "renewed")]
