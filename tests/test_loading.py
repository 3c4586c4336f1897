"""Test loading files from disk. All records and corrupt files are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from rosterfold.operators import deliveries, merging, sampling, staging
from rosterfold.plans import loading
from rosterfold.plans.build import EXPORT
from rosterfold.queries.dataset import RUN_TIME
from rosterfold.sources.files import read_files, with_delivery
from rosterfold.sources.table import Table
from rosterfold.streaming.source_2 import ingest_files
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    make_json_rows,
    table,
    collect_tuples,
    write_files,
)

VALID_FILES = {
    "two é+%20.json": '[\n {"linkedin_id": "a", "n": 1},\n {"linkedin_id": "b", "n": "x"}\n]',
    "sub/one.json": '{"linkedin_id": "c", "n": null}',
    "none.json": "[]",
}
INVALID_FILES = {
    "cut.json": '[{"linkedin_id": "d"}, {"lin',
    "empty.json": "",
    "number.json": "[{}, 1]",
}


def read_table(spark, output_dir, name):
    return Table(spark, f"{output_dir}/{name}").read()


def get_loaded_keys(spark, output_dir):
    lines = collect_tuples(read_table(spark, output_dir, loading.RAW_2), "json_line")
    return "".join(sorted(json.loads(line)["linkedin_id"] for (line,) in lines))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    lines = [
        "" if n % 7 == 0 else json.dumps({"id": str(n)}) + "\r" for n in range(1, 301)
    ]
    write_files(tmp_path, {"feed.jsonl": "\n".join(lines)})
    loading.load_source_1_jsonl(spark, f"{tmp_path}/feed.jsonl", f"{tmp_path}/out")

    raw_df = read_table(spark, tmp_path / "out", loading.RAW_1)
    assert collect_tuples(raw_df, "line_no", "id") == [
        (n, str(n)) for n in range(1, 301) if n % 7
    ]
    assert (
        raw_df.drop("file_path").schema.simpleString()
        == TABLE_SCHEMAS["raw_source_1"].simpleString()
    )


def test_line_numbers_continue_across_files(spark, tmp_path):
    files = {"b": '{"id": "3"}\noops', "a": '{"id": "1"}\n{"id": "2"}'}
    loading.load_source_1_jsonl(spark, write_files(tmp_path / "in", files), tmp_path)
    raw_df, bad_lines_df = (
        read_table(spark, tmp_path, name) for name in (loading.RAW_1, loading.BAD_LINES)
    )
    assert collect_tuples(raw_df, "line_no", "id") == [(1, "1"), (2, "2"), (3, "3")]
    assert collect_tuples(bad_lines_df, "file_path", "file_line", "line_no") == [
        ("b", 2, 4)
    ]


def test_merge_keeps_last_delivered_version(spark, tmp_path):
    def make_versions(*names):
        return json.dumps(
            [{"linkedin_id": str(n), "name": x} for x in names for n in range(50)]
        )

    files = {
        "1.json": make_versions("first"),
        "2.json": make_versions("second", "third", "last"),
    }
    loading.load_source_2_replace(
        spark, write_files(tmp_path / "in", files), tmp_path, RUN_TIME
    )
    staged_df = staging.stage_source_2(
        read_table(spark, tmp_path, loading.RAW_2), RUN_TIME
    )
    merged_df = merging.merge_deduplicated(staged_df.limit(0), staged_df, RUN_TIME)
    assert collect_tuples(merged_df, "identity.full_name") == [("last",)] * 50


def test_exceeding_bad_line_limit_leaves_table_unchanged(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    write_files(
        tmp_path, {"one": '{"id": "a"}\noops', "two": '{"id": "b"}\noops\n{"id": 1}\n'}
    )
    assert not loading.load_source_1_jsonl(
        spark, f"{tmp_path}/one", output_dir, budget=1
    ).failures
    assert loading.load_source_1_jsonl(
        spark, f"{tmp_path}/two", output_dir, budget=1
    ).failures
    assert collect_tuples(read_table(spark, output_dir, loading.RAW_1), "id") == [
        ("a",)
    ]
    bad_lines_df = read_table(spark, output_dir, loading.BAD_LINES)
    assert collect_tuples(bad_lines_df, "line_no", "json_line") == [
        (2, "oops"),
        (3, '{"id": 1}'),
    ]


def test_delivery_load_is_atomic(spark, tmp_path):
    output_dir = f"{tmp_path}/out"

    def load(name, files):
        input_dir = write_files(tmp_path / name, files)
        return loading.load_source_2_replace(spark, input_dir, output_dir, RUN_TIME)

    assert load("1", VALID_FILES).figures == {
        "files": 3,
        "failed": 0,
        "records": 3,
        "table_rows": 3,
    }
    rejected = load("2", INVALID_FILES | {"new.json": '{"linkedin_id": "e"}'})
    assert rejected.failures and load("3", {}).failures
    failed_df = rejected.rows.dropna(subset="error")
    assert [path for (path,) in collect_tuples(failed_df, "file_path")] == list(
        INVALID_FILES
    )
    assert get_loaded_keys(spark, output_dir) == "abc"
    assert not load("4", {"new.json": '{"linkedin_id": "e"}'}).failures
    assert get_loaded_keys(spark, output_dir) == "e"


def test_ndjson_conversion_preserves_records(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", VALID_FILES | INVALID_FILES)
    for _ in range(2):
        result = loading.convert_to_ndjson(spark, input_dir, f"{tmp_path}/out")
    parts = (
        part for path in result.figures["folders"] for part in Path(path).glob("part-*")
    )
    lines = [line for part in parts for line in part.read_text().splitlines()]
    expected = [
        *json.loads(VALID_FILES["two é+%20.json"]),
        json.loads(VALID_FILES["sub/one.json"]),
    ]
    assert_same_rows(list(map(json.loads, lines)), expected)
    assert [path for (path,) in collect_tuples(result.rows, "file_path")] == list(
        INVALID_FILES
    )


def test_files_are_ingested_once_and_new_checkpoint_resets_table(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"

    def ingest(source_dir, checkpoint):
        return ingest_files(
            spark, source_dir, output_dir, f"{tmp_path}/{checkpoint}", RUN_TIME, 4
        )

    assert ingest(write_files(input_dir, {}), "first").failures
    result = ingest(write_files(input_dir, VALID_FILES | INVALID_FILES), "first")
    assert result.figures == {"files": 6, "failed": 3, "records": 3, "table_rows": 3}
    assert result.failures
    assert {path for (path,) in collect_tuples(result.rows, "file_path")} == {
        *VALID_FILES,
        *INVALID_FILES,
    }

    write_files(input_dir, {"late.json": '{"linkedin_id": "e"}'})
    os.utime(input_dir / "late.json", (1e9, 1e9))
    assert ingest(str(input_dir), "first").figures["files"] == 7
    assert get_loaded_keys(spark, output_dir) == "abce"
    path_by_row_no = dict(
        collect_tuples(
            read_table(spark, output_dir, loading.RAW_2), "row_no", "file_path"
        )
    )
    assert (
        len(path_by_row_no) == 4 and path_by_row_no[max(path_by_row_no)] == "late.json"
    )

    assert not ingest(str(input_dir / "sub"), "second").failures
    assert get_loaded_keys(spark, output_dir) == "c"


@pytest.mark.parametrize("commits_before_stop", [0, 1, 3])
def test_interrupted_ingest_resumes_from_checkpoint(
    spark, tmp_path, stop_after, commits_before_stop
):
    paths = (
        write_files(tmp_path / "in", VALID_FILES),
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
    )
    with stop_after(commits_before_stop):
        ingest_files(spark, *paths, RUN_TIME, files_per_batch=1)
    result = ingest_files(spark, *paths, RUN_TIME, files_per_batch=1)
    assert result.figures == {"files": 3, "failed": 0, "records": 3, "table_rows": 3}


def test_rebuild_uses_latest_delivery_and_skips_publish_without_records(
    spark, tmp_path
):
    source_1_dir = write_files(
        tmp_path / "one", {"feed": '{"linkedinID": "a", "fullName": "Ada"}\noops'}
    )
    write_files(tmp_path / "two/2026-01-01", {"old.json": '{"linkedin_id": "old"}'})
    write_files(tmp_path / "two/2026-01-08", VALID_FILES | INVALID_FILES)
    paths = source_1_dir, f"{tmp_path}/two", f"{tmp_path}/out"
    expected = [("a", "Ada"), ("b", None), ("c", None)]

    documents_df = loading.rebuild_from_files(spark, *paths, RUN_TIME).rows_or_raise()
    assert (
        collect_tuples(documents_df, "doc_id", "full_name"),
        len(documents_df.columns),
    ) == (expected, 23)

    write_files(tmp_path / "two/2026-01-15", INVALID_FILES)
    assert loading.rebuild_from_files(spark, *paths, RUN_TIME).failures
    assert (
        collect_tuples(
            read_table(spark, tmp_path / "out", EXPORT), "doc_id", "full_name"
        )
        == expected
    )


def test_rebuild_succeeds_without_source_1_records(spark, tmp_path):
    source_1_dir = write_files(tmp_path / "one", {"feed": "oops"})
    write_files(tmp_path / "two/2026-01-01", VALID_FILES)
    result = loading.rebuild_from_files(
        spark, source_1_dir, f"{tmp_path}/two", tmp_path, RUN_TIME
    )
    assert collect_tuples(result.rows_or_raise(), "doc_id") == [("a",), ("b",), ("c",)]
    assert [counts["total_rows"] for counts in result.figures["validation"]] == [0, 3]


def test_manifest_drift_reports_emptied_file(spark, tmp_path):
    write_files(tmp_path / "2026-01-01", {"a.json": "[{}]", "b.json": "[]"})
    write_files(tmp_path / "2026-01-08", {"a.json": ""})
    drift_df = deliveries.file_manifest_drift(
        with_delivery(read_files(spark, str(tmp_path)))
    )
    assert collect_tuples(
        drift_df, "delivery_date", "file_name", "size_change_pct", "status"
    ) == [
        (date(2026, 1, 8), "a.json", -100.0, "renewed"),
        (date(2026, 1, 8), "b.json", None, "missing"),
    ]


def test_head_sample_counts_bad_lines_toward_limit(spark):
    lines_df = table(
        spark, "source_1_lines", *make_json_rows("5", " ", "{", " {} ", "{}")
    ).repartition(3)
    assert collect_tuples(sampling.sample_head(lines_df, n=4)) == [
        (1, "5"),
        (4, " {} "),
    ]


def test_two_stage_sample_depends_on_seed_not_partitioning(spark):
    text = json.dumps([{"n": n} for n in range(1, 21)])
    file_rows = ({"file_path": f"f{n}", "file_text": text} for n in range(20))
    files_df = table(spark, "source_2_files", *file_rows)

    def sample(df, seed):
        sampled_df = sampling.sample_two_stage(df, 4, 3, seed)
        return collect_tuples(sampled_df, "file_path", "record_no", "json_line")

    assert (
        sample(files_df, 0) == sample(files_df.repartition(5), 0) != sample(files_df, 1)
    )
    assert len(sample(files_df, 0)) == 12
    assert all(
        json.loads(line) == {"n": record_no}
        for _, record_no, line in sample(files_df, 0)
    )


def test_metrics_are_reported_per_delivery(spark, tmp_path):
    write_files(tmp_path / "in/2026-01-01", VALID_FILES)
    write_files(
        tmp_path / "in/2026-01-08",
        INVALID_FILES | {"late.json": '{"linkedin_id": "e"}'},
    )
    first_date = date(2026, 1, 1)
    second_date = date(2026, 1, 8)
    loads_df = loading.load_deliveries(
        spark, f"{tmp_path}/in", tmp_path / "out", RUN_TIME
    )
    assert collect_tuples(loads_df) == [
        (first_date, 3, 0, 3, True, 3),
        (second_date, 4, 3, 1, False, 3),
    ]
    totals_df = loading.convert_deliveries(spark, f"{tmp_path}/in", tmp_path / "lines")
    assert collect_tuples(totals_df) == [
        (first_date, 3, 3, 6, 1, 0),
        (second_date, 1, 1, 1, 0, 3),
    ]


def test_audit_detects_missing_rows(spark, tmp_path):
    write_files(tmp_path / "in/2026-01-01", VALID_FILES | INVALID_FILES)
    loading.load_source_2_replace(
        spark, f"{tmp_path}/in", tmp_path, RUN_TIME, skip_bad_files=True
    )
    audit_df = loading.audit_load(spark, tmp_path).rows_or_raise()
    total_columns = ("delivery_files", "delivery_failed", "delivery_records")
    assert collect_tuples(audit_df, *total_columns) == [(6, 3, 3)] * 6

    raw_table = Table(spark, tmp_path / loading.RAW_2)
    raw_table.replace(raw_table.read().filter("record_no = 1"))
    assert loading.audit_load(spark, tmp_path).failures == [loading.ROW_COUNT_MISMATCH]
