"""End-to-end tests of each CLI command's output tables and exit code."""

import json

import pytest

from rosterfold.cli import main
from rosterfold.sources.table import Table
from tests.support import make_json_rows, collect_tuples, write_files, write_rows


@pytest.fixture
def run(spark, tmp_path, awkward_folder):
    """Return a CLI runner that expands ``@/`` to ``tmp_path`` and ``#name`` to an edge-case table."""

    def expand_arg(arg):
        if arg.startswith("#"):
            return f"{awkward_folder}/{arg[1:]}.parquet"
        return arg.replace("@/", f"{tmp_path}/")

    return lambda command: main([expand_arg(arg) for arg in command.split()])


def test_pipeline_from_delivered_files_to_synced_store(spark, tmp_path, run, capsys):
    duplicates_json = json.dumps([{"linkedin_id": "b", "name": "Bo  Oak"}] * 2)
    write_files(tmp_path, {"feed.jsonl": '{"linkedinID": "a", "fullName": "Ada"}'})
    write_files(
        tmp_path,
        {"rules.toml": '[keyed]\nviolations = "count_if(linkedin_id IS NULL)"'},
    )
    write_files(
        tmp_path / "in/2026-01-01", {"1.json": duplicates_json, "2.json": "cut off"}
    )
    write_files(tmp_path / "in/2026-01-08", {"1.json": duplicates_json})
    expected_exit_codes = {
        "profile @/feed.jsonl @/in @/reports": 0,
        "profile @/feed.jsonl @/in @/sampled --sample": 0,
        "drift @/in @/reports": 0,
        "convert @/in/2026-01-01 @/ndjson": 0,
        "convert-deliveries @/in @/converted": 0,
        "load-deliveries @/in @/in-turn": 1,
        "ingest @/in @/all @/checkpoint --files-per-batch 2": 1,
        "audit @/all": 0,
        "stream-stage @/in @/streamed @/other-checkpoint --json-files": 0,
        "load-jsonl @/feed.jsonl @/out --budget 0": 0,
        "load-delivery @/in/2026-01-01 @/out": 1,
        "build @/out/raw_source_1 @/out/raw_source_2 @/out --fail-fast": 1,
        "rebuild @/feed.jsonl @/in @/out --run-time 2026-02-05T12:00": 0,
        "validate @/out/raw_source_1 @/out/raw_source_2": 0,
        "verify @/out": 0,
        "preview @/in/2026-01-01 @/out": 0,
        "refresh @/in/2026-01-01 @/out": 0,
        "compact @/out/people_canonical": 0,
        "derive @/out/people_canonical": 0,
        "errors @/out/people_canonical --code EXTRA_WHITESPACE": 0,
        "gate @/out/people_canonical @/out": 1,
        "gate @/out/people_canonical @/lenient --rules @/rules.toml": 0,
        "merge @/recent @/out/stg_source_1 @/out/stg_source_2 --by-recency": 0,
        "merge @/unique @/out/stg_source_1 @/out/stg_source_2": 0,
        "gate @/unique/people_canonical @/unique": 0,
        "export-batches @/unique/serving_export @/batches": 0,
        "sync @/unique/serving_export @/store @/syncs --workers 2": 0,
        "release @/releases @/served @/out/stg_source_1": 0,
        "release @/releases @/served @/out/stg_source_1 @/out/stg_source_2 --allow-resize": 0,
        "withdraw @/releases @/served": 0,
    }
    assert {
        command: run(command) for command in expected_exit_codes
    } == expected_exit_codes
    assert "failed: unique_keys: 1 violations" in capsys.readouterr().err
    assert Table(spark, tmp_path / "streamed/stg_source_2").read().count() == 4
    full_report, sampled_report = (
        collect_tuples(
            Table(spark, tmp_path / report_dir / "top_level_completeness").read()
        )
        for report_dir in ("reports", "sampled")
    )
    assert (
        full_report == sampled_report
        and ("source_2", "name", 1.0, 0.0, 0.0, 1.0) in full_report
    )
    statement = "SELECT DISTINCT identity.full_name FROM people_canonical"
    assert (
        main(["sql", f"{tmp_path}/out", statement, "--output", f"{tmp_path}/names"])
        == 0
    )
    assert collect_tuples(Table(spark, tmp_path / "names").read()) == [
        ("Ada",),
        ("Bo Oak",),
    ]
    store_df = spark.read.json(f"{tmp_path}/store")
    assert collect_tuples(store_df, "doc_id", "full_name") == [
        ("a", "Ada"),
        ("b", "Bo Oak"),
    ]
    with pytest.raises(SystemExit, match="repeats some doc_id"):
        run("sync @/out/serving_export @/store @/syncs")


def test_incremental_maintenance_commands(spark, tmp_path, run, capsys):
    write_rows(
        tmp_path / "raw_1", "raw_source_1", [{"linkedinid": "a", "fullname": "Ada"}]
    )
    write_rows(
        tmp_path / "raw_2",
        "raw_source_2",
        make_json_rows({"linkedin_id": "b", "name": "Bo"}),
    )
    renamed_json = json.dumps({"linkedin_id": "b", "name": "Bo Oak"})
    write_files(
        tmp_path / "in", {"2026-01-01/1.json": renamed_json, "2026-01-08/1.json": ""}
    )
    expected_exit_codes = {
        "build @/raw_1 @/raw_2 @/out": 0,
        "check-schema @/out/people_canonical @/reports": 0,
        "sync-canonical @/out/people_canonical @/store @/syncs": 0,
        "maintain @/in/2026-01-01 @/out @/by-date": 0,
        "find @/by-date b": 0,
        "release-deliveries @/releases @/served @/out @/in": 1,
    }
    assert {
        command: run(command) for command in expected_exit_codes
    } == expected_exit_codes
    captured = capsys.readouterr()
    assert '"skipped": 0' in captured.out and "{Bo Oak," in captured.out
    assert "failed: 2026-01-08: readable_files: 1 violations" in captured.err
    serving_df = spark.read.json(f"{tmp_path}/served")
    assert collect_tuples(serving_df, "sync_no", "full_name") == [
        (1, "Ada"),
        (1, "Bo"),
        (2, "Bo Oak"),
    ]


@pytest.mark.parametrize(
    ("lines", "written"),
    [
        ("quarantine #raw_source_1 #raw_source_2 @/", "quarantine"),
        ("stage-contacts #raw_source_3 @/", "stg_source_3"),
        ("consolidate #raw_source_1 #raw_source_2 @/", "person_of_slug"),
        (
            "publish #people_snapshots #snapshot_catalog @/; roll-back @/; expire @/; serve @/",
            "catalog",
        ),
        ("track-changes #people_snapshots #snapshot_catalog @/", "versions"),
        ("learn-links #raw_source_3 #raw_source_1 @/", "link_model"),
        (
            "learn-portfolio #raw_source_1 #portfolio_labels @/; score-portfolio #raw_source_1 @/",
            "predicted_portfolios",
        ),
        ("stream-stage #raw_source_2 @/ @/c", "stg_source_2"),
        ("stream-merge #raw_source_1 #raw_source_2 @/ @/c", "people_canonical"),
        ("stream-upsert #people_snapshots #profile_updates @/ @/c", "profiles"),
        ("stream-pending #served_documents #profile_updates @/ @/c", "pending_writes"),
        ("stream-log #profile_updates @/ @/c", "update_log"),
        ("stream-monitor #profile_updates @/ @/c", "feed_metrics"),
    ],
)
def test_table_commands_write_non_empty_output(spark, tmp_path, run, lines, written):
    assert not any(map(run, lines.split(";")))
    assert not Table(spark, tmp_path / written).read().isEmpty()


def test_queries_run_by_name(spark, tmp_path, awkward_folder, run, capsys):
    assert run(f"query validate_sources {awkward_folder} --output @/report") == 0
    assert Table(spark, tmp_path / "report").read().count() == 2
    assert run(f"query nonsense {awkward_folder}") == 1
    assert "volume_drift" in capsys.readouterr().out
