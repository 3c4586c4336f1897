"""Ingest vendor files into raw tables, and run a full rebuild from those files."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.execution import create_local_df, run_concurrently
from rosterfold.functions.dates import timestamp_literal
from rosterfold.functions.nested import alias_columns, or_empty
from rosterfold.operators import typed_json
from rosterfold.operators.deliveries import (
    describe_lines,
    build_file_log,
    file_totals,
    with_row_offsets,
    ingest_audit,
    split_files,
)
from rosterfold.plans.build import EXPORT, RAW_1, RAW_2, build_people_canonical
from rosterfold.plans.outcome import Outcome
from rosterfold.sources.files import (
    many_small_files,
    read_files,
    read_lines,
    with_delivery,
)
from rosterfold.sources.filesystem import Location
from rosterfold.sources.table import TableManifest, Table, store

BAD_LINES = "source_1_bad_lines"
FILE_LOG = "source_2_file_log"
NDJSON, SKIPPED_FILES = "lines", "skipped_files"

MAX_BAD_LINES = 1000
ROW_COUNT_MISMATCH = "the table's rows differ from the files' records"

_LOAD_REPORT_SCHEMA = """
    delivery_date date, files bigint, bad_files bigint, records bigint, loaded boolean,
    table_rows bigint
"""
_CONVERSION_REPORT_SCHEMA = """
    delivery_date date, line_count bigint, distinct_keys bigint, field_count bigint,
    null_count bigint, skipped_files bigint
"""


def load_source_1_jsonl(
    spark: SparkSession, path: str, output: str, budget: int = MAX_BAD_LINES
) -> Outcome:
    """Replace the typed raw table from a JSONL file or folder, unless bad lines exceed ``budget``.

    Bad lines are always saved with their raw text. The result has one row per non-blank line.
    """
    is_bad = F.col("status") == typed_json.BAD
    lines = typed_json.parse_typed_lines(read_lines(spark, path), schemas.SOURCE_1_FEED)
    lines = lines.filter(F.col("status") != typed_json.BLANK).select(
        *("line_no", "record.*", "file_path", "file_line", "status"),
        F.when(is_bad, lines.json_line).alias("json_line"),
    )
    raw_table = Table(spark, f"{output}/{RAW_1}")
    draft = raw_table.draft(lines, split_by="status")
    draft_df = raw_table.read(draft)

    bad_lines = draft_df.filter(is_bad).select(
        "file_path", "file_line", "line_no", "json_line"
    )
    bad_count = store(bad_lines, f"{output}/{BAD_LINES}").count()
    result = Outcome(draft_df.drop("json_line"), {"bad_lines": bad_count})
    result.fail_if(
        bad_count > budget, f"{bad_count} bad lines are more than the {budget} allowed"
    )
    if not result.failures:
        columns = lines.drop("status", "file_line", "json_line").columns
        raw_table.replace(draft.part(typed_json.LOADED, columns))
    return result


def build_line_report(load_result: Outcome) -> DataFrame:
    """Report the status of each line in a JSONL load, with the main fields of parsed lines."""
    position_count = F.size(
        F.flatten(F.array_compact(or_empty("experiencelist.positionlist")))
    )
    return load_result.rows.select(
        "file_path",
        "file_line",
        "line_no",
        "status",
        "id",
        *alias_columns(
            linkedin_id=F.col("linkedinid"),
            full_name=F.col("fullname"),
            last_updated=F.col("lastupdated"),
            connections=F.col("linkedinconnections"),
            skills=F.col("skills"),
            positions=F.when(
                F.col("status") == typed_json.LOADED, position_count.cast("bigint")
            ),
            within_budget=F.lit(not load_result.failures),
        ),
    )


def write_raw_draft(
    files: DataFrame, raw_table: Table, loaded_at: datetime, prior_file_count: int = 0
) -> tuple[TableManifest, DataFrame]:
    """Parse the files once, and return a draft of the new raw table rows and a file log."""
    files_with_offsets = with_row_offsets(
        files.select("file_path", "file_text"), prior_file_count
    )
    rows = split_files(files_with_offsets).withColumns(
        {
            "loaded_at": timestamp_literal(loaded_at),
            "holds": F.when(F.isnull("record_no"), "nothing").otherwise("record"),
        }
    )
    draft = raw_table.draft(rows, split_by="holds")
    return draft.part("record", schemas.LOADED_RECORD.names), build_file_log(
        raw_table.read(draft)
    )


def load_source_2_replace(
    spark: SparkSession,
    folder: str,
    output: str,
    loaded_at: datetime,
    skip_bad_files: bool = False,
) -> Outcome:
    """Atomically replace the raw table with the records from one delivery folder.

    Any bad file leaves the table unchanged, unless ``skip_bad_files`` is set. The result has one
    row per file.
    """
    raw_table = Table(spark, f"{output}/{RAW_2}")
    with many_small_files(spark):
        draft, file_log = write_raw_draft(
            read_files(spark, folder), raw_table, loaded_at
        )
    file_log = store(file_log, f"{output}/{FILE_LOG}")
    totals = file_log.agg(*file_totals()).first()

    result = Outcome(file_log, totals.asDict()).fail_if(
        not totals.files, f"{folder} holds no files"
    )
    result.fail_if(
        totals.failed and not skip_bad_files, f"{totals.failed} files are bad"
    )
    if not result.failures:
        raw_table.replace(draft)
    result.figures["table_rows"] = raw_table.read().count() if raw_table.exists() else 0
    has_count_mismatch = (
        not result.failures and result.figures["table_rows"] != totals.records
    )
    return result.fail_if(has_count_mismatch, ROW_COUNT_MISMATCH)


def load_deliveries(
    spark: SparkSession, deliveries_dir: str, output: str, loaded_at: datetime
) -> DataFrame:
    """Load the dated subfolders in order, each atomically, and return a per-delivery report."""
    report_rows = []
    for day in Location(spark, deliveries_dir).subfolders():
        result = load_source_2_replace(
            spark, f"{deliveries_dir}/{day}", output, loaded_at
        )
        counts = [result.figures[name] for name in ("files", "failed", "records")]
        is_loaded = not result.failures
        row_count = result.figures["table_rows"]
        report_rows.append([date.fromisoformat(day), *counts, is_loaded, row_count])
    return create_local_df(spark, report_rows, _LOAD_REPORT_SCHEMA)


def reconcile_row_counts(file_log: DataFrame, raw_table: Table) -> Outcome:
    """Aggregate a file log and check that its record count matches the raw table's row count."""
    totals = file_log.agg(*file_totals()).first()
    row_count = raw_table.read().count() if raw_table.exists() else 0
    result = Outcome(file_log, totals.asDict() | {"table_rows": row_count})
    return result.fail_if(row_count != totals.records, ROW_COUNT_MISMATCH)


def audit_load(spark: SparkSession, output: str) -> Outcome:
    """Audit every file in a load from dated subfolders, including per-delivery totals."""
    file_log = Table(spark, f"{output}/{FILE_LOG}").read()
    result = reconcile_row_counts(file_log, Table(spark, f"{output}/{RAW_2}"))
    result.rows = ingest_audit(with_delivery(file_log))
    return result


def convert_to_ndjson(spark: SparkSession, folder: str, output: str) -> Outcome:
    """Replace the NDJSON under ``output`` with the records from one delivery's valid files.

    Unlike JSON array files, NDJSON is splittable. The result lists the skipped files.
    """
    is_skipped = F.col("error").isNotNull()
    error_columns = ("file_path", "error")
    rows = split_files(
        read_files(spark, folder).select("file_path", "file_text")
    ).select(
        *alias_columns(
            holds=F.when(is_skipped, "skipped").otherwise("record"),
            json_line=F.when(is_skipped, F.to_json(F.struct(*error_columns))).otherwise(
                F.col("json_line")
            ),
        )
    )
    ndjson_table = Table(spark, f"{output}/{NDJSON}", file_format="text")
    with many_small_files(spark):
        draft = ndjson_table.draft(rows.dropna(), split_by="holds")
    error_lines = ndjson_table.read(draft.part("skipped", ["json_line"]))
    skipped_files = error_lines.select(
        F.json_tuple("json_line", *error_columns).alias(*error_columns)
    )
    skipped_files = store(skipped_files, f"{output}/{SKIPPED_FILES}")
    ndjson_table.replace(draft.part("record", ["json_line"]))
    return Outcome(skipped_files, {"folders": ndjson_table.folders()})


def convert_deliveries(
    spark: SparkSession, deliveries_dir: str, output: str
) -> DataFrame:
    """Convert each dated subfolder to NDJSON under ``output``, and summarize the written lines."""

    def convert_delivery(day: str) -> DataFrame:
        skipped_files = convert_to_ndjson(
            spark, f"{deliveries_dir}/{day}", f"{output}/{day}"
        ).rows
        totals = describe_lines(Table(spark, f"{output}/{day}/{NDJSON}").read())
        return totals.select(
            F.lit(date.fromisoformat(day)), "*", F.lit(skipped_files.count())
        )

    days = Location(spark, deliveries_dir).subfolders()
    reports = run_concurrently(spark, *(partial(convert_delivery, day) for day in days))
    return reduce(
        DataFrame.union, reports, create_local_df(spark, [], _CONVERSION_REPORT_SCHEMA)
    )


def rebuild_from_files(
    spark: SparkSession,
    source_1: str,
    deliveries_dir: str,
    output: str,
    run_time: datetime,
) -> Outcome:
    """Load source 1's JSONL and source 2's latest delivery, then build and publish all tables.

    ``deliveries_dir`` has one subfolder per delivery, named by date. Bad lines and files are recorded
    and skipped. Nothing is published if there are too many bad lines or source 2 has no records.
    The result's rows are the serving documents.
    """
    delivery_dates = Location(spark, deliveries_dir).subfolders()
    if not delivery_dates:
        return Outcome(failures=[f"{deliveries_dir} holds no delivery"])
    latest_dir = f"{deliveries_dir}/{delivery_dates[-1]}"
    load_1, load_2 = run_concurrently(
        spark,
        lambda: load_source_1_jsonl(spark, source_1, output),
        lambda: load_source_2_replace(
            spark, latest_dir, output, run_time, skip_bad_files=True
        ),
    )
    result = Outcome(
        None, load_1.figures | load_2.figures, load_1.failures + load_2.failures
    )
    if result.fail_if(
        not load_2.figures["records"], f"{latest_dir} holds no record"
    ).failures:
        return result

    raw_1_path = f"{output}/{RAW_1}"
    raw_2_path = f"{output}/{RAW_2}"
    build_result = build_people_canonical(
        spark, raw_1_path, raw_2_path, output, run_time, fail_fast=True
    )
    documents = (
        None if build_result.failures else Table(spark, f"{output}/{EXPORT}").read()
    )
    return Outcome(
        documents, result.figures | build_result.figures, build_result.failures
    )
