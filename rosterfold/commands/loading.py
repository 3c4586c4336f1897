"""Commands to profile vendor files and load them into raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import deliveries, sampling, validation
from rosterfold.plans import curation, loading
from rosterfold.plans.outcome import Outcome
from rosterfold.plans.profile_report import ProfileReport
from rosterfold.schemas import SOURCE_1, SOURCE_2
from rosterfold.sources.files import read_files, read_lines, with_delivery
from rosterfold.sources.table import read_stored, store
from rosterfold.streaming import source_2 as source_2_streams


def profile(
    spark: SparkSession,
    source_1_jsonl: str,
    source_2_folder: str,
    output: str,
    *,
    sample: bool,
) -> Outcome:
    """Profile every field in both vendors' files and save the reports as JSON.

    With --sample, use the first 10,000 lines of source 1 and 200 records from each of 50 source 2
    files.
    """
    lines_df = read_lines(spark, source_1_jsonl)
    files_df = deliveries.with_row_offsets(read_files(spark, source_2_folder))
    if sample:
        lines_df = sampling.sample_head(lines_df)
        records_df = sampling.sample_two_stage(files_df)
    else:
        records_df = deliveries.extract_valid_records(files_df)

    report = ProfileReport(
        {SOURCE_1: (lines_df, "line_no"), SOURCE_2: (records_df, "row_no")}, output
    )
    result = report.save_fields()
    summary_df = report.save_summary()
    report.save_samples()
    return Outcome(summary_df, result.figures, result.failures)


def drift(spark: SparkSession, deliveries_folder: str, output: str) -> DataFrame:
    """Detect file and schema drift between consecutive dated subdirectories."""
    files_df = with_delivery(read_files(spark, deliveries_folder))
    store(deliveries.file_manifest_drift(files_df), f"{output}/file_drift")
    return store(deliveries.schema_drift(files_df), f"{output}/schema_drift").filter(
        "drift <> 'none'"
    )


def load_jsonl(
    spark: SparkSession, path: str, output: str, *, budget: int = loading.MAX_BAD_LINES
) -> Outcome:
    """Overwrite the source 1 raw table from a JSONL file, unless too many lines are invalid."""
    result = loading.load_source_1_jsonl(spark, path, output, budget)
    return Outcome(loading.build_line_report(result), result.figures, result.failures)


def load_delivery(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    run_time: datetime,
    skip_bad_files: bool,
) -> Outcome:
    """Atomically overwrite the source 2 raw table from a directory of JSON files."""
    return loading.load_source_2_replace(
        spark, folder, output, run_time, skip_bad_files
    )


def load_deliveries(
    spark: SparkSession, deliveries_folder: str, output: str, *, run_time: datetime
) -> Outcome:
    """Load dated subdirectories in order, leaving the latest valid delivery in the raw table."""
    report_df = loading.load_deliveries(spark, deliveries_folder, output, run_time)
    rejected_count = report_df.filter("NOT loaded").count()
    return Outcome(report_df).fail_if(
        rejected_count, f"{rejected_count} deliveries were refused"
    )


def ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    *,
    run_time: datetime,
    files_per_batch: int | None = None,
) -> Outcome:
    """Append the JSON files that arrived since the last run to the source 2 raw table."""
    return source_2_streams.ingest_files(
        spark, folder, output, checkpoint, run_time, files_per_batch
    )


def audit(spark: SparkSession, output: str) -> Outcome:
    """Reconcile every file in a load from dated subdirectories, with totals per delivery."""
    result = loading.audit_load(spark, output)
    result.rows = store(result.rows, f"{output}/source_2_audit")
    return result


def convert(spark: SparkSession, folder: str, output: str) -> Outcome:
    """Convert a directory of JSON array files to newline-delimited JSON (NDJSON)."""
    return loading.convert_to_ndjson(spark, folder, output)


def convert_deliveries(
    spark: SparkSession, deliveries_folder: str, output: str
) -> DataFrame:
    """Convert each dated subdirectory to NDJSON and show control totals for the output lines."""
    return loading.convert_deliveries(spark, deliveries_folder, output)


def validate(spark: SparkSession, source_1: str, source_2: str) -> DataFrame:
    """Count the rows and missing critical fields in both raw tables."""
    return validation.validate_sources(
        read_stored(spark, source_1), read_stored(spark, source_2)
    )


def quarantine(
    spark: SparkSession, source_1: str, source_2: str, output: str
) -> DataFrame:
    """Split both raw tables into valid and quarantined rows."""
    raw_dfs = read_stored(spark, source_1), read_stored(spark, source_2)
    return curation.quarantine_records(*raw_dfs, output)
