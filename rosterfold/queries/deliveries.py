"""Queries on delivered files before ingestion: sampling and drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.operators import deliveries, sampling
from rosterfold.operators.json_fields import extract_json_fields
from rosterfold.queries.dataset import Dataset
from rosterfold.schemas import KEY


def read_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record in source 2's valid files as one JSON line."""
    return deliveries.extract_valid_records(
        Dataset(spark, folder).files().select("file_path", "file_text")
    )


def read_json_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the records in source 2's valid files into one column per field used by staging."""
    parsed = extract_json_fields(read_raw_json(spark, folder), schemas.SOURCE_2_FEED)
    return parsed.drop("json_line", "is_record")


def sample_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid JSON lines among the first 10,000 lines of source 1's next file."""
    return sampling.sample_head(Dataset(spark, folder).table("source_1_lines"))


def sample_two_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Take a deterministic sample of source 2: 50 files, and up to 200 records per file."""
    sample = sampling.sample_two_stage(Dataset(spark, folder).files())
    with_key = extract_json_fields(sample, schemas.record(linkedin_id=schemas.TEXT))
    return with_key.select("file_path", "record_no", KEY, "json_line")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields that were added, removed or changed type in each delivery."""
    return deliveries.schema_drift(Dataset(spark, folder).files())


def file_manifest_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the files that each delivery added, removed, updated or resent unchanged."""
    files = Dataset(spark, folder).table("source_2_files")
    with_size = files.withColumn(
        "size_bytes", F.octet_length("file_text").cast("bigint")
    )
    return deliveries.file_manifest_drift(with_size)
