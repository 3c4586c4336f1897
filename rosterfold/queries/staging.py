"""Per-source queries for staged records, experience, education and certifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.operators import careers, json_fields, staging
from rosterfold.plans import curation
from rosterfold.queries.dataset import Dataset
from rosterfold.schemas import KEY
from rosterfold.session import new_scratch_path


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the fields used by staging from source 2's JSON records as raw strings."""
    fields = json_fields.extract_json_fields(
        Dataset(spark, folder).raw_2(), schemas.SOURCE_2_FEED
    )
    return fields.filter("is_record").select("row_no", *schemas.SOURCE_2_FEED.names)


def stage_source_1(spark: SparkSession, folder: str) -> DataFrame:
    """Conform source 1's keyed records to the shared nested schema."""
    return Dataset(spark, folder).staged_1().withColumnRenamed("row_id", "line_no")


def stage_source_2(spark: SparkSession, folder: str) -> DataFrame:
    """Conform source 2's parseable, keyed records to the shared nested schema."""
    return Dataset(spark, folder).staged_2().withColumnRenamed("row_id", "row_no")


def stage_source_3(spark: SparkSession, folder: str) -> DataFrame:
    """Stage source 3's contacts and return the fields that this source populates."""
    raw = Dataset(spark, folder).raw_3()
    return curation.store_source_3(raw, new_scratch_path(spark, "source-3")).select(
        F.col("row_id").alias("contact_id"),
        KEY,
        "identity.*",
        "location.locality",
        "location.country_code",
        "social_metrics.connections",
        "last_updated",
        "source_system",
    )


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return source 2 names changed by whitespace normalization, with raw and cleaned values."""
    return staging.report_cleaned_names(Dataset(spark, folder).raw_2())


def tag_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per normalization error in both raw sources, including keyless rows."""
    normalized = Dataset(spark, folder).normalized("normalization_errors")
    return json_fields.explode_with_position(
        normalized, "normalization_errors", "error_no", "source_system", "row_id", KEY
    )


def conform_location(spark: SparkSession, folder: str) -> DataFrame:
    """Conform source 1's location hierarchy and source 2's flat strings to a common schema."""
    staged = Dataset(spark, folder).staged("location")
    return staged.select("source_system", "row_id", KEY, "location.*")


def flatten_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten source 1's companies and their nested positions to one row per job."""
    jobs = careers.explode_jobs(Dataset(spark, folder).staged_1("experience"))
    return jobs.withColumnRenamed("row_id", "line_no")


def conform_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return source 2's jobs with month-year strings parsed as dates."""
    jobs = careers.explode_jobs(Dataset(spark, folder).staged_2("experience"))
    return jobs.withColumnRenamed("row_id", "row_no")


def expand_grouped_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode source 2's jobs, including positions nested under a single company."""
    return careers.expand_grouped_positions(Dataset(spark, folder).raw_2())


def conform_education(spark: SparkSession, folder: str) -> DataFrame:
    """Conform both sources' education entries to a common schema."""
    schools = careers.explode_schools(Dataset(spark, folder).staged("education"))
    return schools.select("source_system", *schools.drop("source_system").columns)


def recover_education_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse source 2's education years, numeric or string, as dates."""
    return careers.recover_education_dates(Dataset(spark, folder).raw_2())


def conform_certifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return source 2's certifications with their issuer and issue month."""
    return careers.explode_certificates(Dataset(spark, folder).raw_2())
