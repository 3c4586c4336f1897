"""Data quality queries for raw and merged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.functions.errors import EXTRA_WHITESPACE
from rosterfold.operators import comparison, quality, validation
from rosterfold.plans import build, curation
from rosterfold.queries.dataset import Dataset
from rosterfold.schemas import KEY
from rosterfold.session import new_scratch_path


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and missing critical fields in both raw sources."""
    dataset = Dataset(spark, folder)
    return validation.validate_sources(dataset.raw_1(), dataset.raw_2())


def check_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Report required-field, type and allowed-value violations in the input tables."""
    dataset = Dataset(spark, folder)
    expectations = validation.FLAT_PROFILE_EXPECTATIONS
    report = validation.check_feed(
        dataset.raw_2(), "raw_source_2", validation.SOURCE_2_EXPECTATIONS
    )
    for name in ("profile_updates", "people_snapshots"):
        report = report.unionByName(
            validation.check_table(dataset.table(name), name, expectations)
        )
    return report


def count_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count source 2 values that are present but would become null when cast."""
    return validation.count_cast_failures(Dataset(spark, folder).raw_2())


def coerce_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Cast source 3's numeric and timestamp columns, recording an error for each failed cast."""
    casts = validation.SOURCE_3_CASTS
    coerced = validation.coerce_with_errors(Dataset(spark, folder).raw_3(), casts)
    return coerced.select(
        "contact_id", *(cast.name for cast in casts), "normalization_errors"
    )


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split both raw sources into valid and rejected rows, and return the rejected rows."""
    dataset = Dataset(spark, folder)
    output_path = new_scratch_path(spark, "quarantine")
    return curation.quarantine_records(
        dataset.raw_1(), dataset.raw_2(), output_path
    ).drop("payload")


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between the two sources for each of five candidate join keys."""
    dataset = Dataset(spark, folder)
    return comparison.compare_join_keys(dataset.raw_1(), dataset.raw_2())


def source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per field, where the two sources agree, conflict or fill each other's nulls."""
    dataset = Dataset(spark, folder)
    columns = ("identity", "location", "social_metrics")
    return comparison.source_conflicts(
        dataset.staged_1(*columns), dataset.staged_2(*columns)
    )


def source_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per field, how often each source supplies the merged value or is overridden."""
    sources = Dataset(spark, folder).three_sources("identity", "location")
    return comparison.source_contribution(sources)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected row count of each build table using only the keys."""
    return quality.expected_layer_counts(Dataset(spark, folder).normalized(KEY))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that fan out to multiple canonical records."""
    return quality.find_fanout_keys(Dataset(spark, folder).staged(KEY))


def provenance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count canonical records per source combination, ordered by descending count."""
    counts = quality.provenance_distribution(Dataset(spark, folder).merged(KEY))
    return counts.orderBy(F.desc("records"), "sources")


def error_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count canonical records by number of normalization errors, fewest errors first."""
    merged = Dataset(spark, folder).merged("normalization_errors")
    return quality.error_count_histogram(merged).orderBy("error_count")


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count normalization errors by field and error code, before and after the merge."""
    return quality.error_distribution(
        Dataset(spark, folder).normalized("normalization_errors")
    )


def filter_by_error(
    spark: SparkSession, folder: str, code: str | None = EXTRA_WHITESPACE
) -> DataFrame:
    """Return canonical records with the given error code, or any error if ``code`` is ``None``."""
    merged = Dataset(spark, folder).merged("identity", "normalization_errors")
    return quality.filter_by_error(merged, code)


def canonical_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality gate results, promoting the canonical records only if all checks pass."""
    canonical = Dataset(spark, folder).canonical()
    return build.promote_if_valid(
        canonical, new_scratch_path(spark, "gate")
    ).rows_with_warnings()
