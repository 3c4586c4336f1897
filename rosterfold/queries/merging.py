"""Queries that merge the sources into canonical records and publish them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.execution import run_concurrently
from rosterfold.operators import merging, staging, updates
from rosterfold.operators.deliveries import get_latest_delivery
from rosterfold.plans import build, curation, refresh
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.schemas import KEY, MEMBER_NUMBER, SOURCE_1, SOURCE_2
from rosterfold.session import new_scratch_path
from rosterfold.sources.table import store

NAME_AND_HEADLINE_COLUMNS = ("identity.full_name", "identity.headline")
COUNT_AND_SOURCE_COLUMNS = (
    "social_metrics.connections",
    "social_metrics.followers",
    "provenance.source_systems",
)


def array_size_as(items: str, name: str) -> Column:
    """Return the size of an array column as a bigint aliased to ``name``."""
    return F.size(items).cast("bigint").alias(name)


def build_people_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full build and return the validation counts for its output tables."""
    dataset = Dataset(spark, folder)
    output_path = new_scratch_path(spark, "build")
    source_paths = dataset.path("raw_source_1"), dataset.path("raw_source_2")
    return build.build_people_canonical(
        spark, *source_paths, output_path, RUN_TIME
    ).rows_or_raise()


def merge_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both sources into nested canonical records, without computing derived fields."""
    return Dataset(spark, folder).merged()


def _stored_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return store(
        Dataset(spark, folder).canonical(), new_scratch_path(spark, build.CANONICAL)
    )


def derive_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write the canonical table and return each record's job category and years of experience."""
    return _stored_canonical(spark, folder).select(
        KEY, "identity.headline", "derived_fields.*"
    )


def export_serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write the canonical table and publish a flattened serving view over it."""
    return build.publish_view(_stored_canonical(spark, folder))


def refresh_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tables, apply the latest source 2 delivery, and return the action per record."""
    dataset = Dataset(spark, folder)
    output_path = new_scratch_path(spark, "refresh")
    staged = run_concurrently(
        spark,
        partial(store, dataset.staged_1(), f"{output_path}/{build.STAGED_1}"),
        partial(store, dataset.staged_2(), f"{output_path}/{build.STAGED_2}"),
    )
    store(build.merge_and_derive(*staged, RUN_TIME), f"{output_path}/{build.CANONICAL}")
    return refresh.refresh_canonical(
        get_latest_delivery(dataset.files()), output_path, RUN_TIME
    ).select(
        KEY,
        *NAME_AND_HEADLINE_COLUMNS,
        *COUNT_AND_SOURCE_COLUMNS,
        array_size_as("experience", "jobs"),
        "action",
    )


def preview_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the latest source 2 delivery and return the documents it would insert or update."""
    dataset = Dataset(spark, folder)
    delivery = get_latest_delivery(dataset.files())
    return refresh.preview_delivery(
        delivery, dataset.staged_1(), dataset.staged_2(), RUN_TIME
    )


def merge_one_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both sources, deduplicated by person, and report which raw rows were kept."""
    dataset = Dataset(spark, folder)
    output_path = new_scratch_path(spark, "merge")
    result = curation.store_deduplicated(
        dataset.staged_1(), dataset.staged_2(), output_path, RUN_TIME
    )
    return result.rows_or_raise().select(
        KEY,
        "line_no",
        "row_no",
        "dropped_records",
        *NAME_AND_HEADLINE_COLUMNS,
        *COUNT_AND_SOURCE_COLUMNS,
        "derived_fields.primary_portfolio",
        "derived_fields.years_of_experience",
    )


def _flat_summary(canonical: DataFrame) -> DataFrame:
    return canonical.select(
        KEY,
        "canonical_id",
        *NAME_AND_HEADLINE_COLUMNS,
        "identity.about",
        "location.locality",
        "location.country_code",
        "social_metrics.connections",
        "provenance.source_systems",
    )


def merge_three_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three sources into one record per person."""
    sources = Dataset(spark, folder).three_sources()
    return _flat_summary(
        curation.store_merged(sources, new_scratch_path(spark, "merge"), RUN_TIME)
    )


def merge_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three sources, taking each field's latest non-null value regardless of source."""
    dataset = Dataset(spark, folder)
    sources = dataset.three_sources("identity", "location", "social_metrics")
    # Timestamp source 2 by load time. The main build uses the run time, which would always win.
    columns = sources[SOURCE_2].columns
    sources[SOURCE_2] = staging.stage_source_2(
        dataset.raw_2(), F.col("loaded_at"), columns
    )
    return _flat_summary(
        merging.merge_sources(sources, RUN_TIME, merging.RECENCY_POLICY)
    )


def merge_on_numeric_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both sources on member number to match people whose slug has changed."""
    dataset = Dataset(spark, folder)
    columns = (MEMBER_NUMBER, "raw_number", "identity")
    sources = {
        SOURCE_1: dataset.normalized_1(*columns),
        SOURCE_2: dataset.normalized_2(*columns),
    }
    return curation.store_merged_on_member_number(
        sources, new_scratch_path(spark, "merge")
    )


def resolve_latest_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest non-null value per person and field across all partial updates."""
    return updates.resolve_latest_non_null(
        Dataset(spark, folder).table("profile_updates")
    )
