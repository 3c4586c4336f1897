"""Commands to build, update and validate the canonical table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import gates, merging, quality
from rosterfold.operators.staging import (
    STAGED_COLUMNS_WITH_NUMBER,
    normalize_source_1,
    normalize_source_2,
)
from rosterfold.plans import build as building
from rosterfold.plans import curation, loading
from rosterfold.plans.outcome import Outcome
from rosterfold.plans.partitioned import MERGE_DATE, PartitionedPeopleTable
from rosterfold.plans.refresh import merge_people, preview_delivery, refresh_canonical
from rosterfold.sources.files import read_files
from rosterfold.sources.filesystem import Location
from rosterfold.sources.table import Table, read_stored, store


def build(
    spark: SparkSession,
    source_1: str,
    source_2: str,
    output: str,
    *,
    run_time: datetime,
    fail_fast: bool,
) -> Outcome:
    """Validate, stage and merge both raw tables, derive fields, then publish and verify."""
    return building.build_people_canonical(
        spark, source_1, source_2, output, run_time, fail_fast
    )


def rebuild(
    spark: SparkSession,
    source_1_jsonl: str,
    deliveries_folder: str,
    output: str,
    *,
    run_time: datetime,
) -> Outcome:
    """Load the source 1 file and the latest source 2 delivery, then run a full build."""
    return loading.rebuild_from_files(
        spark, source_1_jsonl, deliveries_folder, output, run_time
    )


def verify(spark: SparkSession, output: str) -> DataFrame:
    """Count a build's rows per table, duplicate keys, source combinations and errors."""
    tables = {name: Table(spark, f"{output}/{name}") for name in building.LAYERS}
    layers = {name: table.read() for name, table in tables.items() if table.exists()}
    return quality.verify_build(layers, tables[building.CANONICAL].read())


def preview(
    spark: SparkSession, folder: str, output: str, *, run_time: datetime
) -> DataFrame:
    """List the documents that a source 2 delivery would change, without applying it."""
    layers = (building.STAGED_1, building.STAGED_2)
    staged_dfs = (read_stored(spark, f"{output}/{name}") for name in layers)
    changes_df = preview_delivery(read_files(spark, folder), *staged_dfs, run_time)
    return store(changes_df, f"{output}/delivery_preview").groupBy("action").count()


def refresh(
    spark: SparkSession, folder: str, output: str, *, run_time: datetime
) -> DataFrame:
    """Apply a source 2 delivery to an existing build."""
    refreshed_df = refresh_canonical(read_files(spark, folder), output, run_time)
    return refreshed_df.groupBy("action").count()


def maintain(
    spark: SparkSession, folder: str, build: str, table: str, *, run_time: datetime
) -> DataFrame:
    """Apply a delivery to a people table partitioned by merge date and initialized from a build."""
    layers = (building.STAGED_1, building.STAGED_2)
    staged_1_df, staged_2_df = (
        read_stored(spark, f"{build}/{name}") for name in layers
    )
    people_table = PartitionedPeopleTable(spark, table).start_from(
        merge_people(staged_1_df, staged_2_df, run_time)
    )
    people_table.apply_delivery(
        read_files(spark, folder), staged_1_df, run_time, run_time
    )
    return people_table.read().groupBy(MERGE_DATE).count().orderBy(MERGE_DATE)


def find(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Look up a person's record by key in a table managed by `maintain`."""
    return PartitionedPeopleTable(spark, table).find(key)


def stage_contacts(spark: SparkSession, source_3: str, output: str) -> DataFrame:
    """Stage the source 3 contact list."""
    return curation.store_source_3(read_stored(spark, source_3), output)


def merge(
    spark: SparkSession,
    output: str,
    staged: list[str],
    *,
    run_time: datetime,
    by_recency: bool,
) -> DataFrame:
    """Merge the staging tables of sources 1, 2, ... into one row per person and export the result.

    Each field comes from the first source that has a value or, with --by-recency, from the source
    with the latest record.
    """
    sources = {
        f"source_{n}": read_stored(spark, path) for n, path in enumerate(staged, 1)
    }
    policy = merging.RECENCY_POLICY if by_recency else merging.SOURCE_PRIORITY_POLICY
    canonical_df = curation.store_merged(sources, output, run_time, policy)
    store(building.publish_view(canonical_df), f"{output}/{building.EXPORT}")
    return quality.provenance_distribution(canonical_df)


def consolidate(
    spark: SparkSession,
    source_1: str,
    source_2: str,
    output: str,
    *,
    run_time: datetime,
) -> DataFrame:
    """Resolve identities to build one record per person across all their slugs."""
    staged_1_df = normalize_source_1(
        read_stored(spark, source_1), STAGED_COLUMNS_WITH_NUMBER
    )
    staged_2_df = normalize_source_2(
        read_stored(spark, source_2), run_time, STAGED_COLUMNS_WITH_NUMBER
    )
    return curation.store_identities(staged_1_df.unionByName(staged_2_df), output)


def derive(spark: SparkSession, canonical: str, *, run_time: datetime) -> DataFrame:
    """Recompute a canonical table's job categories and years of experience."""
    return building.recompute_derived_fields(Table(spark, canonical), run_time)


def gate(
    spark: SparkSession, table: str, output: str, *, rules: str | None = None
) -> Outcome:
    """Validate a canonical table and promote it only if every data quality rule passes.

    Pass a TOML file with --rules to replace the built-in rules.
    """
    quality_rules = gates.CANONICAL_RULES
    if rules:
        quality_rules = gates.parse_rules(Location(spark, rules).read_text())
    return building.promote_if_valid(read_stored(spark, table), output, quality_rules)


def check_schema(
    spark: SparkSession, table: str, output: str, *, sources: int = 2
) -> Outcome:
    """Validate a canonical table against its schema and save the keys of invalid rows.

    Set --sources to the number of sources the table was built from.
    """
    source_names = [f"source_{n + 1}" for n in range(sources)]
    return building.check_schema(read_stored(spark, table), output, source_names)


def errors(
    spark: SparkSession, canonical: str, *, code: str | None = None
) -> DataFrame:
    """Show canonical records with a normalization error."""
    return quality.filter_by_error(read_stored(spark, canonical), code)
