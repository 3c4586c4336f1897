"""Curation jobs that clean people data beyond the main build and save the rejected records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize, run_concurrently
from rosterfold.functions.json_values import to_compact_json
from rosterfold.functions.nested import alias_columns
from rosterfold.functions.text import profile_slug
from rosterfold.operators import enrichment, identities, merging, validation
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.history import carry_provenance
from rosterfold.operators.quality import count_duplicate_keys
from rosterfold.operators.staging import stage_source_3
from rosterfold.plans.build import CANONICAL
from rosterfold.plans.outcome import Outcome
from rosterfold.schemas import KEY, MEMBER_NUMBER, SOURCE_1, SOURCE_2
from rosterfold.sources.table import Table, store


def _store_valid_rows(
    screened: DataFrame, source: str, row_id: str, output: str
) -> DataFrame:
    """Write a source's valid rows and return the rejected rows, scanning the source once."""
    raw_columns = screened.drop("rejection").columns
    valid_table = Table(screened.sparkSession, f"{output}/valid_{source}")
    status = F.when(F.isnull("rejection"), "valid").otherwise("rejected")
    draft = valid_table.draft(
        screened.withColumn("verdict", status), split_by="verdict"
    )
    valid_table.replace(draft.part("valid", raw_columns))

    draft_df = valid_table.read(draft)
    is_rejected = F.col("verdict") == "rejected"
    return draft_df.filter(is_rejected).select(
        *alias_columns(source=F.lit(source), row_id=F.col(row_id)),
        "rejection.*",
        *alias_columns(
            invalid_share=draft_df.agg(F.avg(is_rejected.cast("int"))).scalar(),
            payload=to_compact_json(F.struct(*raw_columns)),
        ),
    )


def quarantine_records(raw_1: DataFrame, raw_2: DataFrame, output: str) -> DataFrame:
    """Write each source's valid rows, and quarantine invalid rows with their error and payload."""
    rejected_dfs = run_concurrently(
        raw_1.sparkSession,
        partial(
            _store_valid_rows,
            validation.flag_source_1_rejections(raw_1),
            SOURCE_1,
            "line_no",
            output,
        ),
        partial(
            _store_valid_rows,
            validation.flag_source_2_rejections(raw_2),
            SOURCE_2,
            "row_no",
            output,
        ),
    )
    return store(reduce(DataFrame.unionByName, rejected_dfs), f"{output}/quarantine")


def store_source_3(raw: DataFrame, output: str) -> DataFrame:
    """Replace source 3's staging table, and write raw contacts with no key to a separate table."""
    null_key_rows = raw.filter(profile_slug("profile_url").isNull())
    staged, _ = run_concurrently(
        raw.sparkSession,
        partial(store, stage_source_3(raw), f"{output}/stg_source_3"),
        partial(store, null_key_rows, f"{output}/keyless_source_3"),
    )
    return staged


def store_deduplicated(
    staged_1: DataFrame, staged_2: DataFrame, output: str, run_time: datetime
) -> Outcome:
    """Replace the canonical table with deduplicated records, after verifying key uniqueness."""
    table = Table(staged_1.sparkSession, f"{output}/{CANONICAL}")
    merged = merging.merge_deduplicated(staged_1, staged_2, run_time)
    draft = table.draft(derive_fields(merged, run_time))
    duplicate_keys = count_duplicate_keys(table.read(draft))
    if not duplicate_keys.isEmpty():
        return Outcome(duplicate_keys, failures=["some keys are repeated"])
    return Outcome(table.replace(draft).read())


def store_merged(
    sources: Mapping[str, DataFrame],
    output: str,
    run_time: datetime,
    policy: merging.MergePolicy = merging.SOURCE_PRIORITY_POLICY,
) -> DataFrame:
    """Merge any number of staged sources and replace the canonical table with the result.

    Existing records keep their first-seen timestamp, and versioning continues from the stored value.
    """
    merged = derive_fields(merging.merge_sources(sources, run_time, policy), run_time)
    table = Table(merged.sparkSession, f"{output}/{CANONICAL}")
    if table.exists():
        merged = carry_provenance(table.read(), merged)
    return table.replace(merged).read()


def store_merged_on_member_number(
    normalized: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Write the sources merged on member number, saving records with no valid number separately."""
    identity = F.struct("identity.full_name", "identity.headline").alias("identity")
    columns = ["source_system", "row_id", KEY, MEMBER_NUMBER, "raw_number", identity]
    # Materialize this projection for both outputs so the JSON is parsed only once.
    records = materialize(
        reduce(DataFrame.unionByName, normalized.values()).select(*columns)
    )
    sources = {
        name: records.filter(F.col("source_system") == name) for name in normalized
    }
    merged, _ = run_concurrently(
        records.sparkSession,
        partial(
            store, merging.merge_on_member_number(sources), f"{output}/people_by_number"
        ),
        partial(store, validation.without_number(records), f"{output}/without_number"),
    )
    return merged


def store_companies(raw_1: DataFrame, output: str) -> DataFrame:
    """Replace the company dimension table."""
    return store(enrichment.build_company_dimension(raw_1), f"{output}/companies")


def store_identities(normalized: DataFrame, output: str) -> DataFrame:
    """Write the slug-to-person mapping and one consolidated record per person."""
    summaries = identities.summarize_slugs(normalized)
    mapping = store(
        identities.map_slugs_to_clusters(summaries), f"{output}/person_of_slug"
    )
    people = identities.consolidate_identities(summaries, mapping)
    return store(people, f"{output}/people_consolidated")
