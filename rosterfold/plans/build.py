"""Main build pipeline, from both raw sources to serving documents, and its quality gate."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from rosterfold.execution import run_concurrently, repartition_if_small
from rosterfold.operators import record_schema
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.export import build_serving_documents
from rosterfold.operators.gates import CANONICAL_RULES, GateRule, quality_gate
from rosterfold.operators.merging import BOTH_SOURCES, merge_canonical
from rosterfold.operators.quality import verify_build
from rosterfold.operators.skew import HotKeys, probe_hot_keys
from rosterfold.operators.staging import (
    STAGED_COLUMNS,
    drop_null_keys,
    normalize_source_2,
    stage_source_1,
    stage_source_2,
)
from rosterfold.operators.validation import (
    count_missing_in_source_1,
    count_missing_in_source_2,
)
from rosterfold.plans.outcome import Outcome, StepTracker
from rosterfold.schemas import KEY
from rosterfold.sources.table import TableManifest, Table, read_stored, store

RAW_1, RAW_2 = "raw_source_1", "raw_source_2"
STAGED_1 = "stg_source_1"
STAGED_2 = "stg_source_2"
CANONICAL = "people_canonical"
EXPORT = "serving_export"
LAYERS = (RAW_1, RAW_2, STAGED_1, STAGED_2, CANONICAL, EXPORT)
VERDICTS = "gate_verdicts"
RELEASED = "people_released"


def build_people_canonical(
    spark: SparkSession,
    source_1: str,
    source_2: str,
    output: str,
    run_time: datetime,
    fail_fast: bool = False,
) -> Outcome:
    """Validate, stage and merge both raw tables, derive fields, then publish and verify the output.

    Each source is parsed once, and nothing is committed until validation has run for both. Every
    table under ``output`` is replaced atomically, so an interrupted build is safe to rerun. A failed
    step is reported and its dependents are skipped; with ``fail_fast``, all later steps are skipped.
    """
    steps = StepTracker(fail_fast)

    def run_write_step(
        name: str, transform: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame | None:
        path = f"{output}/{name}"
        return steps.run(
            f"write {name}", lambda *args: store(transform(*args), path), *inputs
        )

    raw_1 = steps.run("read source 1", read_stored, spark, source_1)
    raw_2 = steps.run("read source 2", _read_source_2, spark, source_2)
    staging_tables = {
        name: Table(spark, f"{output}/{name}") for name in (STAGED_1, STAGED_2)
    }
    validated_sources = run_concurrently(
        spark,
        partial(
            steps.run,
            "validate source 1",
            _validate_source_1,
            staging_tables[STAGED_1],
            raw_1,
        ),
        partial(
            steps.run,
            "validate source 2",
            _validate_source_2,
            staging_tables[STAGED_2],
            raw_2,
            run_time,
        ),
    )
    staged_1, staged_2 = (
        steps.run(f"write {name}", _publish, table, source)
        for (name, table), source in zip(staging_tables.items(), validated_sources)
    )
    canonical = run_write_step(
        CANONICAL, merge_and_derive, staged_1, staged_2, run_time
    )
    export = run_write_step(EXPORT, publish_view, canonical)
    verification = steps.run(
        "verify", _verify, raw_1, raw_2, staged_1, staged_2, canonical, export
    )
    validation_counts = [source.counts for source in validated_sources if source]
    metrics = {"validation": validation_counts, "seconds": steps.seconds}
    return Outcome(verification, metrics, steps.failures)


def _read_source_2(spark: SparkSession, path: str) -> DataFrame:
    raw = read_stored(spark, path)
    if raw.isEmpty():
        raise ValueError(f"{path} has no rows")
    return repartition_if_small(raw, "row_no")


class _ValidatedSource(NamedTuple):
    """A source's missing-field counts and staging draft, computed in a single pass."""

    counts: dict
    draft: TableManifest


def _validate_source_1(table: Table, raw: DataFrame) -> _ValidatedSource:
    observation = Observation()
    draft = table.draft(
        stage_source_1(raw.observe(observation, *count_missing_in_source_1()))
    )
    return _ValidatedSource(observation.get, draft)


def _validate_source_2(
    table: Table, raw: DataFrame, run_time: datetime
) -> _ValidatedSource:
    observation = Observation()
    df = normalize_source_2(raw, run_time, (*STAGED_COLUMNS, "name", "json_line"))
    staged = drop_null_keys(df.observe(observation, *count_missing_in_source_2()))
    draft = table.draft(staged.select(*STAGED_COLUMNS))
    return _ValidatedSource(observation.get, draft)


def _publish(table: Table, source: _ValidatedSource) -> DataFrame:
    return table.replace(source.draft).read()


def _verify(*layers: DataFrame) -> DataFrame:
    tables = dict(zip(LAYERS, layers, strict=True))
    return verify_build(tables, tables[CANONICAL])


def merge_and_derive(
    staged_1: DataFrame,
    staged_2: DataFrame,
    run_time: datetime,
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Merge two staged sources into canonical records and add the derived fields."""
    return derive_fields(merge_canonical(staged_1, staged_2, run_time, hot), run_time)


def estimate_hot_keys(
    raw_1: DataFrame, raw_2: DataFrame, run_time: datetime
) -> tuple[HotKeys, HotKeys]:
    """Estimate hot keys by sampling both raw sources, for merges with no staging tables to count."""
    hot_keys_1, hot_keys_2 = run_concurrently(
        raw_1.sparkSession,
        partial(probe_hot_keys, raw_1, lambda df: stage_source_1(df, [KEY]), KEY),
        partial(
            probe_hot_keys, raw_2, lambda df: stage_source_2(df, run_time, [KEY]), KEY
        ),
    )
    return hot_keys_1, hot_keys_2


def build_canonical_from_raw(
    raw_1: DataFrame, raw_2: DataFrame, run_time: datetime
) -> DataFrame:
    """Build canonical records in a single-join query plan, without writing staging tables."""
    staged_1 = stage_source_1(raw_1)
    staged_2 = stage_source_2(raw_2, run_time)
    return merge_and_derive(
        staged_1, staged_2, run_time, estimate_hot_keys(raw_1, raw_2, run_time)
    )


def publish_view(canonical: DataFrame, name: str = EXPORT) -> DataFrame:
    """Create or replace the temp view of serving documents over a canonical table."""
    documents = build_serving_documents(canonical)
    documents.createOrReplaceTempView(name)
    return documents


def recompute_derived_fields(canonical: Table, run_time: datetime) -> DataFrame:
    """Recompute a stored table's derived fields, since tenure in current jobs increases daily."""
    return canonical.replace(derive_fields(canonical.read(), run_time)).read()


def promote_if_valid(
    canonical: DataFrame, output: str, rules: Sequence[GateRule] = CANONICAL_RULES
) -> Outcome:
    """Write a draft, save its quality gate results, and promote it only if all rules pass."""
    released_table = Table(canonical.sparkSession, f"{output}/{RELEASED}")
    draft = released_table.draft(canonical)
    result = run_quality_gate(released_table.read(draft), rules, f"{output}/{VERDICTS}")
    if not result.failures:
        released_table.replace(draft)
    return result


def run_quality_gate(df: DataFrame, rules: Sequence[GateRule], path: str) -> Outcome:
    """Write the quality gate results to ``path`` and report a failure for each failing rule."""
    result = Outcome(store(quality_gate(df, rules), path))
    for row in result.rows.collect():
        result.fail_if(not row.passed, f"{row.rule_id}: {row.violations} violations")
    return result


def check_schema(
    df: DataFrame, output: str, sources: Sequence[str] = BOTH_SOURCES
) -> Outcome:
    """Validate any version of the canonical table against its published schema.

    Violation counts and violating keys for each rule are written under ``output``. The check fails
    on a missing field, a type mismatch or a violation of a blocking rule.
    """
    rules = record_schema.build_field_constraints(sources)
    violation_counts, _ = run_concurrently(
        df.sparkSession,
        lambda: store(
            record_schema.count_violations(df, rules), f"{output}/schema_report"
        ),
        lambda: store(
            record_schema.find_violating_keys(df, rules), f"{output}/schema_violations"
        ),
    )
    mismatches = record_schema.find_schema_mismatches(df.schema)
    result = Outcome(
        violation_counts,
        failures=[f"{path} {message}" for path, message in mismatches.items()],
    )
    for row in violation_counts.filter("violations > 0").collect():
        reason = f"{row.rule}:{row.field}: {row.violations} violations"
        result.fail_if(row.rule != record_schema.NOT_NULL, reason)
    return result
