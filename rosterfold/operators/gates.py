"""Release gates: declarative data quality rules that a table must pass before it is published."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.nested import explode_structs, struct_of
from rosterfold.functions.portfolio import PORTFOLIOS
from rosterfold.operators.record_schema import (
    ENUM,
    REQUIRED,
    FieldConstraint,
    build_field_constraints,
)

# Null rates for keys and names at or above which the data is unfit to serve.
NULL_KEY_RATE_THRESHOLD = 0.001
NULL_NAME_RATE_THRESHOLD = 0.01
# Row count changes of up to this percentage are considered normal.
CHANGE_TOLERANCE_PERCENT = 10

NAME_NULL_RATE = "name_null_rate"
STABLE_SIZE = "stable_size"


@dataclass(frozen=True)
class GateRule:
    """A rule whose ``violations`` are counted by a SQL aggregate over the table.

    The rule passes if there are no violations or the violation rate is below ``tolerated_share``.
    """

    rule_id: str
    violations: str
    tolerated_share: float = 0.0


IDENTITY_RULES = (
    GateRule(
        NAME_NULL_RATE, "count_if(identity.full_name IS NULL)", NULL_NAME_RATE_THRESHOLD
    ),
    GateRule("unique_keys", "count(*) - count(DISTINCT linkedin_id)"),
)
CANONICAL_RULES = (
    *IDENTITY_RULES,
    GateRule(
        "known_portfolio",
        f"count(*) - count_if(derived_fields.primary_portfolio IN {PORTFOLIOS})",
    ),
    GateRule(
        "sane_years",
        "count_if(derived_fields.years_of_experience NOT BETWEEN 0 AND 70)",
    ),
    GateRule(
        "sane_counts",
        "count_if(social_metrics.connections < 0 OR social_metrics.followers < 0)",
    ),
)
# Vendor data always has a few invalid dates and counts, so only a high rate blocks a release.
RELEASE_RULES = tuple(
    replace(rule, tolerated_share=0.05) if rule.rule_id.startswith("sane_") else rule
    for rule in CANONICAL_RULES
)

_ENTRY_SOURCE_PATHS = ("experience[].source_system", "education[].source_system")


def record_rules(sources: Sequence[str]) -> list[GateRule]:
    """Build rules that check for a non-empty canonical table, required fields and enum values."""
    constraints = [
        *(rule for rule in build_field_constraints(sources) if rule.is_blocking),
        FieldConstraint("provenance.source_systems[]", REQUIRED),
        *(
            FieldConstraint(f, rule, sources)
            for f in _ENTRY_SOURCE_PATHS
            for rule in (REQUIRED, ENUM)
        ),
    ]
    return [
        GateRule("has_records", "int(count(*) = 0)"),
        GateRule("has_a_source", "count_if(get(provenance.source_systems, 0) IS NULL)"),
        *(
            GateRule(f"{c.rule}:{c.field}", f"sum({c.violations()})")
            for c in constraints
        ),
    ]


def readable_files_rule(unreadable_file_count: int) -> GateRule:
    """Build a rule that requires all of a table's input files to be readable."""
    return GateRule("readable_files", str(unreadable_file_count))


def row_count_rule(previous_count: int) -> GateRule:
    """Build a rule that limits row count drift. Each row beyond the tolerance is a violation."""
    tolerance = previous_count * CHANGE_TOLERANCE_PERCENT // 100
    return GateRule(
        STABLE_SIZE, f"greatest(abs(count(*) - {previous_count}) - {tolerance}, 0)"
    )


def parse_rules(toml: str) -> list[GateRule]:
    """Parse rules from a TOML string with one table per rule, keyed by rule ID."""
    return [
        GateRule(rule_id, **settings)
        for rule_id, settings in tomllib.loads(toml).items()
    ]


def quality_gate(df: DataFrame, rules: Sequence[GateRule]) -> DataFrame:
    """Evaluate all rules in a single pass and return one result row per rule."""
    row_count = F.count("*")

    def evaluate_rule(rule: GateRule) -> Column:
        violations = F.coalesce(F.expr(rule.violations).cast("bigint"), F.lit(0))
        is_within_tolerance = F.try_divide(violations, row_count) < rule.tolerated_share
        return struct_of(
            rule_id=F.lit(rule.rule_id),
            checked=row_count,
            violations=violations,
            passed=(violations == 0) | is_within_tolerance.eqNullSafe(True),
        )

    return df.select(explode_structs(map(evaluate_rule, rules)))
