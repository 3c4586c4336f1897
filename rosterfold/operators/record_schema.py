"""Validate nested canonical records against the published schema that consumers rely on.

Fields are identified by path, where ``[]`` denotes every element of an array.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rosterfold.functions.nested import explode_structs, non_null, struct_of
from rosterfold.functions.portfolio import PORTFOLIOS
from rosterfold.schemas import CANONICAL_PERSON, KEY, SOURCE_1, SOURCE_2

REQUIRED = "required"
NOT_NULL = "not_null"
ENUM = "enum"

# A record is unusable without these fields.
_REQUIRED_FIELDS = (
    "canonical_id",
    "linkedin_id",
    "identity",
    "provenance",
    "provenance.source_systems",
    "provenance.first_seen_at",
    "provenance.last_merged_at",
    "provenance.record_version",
    "identity_sources[].source_system",
)
# Non-nullable in the published schema, though vendors do not always supply them.
_NOT_NULL_FIELDS = (
    "identity_sources[].last_updated",
    "location.location_ids[]",
    "social_metrics.metrics_as_of",
    "experience[].experience_id",
    "experience[].is_current",
    "education[].education_id",
    "skills[]",
    "computed_signals",
)


def field_types(schema: StructType) -> dict[str, str]:
    """Map every field path in a schema, including nested paths, to its type name."""

    def walk(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
        yield path, data_type.typeName()
        if isinstance(data_type, ArrayType):
            yield from walk(f"{path}[]", data_type.elementType)
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from walk(f"{path}.{field.name}", field.dataType)

    return dict(entry for field in schema for entry in walk(field.name, field.dataType))


_PUBLISHED_TYPES = field_types(CANONICAL_PERSON)


@dataclass(frozen=True)
class FieldConstraint:
    """Requires a field to be non-null or, for an enum, to hold only ``allowed`` values and nulls.

    The methods build per-record SQL expressions for a table with the given ``types``. A field
    missing from the table is treated as null, and a missing array as empty.
    """

    field: str
    rule: str
    allowed: Sequence[str] = ()

    @property
    def is_blocking(self) -> bool:
        """Whether a single violation blocks the table from being served."""
        return self.rule != NOT_NULL

    def checked(self, types: Mapping[str, str] = _PUBLISHED_TYPES) -> str:
        """Return a SQL expression that counts the values checked in a record."""
        array_path, is_array, _ = self.field.partition("[]")
        if not is_array:
            return "1"
        return (
            f"ifnull(array_size({array_path}), 0)"
            if f"{array_path}[]" in types
            else "0"
        )

    def violations(self, types: Mapping[str, str] = _PUBLISHED_TYPES) -> str:
        """Return a SQL expression that counts the violations in a record."""
        if self.field not in types:
            return "0" if self.rule == ENUM else self.checked(types)
        array_path, is_array, element_path = self.field.partition("[]")
        if not is_array:
            return f"if({self._is_broken_by(self.field)}, 1, 0)"
        is_invalid = self._is_broken_by("item")
        return f"ifnull(array_size(filter({array_path}{element_path}, item -> {is_invalid})), 0)"

    def _is_broken_by(self, value: str) -> str:
        if self.rule != ENUM:
            return f"{value} IS NULL"
        return f"string({value}) NOT IN ({', '.join(map(repr, self.allowed))})"


def build_field_constraints(
    sources: Sequence[str] = (SOURCE_1, SOURCE_2)
) -> list[FieldConstraint]:
    """Build the published constraints for records merged from the given sources."""
    return [
        *(FieldConstraint(field, REQUIRED) for field in _REQUIRED_FIELDS),
        *(FieldConstraint(field, NOT_NULL) for field in _NOT_NULL_FIELDS),
        FieldConstraint("identity_sources[].source_system", ENUM, sources),
        FieldConstraint("provenance.source_systems[]", ENUM, sources),
        FieldConstraint("derived_fields.primary_portfolio", ENUM, PORTFOLIOS),
    ]


def find_schema_mismatches(schema: StructType) -> dict[str, str]:
    """Find published fields that are missing or have the wrong type. Extra fields are allowed.

    Fields nested under a mismatched field are not reported separately.
    """
    actual_types, mismatches = field_types(schema), {}
    for path, expected in _PUBLISHED_TYPES.items():
        has_mismatched_parent = any(
            path.startswith((f"{p}.", f"{p}[]")) for p in mismatches
        )
        if actual_types.get(path) != expected and not has_mismatched_parent:
            mismatches[path] = (
                f"is {actual_types[path]}, not {expected}"
                if path in actual_types
                else "is missing"
            )
    return mismatches


def _count_violations_per_record(
    people_df: DataFrame, constraints: Sequence[FieldConstraint]
) -> DataFrame:
    """Return each record's key with ``checked_<n>`` and ``violations_<n>`` for the nth constraint."""
    types = field_types(people_df.schema)
    return people_df.selectExpr(
        f"string({KEY if KEY in types else 'NULL'}) AS {KEY}",
        *(
            f"{constraint.checked(types)} AS checked_{n}"
            for n, constraint in enumerate(constraints)
        ),
        *(
            f"{constraint.violations(types)} AS violations_{n}"
            for n, constraint in enumerate(constraints)
        ),
    )


def count_violations(
    people_df: DataFrame, constraints: Sequence[FieldConstraint]
) -> DataFrame:
    """Count the values ``checked``, ``violations`` and affected ``people`` per field and rule.

    In one pass, each task aggregates valid records into one row and invalid ones into one per key.
    """
    counts_df = _count_violations_per_record(people_df, constraints)
    has_violations = sum(F.col(f"violations_{n}") for n in range(len(constraints))) > 0
    per_person_df = counts_df.groupBy(
        F.when(has_violations, F.col(KEY)).alias(KEY)
    ).agg(*(F.sum(name).alias(name) for name in counts_df.columns[1:]))
    totals = (
        struct_of(
            field=F.lit(constraint.field),
            rule=F.lit(constraint.rule),
            checked=F.coalesce(F.sum(f"checked_{n}"), F.lit(0)),
            violations=F.coalesce(F.sum(f"violations_{n}"), F.lit(0)),
            people=F.count(F.when(F.col(f"violations_{n}") > 0, F.col(KEY))),
        )
        for n, constraint in enumerate(constraints)
    )
    return per_person_df.select(explode_structs(totals))


def find_violating_keys(
    people_df: DataFrame, constraints: Sequence[FieldConstraint]
) -> DataFrame:
    """Return one row for each key, ``field`` and ``rule`` with a violation."""
    violations = non_null(
        F.when(
            F.col(f"violations_{n}") > 0,
            struct_of(field=F.lit(c.field), rule=F.lit(c.rule)),
        )
        for n, c in enumerate(constraints)
    )
    return (
        _count_violations_per_record(people_df, constraints)
        .select(KEY, F.inline(violations))
        .distinct()
    )
