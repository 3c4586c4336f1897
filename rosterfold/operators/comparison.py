"""Cross-source comparison: join key overlap, field conflicts and source contribution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.functions.nested import (
    explode_structs,
    alias_columns,
    non_null,
    struct_of,
)
from rosterfold.functions.ranking import greatest_first
from rosterfold.functions.text import normalize_text
from rosterfold.operators.json_fields import extract_json_fields
from rosterfold.operators.merging import BOTH_SOURCES, align_top_ranked, recency_rank
from rosterfold.schemas import KEY, MEMBER_NUMBER, SOURCE_1, SOURCE_2

# Staged fields that both sources populate, mapped to their parent struct.
_SHARED_FIELDS = {
    **dict.fromkeys(schemas.IDENTITY.names, "identity"),
    **dict.fromkeys(("display_string", "locality"), "location"),
    **dict.fromkeys(("connections", "followers"), "social_metrics"),
}
_PLACE_FIELDS = ("display_string", "country", "locality", "country_code")


def key_overlap(
    left: DataFrame, right: DataFrame, candidates: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count left-only, right-only and shared values, and inner join rows, per candidate join key.

    ``candidates`` maps a name to the key's string expression on each side. The joins are never run;
    one pass counts each side's rows per value, and ``matched_pairs`` is the sum of their products.
    """

    def explode_keys(df: DataFrame, side: int) -> DataFrame:
        values = F.array(*(pair[side] for pair in candidates.values()))
        return df.select(
            F.lit(side).alias("side"), F.posexplode(values).alias("place", "value")
        )

    value_counts = (
        explode_keys(left, 0)
        .unionByName(explode_keys(right, 1))
        .filter(F.col("value").isNotNull())
        .groupBy("place", "value")
        .agg(
            *alias_columns(
                lefts=F.count_if(F.col("side") == 0),
                rights=F.count_if(F.col("side") == 1),
            )
        )
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")

    def summarize_key(index: int, name: str) -> Column:
        is_current_key = F.col("place") == index
        return struct_of(
            candidate=F.lit(name),
            left_only=F.count_if(is_current_key & (right_count == 0)),
            right_only=F.count_if(is_current_key & (left_count == 0)),
            shared=F.count_if(is_current_key & (left_count > 0) & (right_count > 0)),
            matched_pairs=F.coalesce(
                F.sum(F.when(is_current_key, left_count * right_count)), F.lit(0)
            ),
        )

    return value_counts.select(
        explode_structs(
            summarize_key(*candidate) for candidate in enumerate(candidates)
        )
    )


def compare_join_keys(raw_source_1: DataFrame, raw_source_2: DataFrame) -> DataFrame:
    """Run ``key_overlap`` on the five candidate join keys between the two raw sources."""
    key_schema = schemas.record(
        **dict.fromkeys(("id", KEY, MEMBER_NUMBER, "name"), schemas.TEXT)
    )
    candidates = {
        "id": (F.col("id"), F.col("id")),
        "slug": (F.col("linkedinid"), F.col(KEY)),
        "slug_folded": (normalize_text("linkedinid"), normalize_text(KEY)),
        "number": (F.col("linkedinnumid").cast("string"), F.col(MEMBER_NUMBER)),
        "name": (F.col("fullname"), F.col("name")),
    }
    return key_overlap(
        raw_source_1, extract_json_fields(raw_source_2, key_schema), candidates
    )


def source_conflicts(source_1: DataFrame, source_2: DataFrame) -> DataFrame:
    """Count matches, conflicts and nulls per field for people present in both sources.

    Only each person's last loaded record in each source is compared.
    """
    columns = [f"{parent}.{field}" for field, parent in _SHARED_FIELDS.items()]
    sources = {
        name: staged.select(KEY, "row_id", *columns)
        for name, staged in zip(BOTH_SOURCES, (source_1, source_2))
    }
    matched = align_top_ranked(sources, KEY, greatest_first("row_id")).dropna(
        subset=list(BOTH_SOURCES)
    )

    def summarize_field(field: str) -> Column:
        value_1 = F.col(f"{SOURCE_1}.{field}")
        value_2 = F.col(f"{SOURCE_2}.{field}")
        return struct_of(
            field=F.lit(field),
            both_null=F.count_if(value_1.isNull() & value_2.isNull()),
            only_source_1=F.count_if(value_1.isNotNull() & value_2.isNull()),
            only_source_2=F.count_if(value_1.isNull() & value_2.isNotNull()),
            agree=F.count_if(value_1 == value_2),
            conflict=F.count_if(value_1 != value_2),
        )

    return matched.select(explode_structs(map(summarize_field, _SHARED_FIELDS)))


def source_contribution(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Measure each staged source's contribution to identity and location fields in a priority merge.

    Per field and source, count the people for whom the source's value is non-null (``offered``),
    is selected by the merge (``supplied``), is overridden by a different value from a
    higher-priority source (``overruled``), or is the only one available (``only_source``).
    """
    fields = [f"identity.{name}" for name in schemas.IDENTITY.names]
    fields += [f"location.{name}" for name in _PLACE_FIELDS]
    flattened = {
        s: df.select(KEY, "row_id", "last_updated", *fields)
        for s, df in sources.items()
    }

    def build_field_candidates(field: str) -> Column:
        values = {source: F.col(f"{source}.{field}") for source in sources}
        non_null_values = non_null(
            F.when(
                value.isNotNull(), struct_of(source_system=F.lit(source), value=value)
            )
            for source, value in values.items()
        )
        return struct_of(field=F.lit(field), offers=non_null_values)

    aligned = align_top_ranked(flattened, KEY, recency_rank())
    by_field = aligned.select(
        explode_structs(
            map(build_field_candidates, (*schemas.IDENTITY.names, *_PLACE_FIELDS))
        )
    )
    candidates = by_field.select("*", F.posexplode("offers").alias("place", "offer"))
    return candidates.groupBy("field", "offer.source_system").agg(
        *alias_columns(
            offered=F.count("*"),
            supplied=F.count_if(F.col("place") == 0),
            overruled=F.count_if(F.col("offer.value") != F.col("offers")[0]["value"]),
            only_source=F.count_if(F.size("offers") == 1),
        )
    )
