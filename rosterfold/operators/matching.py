"""Fuzzy matching of contacts to people by name and employer.

Names are deduplicated before matching, then blocked on employer and an exact first or last name.
Large blocks use a segment index to avoid pairwise comparison: if a name is split into k + 1
segments, k edits leave at least one segment unchanged and near its original offset. An equi-join on
segments therefore finds every match with few false positives (Li et al., "Pass-Join", 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.nested import explode_structs, alias_columns, struct_of
from rosterfold.functions.text import normalize_join_key, profile_slug
from rosterfold.operators.skew import lookup_join, salted_join
from rosterfold.schemas import KEY

MAX_EDIT_DISTANCE = 2

# Up to this block size, pairwise comparison costs no more than a segment index lookup.
_SMALL_BLOCK_THRESHOLD = 20
_NAME_PARTS = ["anchor", "first", "last"]


def _name_key() -> Column:
    """Build a string join key from the anchor, first name and last name."""
    return F.to_json(F.array(*_NAME_PARTS)).alias("name")


def _block_by_exact_name(df: DataFrame) -> DataFrame:
    """Emit two rows per distinct ``name``, one blocked on first name and one on last name.

    ``block`` holds the anchor and the exact-match part, and ``loose`` holds the fuzzy-match part.
    """
    blocking_cols = explode_structs(
        struct_of(
            block=F.to_json(F.array("anchor", F.lit(exact_col), exact_col)),
            loose=F.col(fuzzy_col),
        )
        for exact_col, fuzzy_col in (("first", "last"), ("last", "first"))
    )
    return (
        df.select(*_NAME_PARTS).dropna().distinct().select(_name_key(), blocking_cols)
    )


def _explode_range(low: Column, high: Column) -> Column:
    return F.explode(F.when(low <= high, F.sequence(low, high)))


def _segment_bounds() -> tuple[Column, Column]:
    """Return the offset and size of segment ``piece`` when ``length`` is split ``cuts + 1`` ways."""
    segment_idx = F.col("piece")
    length = F.col("length")
    num_segments = F.col("cuts") + 1
    start, end = (
        F.floor(n * length / num_segments).cast("int")
        for n in (segment_idx, segment_idx + 1)
    )
    return start, end - start


def _index_segments(person_names: DataFrame) -> DataFrame:
    """Build the segment index, with one row per segment of each person name."""
    start, size = _segment_bounds()
    return (
        person_names.withColumn("length", F.length("whole"))
        .withColumn("piece", _explode_range(F.lit(0), F.col("cuts")))
        .withColumn("text", F.substring("whole", start + 1, size))
    )


def _probe_substrings(contact_names: DataFrame) -> DataFrame:
    """Emit a row per substring of a contact name that could match a segment of a similar name."""
    max_edits = F.col("cuts")
    segment_idx = F.col("piece")
    probe_length = F.length("whole")
    start, size = _segment_bounds()
    # The first unchanged segment has at most ``segment_idx`` edits before it and the rest after it.
    length_diff = probe_length - F.col("length")
    remaining_edits = max_edits - segment_idx
    min_offset = F.greatest(
        start - segment_idx, start + length_diff - remaining_edits, F.lit(0)
    )
    max_offset = F.least(start + segment_idx, start + length_diff + remaining_edits)
    return (
        contact_names.withColumn(
            "length", _explode_range(probe_length - max_edits, probe_length + max_edits)
        )
        .withColumn("piece", _explode_range(F.lit(0), max_edits))
        .withColumn("offset", _explode_range(min_offset, max_offset))
        .withColumn("text", F.substring("whole", F.col("offset") + 1, size))
    )


def _find_similar_names(
    contacts: DataFrame, people: DataFrame, max_edits: int
) -> DataFrame:
    """Materialize pairs of contact (``name``) and person (``known``) names within ``max_edits``."""
    contact_names = materialize(_block_by_exact_name(contacts))
    contact_blocks = contact_names.select("block").distinct()
    person_names = materialize(
        lookup_join(
            _block_by_exact_name(people), contact_blocks, "block", ["name"], "semi"
        )
    )
    large_blocks = materialize(
        person_names.groupBy("block")
        .count()
        .filter(F.col("count") > _SMALL_BLOCK_THRESHOLD)
    )

    # In small blocks, every name gets a single empty segment, so all pairs are compared.
    is_large_block = F.col("count").isNotNull()
    segmentation_cols = {
        "whole": F.when(is_large_block, F.col("loose")).otherwise(""),
        "cuts": F.when(is_large_block, max_edits).otherwise(0),
    }
    contact_names = lookup_join(
        contact_names, large_blocks, "block", ["name"]
    ).withColumns(segmentation_cols)
    person_names = lookup_join(
        person_names, large_blocks, "block", ["name"]
    ).withColumns(segmentation_cols)

    join_key = F.concat_ws(":", "block", "length", "piece", "text").alias("entry")
    probes = _probe_substrings(contact_names).select(join_key, "name", "loose")
    # Avoid a broadcast join: Spark's size estimates ignore the rows that generators add.
    segments = _index_segments(person_names).select(
        join_key, *alias_columns(known=F.col("name"), other=F.col("loose"))
    )
    candidates = salted_join(probes, segments.hint("merge"), "entry", ["name"])
    pairs = candidates.select(
        "name", "known", F.levenshtein("loose", "other").alias("distance")
    )
    return materialize(pairs.filter(F.col("distance") <= max_edits).distinct())


def _with_similar_names(
    contacts: DataFrame, people: DataFrame, max_edits: int
) -> DataFrame:
    """Join each contact to every similar person name (``known``), with its edit ``distance``."""
    contact_names = contacts.dropna(subset=_NAME_PARTS).select("*", _name_key())
    return salted_join(
        contact_names,
        _find_similar_names(contacts, people, max_edits),
        "name",
        ["contact_id"],
    )


def expand_name_variants(
    contacts: DataFrame, people: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Expand each contact to every ``first`` and ``last`` that ``join_similar_names`` would match."""
    name_parts = F.from_json("known", "array<string>")
    variant_cols = {col_name: name_parts[i] for i, col_name in enumerate(_NAME_PARTS)}
    variants = _with_similar_names(contacts, people, max_edits).withColumns(
        variant_cols
    )
    return variants.select(*contacts.columns)


def join_similar_names(
    contacts: DataFrame, people: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Join contacts to people on anchor, one exact name part and the other within ``max_edits``.

    Both inputs need ``anchor``, ``first`` and ``last``, plus ``contact_id`` or the person's key.
    A pair appears once for each of the person's matching names, with its edit ``distance``. The
    joins are salted to spread contacts with a common name across tasks.
    """
    person_names = (
        people.dropna(subset=_NAME_PARTS)
        .select(_name_key().alias("known"), KEY)
        .distinct()
    )
    matched_contacts = _with_similar_names(
        contacts.select("contact_id", *_NAME_PARTS), people, max_edits
    )
    pairs = salted_join(
        matched_contacts, person_names.hint("merge"), "known", ["contact_id"]
    )
    return pairs.select("contact_id", KEY, "distance")


def normalize_contact_names(raw_source_3: DataFrame) -> DataFrame:
    """Normalize source 3 contacts for matching and extract their ``slug`` where available."""
    return raw_source_3.select(
        "contact_id",
        *alias_columns(
            slug=profile_slug("profile_url"),
            first=normalize_join_key("given_name"),
            last=normalize_join_key("family_name"),
            employer=normalize_join_key("employer"),
            title=normalize_join_key("job_line"),
            town=normalize_join_key("town"),
        ),
    )


def normalize_person_names(raw_source_1: DataFrame) -> DataFrame:
    """Normalize source 1 records with a non-empty key for matching, preserving array order."""

    def normalize_array(values: Column) -> Column:
        return F.array_distinct(
            F.array_compact(
                F.transform(values, lambda value: normalize_join_key(value))
            )
        )

    positions = F.flatten(F.array_compact("experiencelist.positionlist"))
    return raw_source_1.filter(F.col("linkedinid") != "").select(
        "line_no",
        *alias_columns(
            linkedin_id=F.col("linkedinid"),
            first=normalize_join_key("firstname"),
            last=normalize_join_key("lastname"),
            employers=normalize_array(F.col("experiencelist.companyname")),
            titles=normalize_array(positions["title"]),
            town=normalize_join_key("locationdetails.locality.name"),
        ),
    )


def match_keyless_contacts(
    raw_source_3: DataFrame, raw_source_1: DataFrame
) -> DataFrame:
    """Match contacts without a slug to similarly named people who have worked for their employer.

    ``is_best`` marks a match with a strictly lower edit distance than the contact's other matches.
    """
    contacts = normalize_contact_names(raw_source_3).filter(F.isnull("slug"))
    pairs = join_similar_names(
        contacts.withColumnRenamed("employer", "anchor"),
        normalize_person_names(raw_source_1).withColumn(
            "anchor", F.explode_outer("employers")
        ),
    )
    matches = materialize(
        pairs.groupBy("contact_id", KEY).agg(F.min("distance").alias("distance"))
    )
    min_distances = (
        matches.groupBy("contact_id", "distance")
        .count()
        .groupBy("contact_id")
        .agg(
            *alias_columns(
                closest=F.min("distance"), ties=F.min_by("count", "distance")
            )
        )
    )
    is_best = (F.col("distance") == F.col("closest")) & (F.col("ties") == 1)
    joined = lookup_join(matches, min_distances, "contact_id", [KEY])
    return joined.select("contact_id", KEY, "distance", is_best.alias("is_best"))
