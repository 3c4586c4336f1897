"""Enrich source 2 with company and location lookup tables built from source 1.

Both lookups grow with the data, so they are materialized first to estimate their size. When they
are too large to broadcast, ``lookup_join`` splits up the hot keys (large employers and cities).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import is_broadcastable, materialize
from rosterfold.functions.nested import explode_structs, alias_columns, struct_of
from rosterfold.functions.ranking import (
    first_non_null_by_rank,
    greatest_first,
    latest_first,
)
from rosterfold.functions.text import normalize_join_key
from rosterfold.operators.skew import first_per_group, lookup_join
from rosterfold.schemas import KEY

COMPANY_FACTS = ("headcount", "industry", "financing_status")
PLACE_LEVELS = ("country", "region", "locality")


def _join_lookup_table(
    facts: DataFrame, lookup: DataFrame, join_key: str, id_cols: list[str]
) -> DataFrame:
    materialized_lookup = materialize(lookup)
    # Hot key detection also scans the fact table, so materialize it to avoid parsing it twice.
    parsed_facts = (
        facts if is_broadcastable(materialized_lookup) else materialize(facts)
    )
    return lookup_join(parsed_facts, materialized_lookup, join_key, id_cols)


def build_company_dimension(raw_source_1: DataFrame) -> DataFrame:
    """Return one row per company, with each attribute's latest non-null value and a people count."""
    jobs = raw_source_1.select(
        "*", F.posexplode("experiencelist").alias("place", "entry")
    )
    entry = F.col("entry")
    jobs = jobs.filter(entry["companyid"].isNotNull()).select(
        "linkedinid",
        *alias_columns(
            company_id=entry["companyid"],
            company_name=entry["companyname"],
            headcount=entry["company"]["headcount"],
            industry=entry["company"]["industry"],
            financing_status=entry["company"]["financingstatus"],
            rank=struct_of(
                age=latest_first("lastupdated"),
                row=greatest_first("line_no"),
                place=F.col("place"),
            ),
        ),
    )
    return jobs.groupBy("company_id").agg(
        *(
            first_non_null_by_rank(column, F.col("rank"))
            for column in ("company_name", *COMPANY_FACTS)
        ),
        F.count_distinct("linkedinid").alias("people"),
    )


def enrich_companies(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Join company attributes to jobs on normalized company name.

    If several companies share a name, the one with the most people is used.
    """
    company_lookup = first_per_group(
        companies.withColumn("name", normalize_join_key("company_name")),
        ["name"],
        [F.desc("people"), "company_id"],
    ).select("name", "company_id", *COMPANY_FACTS)
    job_cols = ["row_id", "job_no", KEY, "company_name"]
    keyed_jobs = jobs.select(
        *job_cols, normalize_join_key("company_name").alias("name")
    )
    enriched = _join_lookup_table(
        keyed_jobs, company_lookup, "name", ["row_id", "job_no"]
    )
    return enriched.select(*job_cols, "company_id", *COMPANY_FACTS)


def build_gazetteer(source_1: DataFrame) -> DataFrame:
    """Map each location ``text`` in normalized source 1 records to a country, region and locality.

    A display string resolves to its most frequent location. Failing that, a locality name
    resolves to that locality, provided the name is unambiguous.
    """
    locations = source_1.select("location.*").filter(F.col("country").isNotNull())
    lookup_keys = explode_structs(
        struct_of(text=normalize_join_key(column), matched_by=F.lit(matched_by))
        for matched_by, column in (
            ("display", "display_string"),
            ("locality", "locality"),
        )
    )
    match_counts = (
        locations.select(*PLACE_LEVELS, lookup_keys)
        .filter(F.col("text").isNotNull())
        .groupBy("text", "matched_by", *PLACE_LEVELS)
        .count()
    )
    nulls_last = (
        part for level in PLACE_LEVELS for part in (F.isnull(level), F.col(level))
    )
    rank = F.struct("matched_by", -F.col("count"), *nulls_last)
    best_matches = match_counts.groupBy("text").agg(
        F.min_by(F.struct(*PLACE_LEVELS, "matched_by"), rank).alias("winner"),
        F.count("*").alias("candidates"),
    )
    is_resolvable = (F.col("winner.matched_by") == "display") | (
        F.col("candidates") == 1
    )
    return best_matches.filter(is_resolvable).select("text", "winner.*")


def resolve_locations(staged: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each record's free-text ``city`` to a structured location using the gazetteer."""
    city = F.col("location.locality")
    cities = staged.select(
        "row_id", *alias_columns(city=city, text=normalize_join_key(city))
    )
    return _join_lookup_table(cities, gazetteer, "text", ["row_id"]).drop("text")
