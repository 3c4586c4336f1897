"""Extract, deduplicate and analyze jobs, education and certifications.

Functions that take ``staged`` accept one staged source or the union of several.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterfold import schemas
from rosterfold.functions.dates import (
    date_literal,
    days_to_years,
    parse_issue_month,
    parse_year,
)
from rosterfold.functions.nested import alias_columns, non_null, struct_of
from rosterfold.functions.portfolio import OTHER, classify_keywords
from rosterfold.functions.ranking import first_non_null_by_rank, greatest_first
from rosterfold.functions.resolving import get_source_values, source_systems
from rosterfold.operators.deriving import null_safe_add, days_in_job, days_of_experience
from rosterfold.operators.json_fields import explode_with_position, extract_json_fields
from rosterfold.operators.merging import BOTH_SOURCES, nest_by_source
from rosterfold.operators.staging import source_2_job
from rosterfold.schemas import KEY, SOURCE_1, SOURCE_2


def explode_jobs(staged: DataFrame) -> DataFrame:
    """Return one row per job, numbered within its record by ``job_no``."""
    jobs = explode_with_position(staged, "experience", "job_no", "row_id", KEY)
    return jobs.select("row_id", "job_no", KEY, *schemas.JOBS.elementType.names)


def explode_schools(staged: DataFrame) -> DataFrame:
    """Return one row per school, numbered within its record by ``school_no``."""
    schools = explode_with_position(staged, "education", "school_no", "row_id", KEY)
    return schools.select(
        "row_id", "school_no", KEY, *schemas.SCHOOLS.elementType.names
    )


def _explode_source_2_array(
    raw: DataFrame, field: str, schema: ArrayType, pos_col: str
) -> DataFrame:
    """Explode a source 2 array with its fields as strings, skipping records with a null key."""
    records = extract_json_fields(
        raw, schemas.record(linkedin_id=schemas.TEXT, **{field: schema})
    )
    return explode_with_position(
        records.filter(F.col(KEY).isNotNull()), field, pos_col, "row_no", KEY
    )


def expand_grouped_positions(raw_source_2: DataFrame) -> DataFrame:
    """Explode source 2 jobs, replacing each company group with its nested positions.

    Staging reads such a group as one undated job. An ungrouped job has ``position_no`` 0.
    """
    entries = _explode_source_2_array(
        raw_source_2, "experience", schemas.SOURCE_2_GROUPED_JOBS, "job_no"
    )
    roles = entries.select(
        "*", F.posexplode_outer("positions").alias("place", "position")
    )
    role = F.when(F.isnull("place"), F.struct(*schemas.SOURCE_2_ROLE)).otherwise(
        F.col("position")
    )
    return roles.withColumns(
        {
            "position_no": F.coalesce(F.col("place") + 1, F.lit(0)),
            "job": source_2_job(F.struct("company", "company_id"), role),
        }
    ).select("row_no", "job_no", "position_no", KEY, "job.*")


def recover_education_dates(raw_source_2: DataFrame) -> DataFrame:
    """Parse source 2 education start and end years as dates; ``unreadable`` counts parse failures."""
    schools = _explode_source_2_array(
        raw_source_2, "education", schemas.SOURCE_2_SCHOOL_YEARS, "school_no"
    )
    start = F.col("start_year")
    end = F.col("end_year")
    invalid_start, invalid_end = (
        (year.isNotNull() & parse_year(year).isNull()).cast("int")
        for year in (start, end)
    )
    return schools.select(
        "row_no",
        "school_no",
        KEY,
        *alias_columns(
            institution_name=F.col("title"),
            start_date=parse_year(start),
            end_date=parse_year(end),
            unreadable=invalid_start + invalid_end,
        ),
    )


def explode_certificates(raw_source_2: DataFrame) -> DataFrame:
    """Return one row per source 2 certificate, parsing the issue month from free text."""
    schema = schemas.SOURCE_2_CERTIFICATES
    return _explode_source_2_array(
        raw_source_2, "certifications", schema, "cert_no"
    ).select(
        "row_no",
        "cert_no",
        KEY,
        "title",
        F.col("subtitle").alias("issuing_org"),
        "credential_id",
        parse_issue_month("meta").alias("issued_month"),
    )


def dedupe_entries(
    entries: DataFrame,
    pos_col: str,
    dedupe_keys: Sequence[Column],
    value_cols: Sequence[str],
    fill: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate each person's entries on ``dedupe_keys``, with the group size in ``copies``.

    Entries are ranked by source name, then last loaded record first, then array position.
    Any ``value_cols`` also listed in ``fill`` take the highest-ranked non-null value.
    """
    rank = struct_of(
        source=F.col("source_system"),
        row=greatest_first("row_id"),
        place=F.col(pos_col),
    )
    output_cols = ["source_system", "row_id", pos_col, KEY, *value_cols]
    group_keys = (column.alias(f"match_{i}") for i, column in enumerate(dedupe_keys))
    groups = entries.groupBy(KEY, *group_keys).agg(
        F.min_by(F.struct(*output_cols), rank).alias("kept"),
        *(first_non_null_by_rank(column, rank) for column in fill),
        F.count("*").alias("copies"),
        F.max("source_system").alias("last_source"),
    )
    return groups.select(
        *(column if column in fill else f"kept.{column}" for column in output_cols),
        "copies",
        (F.col("last_source") != F.col("kept.source_system")).alias("in_both"),
    )


def _coalesce_to_empty(*columns: str) -> list[Column]:
    return [F.coalesce(column, F.lit("")) for column in columns]


def dedupe_jobs(jobs: DataFrame) -> DataFrame:
    """Deduplicate each person's jobs on company name, title and start month.

    IDs cannot serve as the key, because each source has its own company IDs and date format.
    """
    dedupe_keys = [
        *_coalesce_to_empty("company_name", "title"),
        F.trunc("start_date", "month"),
    ]
    value_cols = ["company_name", "title", "start_date", "end_date", "is_current"]
    return dedupe_entries(jobs, "job_no", dedupe_keys, value_cols)


def dedupe_schools(schools: DataFrame) -> DataFrame:
    """Deduplicate each person's schools on institution and field, keeping the first non-null degree."""
    value_cols = [
        "institution_name",
        "field_of_study",
        "degree",
        "start_date",
        "end_date",
    ]
    dedupe_keys = _coalesce_to_empty("institution_name", "field_of_study")
    return dedupe_entries(
        schools, "school_no", dedupe_keys, value_cols, fill=["degree"]
    )


def find_job_period_anomalies(jobs: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per job and date anomaly that would distort years of experience."""
    start = F.col("start_date")
    end = F.col("end_date")
    today = date_literal(run_time)
    checks = {
        "NO_START": start.isNull(),
        "UNREADABLE_END": end.isNull() & ~F.col("is_current"),
        "ENDS_BEFORE_START": end < start,
        "FUTURE_START": start > today,
        "FUTURE_END": end > today,
    }
    anomaly = F.explode(
        non_null(F.when(condition, name) for name, condition in checks.items())
    )
    return jobs.select(
        "source_system", "row_id", "job_no", anomaly.alias("anomaly"), KEY, start, end
    )


def classify_by_title(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Return each person's most recent and longest-held job titles, with their job categories."""

    def top_job_by(metric: Callable[[Column], Column]) -> Column:
        def sort_key(job: Column) -> Column:
            is_complete = job["title"].isNotNull() & job["start_date"].isNotNull()
            return F.when(is_complete, struct_of(rank=-metric(job), title=job["title"]))

        return F.array_min(F.transform("experience", sort_key))

    records = staged.select(
        KEY,
        *alias_columns(
            recent=top_job_by(lambda job: F.unix_date(job["start_date"])),
            longest=top_job_by(
                lambda job: days_in_job(job["start_date"], job["end_date"], run_time)
            ),
        ),
    )
    recent = F.min("recent")["title"]
    longest = F.min("longest")["title"]
    return records.groupBy(KEY).agg(
        *alias_columns(
            recent_title=recent,
            recent_portfolio=classify_keywords(recent),
            longest_title=longest,
            longest_portfolio=classify_keywords(longest),
        )
    )


def years_non_overlapping(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each person's distinct days employed and continuous employment periods (``spells``).

    Only the longest job per start date is kept, so the window processes at most one row per person
    and calendar day, however often a profile was loaded.
    """
    jobs = staged.select(KEY, F.inline_outer("experience"))
    periods = jobs.groupBy(KEY, F.col("start_date").alias("start")).agg(
        F.max(F.coalesce("end_date", date_literal(run_time))).alias("end")
    )
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reached")
    preceding_window = (
        Window.partitionBy(KEY)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = periods.withColumn(
        "reached", F.max(F.when(end > start, end)).over(preceding_window)
    )

    new_days = F.greatest(F.datediff(end, F.greatest(start, prev_max_end)), F.lit(0))
    is_new_period = (end > start) & (prev_max_end.isNull() | (start > prev_max_end))
    totals = periods.groupBy(KEY).agg(
        F.sum(F.when(start.isNotNull(), new_days)).alias("days_employed"),
        F.sum(F.when(start.isNotNull(), is_new_period.cast("int"))).alias("spells"),
    )
    return totals.withColumn(
        "years_of_experience", days_to_years(F.col("days_employed"))
    )


def portfolio_by_source_mix(
    source_1: DataFrame, source_2: DataFrame, run_time: datetime
) -> DataFrame:
    """Aggregate canonical records, people and experience by source combination and job category.

    Jobs from different staged sources are never equal, so each record is reduced to its category
    and days of experience before any shuffle. A person's records that match on both values are
    pre-aggregated into one row before the join.
    """
    headline = F.col("identity.headline")
    derived_cols = alias_columns(
        portfolio=F.when(headline.isNotNull(), classify_keywords(headline)),
        days=days_of_experience(F.array_distinct("experience"), run_time),
    )

    def pre_aggregate(staged: DataFrame, source: str) -> DataFrame:
        projected = staged.select(KEY, "source_system", *derived_cols)
        return nest_by_source(projected.groupBy(*projected.columns).count(), source)

    first_count, second_count = (
        F.coalesce(n, F.lit(1)) for n in get_source_values(BOTH_SOURCES, "count")
    )
    joined = pre_aggregate(source_1, SOURCE_1).join(
        pre_aggregate(source_2, SOURCE_2), KEY, "full_outer"
    )
    merged = joined.select(
        KEY,
        *alias_columns(
            sources=F.array_join(source_systems(BOTH_SOURCES), ","),
            primary_portfolio=F.coalesce(
                *get_source_values(BOTH_SOURCES, "portfolio"), F.lit(OTHER)
            ),
            years=days_to_years(
                null_safe_add(*get_source_values(BOTH_SOURCES, "days"))
            ),
            records=first_count * second_count,
        ),
    )
    years, records = F.col("years"), F.col("records")
    groups = merged.groupBy("sources", "primary_portfolio").agg(
        *alias_columns(
            records=F.sum(records),
            people=F.count_distinct(KEY),
            dated_records=F.sum(F.when(years.isNotNull(), records).otherwise(0)),
            # Sum as decimal for a deterministic total; floating-point sums depend on row order.
            total_years=F.sum(years.cast("decimal(14,1)") * records).cast("double"),
        )
    )
    return groups.withColumn("avg_years", F.try_divide("total_years", "dated_records"))
