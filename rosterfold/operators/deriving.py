"""Derived fields for canonical records: job category and years of experience."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.dates import date_literal, days_to_years
from rosterfold.functions.nested import struct_of
from rosterfold.functions.portfolio import classify_keywords
from rosterfold.functions.reuse import built_once

# Stored on every record, so that consumers can tell which rules produced its values.
COMPUTATION_METHOD = "v1: headline_keywords + experience_date_math"


def days_in_job(start: Column, end: Column, run_time: datetime) -> Column:
    """Return a job's duration in days. A null end defaults to the run date; a null start gives null."""
    return F.datediff(F.coalesce(end, date_literal(run_time)), start)


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def days_of_experience(jobs: Column | str, run_time: datetime) -> Column:
    """Sum job durations in days, returning null if no job has a start date.

    Overlapping jobs are double-counted. ``careers.years_non_overlapping`` counts each day once.
    """

    def add_job_days(total: Column, job: Column) -> Column:
        return null_safe_add(
            total, days_in_job(job["start_date"], job["end_date"], run_time)
        )

    return F.aggregate(jobs, F.lit(None).cast("bigint"), add_job_days)


@built_once
def _derived_fields(run_time: datetime) -> Column:
    return struct_of(
        primary_portfolio=classify_keywords("identity.headline"),
        years_of_experience=days_to_years(days_of_experience("experience", run_time)),
        computation_method=F.lit(COMPUTATION_METHOD),
    )


def derive_fields(canonical: DataFrame, run_time: datetime) -> DataFrame:
    """Populate ``derived_fields`` on every canonical record, leaving other columns unchanged."""
    return canonical.withColumn("derived_fields", _derived_fields(run_time))
