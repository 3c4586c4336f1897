"""Queries on career data: job categories, experience, employers and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterfold.functions.portfolio import classify_keywords
from rosterfold.operators import careers, enrichment
from rosterfold.plans import curation, learning
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.schemas import KEY
from rosterfold.session import new_scratch_path


def portfolio_by_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate headcount and experience by source combination and job category."""
    dataset = Dataset(spark, folder)
    columns = ("identity", "experience")
    return careers.portfolio_by_source_mix(
        dataset.staged_1(*columns), dataset.staged_2(*columns), RUN_TIME
    )


def classify_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a job category to each source 1 row based on its headline keywords."""
    category = classify_keywords("headline").alias("primary_portfolio")
    return Dataset(spark, folder).raw_1().select("line_no", category)


def classify_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories of each person's most recent job and longest job."""
    return careers.classify_by_title(
        Dataset(spark, folder).staged("experience"), RUN_TIME
    )


def learn_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Train a job category classifier on labelled records and score all of source 1."""
    dataset = Dataset(spark, folder)
    output_dir = new_scratch_path(spark, "portfolio")
    result = learning.train_portfolio_model(
        dataset.raw_1(), dataset.table("portfolio_labels"), output_dir
    )
    return result.rows.select(KEY, "split", "label", "predicted", "confidence")


def years_non_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's total experience, counting overlapping and duplicate jobs once."""
    return careers.years_non_overlapping(
        Dataset(spark, folder).staged("experience"), RUN_TIME
    )


def job_period_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs whose dates are missing, unparseable, reversed or in the future."""
    return careers.find_job_period_anomalies(Dataset(spark, folder).jobs(), RUN_TIME)


def dedupe_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate jobs across records and sources."""
    return careers.dedupe_jobs(Dataset(spark, folder).jobs())


def dedupe_education(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate education entries, taking the degree from any duplicate that has one."""
    return careers.dedupe_schools(
        careers.explode_schools(Dataset(spark, folder).staged("education"))
    )


def company_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write a dimension table with one row per company in source 1's profiles."""
    return curation.store_companies(
        Dataset(spark, folder).raw_1(), new_scratch_path(spark, "companies")
    )


def enrich_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich source 2's jobs with source 1's company attributes, matched on company name."""
    dataset = Dataset(spark, folder)
    jobs = careers.explode_jobs(dataset.staged_2("experience"))
    companies = enrichment.build_company_dimension(dataset.raw_1())
    return enrichment.enrich_companies(jobs, companies).withColumnRenamed(
        "row_id", "row_no"
    )


def resolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve source 2's free-text locations to a country, region and locality from source 1."""
    dataset = Dataset(spark, folder)
    gazetteer = enrichment.build_gazetteer(dataset.normalized_1("location"))
    resolved = enrichment.resolve_locations(dataset.staged_2("location"), gazetteer)
    return resolved.withColumnRenamed("row_id", "row_no")
