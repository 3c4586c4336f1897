"""Entity resolution queries for people with multiple slugs or no slug."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterfold.operators import identities, matching
from rosterfold.plans import curation, learning
from rosterfold.queries.dataset import Dataset
from rosterfold.schemas import MEMBER_NUMBER
from rosterfold.session import new_scratch_path


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each slug to a cluster of slugs connected by shared member numbers."""
    return identities.build_identity_clusters(
        Dataset(spark, folder).normalized(MEMBER_NUMBER)
    )


def consolidate_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Write one consolidated record per person across all their slugs."""
    normalized = Dataset(spark, folder).normalized(
        MEMBER_NUMBER, "identity", "location", "last_updated"
    )
    return curation.store_identities(normalized, new_scratch_path(spark, "identities"))


def match_keyless_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Match keyless contacts to source 1 people by employer and fuzzy name match."""
    dataset = Dataset(spark, folder)
    return matching.match_keyless_contacts(dataset.raw_3(), dataset.raw_1())


def learn_contact_links(spark: SparkSession, folder: str) -> DataFrame:
    """Train a record linkage model on keyed contacts and apply it to all contacts."""
    dataset = Dataset(spark, folder)
    output_path = new_scratch_path(spark, "links")
    return learning.train_contact_link_model(
        dataset.raw_3(), dataset.raw_1(), output_path
    ).rows
