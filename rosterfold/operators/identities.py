"""Identity resolution: cluster a person's renamed slugs by their shared member numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import IterationMaterializer, materialize
from rosterfold.functions.nested import explode_structs, alias_columns, struct_of
from rosterfold.functions.ranking import greatest_first, latest_first
from rosterfold.operators.skew import lookup_join
from rosterfold.schemas import KEY, MEMBER_NUMBER

_CONSOLIDATED_FIELDS = {
    "full_name": "identity",
    "headline": "identity",
    "about": "identity",
    "country_code": "location",
}


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to its component's minimum node, given edges to a smaller ``parent``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves path lengths. The edge count never grows.
    """
    materializer = IterationMaterializer()
    edges = materializer.store(edges.distinct())
    while not _has_converged(edges):
        edges = materializer.store(_small_star(_large_star(edges)))
    return edges


def _min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(node_alias)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = lookup_join(edges, _min_parents(edges, "parent"), "parent", ["child"])
    return joined.select("child", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    joined = lookup_join(edges, _min_parents(edges, "child"), "child", ["parent"])
    child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        *alias_columns(child=child, parent=F.col("smallest"))
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        explode_structs(
            struct_of(node=F.col(c), is_child=F.lit(c == "child"))
            for c in edges.columns
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def _filter_non_empty_slugs(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col(KEY) != "")


def _find_cluster_roots(slug_numbers: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of every slug except each cluster's root (its smallest slug).

    Each slug is linked only to the smallest slug per shared member number, avoiding pairwise edges.
    """
    non_null_pairs = slug_numbers.select(KEY, MEMBER_NUMBER).dropna()
    slug_bounds = non_null_pairs.groupBy(MEMBER_NUMBER).agg(
        *alias_columns(parent=F.min(KEY), greatest=F.max(KEY))
    )
    shared_numbers = materialize(
        slug_bounds.filter(F.col("parent") != F.col("greatest")).drop("greatest")
    )
    edges = lookup_join(non_null_pairs, shared_numbers, MEMBER_NUMBER, [KEY]).select(
        F.col(KEY).alias("child"), "parent"
    )
    return connected_components(edges.filter("child <> parent")).toDF(KEY, "cluster_id")


def map_slugs_to_clusters(slug_numbers: DataFrame) -> DataFrame:
    """Map each slug to its cluster ID and size, given materialized (slug, member number) pairs."""
    roots = _find_cluster_roots(slug_numbers)
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_slugs = lookup_join(
        roots, cluster_sizes, "cluster_id", [KEY]
    ).unionByName(cluster_sizes.withColumn(KEY, F.col("cluster_id")))
    slugs = slug_numbers.select(KEY).distinct().join(clustered_slugs, KEY, "left")
    return slugs.withColumn("cluster_id", F.coalesce("cluster_id", KEY)).fillna(
        1, "cluster_size"
    )


def build_identity_clusters(normalized: DataFrame) -> DataFrame:
    """Map each non-empty slug to its cluster ID (the cluster's smallest slug) and cluster size."""
    return map_slugs_to_clusters(
        materialize(
            _filter_non_empty_slugs(normalized).select(KEY, MEMBER_NUMBER).distinct()
        )
    )


def summarize_slugs(normalized: DataFrame) -> DataFrame:
    """Materialize one row per slug, member number and source, with its top-ranked non-null values.

    Records are ranked by source, then by latest update, then by last loaded row.
    """
    rank = struct_of(
        source=F.col("source_system"),
        age=latest_first("last_updated"),
        row=greatest_first("row_id"),
    )
    values = {
        field: F.col(f"{struct_name}.{field}")
        for field, struct_name in _CONSOLIDATED_FIELDS.items()
    }
    best_value_aggs = (
        F.min(F.when(value.isNotNull(), struct_of(rank=rank, value=value))).alias(field)
        for field, value in values.items()
    )
    grouped = _filter_non_empty_slugs(normalized).groupBy(
        KEY, MEMBER_NUMBER, "source_system"
    )
    return materialize(grouped.agg(F.count("*").alias("records"), *best_value_aggs))


def consolidate_identities(
    summaries: DataFrame, cluster_mapping: DataFrame
) -> DataFrame:
    """Build one record per cluster, with all its slugs and the top-ranked value of each field."""
    members = lookup_join(summaries, cluster_mapping, KEY, [MEMBER_NUMBER])
    return members.groupBy("cluster_id").agg(
        *alias_columns(
            slugs=F.sort_array(F.collect_set(KEY)),
            records=F.sum("records"),
            source_systems=F.sort_array(F.collect_set("source_system")),
        ),
        *(F.min(field)["value"].alias(field) for field in _CONSOLIDATED_FIELDS),
    )
