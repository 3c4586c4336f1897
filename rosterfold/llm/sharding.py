"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents are first distributed evenly. Each pass proposes moving them to the shard that
holds most of their neighbours, and applies the moves that fit within shard capacity. Unlinked
documents skip propagation and are assigned afterwards to balance the shard sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import (
    IterationMaterializer,
    create_local_df,
    materialize,
    materialized,
)
from rosterfold.functions.nested import alias_columns, struct_of
from rosterfold.llm.documents import join_decisions, flatten_row
from rosterfold.llm.prefix_sums import with_prefix_sum, with_rank
from rosterfold.operators.skew import lookup_join

# Moves are accepted in batches. There are about this many batches per power-of-two gain bucket,
# and at least one per shard pair, regardless of the number of documents.
_NUM_MOVE_BATCHES = 2**12


class MoveBatch(NamedTuple):
    """Proposed document moves from one shard to another, with gains of about ``2 ** level``."""

    level: int
    number: int
    shard: int
    target: int
    size: int


def link_by_column(materialized_docs: DataFrame, column: str) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same non-null value in ``column``.

    A group of n documents therefore produces n - 1 links instead of one per pair.
    """
    groups = materialized_docs.groupBy(column).agg(
        *alias_columns(neighbour=F.min("doc_id"), last=F.max("doc_id"))
    )
    representatives = materialize(groups.filter("neighbour < last").drop("last"))
    links = lookup_join(
        materialized_docs.select("doc_id", column),
        representatives,
        column,
        ["doc_id"],
        "inner",
    )
    return links.select("doc_id", "neighbour").filter("doc_id <> neighbour")


def select_moves_within_capacity(
    batches: Sequence[MoveBatch], loads: Sequence[int], capacity: float
) -> list[MoveBatch]:
    """Select batches that can be applied together without growing any shard beyond ``capacity``.

    All batches are accepted initially, so outgoing moves free capacity for incoming ones. An
    overloaded shard then rejects its lowest-gain incoming batch, which may in turn overload that
    batch's source shard.
    """
    limits = [max(capacity, load) for load in loads]
    projected_loads = list(loads)
    incoming: list[list[MoveBatch]] = [[] for _ in loads]
    for batch in sorted(batches, reverse=True):
        incoming[batch.target].append(batch)
        projected_loads[batch.target] += batch.size
        projected_loads[batch.shard] -= batch.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while projected_loads[shard] > limits[shard]:
            batch = incoming[shard].pop()
            projected_loads[shard] -= batch.size
            projected_loads[batch.shard] += batch.size
            pending_shards.append(batch.shard)
    return [batch for accepted in incoming for batch in accepted]


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _fill_least_loaded_shards(
    df: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Assign rows to the least-loaded shards. ``total_size`` is the sum of the rows' sizes."""
    target_load = min(
        (total_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))[:-1]
    with_offsets = with_prefix_sum(
        df, "before", F.lit(0), ["doc_id", "size"], F.col("size")
    )
    midpoint = F.col("before") + F.col("size") / 2
    crossed_boundaries = F.filter(
        F.lit(boundaries).cast("array<double>"), lambda boundary: boundary <= midpoint
    )
    return with_offsets.withColumn("shard", F.size(crossed_boundaries)).drop("before")


def _propose_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the documents that have more neighbours in a ``target`` shard than in their own."""
    neighbour_shards = assignments.select(
        *alias_columns(neighbour=F.col("doc_id"), target=F.col("shard"))
    )
    labelled_edges = lookup_join(
        edges, neighbour_shards, "neighbour", ["doc_id"], "inner"
    )
    votes = (
        labelled_edges.groupBy("doc_id", "target")
        .count()
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("target", "count"))).alias(
                "votes"
            ),
            F.max_by("target", F.struct("count", F.xxhash64("doc_id", "target"))).alias(
                "target"
            ),
            F.sum("count").alias("degree"),
        )
    )
    target_votes, current_votes = (
        F.try_element_at("votes", shard_col) for shard_col in ("target", "shard")
    )
    gains = assignments.join(votes, "doc_id").withColumn(
        "gain", target_votes - F.coalesce(current_votes, F.lit(0))
    )
    priority = F.struct("gain", "degree", F.xxhash64("doc_id").alias("luck")).alias(
        "priority"
    )
    return gains.filter("gain > 0").select(
        "doc_id", "size", "shard", "target", priority
    )


def _drop_conflicting_moves(edges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Drop proposals that conflict with a higher-priority neighbour's move in the same pass.

    This prevents neighbours from swapping shards, so any subset of the remaining moves reduces
    the edge cut.
    """
    move = F.struct("shard", "target", "priority")
    doc_moves = proposals.select("doc_id", move.alias("own"))
    neighbour_moves = proposals.select(
        F.col("doc_id").alias("neighbour"), move.alias("other")
    )
    pairs = lookup_join(edges, doc_moves, "doc_id", ["neighbour"], "inner")
    pairs = lookup_join(pairs, neighbour_moves, "neighbour", ["doc_id"], "inner")
    conflicts = pairs.filter(
        "other.priority > own.priority AND (other.shard = own.target OR other.target = own.shard)"
    )
    return proposals.join(conflicts.select("doc_id").distinct(), "doc_id", "left_anti")


def _propagate_labels(
    edges: DataFrame,
    initial_assignments: DataFrame,
    num_shards: int,
    capacity: float,
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Iterate until no move is possible or ``max_passes`` is hit; return assignments and loads."""
    assignment_materializer = IterationMaterializer()
    move_materializer = IterationMaterializer()
    assignments = assignment_materializer.store(initial_assignments)
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(num_shards)]
    batch_cols = {
        "level": F.floor(F.log2("priority.gain")),
        "number": F.pmod(
            "priority.luck", F.lit(max(1, _NUM_MOVE_BATCHES // num_shards**2))
        ),
    }
    batch_key = list(MoveBatch._fields[:-1])
    batch_schema = ", ".join(f"{f} long" for f in MoveBatch._fields)

    for _ in range(max_passes):
        with materialized(_propose_moves(edges, assignments)) as proposals:
            if proposals.isEmpty():
                break
            moves = move_materializer.store(
                _drop_conflicting_moves(edges, proposals).withColumns(batch_cols)
            )
        batches = [
            MoveBatch(*row) for row in moves.groupBy(batch_key).sum("size").collect()
        ]
        if not (accepted := select_moves_within_capacity(batches, loads, capacity)):
            break
        for batch in accepted:
            loads[batch.shard] -= batch.size
            loads[batch.target] += batch.size
        accepted_df = F.broadcast(
            create_local_df(edges.sparkSession, accepted, batch_schema)
        )
        updates = moves.join(accepted_df, batch_key, "left_semi").select(
            "doc_id", "target"
        )
        shard = F.coalesce("target", "shard").alias("shard")
        assignments = assignment_materializer.store(
            assignments.join(updates, "doc_id", "left").select("doc_id", "size", shard)
        )
    return assignments, loads


def assign_shards(
    materialized_docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_passes: int = 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within that shard.

    The input must be materialized and contain ``doc_id`` and ``size``. ``links`` pairs a ``doc_id``
    with a ``neighbour``. Every pass reduces the edge cut, and no move grows a shard more than
    ``slack`` above the mean size. Since documents are assigned whole, a shard may exceed that limit
    by the size of one document. A group that is too large for one shard is split.

    A null size counts as 0. Rows that share a linked id move together, but each gets its own slot.
    Links are undirected and deduplicated; self-links and links to null or unknown ids are ignored.
    Ties are broken deterministically by id hash. Existing ``shard`` and ``slot`` columns are
    replaced, and other columns are preserved. Empty input returns no rows.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    rows = materialized_docs.select(
        F.struct("*").alias("row"), "doc_id", size.alias("size")
    )
    src, dst = F.col("doc_id"), F.col("neighbour")
    both_directions = F.array(
        struct_of(doc_id=src, neighbour=dst), struct_of(doc_id=dst, neighbour=src)
    )
    edges = materialize(
        links.filter(src != dst).select(F.inline(both_directions)).distinct()
    )

    sizes = rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
    linked_docs = materialize(sizes.join(edges.select("doc_id").distinct(), "doc_id"))
    total_size = _total_size(rows)
    linked_size = _total_size(linked_docs)
    initial_assignments = _fill_least_loaded_shards(
        linked_docs, linked_size, [0] * num_shards
    )
    assignments, loads = _propagate_labels(
        edges,
        initial_assignments,
        num_shards,
        (1 + slack) * total_size / num_shards,
        max_passes,
    )

    rows = materialize(lookup_join(rows, assignments.drop("size"), "doc_id", ["size"]))
    unlinked_rows = _fill_least_loaded_shards(
        rows.filter("shard IS NULL"), total_size - linked_size, loads
    )
    sharded = materialize(rows.filter("shard IS NOT NULL").unionByName(unlinked_rows))
    ranked = with_rank(sharded, "slot", F.col("shard"), ["doc_id", "size"], seed=1)
    return flatten_row(ranked, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, slots_per_file: int = 100_000
) -> None:
    """Write documents to a new directory, partitioned as ``shard=<n>/part=<n>``, sorted by ``slot``.

    Texts are joined to the narrow ``assignments`` table only at write time, and no task writes a
    whole shard. Rows that share an id, including a null id, all get that id's first shard and slot.
    Existing ``shard``, ``slot`` and ``part`` columns are replaced.
    """
    join_key = F.struct(F.col("doc_id").cast("long")).alias("key")
    locations = assignments.groupBy(join_key).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    shard = F.col("place.shard")
    slot = F.col("place.slot")
    joined = join_decisions(docs, join_key, locations, "inner")
    sharded = flatten_row(
        joined, shard=shard, slot=slot, part=F.floor(slot / slots_per_file)
    )
    partitioned = sharded.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    partitioned.write.partitionBy("shard", "part").parquet(path)
