"""Mix sources by target weight, using a binary tree to split exact quotas across shards.

Each source is arranged as one permuted stream of documents, repeated as needed to reach its target,
and split into a whole number of blocks. The root of the tree holds these block quotas. Each node
passes a multivariate hypergeometric sample to its left child and the remainder to its right child,
so shards have the same distribution as under a global shuffle of blocks and every quota is met. Each
shard then takes its own range of every source's permuted blocks and shuffles their documents.

All randomness is derived from hashes of the seed, so reruns and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.nested import alias_columns, struct_of
from rosterfold.llm.documents import (
    join_decisions,
    row_key,
    select_texts,
    flatten_row,
    word_count,
)
from rosterfold.llm.hypergeometric import split_quotas
from rosterfold.llm.prefix_sums import with_prefix_sum
from rosterfold.operators.skew import lookup_join

_WORDS_PER_SHARD = 2**21
_MIN_SHARDS = 16
_BLOCKS_PER_SHARD = 256
# A prime larger than any block count, so that this stride visits each block exactly once.
_STRIDE = 2**61 - 1


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0))


def cycled_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, with null last."""
    return F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for ``docs``.

    ``sized`` holds each distinct row's ``key``, ``size`` and number of ``copies``, with its source's
    ``source_size`` and ``target``. ``draws`` holds a ``key``, ``epoch``, ``shard`` and ``position``
    for each time a row is sampled.
    """

    docs: DataFrame
    sized: DataFrame
    draws: DataFrame

    def documents(self, *extra_columns: str) -> DataFrame:
        """Return the full mixed rows, with each shard in one partition and sorted by position.

        ``extra_columns`` lists any of ``epoch``, ``shard`` and ``position`` to add or replace.
        """
        sampled = join_decisions(self.docs, row_key("source"), self.draws, "inner")
        ordered = sampled.repartition("shard").sortWithinPartitions("shard", "position")
        return flatten_row(ordered, **{name: F.col(name) for name in extra_columns})

    def report(self) -> DataFrame:
        """Report each input row's size, source, words sampled (``taken``) and positions (``places``)."""
        positions = F.sort_array(F.collect_list(F.struct("shard", "position"))).alias(
            "places"
        )
        rows = self.sized.join(self.draws.groupBy("key").agg(positions), "key", "left")
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        positions = F.coalesce("places", F.array())
        return rows.select(
            *("key.doc_id", "size", "source_size", "target"),
            *alias_columns(
                taken=F.col("size") * F.size(positions),
                source=F.col("source"),
                places=positions,
            ),
        )


def _compute_source_targets(
    rows: DataFrame, weight: Column, volume: float, max_epochs: float
) -> DataFrame:
    """Return one row per source, with its index, size and ``target`` word count.

    Repeatedly redistributing the excess converges to a single rate of words per unit weight, where
    each source gets the lesser of its share and its cap (water-filling). Sources reach their caps in
    order of cap-to-weight ratio, and the final rate is the highest rate left for the remaining
    sources after capping any prefix of that order.
    """
    sources = (
        rows.groupBy("source_key", "source")
        .agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy("source_key")) - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("ceiling", F.col("source_size") * float(max_epochs))
    )
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.try_divide("ceiling", "weight").asc_nulls_last(), "source_no"
    )
    capped_words = F.sum("ceiling").over(cap_window) - F.col("ceiling")
    uncapped_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    rate = F.try_divide(
        F.sum("source_size").over(global_window) * float(volume) - capped_words,
        uncapped_weight,
    )
    share = F.col("weight") * F.coalesce(F.max("rate").over(global_window), F.lit(0.0))
    return sources.withColumn("rate", rate).select(
        "source_key",
        "source_no",
        "source_size",
        F.least("ceiling", share).alias("target"),
    )


def _split_into_blocks(sized: DataFrame, seed: int) -> DataFrame:
    """Assign a document a block for each ``epoch`` where its midpoint is within its source's target."""
    num_words = F.col("size") * F.col("copies")
    target = F.col("target")
    eligible = sized.filter(target > 0).drop("source")
    with_offsets = with_prefix_sum(
        eligible, "before", F.col("source_no"), ["key"], num_words, seed
    )
    epochs = F.sequence(F.lit(0), F.ceil(target / F.col("source_size")).cast("int") - 1)
    midpoint = F.col("epoch") * F.col("source_size") + F.col("before") + num_words / 2
    block = F.least(F.floor(midpoint / target * F.col("quota")), F.col("quota") - 1)
    sampled = with_offsets.withColumn("epoch", F.explode(epochs)).filter(
        midpoint <= target
    )
    return sampled.select("key", "epoch", "source_no", block.alias("block"))


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``block`` of each source."""
    shard_quotas = split_quotas(sources, shards, seed)
    block_indices = F.sequence("first", F.col("first") + F.col("count") - 1)
    strided_index = F.col("turn").cast("decimal(18)") * _STRIDE + F.xxhash64(
        F.lit(seed), "source_no"
    )
    block = F.pmod(strided_index, F.col("quota")).cast("long")
    return shard_quotas.withColumn("turn", F.explode(block_indices)).select(
        "source_no", block.alias("block"), "shard"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated to sources by ``weight``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. Documents are sampled whole and without replacement within each
    epoch, so a source deviates from its target by at most half a document. ``shards`` defaults to
    about one per two million words, with a minimum of 16. Sources may be of any size, but the table
    with one row per source must fit in a single task.

    A null ``source`` is treated as its own source, and a null text has no words. A source with no
    words or no weight contributes nothing. Rows with the same id, text and source are sampled
    together and share a position; null ids compare equal. Empty input produces an empty mix.
    """
    # Non-null key that sorts in the same order as the source name, with the null source last.
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    rows = select_texts(docs, "source").select(
        row_key("source"),
        "source",
        *alias_columns(source_key=source_key, size=word_count(F.col("text"))),
    )
    rows = materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")))
    sources = materialize(_compute_source_targets(rows, weight, volume, max_epochs))

    total_words = sources.agg(F.sum("target")).first()[0] or 1
    shards = shards or max(_MIN_SHARDS, math.ceil(total_words / _WORDS_PER_SHARD))
    quota = F.ceil(F.col("target") / total_words * shards * _BLOCKS_PER_SHARD)
    sources = sources.withColumn("quota", quota)
    sized = lookup_join(rows, sources, "source_key", ["key"], "inner").drop(
        "source_key"
    )

    blocks = materialize(_assign_blocks_to_shards(sources, shards, seed))
    sampled = _split_into_blocks(sized, seed).join(blocks, ["source_no", "block"])
    sample_key = struct_of(key=F.col("key"), epoch=F.col("epoch"))
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), sample_key), sample_key
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    return MixPlan(docs, sized, sampled.select("key", "epoch", "shard", position))
