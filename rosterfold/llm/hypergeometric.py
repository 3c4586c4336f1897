"""Drawing without replacement from counts alone, in built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import get_shuffle_partitions
from rosterfold.functions.nested import let, alias_columns, struct_of

# By Hoeffding's bound, outcomes over sqrt(_REACH * draws) from the mean have a chance below 1e-17.
_SUPPORT_RADIUS = 20
_LEVELS_PER_TASK = 5


def _uniform(*seeds: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many ``marked`` items are among ``draws`` items taken from ``population``.

    The outcomes are visited in order, and each replaces the choice so far with its share of the
    probability so far. That needs only the ratio of neighbouring probabilities, and no factorials.
    """
    mean = draws * (marked / F.greatest(population, F.lit(1)))
    reach = F.sqrt(_SUPPORT_RADIUS * F.least(draws, marked))
    lowest = F.greatest(F.lit(0), draws - (population - marked), F.floor(mean - reach))
    highest = F.least(draws, marked, F.ceil(mean + reach))

    def visit(state: Column, x: Column) -> Column:
        previous = (
            x / (marked - x + 1) * (population - marked - draws + x) / (draws - x + 1)
        )
        so_far = 1 + state["so_far"] * previous
        choice = F.when(_uniform(seed, x) * so_far < 1, x).otherwise(state["choice"])
        return struct_of(so_far=so_far, choice=choice)

    start = struct_of(so_far=F.lit(0.0), choice=lowest)
    return F.aggregate(F.sequence(lowest, highest), start, visit)["choice"]


def _total(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _sample_sequentially(counts: Column, draws: Column, seed: Column) -> Column:
    """Draw each kind against all later ones. Every step copies the results so far."""

    def draw_kind(state: Column, count: Column) -> Column:
        population = state["population"]
        wanted = state["wanted"]
        taken = state["taken"]
        return let(
            hypergeometric(population, count, wanted, F.xxhash64(seed, F.size(taken))),
            lambda drawn: struct_of(
                population=population - count,
                wanted=wanted - drawn,
                taken=F.concat(taken, F.array(drawn)),
            ),
        )

    start = struct_of(
        population=_total(counts), wanted=draws, taken=F.array().cast("array<long>")
    )
    return F.aggregate(counts, start, draw_kind)["taken"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """How many of each kind are among ``draws`` items taken from ``counts`` items of each kind.

    The draws are shared among bundles of kinds first, and then within each bundle. That follows
    the same law, and no list of results grows beyond the square root of the number of kinds.
    """
    kinds = F.greatest(F.size(counts), F.lit(1))
    width = F.ceil(F.sqrt(kinds)).cast("int")

    def draw_bundles(bundles: Column) -> Column:
        def draw_within(wanted: Column, number: Column) -> Column:
            return _sample_sequentially(
                bundles[number], wanted, F.xxhash64(seed, F.lit("bundle"), number)
            )

        per_bundle = _sample_sequentially(F.transform(bundles, _total), draws, seed)
        return F.flatten(F.transform(per_bundle, draw_within))

    starts = F.sequence(F.lit(1), kinds, width)
    return let(
        F.transform(starts, lambda start: F.slice(counts, start, width)), draw_bundles
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """The children of nodes that hold the ``shares`` of the shards from ``low`` up to ``high``."""
    low, high, shares = map(F.col, ("low", "high", "shares"))
    middle = F.shiftright(low + high, 1)
    counts = shares["count"]
    left_size = F.call_function("div", _total(counts) * (middle - low), high - low)
    draw = multivariate_hypergeometric(
        counts, left_size, F.xxhash64(F.lit(seed), low, high)
    )

    def to_left(share: Column, drawn: Column) -> Column:
        return share.withField("count", drawn)

    def to_right(share: Column, drawn: Column) -> Column:
        rest = share.withField("count", share["count"] - drawn)
        return rest.withField("first", share["first"] + drawn)

    left, right = (
        F.filter(F.zip_with(shares, "drawn", part), lambda share: share["count"] > 0)
        for part in (to_left, to_right)
    )
    children = F.array(
        struct_of(low=low, high=middle, shares=left),
        struct_of(low=middle, high=high, shares=right),
    )
    return nodes.withColumn("drawn", draw).select(F.inline(children)).filter(low < high)


def split_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each ``source_no`` among shards of equal size.

    A row says that a ``shard`` gets ``count`` of that source's items, from the ``first``. A
    source's stretches are disjoint and add up to its quota, and the shards' totals are at most one
    apart. A node lists only the sources that it has items of, so no level of the tree holds more
    entries than there are items, however many sources and shards there are.
    """
    first = F.lit(0).cast("long")
    count = F.col("quota").cast("long")
    whole = F.struct("source_no", "quota", *alias_columns(first=first, count=count))
    nodes = sources.filter("quota > 0").agg(
        F.sort_array(F.collect_list(whole)).alias("shares")
    )
    nodes = nodes.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(sources.sparkSession), "low"
            )
        nodes = _split_nodes(nodes, seed)
    return nodes.select(F.col("low").alias("shard"), F.inline("shares"))
