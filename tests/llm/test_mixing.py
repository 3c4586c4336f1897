from collections import Counter, defaultdict
from math import comb, sqrt

import pytest
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df
from rosterfold.llm import queries
from rosterfold.llm.hypergeometric import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from rosterfold.llm.mixing import cycled_weights, mix_sources, named_weights
from tests.llm.support import make_documents_df, make_edge_case_rows, read_rows
from tests.support import assert_same_rows, rows, collect_tuples

POSITION_COLUMNS = ["epoch", "shard", "position"]


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_targets(sizes):
    """Allocate 150% of the total size across sources using cycled weights 5, 2, 1.

    Each source is capped at twice its size; the excess is redistributed until none is over its cap.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mixed(report, input_rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += count_words(text)
    targets = compute_expected_targets(sizes)
    expected = Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in input_rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in report)
        == expected
    )
    for row in report:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        max_size = max(
            size * n for (_, size, name), n in expected.items() if name == source
        )
        assert abs(sampled_sizes[source] - target) <= max_size / 2


def test_query_meets_source_targets(spark, sample_folder):
    input_rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_rows(sample_folder, "documents")
    ]
    assert_mixed(rows(queries.source_mixing(spark, sample_folder)), input_rows)


def test_report_matches_mixed_output_on_edge_cases(odd_docs):
    mix = mix_sources(odd_docs, cycled_weights(5, 2, 1), 1.5, 2, shards=3)
    report = rows(mix.report())
    mixed = rows(mix.documents(*POSITION_COLUMNS))
    assert_mixed(report, make_edge_case_rows())
    assert list(mixed[0]) == [*odd_docs.columns, "epoch"]
    reported = (
        (r["doc_id"], r["size"], *placement.values())
        for r in report
        for placement in r["places"]
    )
    actual = (
        (r["doc_id"], count_words(r["text"]), r["shard"], r["position"]) for r in mixed
    )
    assert Counter(actual) == Counter(reported)


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(
    spark, set_conf, as_if_large
):
    sources = ["hot", "hot", "rare", "unwanted"]
    docs = make_documents_df(
        spark, [(i, "a b", sources[i % 4]) for i in range(8000)] + [(-1, "", "blank")]
    )
    weights = named_weights({"hot": 1, "rare": 1, "blank": 1})
    mixed = rows(
        mix_sources(docs, weights, 0.75, 3, shards=5).documents(*POSITION_COLUMNS)
    )

    copy_counts = Counter((row["source"], row["doc_id"]) for row in mixed)
    histogram = Counter((source, n) for (source, _), n in copy_counts.items())
    assert histogram == {("hot", 1): 3000, ("rare", 1): 1000, ("rare", 2): 1000}
    for shard in range(5):
        shard_rows = [row for row in mixed if row["shard"] == shard]
        assert [row["position"] for row in shard_rows] == list(range(len(shard_rows)))
        assert 1150 < len(shard_rows) < 1250
        assert 60 < sum(row["source"] == "hot" for row in shard_rows[:200]) < 140

    set_conf("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        mix_sources(docs.repartition(5), weights, 0.75, 3, 5).documents(
            *POSITION_COLUMNS
        ),
        mixed,
    )


@pytest.mark.parametrize(
    ("shards", "small_sources"), [(1, 0), (7, 0), (300, 0), (2000, 5000)]
)
def test_quotas_are_split_exactly_and_evenly_across_shards(
    spark, shards, small_sources
):
    quotas = [100_000, 0, 1, 37, 2500, *(i % 4 for i in range(small_sources))]
    sources = create_local_df(spark, enumerate(quotas), "source_no int, quota long")
    source_totals = defaultdict(int)
    shard_totals = Counter()
    for allocation in rows(split_quotas(sources, shards, seed=1).orderBy("shard")):
        assert allocation["first"] == source_totals[allocation["source_no"]]
        source_totals[allocation["source_no"]] += allocation["count"]
        shard_totals[allocation["shard"]] += allocation["count"]
    assert [source_totals[source] for source in range(len(quotas))] == quotas
    assert (
        len(shard_totals) == shards
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = F.lit([5, 3, 2]).cast("array<long>")
    trials = 20_000
    sample = multivariate_hypergeometric(counts, F.lit(4).cast("long"), F.col("id"))
    outcomes = collect_tuples(
        spark.range(trials).groupBy(sample.alias("drawn")).count()
    )
    assert len(outcomes) == 11
    for (a, b, c), observed in outcomes:
        expected = trials * comb(5, a) * comb(3, b) * comb(2, c) / comb(10, 4)
        assert a + b + c == 4 and abs(observed - expected) < 4 * sqrt(expected)


def test_large_samples_have_expected_mean_and_stddev(spark):
    counts = (F.lit(n).cast("long") for n in (400_000, 100_000, 200_000))
    sample = hypergeometric(*counts, F.col("id"))
    mean, stddev = spark.range(500).agg(F.avg(sample), F.stddev(sample)).first()
    assert mean == pytest.approx(50_000, abs=25)
    assert stddev == pytest.approx(sqrt(200_000 * 0.25 * 0.75 * 0.5), rel=0.12)


def test_empty_input(no_docs):
    mix = mix_sources(no_docs, cycled_weights(1))
    assert rows(mix.report()) == rows(mix.documents()) == []
