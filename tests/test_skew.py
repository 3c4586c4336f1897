"""Tests that salting spreads hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from rosterfold.operators import skew
from rosterfold.operators.updates import build_field_change_log
from rosterfold.queries.dataset import Dataset
from tests.support import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows, id_column, hot_key="hot"):
    """Build a DataFrame where a third of the rows share ``hot_key`` and other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    return spark.range(num_rows).select(key.alias("key"), F.col("id").alias(id_column))


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_detects_only_non_null_hot_keys(spark):
    assert skew.find_hot_keys(make_skewed_df(spark, 6000, "a"), "key") == {"hot": 11}
    assert (
        skew.find_hot_keys(make_skewed_df(spark, 6000, "a", hot_key=None), "key") == {}
    )
    assert list(
        skew.probe_hot_keys(make_skewed_df(spark, 60_000, "a"), lambda df: df, "key")
    ) == ["hot"]


@pytest.mark.parametrize(
    "hot",
    [
        ({}, {}),
        ({"hot": 5}, {}),
        ({}, {"hot": 40, "1": 9}),
        ({"hot": 3, "44": 7}, {"hot": 40}),
    ],
)
def test_salted_full_join_matches_unsalted_join(spark, hot):
    left = make_skewed_df(spark, 45, "a")
    right = (
        make_skewed_df(spark, 30, "b")
        .filter("b <> 2")
        .union(make_skewed_df(spark, 1, "b", "only right"))
    )
    joined_df = skew.salted_full_join(left, right, "key", ("a", "b"), hot)
    assert_same_rows(joined_df, left.join(right, "key", "full_outer"))


@pytest.mark.usefixtures("many_partitions")
def test_salted_full_join_balances_partitions(spark):
    left = make_skewed_df(spark, 30_000, "a")
    right = make_skewed_df(spark, 30_000, "b").dropDuplicates(["key"])
    hot_keys = (skew.find_hot_keys(left, "key"), {})
    assert get_max_partition_fraction(left.join(right, "key", "full_outer")) > 0.33
    assert (
        get_max_partition_fraction(
            skew.salted_full_join(left, right, "key", ("a", "b"), hot_keys)
        )
        < 0.08
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_join_balances_partitions_and_preserves_rows(spark, hot_key):
    fact_df = make_skewed_df(spark, 30_000, "a", hot_key)
    lookup_df = make_skewed_df(spark, 3, "b")
    joined_df = skew.lookup_join(fact_df, lookup_df, "key", ["a"])
    assert get_max_partition_fraction(joined_df) < 0.08
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_balances_duplicate_rows_without_id_column(spark, how):
    fact_df = make_skewed_df(spark, 30_000, "a").repartition(32, "a").drop("a")
    lookup_df = make_skewed_df(spark, 24_000, "b").groupBy("key").count()
    joined_df = skew.lookup_join(fact_df, lookup_df, "key", how=how)
    assert get_max_partition_fraction(joined_df) < 0.1
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))


def test_hot_key_count_is_not_capped(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1000")
    df = spark.range(1500 * 60).select((F.col("id") % 1500).alias("key"))
    assert len(skew.find_hot_keys(df, "key")) == 1500


@pytest.mark.parametrize("split_bytes", [100, 10**9])
def test_row_index_follows_sort_order_for_any_split_size(
    spark, monkeypatch, split_bytes
):
    monkeypatch.setattr(skew, "LARGEST_SPLIT_BYTES", split_bytes)
    indexed_df = skew.add_row_index(
        spark.range(0, 3000, 3).repartition(5), "id", "number"
    )
    assert_same_rows(indexed_df, [{"id": 3 * n, "number": n} for n in range(1000)])


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        skew.top_per_group(make_skewed_df(spark, 100, "a"), ["key"], ["a"], 3, "rank")
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_field_change_log_is_unaffected_by_hot_key_splitting(spark, awkward_folder):
    updates_df = Dataset(spark, awkward_folder).table("profile_updates")
    assert_same_rows(
        build_field_change_log(updates_df, {"hot": 60, "p1": 3}),
        build_field_change_log(updates_df, {}),
    )
