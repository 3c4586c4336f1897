import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterfold.execution import create_local_df
from rosterfold.llm import queries
from rosterfold.llm.sharding import (
    MoveBatch,
    assign_shards,
    select_moves_within_capacity,
    link_by_column,
    write_shards,
)
from tests.llm.support import read_rows
from tests.support import assert_same_rows, rows

NODES = "doc_id long, size long"
LINKS = "doc_id long, neighbour long"


def get_shard_sizes(assignments):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row["shard"]] += row["size"] or 0
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_query_balances_shard_sizes_and_colocates_duplicates(spark, sample_folder):
    texts = {
        d["doc_id"]: d["text"].encode() for d in read_rows(sample_folder, "documents")
    }
    assignments = rows(queries.balanced_sharding(spark, sample_folder))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = get_shard_sizes(assignments)
    max_doc_size = max(row["size"] for row in assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= max_doc_size
        for shard in range(8)
    )
    assert len({(texts[r["doc_id"]], r["shard"]) for r in assignments}) == len(
        set(texts.values())
    )


def test_more_passes_reduce_edge_cut_within_shard_capacity(spark):
    rng = random.Random(0)
    edges = [
        (i, i // 6 * 6 + (i + rng.randint(1, 5)) % 6)
        for i in range(1200)
        for _ in range(2)
    ]
    nodes = create_local_df(spark, [(i, 1) for i in range(1200)], NODES)
    edge_cuts = []
    for passes in (0, 1, 5):
        assignments = rows(
            assign_shards(nodes, create_local_df(spark, edges, LINKS), 4, 0.02, passes)
        )
        shard_by_id = {row["doc_id"]: row["shard"] for row in assignments}
        edge_cuts.append(sum(shard_by_id[a] != shard_by_id[b] for a, b in edges))
        assert max(get_shard_sizes(assignments).values()) <= 306
    assert (
        edge_cuts[0] > edge_cuts[1] > edge_cuts[2] and edge_cuts[2] < edge_cuts[0] / 4
    )


def test_skewed_group_fills_one_shard_and_overflows_to_others(spark, as_if_large):
    group_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("kind")
    nodes = spark.range(2400).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("size"), group_key
    )
    assignments = rows(assign_shards(nodes, link_by_column(nodes, "kind"), 8))
    assert all(297 <= size <= 303 for size in get_shard_sizes(assignments).values())
    assert (
        max(Counter(row["shard"] for row in assignments if row["kind"] == -1).values())
        > 280
    )


def test_handles_edge_case_rows_and_links(spark, odd_docs):
    nodes = odd_docs.withColumn("size", F.least("n_chars", F.col("n_chars") * 0 + 400))
    edges = create_local_df(
        spark, [(8, 9), (9, 8), (8, 9), (1, 1), (2, None), (3, 999)], LINKS
    )
    assignments_df = assign_shards(nodes, edges, 2)
    assert assignments_df.columns == nodes.columns
    assert_same_rows(assignments_df.drop("shard", "slot"), nodes.drop("shard", "slot"))
    shard_sizes = get_shard_sizes(rows(assignments_df))
    assert set(shard_sizes) == {0, 1} and abs(shard_sizes[0] - shard_sizes[1]) <= 400
    assert (
        assignments_df.filter("doc_id IN (8, 9)").select("shard").distinct().count()
        == 1
    )


def test_writes_each_document_to_its_shard_partition(spark, tmp_path, odd_docs):
    docs = odd_docs.select("doc_id", "text", "key")
    assignments_df = docs.selectExpr(
        "doc_id", "pmod(hash(doc_id), 2) shard", "nvl(doc_id + 4, 0) slot"
    )
    write_shards(docs, assignments_df, f"{tmp_path}/shards", slots_per_file=5)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.select(*docs.columns), docs)
    assert_same_rows(
        written_df.filter("part = slot DIV 5").select(*assignments_df.columns),
        assignments_df,
    )


@pytest.mark.parametrize(
    ("lots", "granted"),
    [
        (
            [
                MoveBatch(0, 0, 0, 1, 5),
                MoveBatch(0, 0, 1, 2, 5),
                MoveBatch(0, 0, 2, 0, 5),
            ],
            [0, 1, 2],
        ),
        ([MoveBatch(0, 0, 0, 1, 5), MoveBatch(0, 0, 1, 2, 5)], []),
        ([MoveBatch(0, 0, 0, 1, 2), MoveBatch(3, 0, 2, 1, 2)], [1]),
    ],
    ids=["a cycle needs no room", "a refusal travels back", "the greater gain wins"],
)
def test_selects_moves_within_shard_capacity(lots, granted):
    assert set(select_moves_within_capacity(lots, [10, 10, 10], 12)) == {
        lots[index] for index in granted
    }


def test_handles_empty_input(spark):
    nodes = create_local_df(spark, [], NODES)
    edges = create_local_df(spark, [], LINKS)
    assert rows(assign_shards(nodes, edges, 1)) == []
