import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterfold.execution import create_local_df
from rosterfold.llm import queries, simhash
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    read_rows,
)
from tests.support import rows, collect_tuples


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component using pairwise Hamming distances."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                x for x in unvisited if ((x ^ node) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components |= dict.fromkeys(component, frozenset(component))
    return components


def brute_force_simhash_clusters(input_rows):
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text, *_ in input_rows]
    components = find_connected_components([value for _, value in fingerprints], 2)
    for doc_id, value in fingerprints:
        ids = (
            i
            for i, other in fingerprints
            if other in components[value] and i is not None
        )
        yield doc_id, value, min(ids, default=None)


def count_unsigned_rows(clusters_df):
    return Counter(
        (doc_id, value % 2**64, cluster_id)
        for doc_id, value, cluster_id in collect_tuples(clusters_df)
    )


def test_query_matches_brute_force(spark, sample_folder):
    input_rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_folder, "documents")
    ]
    expected = sorted(
        (i, f"{value:016x}", cluster_id)
        for i, value, cluster_id in brute_force_simhash_clusters(input_rows)
    )
    assert collect_tuples(queries.simhash_near_dedup(spark, sample_folder)) == expected


def test_chunk_boundaries_do_not_drop_or_duplicate_shingles(monkeypatch):
    monkeypatch.setattr(simhash, "_STRETCH", re.compile(rb".{1,4}\S*", re.DOTALL))
    rng = random.Random(0)
    for _ in range(1000):
        text = "".join(rng.choices("abCé\x1c  \n\x0b", k=rng.randint(0, 40)))
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == compute_simhash(text)


def test_long_text_uses_bounded_memory_without_counter_overflow():
    assert simhash.fingerprint(b"a " * 200_000, 3) == simhash.fingerprint(b"a a a", 3)
    text = generate_text(1, 10_000).encode() * 50
    assert measure_peak_memory(lambda: simhash.fingerprint(text, 3)) < len(text)


def test_handles_edge_case_rows(odd_docs):
    assert count_unsigned_rows(simhash.find_near_duplicates(odd_docs)) == Counter(
        brute_force_simhash_clusters(make_edge_case_rows())
    )


def test_clusters_large_exact_and_near_duplicate_groups_without_broadcast(
    spark, as_if_large
):
    input_rows = [
        (i, generate_text(1) if i % 3 == 0 else f"{generate_text(2, 150)} note {i}")
        for i in range(450)
    ]
    clusters_df = simhash.find_near_duplicates(
        make_documents_df(spark, input_rows), longest_list=100
    )
    assert count_unsigned_rows(clusters_df) == Counter(
        brute_force_simhash_clusters(input_rows)
    )


@pytest.mark.parametrize(("max_distance", "longest_list"), [(1, 1), (2, 3), (3, 1000)])
def test_splitting_oversized_posting_lists_preserves_components(
    spark, max_distance, longest_list
):
    rng, fingerprints = random.Random(max_distance), [0, 2**63, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    df = create_local_df(spark, [[value] for value in fingerprints], "fingerprint long")

    roots = {
        value: min(component)
        for value, component in find_connected_components(
            fingerprints, max_distance
        ).items()
    }
    expected = sorted((value, root) for value, root in roots.items() if value != root)
    assert (
        collect_tuples(simhash.link_fingerprints(df, max_distance, longest_list))
        == expected
    )


def test_posting_lists_respect_size_limit(spark):
    fingerprints_df = spark.range(20_000).select(F.xxhash64("id").alias("fingerprint"))
    list_sizes_df = (
        simhash.build_inverted_index(fingerprints_df, 2, longest_list=20)
        .groupBy("list")
        .count()
    )
    assert list_sizes_df.agg(F.max("count") <= 20, F.sum("count")).first() == (
        True,
        6 * 20_000,
    )


def test_deduplication_keeps_one_full_row_per_component(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    expected = {
        (cluster_id, value)
        for _, value, cluster_id in brute_force_simhash_clusters(make_edge_case_rows())
    }
    actual = [
        (row["doc_id"], compute_simhash(row["text"])) for row in rows(deduplicated_df)
    ]
    assert deduplicated_df.columns == odd_docs.columns
    assert len(actual) == len(expected) and set(actual) == expected


def test_handles_empty_input(no_docs):
    assert rows(simhash.find_near_duplicates(no_docs)) == []
