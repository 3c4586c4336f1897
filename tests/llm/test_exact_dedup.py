from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rosterfold.llm import queries
from rosterfold.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, query_documents
from tests.support import assert_same_rows, rows, collect_tuples


def brute_force_exact_dedup(input_rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in input_rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((i for i in ids if i is not None), default=None)
        for doc_id in ids:
            yield {
                "doc_id": doc_id,
                "keep_id": keep_id,
                "group_size": len(ids),
                "kept": doc_id == keep_id,
                "text_sha256": sha256(text.encode()).hexdigest(),
            }


@pytest.mark.parametrize("tables", ["sample_folder", "odd_texts_folder"])
def test_query_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = query_documents(folder, queries.EXACT_DEDUP_SQL)
    assert_same_rows(queries.exact_dedup(spark, folder), expected)


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        mark_exact_duplicates(odd_docs),
        list(brute_force_exact_dedup(make_edge_case_rows())),
    )


@pytest.mark.parametrize("counters", [4, 64])
def test_heavy_hitter_split_does_not_affect_result(spark, counters):
    input_rows = [(i, "hot" if i % 3 == 0 else f"Text {i % 700}") for i in range(3000)]
    marked = mark_exact_duplicates(make_documents_df(spark, input_rows), counters)
    assert_same_rows(marked, list(brute_force_exact_dedup(input_rows)))


def test_sketch_finds_heavy_hitter_with_few_counters(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    digest = F.when(F.col("id") % 5 == 0, "heavy").otherwise(F.col("id").cast("string"))
    digests = spark.range(50_000, numPartitions=7).select(digest.alias("text_sha256"))
    assert collect_tuples(find_frequent_digests(digests, 64)) == [("heavy",)]


def test_drop_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduped = drop_exact_duplicates(odd_docs)
    expected = {
        (r["text_sha256"], r["keep_id"])
        for r in brute_force_exact_dedup(make_edge_case_rows())
    }
    actual = [
        (sha256((r["text"] or "").encode()).hexdigest(), r["doc_id"])
        for r in rows(deduped)
    ]
    assert deduped.columns == odd_docs.columns
    assert len(actual) == len(expected) and set(actual) == expected


def test_empty_input(no_docs):
    assert (
        rows(mark_exact_duplicates(no_docs))
        == rows(drop_exact_duplicates(no_docs))
        == []
    )
