from collections import defaultdict

import pytest

from rosterfold.llm import queries
from rosterfold.llm.line_dedup import dedupe_lines, drop_recurring_lines
from tests.llm.support import make_documents_df, make_edge_case_rows, query_documents
from tests.support import assert_same_rows, rows, collect_tuples

COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_line_dedup(input_rows, min_documents=2):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def should_keep(line, doc_id):
        ids = ids_by_line[normalize(line)]
        keep_id = min(ids - {None}, default=None)
        return (
            len(normalize(line)) < 10 or len(ids) < min_documents or doc_id == keep_id
        )

    ids_by_line = defaultdict(set)
    for doc_id, text, *_ in input_rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text, *_ in input_rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        values = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
        yield dict(zip(COLUMNS, values))


@pytest.mark.parametrize("tables", ["sample_folder", "odd_texts_folder"])
def test_query_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = query_documents(folder, queries.LINE_DEDUP_SQL)
    assert_same_rows(queries.line_dedup(spark, folder), expected)


def test_line_matching_ignores_surrounding_whitespace_and_ascii_case(spark):
    first_text = "Ten points\nten points\nninepoint\nÉcole d'été"
    docs = make_documents_df(
        spark,
        [(2, "\tTEN POINTS \r\nninepoint\n\nécole d'été\nten points"), (1, first_text)],
    )
    assert collect_tuples(dedupe_lines(docs), *COLUMNS) == [
        (1, first_text, 4, 0),
        (2, "ninepoint\n\nécole d'été", 5, 2),
    ]


def test_preserves_other_columns_on_edge_cases(odd_docs):
    deduped = dedupe_lines(odd_docs)
    cleaned_docs = drop_recurring_lines(odd_docs)
    assert_same_rows(
        deduped.select(COLUMNS), list(brute_force_line_dedup(make_edge_case_rows()))
    )
    assert_same_rows(
        cleaned_docs.select("doc_id", "text"), deduped.select("doc_id", "text")
    )
    assert_same_rows(cleaned_docs.drop("text"), odd_docs.drop("text"))


def test_skewed_lines_with_higher_threshold_without_broadcast(spark, as_if_large):
    input_rows = [
        (i, f"on every page\nin a pair {i // 2}\nin a triple {i // 3}")
        for i in range(600)
    ]
    deduped = dedupe_lines(make_documents_df(spark, input_rows), min_documents=3)
    assert_same_rows(
        deduped.select(COLUMNS), list(brute_force_line_dedup(input_rows, 3))
    )


def test_empty_input(no_docs):
    assert rows(dedupe_lines(no_docs)) == []
