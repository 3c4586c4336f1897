import random
from collections import Counter

from rosterfold.llm import queries
from rosterfold.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, get_executed_plan, rows, collect_tuples


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_metrics_match(result_df, input_rows):
    expected = [
        compute_expected_metrics(doc_id, text) for doc_id, text, *_ in input_rows
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_query_matches_expected_metrics_and_labels(spark, sample_folder):
    result_df = queries.quality_rules(spark, sample_folder)
    docs = read_rows(sample_folder, "documents")
    assert_metrics_match(result_df, [(doc["doc_id"], doc["text"]) for doc in docs])

    kept_by_id = dict(
        collect_tuples(result_df.filter("n_words >= 20"), "doc_id", "kept")
    )
    labels = [
        label
        for label in read_rows(sample_folder, "labels")
        if label["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.97 * len(labels)


def test_handles_edge_case_rows(odd_docs):
    assert_metrics_match(apply_quality_rules(odd_docs), make_edge_case_rows())


def test_overlapping_repeats_count_each_word_once(spark):
    rng = random.Random(0)
    input_rows = [(i, " ".join(rng.choices("aab", k=i))) for i in range(80)]
    input_rows += [(100 + n, "a " * n) for n in (7, 8, 9)]
    assert_metrics_match(
        apply_quality_rules(make_documents_df(spark, input_rows)), input_rows
    )


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    body = (
        generate_text(1, 200)
        + "\n\nShe asked: “Home?”\n東京は晴れ。\nUse a/b/c or d->e."
    )
    junk = "Home | News > Shop.\n» Read more...\n© 2024. All Rights Reserved.\nsee a.b\nBUY!! NOW!!"
    (row,) = rows(
        apply_quality_rules(make_documents_df(spark, [(1, f"{junk}\n{body}")]))
    )
    assert (row["clean_text"], row["kept"]) == (body, True)
    assert [
        row[f"n_{rule}_lines"] for rule in ("navigation", "boilerplate", "punctuation")
    ] == [2, 1, 2]


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    valid_line = " ".join("abcdefghijklmnopqrstuvwxyzABCDEFGHI") + "."
    docs = make_documents_df(
        spark,
        [(n_removed, f"{valid_line}\n{'x' * n_removed}") for n_removed in (30, 31)],
    )
    assert collect_tuples(
        apply_quality_rules(docs), "doc_id", "base_failed", "kept"
    ) == [
        (30, False, True),
        (31, False, False),
    ]


def test_evaluates_rules_once_without_shuffle_on_large_input(
    spark, sample_folder, as_if_large
):
    plan = get_executed_plan(queries.quality_rules(spark, sample_folder).filter("kept"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("lorem ipsum") == 1


def test_handles_empty_input(no_docs):
    assert rows(apply_quality_rules(no_docs)) == []
