import random
from string import ascii_lowercase

import numpy as np
import pytest

from rosterfold.execution import create_local_df
from rosterfold.llm import queries
from rosterfold.llm.toxicity import (
    TrainingExamples,
    SparseMatrix,
    fit_ordinal,
    collect_training_examples,
    assign_severity_grades,
    score_toxicity,
)
from rosterfold.llm.training import is_holdout
from rosterfold.queries.dataset import Dataset
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, rows, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults, indexed by severity grade.
INSULTS = [[""], ["Zonk", "wuzzle"], ["yarg", "vlurp!"], ["XATHOG", "thrax,"]]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [(i, f"{generate_text(i)} {rng.choice(INSULTS[i % 4])}") for i in range(400)],
    )
    labels = create_local_df(spark, [(i, i % 4) for i in range(400)], LABELS_SCHEMA)
    return fit_ordinal(collect_training_examples(docs, labels))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 4)) < 0.3
    grades = np.searchsorted(
        [1, 2.5, 4], dense @ [2, 1, 0, 3] + rng.logistic(size=len(dense))
    )
    matrix = SparseMatrix(*dense.nonzero(), np.ones(dense.sum()))
    model = fit_ordinal(TrainingExamples(np.arange(4), matrix, grades))
    assert model.weights == pytest.approx([2, 1, 0, 3], abs=0.1)
    assert model.thresholds == pytest.approx([1, 2.5, 4], abs=0.1)


def test_predicts_grade_from_last_word_of_long_text(spark, model):
    docs = make_documents_df(
        spark,
        [(i, f"{generate_text(900 + i, 20_000)} {INSULTS[i][0]}") for i in range(4)],
    )
    scored = rows(score_toxicity(docs, model).orderBy("doc_id"))
    assert [(row["grade"], row["is_toxic"]) for row in scored] == [
        (i, i > 0) for i in range(4)
    ]
    assert [row["expected_severity"] for row in scored] == pytest.approx(
        range(4), abs=0.15
    )


def test_scores_unseen_words_by_shared_prefixes(spark, model):
    docs = make_documents_df(
        spark, list(enumerate(["Wuzzlers", "wuzé", "wu", "elzzuw", "unwuzzle", ""]))
    )
    probs = [
        p
        for _, p in collect_tuples(
            score_toxicity(docs, model), "doc_id", "toxic_probability"
        )
    ]
    assert probs[0] > probs[1] > probs[2] and len(set(probs[2:])) == 1


def test_high_recall_and_low_false_positive_rate_on_holdout(spark, large_folder):
    dataset = Dataset(spark, large_folder)
    docs = dataset.table("documents")
    labels = dataset.table("labels").selectExpr("*", "toxic label")
    examples = assign_severity_grades(
        collect_training_examples(docs, labels.filter(~is_holdout()))
    )
    assert set(examples.grades) == {0, 1, 2, 3}
    scored_df = score_toxicity(docs, fit_ordinal(examples)).join(
        labels.filter(is_holdout()), "doc_id"
    )
    # Some junk documents keep the toxic label of the text they replaced but have no toxic content.
    scored_df = scored_df.filter("label = 0 OR quality = 1")
    positive_rates = dict(
        collect_tuples(
            scored_df.selectExpr("label", "int(is_toxic) x").groupBy("label").avg("x")
        )
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.005


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    texts = [generate_text(i) for i in range(100)] + [
        f"{generate_text(min(i, 130))} zonk" for i in range(100, 200)
    ]
    labels = create_local_df(spark, [(i, i // 100) for i in range(200)], LABELS_SCHEMA)
    model = fit_ordinal(
        collect_training_examples(
            make_documents_df(spark, list(enumerate(texts))), labels
        )
    )
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, generate_text(130)), (2, "zonk")]), model
    )
    assert collect_tuples(scored_df, "doc_id", "is_toxic") == [(1, False), (2, True)]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Use random strings as synthetic insults.
    rng = random.Random(0)
    insults = ["z" + "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1100)]
    toxic_texts = [f"{insult} {number}" for insult in insults for number in range(9)]
    texts = toxic_texts + [
        f"{generate_text(i, 4)} {i % 9}" for i in range(len(toxic_texts))
    ]
    labels = create_local_df(
        spark,
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_ordinal(
        collect_training_examples(
            make_documents_df(spark, list(enumerate(texts))), labels
        )
    )
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate([generate_text(1), *insults]))), model
    )
    assert collect_tuples(scored_df.filter("NOT is_toxic"), "doc_id") == [(0,)]


def test_query_scores_every_document(spark, sample_folder):
    scored = rows(queries.toxicity(spark, sample_folder))
    assert len(scored) == len(read_rows(sample_folder, "documents"))
    assert all(
        0 <= r["toxic_probability"] <= r["expected_severity"] <= 3 for r in scored
    )


def test_edge_case_rows_are_graded_non_toxic(odd_docs, model):
    expected = [{"doc_id": doc_id, "grade": 0} for doc_id, *_ in make_edge_case_rows()]
    assert_same_rows(
        score_toxicity(odd_docs, model).select("doc_id", "grade"), expected
    )


@pytest.mark.parametrize(("label", "is_toxic"), [(None, False), (0, False), (1, True)])
def test_single_class_labels_produce_constant_prediction(
    spark, odd_docs, label, is_toxic
):
    labels = create_local_df(
        spark, [(doc_id, label) for doc_id, *_ in make_edge_case_rows()], LABELS_SCHEMA
    )
    model = fit_ordinal(
        assign_severity_grades(collect_training_examples(odd_docs, labels))
    )
    assert set(collect_tuples(score_toxicity(odd_docs, model), "is_toxic")) == {
        (is_toxic,)
    }


def test_handles_empty_input(no_docs, model):
    assert rows(score_toxicity(no_docs, model)) == []
