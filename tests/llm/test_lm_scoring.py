import re
from collections import Counter
from math import log2
from string import punctuation

import numpy as np
import pytest

from rosterfold.llm import lm_scoring, queries
from rosterfold.llm.lm_scoring import cross_entropy_difference
from rosterfold.llm.training import is_holdout
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import rows, collect_tuples

ESCAPED_PUNCTUATION = re.escape(punctuation)
END, UNKNOWN = " end", " unknown"


def brute_force_lm_scores(input_rows, target_texts, order, prior=100):
    def tokenize(text):
        tokens = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]+|[^{ESCAPED_PUNCTUATION}\s]+",
            text or "",
            re.ASCII,
        )
        return [*map(str.casefold, tokens), END]

    def iter_ngrams(words):
        """For each token, yield the n-grams of every order that end at it."""
        padded = [END] * (order - 1) + [
            w if w in vocabulary else UNKNOWN for w in words
        ]
        for end in range(order, len(padded) + 1):
            yield [tuple(padded[end - n : end]) for n in range(1, order + 1)]

    def compute_losses(corpus, leave_out):
        counts = Counter(
            gram for words in corpus for grams in iter_ngrams(words) for gram in grams
        )
        context_counts = Counter()
        for gram, count in counts.items():
            context_counts[gram[:-1]] += count
        for words in background:
            bits = 0
            for unigram, *higher_order in iter_ngrams(words):
                prob = (counts[unigram] - leave_out + 1) / (
                    context_counts[()] - leave_out + len(vocabulary)
                )
                for gram in higher_order:
                    prob = (counts[gram] - leave_out + prior * prob) / (
                        context_counts[gram[:-1]] - leave_out + prior
                    )
                bits -= log2(prob)
            yield bits / len(words)

    target = list(map(tokenize, target_texts))
    background = [tokenize(row[1]) for row in input_rows]
    vocabulary = {END, UNKNOWN}
    for texts in (target, background):
        word_counts = Counter(word for words in texts for word in words)
        vocabulary |= {word for word, count in word_counts.items() if count >= 2}
    scored = zip(
        input_rows, background, compute_losses(target, 0), compute_losses(background, 1)
    )
    return [
        (row[0], len(words), target_loss, bg_loss, target_loss - bg_loss)
        for row, words, target_loss, bg_loss in scored
    ]


def assert_scores_close(actual, expected):
    actual, expected = (
        np.nan_to_num(np.array(x, float), nan=-99) for x in (actual, expected)
    )
    actual, expected = (x[np.lexsort(x.round(6).T)] for x in (actual, expected))
    np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize(("order", "min_share"), [(2, 1e-6), (3, 1e-3)])
def test_edge_cases_match_brute_force_across_blocks(
    spark, odd_docs, monkeypatch, order, min_share
):
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 500)
    texts = [generate_text(seed, 300) for seed in range(10, 20)] + [
        None,
        generate_text(2),
    ]
    target = make_documents_df(spark, list(enumerate(texts)))
    scored = cross_entropy_difference(odd_docs, target, order, min_share)
    assert_scores_close(
        collect_tuples(scored),
        brute_force_lm_scores(make_edge_case_rows(), texts, order),
    )


@pytest.mark.parametrize(("order", "min_share"), [(2, 0.01), (2, 1), (8, 0.01)])
def test_preserves_ngrams_of_words_below_broadcast_threshold(
    spark, monkeypatch, order, min_share
):
    # With min_share=1 no word is broadcast; with order=8 the word ids do not fit in one integer.
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 2000)
    input_rows = [(seed, generate_text(seed, 200)) for seed in range(30)]
    texts = [generate_text(seed, 200) for seed in range(25, 40)]
    docs = make_documents_df(spark, input_rows)
    target = make_documents_df(spark, list(enumerate(texts)))
    scored = cross_entropy_difference(docs, target, order, min_share)
    assert_scores_close(
        collect_tuples(scored), brute_force_lm_scores(input_rows, texts, order)
    )


def test_query_ranks_holdout_documents_by_quality(spark, sample_folder):
    scored = queries.lm_scoring(spark, sample_folder).select(
        "doc_id", is_holdout(), "score"
    )
    scored = collect_tuples(scored)
    assert len(scored) == len(read_rows(sample_folder, "documents"))
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_rows(sample_folder, "labels")
    }
    good_scores, junk_scores = (
        [s for i, held_out, s in scored if held_out and quality_by_id.get(i) == q]
        for q in (1, 0)
    )
    assert np.less.outer(good_scores, junk_scores).mean() > 0.95


def test_empty_input(spark, no_docs):
    input_rows = [(1, "a a b"), (2, None)]
    docs = make_documents_df(spark, input_rows)
    assert_scores_close(
        collect_tuples(cross_entropy_difference(docs, no_docs)),
        brute_force_lm_scores(input_rows, [], 2),
    )
    assert rows(cross_entropy_difference(no_docs, docs)) == []
