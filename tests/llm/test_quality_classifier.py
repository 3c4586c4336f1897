import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterfold.execution import create_local_df
from rosterfold.llm import quality_classifier, queries
from rosterfold.llm.batches import expand_run_lengths
from rosterfold.llm.byte_cnn import (
    CHUNK_BYTES,
    OVERLAP_BYTES,
    ByteCnn,
    extract_chunks,
    count_chunks,
)
from rosterfold.llm.quality_classifier import (
    fit_network,
    filter_by_predicted_quality,
    score_quality,
    train_quality_network,
)
from rosterfold.llm.training import sample_labelled_docs
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, rows, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"


def make_junk_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


def split_into_chunks(texts):
    text_indices, chunk_indices = expand_run_lengths(count_chunks(texts))
    return extract_chunks(texts, text_indices, chunk_indices), text_indices


@pytest.fixture(scope="module")
def network():
    texts = [
        generate_text(seed) if seed % 2 else make_junk_text(generate_text(seed))
        for seed in range(100, 160)
    ]
    return fit_network(
        pa.array(texts, pa.binary()), np.arange(60) % 2, steps=60, seed=0
    )


def test_query_is_accurate_on_holdout_documents(spark, large_folder):
    scored = {
        row["doc_id"]: row
        for row in rows(queries.quality_classifier(spark, large_folder))
    }
    assert len(scored) == len(read_rows(large_folder, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = [
        x for x in read_rows(large_folder, "labels") if scored[x["doc_id"]]["held_out"]
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.93)):
        predicted = [
            scored[x["doc_id"]]["predicted"] for x in labels if x["quality"] == quality
        ]
        assert predicted.count(quality) > min_recall * len(predicted)


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    labels = pa.table({"doc_id": range(-30, 30), "quality": [1] * 60})
    pq.write_table(labels, tmp_path / "labels.parquet")
    training_ids = [
        doc_id for doc_id, _ in collect_tuples(queries.quality_labels(spark, tmp_path))
    ]
    assert training_ids == [
        i for i in range(-30, 30) if zlib.crc32(str(i).encode()) % 3 != 1
    ]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_every_window_is_contained_in_a_chunk(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, text_indices = split_into_chunks(pa.array([b"before", text, b"after"]))
    text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[text_indices == 1]
    ]
    assert text_chunks and all(
        chunk in text and len(chunk) == min(length, CHUNK_BYTES)
        for chunk in text_chunks
    )
    assert all(
        any(text[i : i + OVERLAP_BYTES] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(*(rng.normal(0, 0.2, p.shape) for p in ByteCnn.untrained(rng)))
    texts = pa.array([rng.bytes(700), rng.bytes(30), b""])
    labels = np.array([1, 0, 1])

    def loss(name, delta):
        probs = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in (
        network.gradients(*split_into_chunks(texts), labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (loss(name, delta) - loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_detects_junk_at_either_end_of_long_text(network):
    good = generate_text(1, 2000)
    junk = make_junk_text(generate_text(2, 20_000))
    texts = pa.array(
        [good, good + junk, junk + good, generate_text(3, 50_000)], pa.binary()
    )
    assert network.probabilities(texts).round().tolist() == [1, 0, 0, 1]


def test_scoring_long_text_uses_bounded_memory(network):
    texts = pa.array([generate_text(1, 10_000) * 100], pa.binary())
    assert measure_peak_memory(lambda: network.probabilities(texts)) < 3 * texts.nbytes


def test_training_batches_are_bounded_and_cover_long_text(monkeypatch):
    batches = []
    monkeypatch.setattr(
        ByteCnn, "gradients", lambda net, chunks, *_: batches.append(chunks) or net
    )
    text = bytes(byte for byte in range(250) for _ in range(4000))
    fit_network(pa.array([text]), np.array([1]), steps=20, seed=0)
    assert max(map(len, batches)) <= 256 and len(np.unique(batches)) == 250


def test_edge_case_rows_are_scored_independently(odd_docs, network):
    texts = [
        pa.array([text or ""], pa.binary()) for _, text, _ in make_edge_case_rows()
    ]
    scored_df = score_quality(odd_docs, network)
    expected = sorted(network.probabilities(text)[0] for text in texts)
    assert [score for (score,) in collect_tuples(scored_df, "score")] == pytest.approx(
        expected, abs=1e-4
    )

    filtered_df = filter_by_predicted_quality(odd_docs, network)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), scored_df.filter("predicted = 1").select("doc_id")
    )


def test_sample_has_one_row_per_labelled_document(spark, odd_docs):
    labels = create_local_df(
        spark, [(-3, 0), (-3, 1), (1, None), (None, 1), (12, 0), (77, 1)], LABELS_SCHEMA
    )
    assert collect_tuples(sample_labelled_docs(odd_docs, labels, 10)) == [
        (-3, "", 1),
        (12, generate_text(2), 0),
    ]


def test_sample_respects_row_and_byte_limits_without_truncating_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier, "fit_network", lambda texts, *_: texts.to_pylist()
    )
    docs = make_documents_df(spark, [(i, "ten bytes.") for i in range(500)])
    labels = create_local_df(spark, [(i, 1) for i in range(500)], LABELS_SCHEMA)
    assert train_quality_network(docs, labels, max_rows=40) == [b"ten bytes."] * 40
    assert train_quality_network(docs, labels, max_bytes=75) == [b"ten bytes."] * 7


def test_handles_empty_inputs(spark, no_docs):
    network = train_quality_network(no_docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert collect_tuples(
        score_quality(make_documents_df(spark, [(1, "text")]), network)
    ) == [(1, 0.5, 1)]
    assert rows(score_quality(no_docs, network)) == []
