import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterfold.llm import queries, tokenizing
from rosterfold.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def compute_expected_pieces(input_rows, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    for doc_id, text, *_ in input_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, zlib.crc32(
                np.array(ids[start:end], "<u4")
            )


def assert_packed(packed, input_rows, capacity):
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = Counter(tuple(row[name] for name in columns) for row in packed)
    assert pieces == Counter(compute_expected_pieces(input_rows, capacity))
    seq_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert sorted(seq_lengths.values()) == best_fit_decreasing(
        [r["length"] for r in packed], capacity
    )


def test_query_matches_best_fit_decreasing(spark, sample_folder):
    input_rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_folder, "documents")
    ]
    assert_packed(
        rows(queries.best_fit_packing(spark, sample_folder)), input_rows, 2048
    )


def test_edge_cases_round_trip_through_packed_sequences(odd_docs):
    pieces = with_conflicting_columns(
        tokenize_and_split(odd_docs, queries.tokenizer_path(), 64, 0)
    )
    packed = pack_pieces(pieces, 64)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert_packed(rows(packed), make_edge_case_rows(), 64)

    sequences = {row["sequence_id"]: row for row in rows(assemble_sequences(packed))}
    for piece in rows(packed):
        sequence = sequences[piece["sequence_id"]]
        offset = piece["offset"]
        assert (
            sequence["ids"][4 * offset : 4 * (offset + piece["length"])] == piece["ids"]
        )
        assert sequence["doc_ids"][sequence["offsets"].index(offset)] == piece["doc_id"]


def test_splits_only_documents_exceeding_capacity(spark):
    docs = spark.range(3, 9).selectExpr(
        "id AS doc_id", "repeat(' a', int(id) - 1) AS text"
    )
    lengths = defaultdict(list)
    for row in rows(
        tokenize_and_split(docs, queries.tokenizer_path(), 4, 0).orderBy("piece")
    ):
        lengths[row["doc_id"]].append(row["length"])
    assert lengths == {3: [3], 4: [4], 5: [1, 4], 6: [2, 4], 7: [3, 4], 8: [4, 4]}


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 33), rng.randint(1, 20)), k=300)
    seq_lengths = Counter()
    for slots in plan_best_fit(Counter(lengths), 32):
        for i in range(slots.end_rank - slots.first_rank):
            seq_lengths[slots.first_sequence + i // slots.per_sequence] += slots.length
    assert sorted(seq_lengths.values()) == best_fit_decreasing(lengths, 32)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(plan_best_fit({n: rng.randrange(10**9) for n in range(1, 2049)}, 2048))
        < 20_000
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 50_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    parts = [*"    \n\t\x1c\x85\xa0  　'.<7é東🙂", "s", "ll", "the", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(path)
    encoder = tokenizing.Encoder(path)
    fuzz_batches = [
        ["".join(rng.choices(parts, k=n % 25)) for n in range(3000)] for _ in range(4)
    ]
    for texts in (EDGE_CASE_TEXTS[1:], [""], *fuzz_batches):
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_empty_input(no_docs):
    assert (
        rows(
            pack_pieces(tokenize_and_split(no_docs, queries.tokenizer_path(), 8, 0), 8)
        )
        == []
    )
