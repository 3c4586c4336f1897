import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rosterfold.execution import materialize
from rosterfold.llm import queries
from tests.llm.support import make_documents_table, generate_text
from tests.support import rows, collect_tuples

FOOTER = "This line ends every made-up page."


def write_tables(folder, documents, quality_by_id):
    labels = {"doc_id": list(quality_by_id), "quality": list(quality_by_id.values())}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(make_documents_table(documents), folder / "documents.parquet")
    pq.write_table(pa.table(labels, schema), folder / "labels.parquet")
    return os.fspath(folder)


def test_pipeline_applies_all_stages(spark, tmp_path):
    good = {i: generate_text(i, 80) for i in range(60)}
    junk = {i: generate_text(i).upper().replace(" ", "$$$ ") for i in range(60, 100)}
    near_duplicates = {100: good[7].replace(" ", "  ")}
    texts = good | junk | near_duplicates
    documents = [(i, f"{text}\n{FOOTER}", "ab"[i % 2]) for i, text in texts.items()]
    folder = write_tables(
        tmp_path, documents, dict.fromkeys(good, 1) | dict.fromkeys(junk, 0)
    )

    pieces = rows(corpus_pipeline.run(spark, folder))
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    good[0] += f"\n{FOOTER}"
    for piece in pieces:
        *ids, eos_id = np.frombuffer(piece["ids"], "<u4").tolist()
        assert (tokenizer.decode(ids), eos_id) == (good[piece["doc_id"]], 0)
        assert piece["ids_crc32"] == zlib.crc32(piece["ids"])
    assert Counter(piece["doc_id"] for piece in pieces) == {i: 2 - i % 2 for i in good}
    assert max(piece["offset"] + piece["length"] for piece in pieces) <= 2048


@pytest.mark.parametrize(
    ("stage", "expected_rows"),
    [("quality_classifier", 20), ("line_dedup", 20), ("simhash_near_dedup", 13)],
)
def test_stage_preserves_schema_on_edge_cases(
    spark, tmp_path, odd_docs, stage, expected_rows
):
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, odd_docs, write_tables(tmp_path, [], {})
    )
    result = materialize(result)
    assert (result.dtypes, result.count()) == (odd_docs.dtypes, expected_rows)
    assert result.filter("NOT n_chars <=> length(text)").isEmpty()


def test_mixes_and_packs_edge_cases(spark, odd_docs):
    mixed = materialize(corpus_pipeline.mix_to_weights(spark, odd_docs, ""))
    assert mixed.dtypes == odd_docs.dtypes
    first_pieces = corpus_pipeline.pack_sequences(spark, mixed, "").filter("piece = 0")
    assert (
        collect_tuples(first_pieces, "doc_id") == collect_tuples(mixed, "doc_id") != []
    )


def test_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path, [], {}))) == []
