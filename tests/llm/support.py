"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row key rank count size weight group first label score line position dropped fingerprint
    text_sha256 keep_id group_size shard slot block target length kept _salt _rank a.b
""".split()
_SYLLABLES = "an be co di el fa gu hi is jo ka lu me no or pa qui re so tu".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random synthetic words, a few sentences per line."""
    rng, parts = random.Random(seed), []
    while num_words > 0:
        count = min(num_words, rng.randint(5, 12))
        sentence = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)
        )
        parts += [" ".join(sentence).capitalize() + ".", rng.choice("  \n")]
        num_words -= count
    return "".join(parts[:-1])


# Null, empty and very long texts, assorted whitespace, and unusual Unicode.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two words",
    "no break spaces \u0085 stay\x1cinside   words 　 here",
    "İstanbul ÉCOLE Straße ΣΊΣΥΦΟΣ KK 東京は晴れ。 👩‍🔬 é",
    "nul\x00byte it's  doubled \n <|endoftext|>  'll <b> ",
    "x" * 30_000,
    generate_text(1, 40_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with duplicate texts, rows and ids, and null ids."""
    sources = ["web", "books", None, "Ünï"]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed) for seed in (2, 3, 4, 2, 2))]
    rows = [(i - 3, text, sources[i % 4]) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (9, generate_text(5), "web"),
        (None, generate_text(3), "web"),
        (None, generate_text(6), None),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(make_documents_table(rows))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMN_NAMES`` as map columns, which Spark cannot sort or hash."""
    names = (name for name in CONFLICTING_COLUMN_NAMES if name not in docs.columns)
    return docs.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in names}
    )


def measure_peak_memory(action: Callable[[], object]) -> int:
    """Return the peak Python and NumPy memory usage, in bytes, while running ``action``."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def query_documents(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return conn.sql(sql).to_arrow_table().to_pylist()
