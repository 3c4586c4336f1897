"""Edge-case and empty corpus fixtures that every operator must handle."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    make_documents_df,
    make_documents_table,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def odd_texts_folder(tmp_path_factory) -> str:
    """Write the edge-case rows as a documents table with unique ids and return its folder."""
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, source)
        for doc_id, (_, text, source) in enumerate(make_edge_case_rows())
    ]
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    return str(folder)
