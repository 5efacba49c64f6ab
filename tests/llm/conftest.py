"""Shared tokenizer and corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farelens.llm.queries import default_tokenizer
from tests.llm.corpus import make_edge_case_documents, write_table


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def corpus(table_folders) -> list[dict]:
    """Return the documents from the smallest dataset, followed by edge-case documents."""
    base_docs = pq.read_table(
        table_folders / "sf0.001" / "documents.parquet",
        columns=["doc_id", "text", "lang"],
    )
    return base_docs.to_pylist() + make_edge_case_documents(first_id=10_000)


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    write_table(data_dir, "documents", corpus)
    return str(data_dir)
