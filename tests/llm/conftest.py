from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import tokenizers

from scanlake.llm.bpe import default_tokenizer
from scanlake.llm.tables import load_reference_sql


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[int, str]:
    """Return the document texts of the medium-sized dataset, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="session")
def stated(data_dir):
    """Return a function that runs a reference SQL query on the medium-sized dataset in DuckDB."""
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return lambda name: sorted(connection.sql(load_reference_sql(name)).fetchall())


@pytest.fixture(scope="session")
def large_data_dir(data_dir) -> str:
    """Return the directory of the largest dataset, which has enough labels to evaluate a model."""
    return str(Path(data_dir).with_name("sf0.1"))
