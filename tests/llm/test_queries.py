"""Run every corpus query through the CLI against empty tables and edge-case rows."""

from __future__ import annotations

import pytest

from scanlake.llm.__main__ import QUERIES, main
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

# Synthetic rows. Each table has a null in every column and a duplicate row.
INPUT_TABLES = {
    "documents": (
        "doc_id int, text string, lang string, source string",
        [(doc_id, text, "aa", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, "word " * 40, None, "s")] * 2,
    ),
    "labels": (
        "doc_id bigint, toxic int",
        [(None, 1), (0, None), (3, 1), (3, 1), (4, 0)],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [(page_id, text, text) for page_id, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, "://", None)] * 2,
    ),
}


@pytest.fixture(scope="module", params=[0, 8], ids=["empty", "odd"])
def corpus_folder(request, spark, tmp_path_factory) -> tuple[str, int]:
    input_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in INPUT_TABLES.items():
        df = spark.createDataFrame(rows[: request.param], schema).coalesce(1)
        conflicting_df = with_conflicting_columns(
            df, "held_out", "score", "size", "kept", "rule", "page"
        )
        conflicting_df.write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir), request.param


@pytest.mark.parametrize("name", QUERIES)
def test_query_writes_expected_row_count(spark, corpus_folder, out, name, monkeypatch):
    monkeypatch.setattr("scanlake.llm.__main__.get_session", lambda: spark)
    input_dir, n_rows = corpus_folder
    main([name, "--data", input_dir, "--output", out])
    # The input is small enough that all tokens fit in a single training sequence.
    expected = min(n_rows, 1) if name == "training_shards" else n_rows
    assert spark.read.parquet(out).count() == expected
