from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from scanlake.llm.simhash import fingerprint
from scanlake.plans.lineage import materialize_as_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def test_pipeline_applies_every_stage(spark, rng, out, library_tokenizer):
    clean_texts = {
        doc_id: generate_prose(rng, 2000 if doc_id == 1 else 150)
        for doc_id in range(40)
    }
    near_duplicate = clean_texts[1] + " Addendum."
    assert (
        fingerprint(near_duplicate.encode(), 3)
        ^ fingerprint(clean_texts[1].encode(), 3)
    ).bit_count() <= 2
    dirty_texts = {
        50: None,
        51: clean_texts[5].replace(" ", " | "),
        52: clean_texts[0].replace(" ", "\n"),
        53: near_duplicate,
    }
    rows = [
        (doc_id, text, "b" if 36 <= doc_id < 40 else "a")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs = documents(spark, rows, "source string")
    docs.write.parquet(f"{out}/documents.parquet")

    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, out))
        assert docs.columns == ["doc_id", "text", "source"]
        stage_id_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert [sorted(ids.keys() - clean_texts.keys()) for ids in stage_id_counts[:3]] == [
        [52, 53],
        [53],
        [],
    ]
    assert stage_id_counts[2] == Counter(list(clean_texts))
    assert [stage_id_counts[3][doc_id] for doc_id in range(36, 40)] == [3] * 4 and len(
        stage_id_counts[3]
    ) < 40

    tokenized_rows = corpus_pipeline.run(spark, out).collect()
    assert Counter(row.doc_id for row in tokenized_rows) == stage_id_counts[3]
    assert all(
        row.token_ids == library_tokenizer.encode(clean_texts[row.doc_id]).ids
        for row in tokenized_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, rng, name, stage):
    clean_text = generate_prose(rng, 60)
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (9, clean_text, "a"),
        (9, clean_text, "a"),
        (None, generate_prose(rng, 30_000), "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, "source string"), "kept", "row", "key", "n_tokens"
    )
    result = stage(spark, docs, "").collect()
    assert 9 in {row.doc_id for row in result}
    assert name == "tokenize" or set(result) <= set(docs.collect())
    assert stage(spark, docs.limit(0), "").collect() == []
