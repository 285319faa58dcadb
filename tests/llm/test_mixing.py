from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scanlake.llm import queries
from scanlake.llm.mixing import MixConfig, apply_mix, plan_mix, allocate_budget
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def make_documents_with_source(spark, rows):
    return documents(spark, rows, "source string")


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        ("a", 1000, 1.0),
        ("b", 10, 2.0),
        ("c", 100, 1.0),
        ("d", 0, 3.0),
        ("e", 90, None),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    targets = {
        row.source: row.target for row in allocate_budget(sources_df, 1.0, 3).collect()
    }
    assert targets == {"a": 870, "b": 30, "c": 300, "d": 0, "e": 0}
    assert allocate_budget(sources_df, 50.0, 3).agg(F.sum("target")).first()[0] == 3330


def test_plan_approximates_source_targets_using_full_epochs_first(spark, rng):
    sources = rng.choices(["Z", "a", "b", "é", None], [60, 10, 3, 20, 7], k=600)
    rows = [
        (doc_id, "w " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents_with_source(spark, rows)
    plan = plan_mix(docs).collect()
    assert sorted(plan) == sorted(plan_mix(docs.repartition(5)).collect())

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in by_source.items()
    }
    assert targets["b"] == 3 * by_source["b"][0].source_size
    for source, weight in {"a": 2, "é": 1, None: 2}.items():
        capacity = 3 * by_source[source][0].source_size
        assert targets[source] == pytest.approx(min(weight * targets["Z"], capacity))
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    for source, source_rows in by_source.items():
        epochs = targets[source] // source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 20
        )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = make_documents_with_source(
        spark, [(doc_id, "word", "s") for doc_id in range(20_000)]
    )
    config = MixConfig(
        budget_share=0.05,
        quality=lambda: F.get(F.lit([None, 1.0, 3.0]), F.col("doc_id") % 3),
    )
    sample_counts = Counter(row.doc_id % 3 for row in apply_mix(docs, config).collect())
    assert sample_counts[0] == 0 and sample_counts.total() == 1000
    assert sample_counts[2] / sample_counts[1] == pytest.approx(2.9, abs=0.5)


def test_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (10, "a b", None),
        (10, "a b", None),
        (None, "c", None),
        (11, "w " * 200_000, "long"),
    ]
    rows += [(12, None, "wordless")]
    docs = with_conflicting_columns(
        make_documents_with_source(spark, rows),
        "size",
        "key",
        "origin",
        "row",
        "copies",
        "target",
    )
    plan = plan_mix(docs).collect()
    mixed_df = apply_mix(docs)
    assert [row.size for row in sorted(r for r in plan if r.source == "odd")] == [
        0,
        0,
        0,
        1,
        4,
        2,
    ]
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert set(mixed_df.collect()) <= set(docs.collect())


def test_handles_empty_input(spark):
    assert apply_mix(make_documents_with_source(spark, [])).collect() == []


def test_query_covers_all_documents_without_python_udfs(spark, data_dir, corpus):
    result_df = queries.source_mix(spark, data_dir)
    rows = result_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len((text or "").encode().split()) for doc_id, text in corpus.items()
    }
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
