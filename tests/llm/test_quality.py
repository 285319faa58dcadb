from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from scanlake.llm import queries
from scanlake.llm.columns import WORD_PATTERN
from scanlake.llm.quality import (
    QUALITY_RULES,
    QualityRule,
    assess_quality,
    drop_low_quality,
    estimate_accuracies,
)
from scanlake.llm.tables import read_table
from scanlake.llm.text_measures import compute_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = re.findall(WORD_PATTERN, text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(
            line in lines[:i]
            for i, line in enumerate(lines)
            if re.search(WORD_PATTERN, line)
        ),
        len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
    )


def generate_garbled_texts(rng) -> list[str]:
    """Generate synthetic, deliberately garbled texts."""
    return [
        " | ".join(words(rng, 60)),
        "### ".join(words(rng, 60)),
        "!! ".join(words(rng, 60)).upper(),
        " ".join(f"{word} {word}" for word in words(rng, 30)),
    ]


def test_text_metrics_match_reference_implementation(rng):
    fragments = ["a ", "b ", "é ", "\n", "\r\n", "<#>", "\x1c", "\x0b", "🙂"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 9, 1, 3, 1, 1, 1, 1, 1], k=60))
        for _ in range(300)
    ]
    for text in [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        generate_prose(rng, 60_000) * 2,
    ]:
        assert compute_text_metrics((text or "").encode())[:5] == reference_counts(text)


def test_estimates_rule_accuracies_without_labels():
    np_rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np_rng.choice([-1, 1], (40_000, 1))
    votes = np.where(np_rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    patterns, counts = np.unique(
        votes * (np_rng.random(votes.shape) < 0.6), axis=0, return_counts=True
    )
    assert estimate_accuracies(patterns, counts, 0.5) == pytest.approx(
        accuracies, abs=0.02
    )


def test_rejects_garbled_texts_and_outvotes_noisy_rule(spark, rng):
    texts = [
        generate_prose(rng, rng.randrange(30, 200)) for _ in range(80)
    ] + generate_garbled_texts(rng)
    rules = [*QUALITY_RULES, QualityRule("whim", bad="n_words % 2 = 0")]
    rows = assess_quality(documents(spark, enumerate(texts)), rules).collect()
    assert {row.doc_id for row in rows if row.kept} == set(range(80))
    assert not any(row.base_failed for row in rows)
    assert any(row.kept and "whim" in row.objections for row in rows)


def test_base_rule_boundary_values(spark):
    unique_words = [f"word{i}" for i in range(45)]
    texts = [
        unique_words[:9],
        unique_words[:10],
        unique_words + unique_words[:5],
        unique_words[:44] + unique_words[:5],
    ]
    result_df = assess_quality(
        documents(spark, enumerate(map(" ".join, texts)))
    ).orderBy("doc_id")
    assert [row.base_failed for row in result_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, rng):
    clean_text = generate_prose(rng, 80)
    rows = [
        (None, clean_text),
        (9, clean_text),
        (9, clean_text),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "row", "quality", "_fields"
    )
    assert drop_low_quality(docs).collect() == docs.collect()[:3]


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_query_matches_reference_counts_and_labels(spark, data_dir, corpus):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        i: reference_counts(t) for i, t in corpus.items()
    }
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    is_correct = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert np.mean(is_correct) >= 0.99
