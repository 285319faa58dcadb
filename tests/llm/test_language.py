from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scanlake.llm import queries
from scanlake.llm.kneser_ney import (
    compute_cross_entropies,
    fit_kneser_ney,
    extract_ngrams,
    compute_probabilities,
)
from scanlake.llm.tables import read_table
from tests.llm.corpora import SYLLABLES, documents, generate_prose

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ("sch", "ung", "ei", "ö", "ber", "ta"),
    "cc": ("да", "ни", "ко"),
}


def reference_trigrams(text: str) -> list[str]:
    padded = "  " + " ".join(re.findall("[a-z]+", text.lower())) + " "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def fit_language_model(texts: list[str]):
    (ngrams,) = extract_ngrams(pa.array([text.encode() for text in texts]), 3)
    return fit_kneser_ney(ngrams.distinct, np.bincount(ngrams.which))


def make_labelled_documents(spark, rng, docs_per_language: int = 120):
    rows = [
        (0, generate_prose(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(docs_per_language)
    ]
    return documents(
        spark, [*rows, (1, "no label", None), (2, None, "dd")], "lang string"
    )


def test_cross_entropy_matches_reference_implementation(rng):
    train_texts = [generate_prose(rng, 30) for _ in range(3)]
    texts = [generate_prose(rng, 12), "  9 Zebra--quiz", "a"]
    counts = Counter(
        ngram for text in train_texts for ngram in reference_trigrams(text)
    )
    actual, _ = compute_cross_entropies(
        [fit_language_model(train_texts)], pa.array([t.encode() for t in texts]), 3
    )
    assert actual[:, 0] == pytest.approx(
        [
            np.mean(
                [
                    -math.log2(reference_probability(counts, g))
                    for g in reference_trigrams(t)
                ]
            )
            for t in texts
        ]
    )


@pytest.mark.parametrize("context", ["ta", " k", "zz"])
def test_probabilities_sum_to_one(rng, context):
    ngrams = np.tile(np.array([*map(ord, context), 0], np.uint32), (0x110000, 1))
    ngrams[:, 2] = np.arange(1, 0x110001)
    assert compute_probabilities(
        [fit_language_model([generate_prose(rng, 200)])], ngrams
    ).sum() == pytest.approx(1)
