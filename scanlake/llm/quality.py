"""Quality filtering by weak supervision (Ratner et al., "Data Programming", 2016).

Each rule is a labelling function that votes good, votes bad or abstains. Rule accuracies are not
configured: expectation-maximisation estimates them from the agreement between rules across the
corpus. A document is kept if its posterior probability of being good meets a threshold, so a single
unreliable rule cannot reject it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.text_measures import TextMetrics, with_text_metrics
from scanlake.plans.lineage import materialize_as_table

_BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Each rule's prior accuracy and its pseudo-count, which stabilise the estimates on small inputs.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 5.0
_ACCURACY_RANGE = (0.5, 0.999)
_MAX_EM_ITERATIONS = 500
_MAX_VOTE_PATTERNS = 2**20


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by the SQL conditions ``bad`` and ``good``; ``bad`` takes
    precedence. Conditions use the columns of :class:`~scanlake.llm.text_measures.TextMetrics`.
    """

    name: str
    bad: str | None = None
    good: str | None = None

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good, or 0 to abstain."""
        is_bad = F.expr(self.bad or "false")
        is_good = F.expr(self.good or "false")
        return F.when(is_bad, -1).when(is_good, 1).otherwise(0)


QUALITY_RULES = (
    QualityRule("markup", bad="n_symbols > 0.1 * n_words"),
    QualityRule("punctuation", bad="n_marks > 0.25 * word_chars"),
    QualityRule("shouting", bad="n_capitals > 0.4 * word_chars"),
    QualityRule("stutter", bad="n_stutters > 0.25 * n_words"),
    QualityRule("dominant_word", bad="n_top_word > 0.25 * n_words + 2"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"
    ),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
    QualityRule(
        "plain_words",
        bad="n_noisy_words + n_stutters > 0.3 * n_words",
        good="n_noisy_words + n_stutters < 0.15 * n_words",
    ),
    QualityRule(
        "sentences", good="n_words < 60 * n_sentences AND n_marks < 0.1 * word_chars"
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Rules with their estimated accuracies, and the ``prior`` probability of a good document."""

    accuracies: dict[QualityRule, float]
    prior: float

    def judge(self, metrics: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality`` (the posterior), ``objections``, ``base_failed`` and ``kept``.

        A text with fewer than 10 words, or with over 20% of its words in repeated windows, is
        flagged as ``base_failed`` and never kept. The threshold is inclusive.
        """
        weighted_votes = (
            rule.vote() * _log_odds(accuracy)
            for rule, accuracy in self.accuracies.items()
        )
        quality = 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_log_odds(self.prior)))))
        failed_rules = [F.when(rule.vote() < 0, rule.name) for rule in self.accuracies]
        return metrics.withColumns(
            {
                "quality": quality,
                "objections": F.concat_ws(",", *failed_rules),
                "base_failed": F.expr(_BASE_FAILURE_CONDITION),
                "kept": ~F.expr(_BASE_FAILURE_CONDITION) & (quality >= threshold),
            }
        )


def fit_quality_model(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, prior: float = 0.5
) -> QualityModel:
    """Estimate the rules' accuracies from all rows.

    Documents with the same votes are indistinguishable to the model, so Spark counts each vote
    pattern and EM runs on the collected counts. The rules alone bound the number of patterns.
    """
    if (
        math.prod(1 + bool(rule.bad) + bool(rule.good) for rule in rules)
        > _MAX_VOTE_PATTERNS
    ):
        raise ValueError(f"These rules can vote in more than {_MAX_VOTE_PATTERNS} ways")
    patterns = (
        metrics.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .collect()
    )
    pattern_matrix = np.array(sorted(patterns), float).reshape(-1, len(rules) + 1)
    accuracies = estimate_accuracies(
        pattern_matrix[:, :-1], pattern_matrix[:, -1], prior
    )
    return QualityModel(dict(zip(rules, accuracies.tolist())), prior)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate rule accuracies by EM on a matrix of vote patterns, weighted by ``counts``."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_MAX_EM_ITERATIONS):
        p_good = 1 / (
            1
            + np.exp(-_log_odds(prior) - votes @ np.log(accuracies / (1 - accuracies)))
        )
        expected_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        previous = accuracies
        accuracies = np.clip(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes,
            *_ACCURACY_RANGE,
        )
        if np.allclose(accuracies, previous, rtol=0, atol=1e-9):
            break
    return accuracies


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the text metrics and the :meth:`QualityModel.judge` columns for every row.

    Null and blank texts fail the base rule, and long texts are never truncated. Ids do not affect
    the result, duplicate rows each count towards the fit, and other columns are ignored.
    """
    metrics = with_text_metrics(docs.select("doc_id", "text")).select(
        "doc_id", *TextMetrics._fields
    )
    metrics = materialize_as_table(metrics)
    return fit_quality_model(metrics, rules).judge(metrics, threshold)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` keeps, unchanged.

    Texts are scanned twice but never shuffled.
    """
    metrics = with_text_metrics(docs.select(F.struct("*").alias("row"), "text"))
    scored = fit_quality_model(metrics, rules).judge(metrics, threshold)
    return scored.where("kept").select("row.*")


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
