"""Evaluate each model on held-out data and check for data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scanlake import Lake
from scanlake.advisories.feed import get_active_advisories
from scanlake.learning import clusters, descriptions, fixes, scan_times
from scanlake.learning.text_model import terms_of
from scanlake.schemas import ISSUE_KEY_COLUMNS
from tests.builders import (
    collect_multiset,
    collect_by_key,
    evaluate_column_function,
    finding,
    step,
    table,
    get_week_start,
)

RECENT_PREDICATE = "published_at >= timestamp_ntz'2026-01-01'"


@pytest.fixture
def lake(spark, data_dir):
    return Lake(spark, data_dir)


def replace_where(df, condition: str, column: str, value):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def accuracy_gain_over_baseline(predictions: pd.DataFrame) -> float:
    test_pdf = predictions[predictions.split == "test"]
    return (test_pdf.label == test_pdf.predicted).mean() - test_pdf.label.value_counts(
        normalize=True
    ).max()


def test_tokenization_does_not_truncate_long_text():
    (terms,) = evaluate_column_function(terms_of, ["word " * 5000 + "Señal final"])
    assert {"señal", "final", "señal final"} <= set(terms)


def test_severity_model_beats_baseline_without_leakage(lake):
    advisories_df = get_active_advisories(lake.advisories)
    predictions_df = descriptions.predict_advisory_severity(advisories_df)
    assert accuracy_gain_over_baseline(predictions_df.toPandas()) >= 0.15
    masked_df = replace_where(
        advisories_df, RECENT_PREDICATE, "severity", "Low"
    ).repartition(3)
    columns = ("vulnerability_id", "predicted")
    assert collect_by_key(
        descriptions.predict_advisory_severity(masked_df), *columns
    ) == collect_by_key(predictions_df, *columns)


def test_cwe_classifier_beats_baseline_without_leakage(lake):
    predictions_df = descriptions.classify_weaknesses(lake.findings)
    assert accuracy_gain_over_baseline(predictions_df.toPandas()) >= 0.2
    masked_df = replace_where(
        lake.findings, "vulnerability_id rlike '[012]$'", "cwe_id", "CWE-1"
    )
    columns = ("vulnerability_id", "description", "predicted")
    assert collect_multiset(
        descriptions.classify_weaknesses(masked_df), *columns
    ) == collect_multiset(predictions_df, *columns)


def test_label_is_lowest_cwe_and_prediction_is_null_without_training_data():
    rows = [finding(cwe_id=cwe) for cwe in ("CWE-100", "CWE-cwe-020", "CWE-x", None)]
    predictions_df = descriptions.classify_weaknesses(
        table("findings", *rows, finding(description=""))
    )
    assert collect_multiset(predictions_df, "split", "label", "predicted") == {
        ("test", "CWE-20", None): 1
    }


def test_top_techniques_meet_precision_threshold_without_leakage(lake):
    advisories_df = get_active_advisories(lake.advisories)
    predictions_df = descriptions.predict_top_techniques(advisories_df, lake.techniques)
    key_columns = ("vulnerability_id", "technique_id")
    test_pairs = set(
        collect_multiset(predictions_df.where("split = 'test'"), *key_columns)
    )
    assert (
        len(test_pairs & set(collect_multiset(lake.techniques, *key_columns)))
        >= 0.3 * len(test_pairs)
        > 0
    )
    assert set(
        collect_multiset(
            predictions_df.select(*key_columns).distinct(), "vulnerability_id"
        ).values()
    ) == {3}

    masked_df = lake.techniques.join(
        advisories_df.where(RECENT_PREDICATE), "vulnerability_id", "left_anti"
    )
    masked_predictions_df = descriptions.predict_top_techniques(
        advisories_df, masked_df
    )
    assert collect_multiset(
        masked_predictions_df, *key_columns, "place"
    ) == collect_multiset(predictions_df, *key_columns, "place")


def test_fix_model_meets_auc_threshold_without_temporal_leakage(lake):
    scored_df = fixes.predict_fix_probability(lake.findings, lake.step_results)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(subset="gone")
    is_fixed = labeled_pdf.gone.astype(bool)
    roc_auc = (labeled_pdf.score.rank()[is_fixed].mean() - (is_fixed.sum() + 1) / 2) / (
        ~is_fixed
    ).sum()
    assert roc_auc >= 0.62

    def collect_scores(df):
        return {
            row[:-1]: row[-1]
            for row in df.select(*ISSUE_KEY_COLUMNS, "score").collect()
        }

    cutoff_filter = F.col("run_date") <= fixes.PREDICTION_START
    point_in_time_df = fixes.predict_fix_probability(
        lake.findings.where(cutoff_filter), lake.step_results.where(cutoff_filter)
    )
    assert collect_scores(point_in_time_df) == pytest.approx(
        collect_scores(scored_df.where(cutoff_filter)), abs=1e-6
    )


def test_fix_label_requires_successful_scan_exactly_one_week_later():
    weeks_by_location = {"stays": (9, 10), "goes": (9,), "unscanned": (11,)}
    rows = [
        finding(location=location, run_date=get_week_start(week))
        for location, weeks in weeks_by_location.items()
        for week in weeks
    ]
    steps_df = table(
        "step_results", *[step(run_date=get_week_start(week)) for week in (9, 10, 12)]
    )
    scored_df = fixes.predict_fix_probability(table("findings", *rows, *rows), steps_df)
    assert collect_multiset(scored_df, "location", "run_date", "gone") == {
        ("stays", get_week_start(9), False): 1,
        ("stays", get_week_start(10), None): 1,
        ("goes", get_week_start(9), True): 1,
    }


def test_duration_model_beats_per_step_baseline_without_leakage(lake):
    predictions_df = scan_times.predict_durations(lake.tool_calls, lake.repo_files)
    calls_pdf = predictions_df.toPandas().assign(
        log_seconds=lambda pdf: np.log(pdf.seconds)
    )
    test_pdf = calls_pdf[calls_pdf.split == "test"]
    baseline_by_step = (
        calls_pdf[calls_pdf.split == "train"].groupby("step_name").log_seconds.mean()
    )
    log_mae = (np.log(test_pdf.predicted_seconds) - test_pdf.log_seconds).abs().mean()
    assert (
        log_mae
        <= 0.75
        * (test_pdf.step_name.map(baseline_by_step) - test_pdf.log_seconds).abs().mean()
    )

    holdout_predicate = "call_id % 5 = 0 and finished_at > started_at"
    delayed_finish = F.col("finished_at") + F.expr("interval 1 hour")
    masked_df = replace_where(
        lake.tool_calls, holdout_predicate, "finished_at", delayed_finish
    )
    columns = ("call_id", "predicted_seconds")
    masked_predictions = collect_by_key(
        scan_times.predict_durations(masked_df, lake.repo_files), *columns
    )
    assert masked_predictions == pytest.approx(collect_by_key(predictions_df, *columns))


def test_clusters_are_compact_and_deterministic(lake):
    clustered_df = clusters.cluster_profiles(lake.findings)
    clustered_pdf = clustered_df.toPandas()
    shares = clustered_pdf.filter(like="_share")
    within_cluster_sse = (
        ((shares - shares.groupby(clustered_pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.65 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert set(clustered_pdf.cluster) == set(range(5))
    assert collect_multiset(
        clusters.cluster_profiles(lake.findings.repartition(7))
    ) == collect_multiset(clustered_df)


def test_identical_profiles_share_a_cluster():
    rows = [finding(repository=name) for name in "aab"] + [
        finding(repository="c", severity=None)
    ]
    cluster_by_repo = collect_by_key(
        clusters.cluster_profiles(table("findings", *rows)), "repository", "cluster"
    )
    assert cluster_by_repo["a"] == cluster_by_repo["b"] != cluster_by_repo["c"]
