"""Predict which open issues will be fixed by the next weekly run."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import sum_if
from scanlake.functions.severity import RATED_SEVERITIES
from scanlake.history.sightings import (
    collect_scan_history,
    scan_date_at,
    sighting_severity_rank,
    sighting_on,
)
from scanlake.ledger.runs import get_processed_runs
from scanlake.plans.lineage import materialize, materialize_and_measure
from scanlake.schemas import CODE_FINDING_TYPE, ISSUE_KEY_COLUMNS

PREDICTION_START = date(2026, 3, 9)
_HORIZON_DAYS = 7
_FEATURE_COLUMNS = ("type", "rank", "has_fix", "times_seen")


def predict_fix_probability(
    findings: DataFrame, steps: DataFrame, prediction_start: date = PREDICTION_START
) -> DataFrame:
    """Predict the probability that each issue in runs since ``prediction_start`` is fixed in a week.

    A logistic regression is trained on the earlier runs. Features are point-in-time: they use
    only what was known at the example's run. Identical examples are aggregated into one weighted
    row, so the training set is a few hundred rows regardless of archive size. ``gone`` is the
    ground truth, and is null unless there is a successful scan a week later.
    """
    has_fix = F.col("fixed_version").isNotNull().alias("has_fix")
    issues = materialize(
        collect_scan_history(
            findings,
            get_processed_runs(steps),
            ISSUE_KEY_COLUMNS,
            sighting_severity_rank(),
            has_fix,
        )
    )
    examples = _build_examples(issues)
    in_prediction_period = F.col("run_date") >= prediction_start

    train_df, fix_rate = materialize_and_measure(
        examples.where(~in_prediction_period & F.col("gone").isNotNull())
        .groupBy(*_FEATURE_COLUMNS, "gone")
        .count(),
        sum_if(F.col("gone"), "count") / F.sum("count"),
    )
    inference_df = examples.where(in_prediction_period).withColumn(
        "features", _build_feature_vector()
    )
    if fix_rate in (None, 0, 1):
        # Training needs examples of both classes, so fall back to a constant score.
        scored_df = inference_df.withColumn(
            "score", F.lit(0.5 if fix_rate is None else fix_rate)
        )
    else:
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            train_df.withColumns(
                {
                    "features": _build_feature_vector(),
                    "label": F.col("gone").cast("double"),
                }
            )
        )
        fix_probability = vector_to_array(F.col("probability"))[1]
        scored_df = model.transform(inference_df).withColumn("score", fix_probability)
    return scored_df.select(*ISSUE_KEY_COLUMNS, "run_date", "gone", "score")


def _build_examples(issues: DataFrame) -> DataFrame:
    """Return one row per tracked issue and scan that reported it, with its features and label."""
    run_date = scan_date_at(F.col("place"))
    horizon_date = F.date_add(run_date, _HORIZON_DAYS)
    was_rescanned = F.array_contains("scans", horizon_date)
    return issues.select("*", F.posexplode("held").alias("index", "place")).select(
        *ISSUE_KEY_COLUMNS,
        run_date.alias("run_date"),
        *[sighting_on(run_date)[name].alias(name) for name in ("rank", "has_fix")],
        (F.col("index") + 1).alias("times_seen"),
        F.when(was_rescanned, ~F.array_contains("seen.run_date", horizon_date)).alias(
            "gone"
        ),
    )


def _build_feature_vector() -> Column:
    features = [
        *[F.col("rank") == rank for rank in range(len(RATED_SEVERITIES))],
        F.col("type") == CODE_FINDING_TYPE,
        F.col("has_fix"),
        F.col("times_seen"),
        F.log("times_seen"),
    ]
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
