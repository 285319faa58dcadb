"""Predict tool run times from a repository's file listing."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.code_analysis.logs import SOURCE_FILE_PATTERN
from scanlake.ledger.calls import call_failed, call_duration_seconds
from scanlake.mining.planning import LANGUAGE_MARKERS, first_marker_match
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_and_measure

# One in every N calls is held out of training; all calls still get a prediction.
_HOLDOUT_MODULUS = 5
_SIZE_FEATURES = (
    "log_files",
    "log_bytes",
    "log_source_files",
    "log_source_bytes",
    "is_java",
    "is_listed",
)


def predict_durations(calls: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Return the actual and predicted duration in seconds of every call that ran and succeeded.

    Run time follows a power law in repository size, so the model is a log-log linear regression.
    Each step has its own intercept and slopes on top of shared ones, which also act as the
    fallback for steps unseen in training.
    """
    is_holdout = F.col("call_id") % _HOLDOUT_MODULUS == 0
    successful_calls = (
        calls.where(
            ~F.col("output_existed") & ~call_failed() & (call_duration_seconds() > 0)
        )
        .select(
            "call_id",
            "repo_name",
            "step_name",
            call_duration_seconds().alias("seconds"),
        )
        .distinct()
        .withColumn("split", F.when(is_holdout, "test").otherwise("train"))
    )
    features_df = lookup_join(
        successful_calls, _build_size_features(repo_files), ["repo_name"], "left"
    )
    successful_calls, n_train = materialize_and_measure(
        features_df.fillna(0.0, list(_SIZE_FEATURES)), F.count_if(~is_holdout)
    )
    if n_train:
        train_df = successful_calls.where(~is_holdout).withColumn(
            "label", F.log("seconds")
        )
        scored_df = _build_pipeline().fit(train_df).transform(successful_calls)
    else:
        scored_df = successful_calls.withColumn("prediction", F.lit(0.0))
    predicted_seconds = F.exp("prediction").alias("predicted_seconds")
    return scored_df.select(
        "call_id", "step_name", "split", "seconds", predicted_seconds
    )


def _build_size_features(repo_files: DataFrame) -> DataFrame:
    is_source = F.col("path").rlike(SOURCE_FILE_PATTERN)
    n_bytes = F.greatest(F.col("size_bytes").cast("double"), F.lit(0.0))
    return repo_files.groupBy(F.col("repository").alias("repo_name")).agg(
        F.log1p(F.count("*")).alias("log_files"),
        F.log1p(F.sum(n_bytes)).alias("log_bytes"),
        F.log1p(F.count_if(is_source)).alias("log_source_files"),
        F.log1p(F.sum(F.when(is_source, n_bytes))).alias("log_source_bytes"),
        (first_marker_match(LANGUAGE_MARKERS) == "java")
        .cast("double")
        .alias("is_java"),
        F.lit(1.0).alias("is_listed"),
    )


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="step_name", outputCol="step_index", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="step_index", outputCol="step"),
            VectorAssembler(inputCols=list(_SIZE_FEATURES), outputCol="sizes"),
            Interaction(inputCols=["step", "sizes"], outputCol="sizes_by_step"),
            VectorAssembler(
                inputCols=["step", "sizes", "sizes_by_step"], outputCol="features"
            ),
            LinearRegression(regParam=1e-3, solver="normal"),
        ]
    )
