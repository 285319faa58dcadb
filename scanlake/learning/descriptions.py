"""Predict a vulnerability's severity, CWE and attack techniques from its description."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import RATED_SEVERITIES, canonical_cwe
from scanlake.functions.times import timestamp_ntz_literal
from scanlake.learning.text_model import with_ranked_labels
from scanlake.plans.lineage import materialize

HOLDOUT_START = datetime(2026, 1, 1)
_HOLDOUT_ID_PATTERN = r"[012]\z"


def predict_advisory_severity(
    advisories: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return a ``predicted`` severity for every advisory that has a description.

    The model is trained on rated advisories published before ``holdout_start``.
    """
    severity = F.lower("severity")
    dataset = advisories.where(F.col("description") != "").select(
        "vulnerability_id",
        "description",
        F.when(severity.isin(*RATED_SEVERITIES), severity).alias("label"),
        (F.col("published_at") >= timestamp_ntz_literal(holdout_start)).alias(
            "held_out"
        ),
    )
    # Without training data, fall back to the middle of the scale to minimize the error.
    predictions = _fit_and_predict(dataset).fillna({"predicted": "medium"})
    return predictions.select("vulnerability_id", "split", "label", "predicted")


def classify_weaknesses(findings: DataFrame) -> DataFrame:
    """Return a ``predicted`` CWE for every distinct vulnerability and description.

    IDs ending in 0, 1 or 2 form the holdout set, along with all of their descriptions.
    """
    cwe = canonical_cwe(F.col("cwe_id"))
    lowest_cwe = F.min_by(cwe, F.when(cwe.isNotNull(), F.struct(F.length(cwe), cwe)))
    dataset = (
        findings.where(F.col("description") != "")
        .select("vulnerability_id", "description", "cwe_id")
        .distinct()
        .groupBy("vulnerability_id", "description")
        .agg(lowest_cwe.alias("label"))
        .withColumn("held_out", F.col("vulnerability_id").rlike(_HOLDOUT_ID_PATTERN))
    )
    return _fit_and_predict(dataset).select(
        "vulnerability_id", "description", "split", "label", "predicted"
    )


def predict_top_techniques(
    advisories: DataFrame,
    techniques: DataFrame,
    k: int = 3,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict the top ``k`` techniques for each advisory that has a description.

    Mapped advisories published before ``holdout_start`` are used for training and are not scored.
    """
    known_techniques = (
        techniques.dropna(subset=["technique_id"])
        .groupBy("vulnerability_id")
        .agg(F.collect_set("technique_id").alias("known"))
    )
    dataset = materialize(
        advisories.where(F.col("description") != "")
        .select("vulnerability_id", "description", "published_at")
        .join(known_techniques, "vulnerability_id", "left")
    )
    is_mapped = F.col("known").isNotNull()
    is_train = is_mapped & (
        F.col("published_at") < timestamp_ntz_literal(holdout_start)
    )
    train_df = dataset.where(is_train).withColumn("label", F.explode("known"))
    return (
        with_ranked_labels(train_df, dataset.where(~is_train))
        .select(
            "*",
            F.posexplode(F.slice("ranked_labels", 1, k)).alias("index", "technique_id"),
        )
        .select(
            "vulnerability_id",
            (F.col("index") + 1).alias("place"),
            F.when(is_mapped, "test").otherwise("unmapped").alias("split"),
            "technique_id",
        )
    )


def _fit_and_predict(df: DataFrame) -> DataFrame:
    """Add ``split`` and ``predicted``, training on the labelled rows outside the holdout set."""
    df = materialize(df.withColumn("split", _assign_split()))
    ranked_df = with_ranked_labels(df.where(F.col("split") == "train"), df)
    return ranked_df.withColumn("predicted", F.get("ranked_labels", 0))


def _assign_split() -> Column:
    labelled_split = F.when(F.col("held_out"), "test").otherwise("train")
    return F.when(F.col("label").isNull(), "unlabelled").otherwise(labelled_split)
