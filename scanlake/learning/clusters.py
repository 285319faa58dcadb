"""Cluster repositories by the distribution of their findings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import RATED_SEVERITIES
from scanlake.plans.lineage import materialize_and_measure
from scanlake.schemas import CODE_FINDING_TYPE

_PROFILES_PER_TASK = 20_000


def cluster_profiles(findings: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each repository's severity and code-finding shares and its k-means ``cluster``."""
    conditions = {
        f"{severity}_share": F.lower("severity") == severity
        for severity in RATED_SEVERITIES
    }
    conditions["code_share"] = F.col("type") == CODE_FINDING_TYPE
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    profiles, (n_profiles, n_distinct) = materialize_and_measure(
        findings.groupBy("repository").agg(*shares),
        F.array(F.count("*"), F.count_distinct(*conditions)),
    )
    k = min(k, n_distinct)
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector(F.array(*conditions)))
    # K-means initialization samples each partition in order, so partition and sort
    # deterministically to make it reproducible.
    n_partitions = 1 + n_profiles // _PROFILES_PER_TASK
    train_df = features_df.repartition(n_partitions, "repository").sortWithinPartitions(
        "repository"
    )
    model = KMeans(k=k, seed=seed, tol=1e-2, predictionCol="cluster").fit(train_df)
    return model.transform(features_df).drop("features")
