"""Deterministic stratified sampling of issues for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import null_safe_hash
from scanlake.functions.severity import severity_from_rank, worst_severity_rank
from scanlake.operators.ranking import top_k_per_group
from scanlake.plans.lineage import materialize
from scanlake.schemas import ISSUE_KEY_COLUMNS


def sample_issues(
    findings: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` issues per type and severity, and attach the stratum size.

    Selects the issues with the smallest hashes. Issues in a stratum are equally likely regardless
    of how many findings they have, and the sample is independent of row order and partitioning.
    """
    stratum_columns = ["type", "severity"]
    issues = materialize(
        findings.groupBy(*ISSUE_KEY_COLUMNS).agg(
            severity_from_rank(worst_severity_rank(F.col("severity"))).alias("severity")
        )
    )
    stratum_sizes = issues.groupBy(stratum_columns).agg(
        F.count("*").alias("stratum_size")
    )
    hashed_issues = issues.withColumn(
        "lot", F.xxhash64(null_safe_hash(*ISSUE_KEY_COLUMNS), F.lit(seed))
    )
    sampled = top_k_per_group(
        hashed_issues, stratum_columns, ["lot", *ISSUE_KEY_COLUMNS], per_stratum
    )
    return sampled.join(stratum_sizes, stratum_columns).select(
        *ISSUE_KEY_COLUMNS, "severity", "stratum_size"
    )
