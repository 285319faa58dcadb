"""Model training and inference jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.advisories.feed import get_active_advisories
from scanlake.learning import descriptions
from scanlake.learning.clusters import cluster_profiles
from scanlake.learning.fixes import predict_fix_probability
from scanlake.learning.scan_times import predict_durations
from scanlake.sources.lake import Lake


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity from advisory text so that unrated vulnerabilities can be ranked too."""
    return descriptions.predict_advisory_severity(
        get_active_advisories(Lake(spark, data_dir).advisories)
    )


def predict_cwe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CWEs from descriptions, since many findings lack one."""
    return descriptions.classify_weaknesses(Lake(spark, data_dir).findings)


def suggest_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three attack techniques per advisory, using a model trained on analyst mappings."""
    lake = Lake(spark, data_dir)
    return descriptions.predict_top_techniques(
        get_active_advisories(lake.advisories), lake.techniques
    )


def predict_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each open issue is fixed by next week's run."""
    lake = Lake(spark, data_dir)
    return predict_fix_probability(lake.findings, lake.step_results)


def predict_scan_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tool's run time from the repository's file listing."""
    lake = Lake(spark, data_dir)
    return predict_durations(lake.tool_calls, lake.repo_files)


def cluster_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into five clusters by the distribution of their findings."""
    return cluster_profiles(Lake(spark, data_dir).findings)
