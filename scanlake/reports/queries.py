"""Report queries over a data directory. Any output goes to a new directory on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from scanlake.plans.lineage import new_scratch_path
from scanlake.reports import analysis, dashboard, summary
from scanlake.sources.lake import Lake


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's printed summary: total, severities, tools and top repositories."""
    return summary.write_summary(
        Lake(spark, data_dir).findings, new_scratch_path(spark, "summary")
    )


def severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's share of the findings and the share of those rated critical or high."""
    return analysis.compute_tool_shares(Lake(spark, data_dir).findings)


def severity_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row of severity counts per run and repository."""
    return dashboard.count_severities(Lake(spark, data_dir).findings)


def latest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently detected findings of each run."""
    return dashboard.get_latest_findings(Lake(spark, data_dir).findings)
