"""Static-analysis queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.code_analysis.hotspots import roll_up_directories
from scanlake.code_analysis.logs import (
    build_rule_catalog,
    extract_taint_flows,
    compute_finding_density,
)
from scanlake.sources.lake import Lake


def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every static-analysis rule with how often it ran and how often it fired."""
    return build_rule_catalog(Lake(spark, data_dir).sarif_logs)


def taint_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source-to-sink data flows for code findings."""
    return extract_taint_flows(Lake(spark, data_dir).sarif_logs)


def finding_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute code findings per thousand lines and the share of source files analysed."""
    lake = Lake(spark, data_dir)
    return compute_finding_density(lake.sarif_logs, lake.repo_files)


def directory_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up code findings through each repository's directory tree."""
    return roll_up_directories(Lake(spark, data_dir).findings)
