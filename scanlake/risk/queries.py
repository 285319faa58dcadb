"""Risk queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.risk import reach, techniques
from scanlake.sources.lake import Lake


def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how widely each vulnerability or rule affects repositories in each run."""
    return reach.measure_reach(Lake(spark, data_dir).findings)


def cwe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank CWEs across code and dependency findings after normalizing their IDs."""
    return reach.rank_weaknesses(Lake(spark, data_dir).findings)


def risk_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exposure to critical and high findings across repository star-count bands."""
    lake = Lake(spark, data_dir)
    return reach.compute_exposure_by_popularity(lake.repos, lake.findings)


def enrich_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich critical findings with attack tactics and techniques, keeping unmapped findings."""
    lake = Lake(spark, data_dir)
    return techniques.attach_techniques(lake.findings, lake.techniques)


def tactic_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up findings by attack technique and tactic without double counting."""
    lake = Lake(spark, data_dir)
    return techniques.roll_up_tactics(lake.findings, lake.techniques)
