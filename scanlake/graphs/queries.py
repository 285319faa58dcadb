"""Graph queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.advisories.feed import get_active_advisories
from scanlake.graphs import estate, within_bills
from scanlake.sources.lake import Lake


def dependency_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dependencies as direct or transitive and compute each package's depth."""
    return within_bills.compute_dependency_depth(Lake(spark, data_dir).sboms)


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of packages with circular dependencies, which must be upgraded together."""
    return within_bills.find_cycles(Lake(spark, data_dir).sboms)


def transitive_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct dependencies that pull vulnerable packages into each repository."""
    lake = Lake(spark, data_dir)
    return within_bills.trace_exposure(lake.sboms, lake.grype_reports)


def inherited_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate critical vulnerabilities across repositories that use each other's packages."""
    lake = Lake(spark, data_dir)
    return estate.propagate_exposure(lake.sboms, lake.grype_reports)


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aliased vulnerability IDs and count the distinct affected repositories per group."""
    lake = Lake(spark, data_dir)
    return estate.merge_aliases(get_active_advisories(lake.advisories), lake.findings)


def package_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank packages by PageRank centrality in the dependency graph of all repositories."""
    return estate.rank_packages(Lake(spark, data_dir).sboms)


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories with nearly identical dependencies, such as forks and template copies."""
    return estate.find_similar_repos(Lake(spark, data_dir).sboms)
