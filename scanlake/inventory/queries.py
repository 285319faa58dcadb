"""Inventory jobs over a data directory. Output is written to a new directory on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.inventory import capture, links, packages
from scanlake.plans.lineage import new_scratch_path
from scanlake.sinks.tables import write_table
from scanlake.sources.lake import Lake


def sbom_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save the SBOMs embedded in the tool's log output."""
    return capture.save_captures(
        Lake(spark, data_dir).tool_calls, new_scratch_path(spark, "captures")
    )


def sbom_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List packages that were added, removed or changed version since each SBOM was last saved."""
    lake = Lake(spark, data_dir)
    return capture.diff_against_saved_sboms(lake.tool_calls, lake.sboms)


def sbom_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all SBOMs and write them as a single package inventory table."""
    inventory = packages.build_package_inventory(Lake(spark, data_dir).sboms)
    return write_table(new_scratch_path(spark, "inventory"), "packages", inventory)


def sbom_ecosystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packages per ecosystem and language, broken down by how their versions are pinned."""
    return packages.count_by_ecosystem(Lake(spark, data_dir).sboms)


def version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions in use for each package and the SBOMs that lag behind the newest."""
    return packages.compute_version_drift(Lake(spark, data_dir).sboms)


def sbom_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every SBOM relationship with both endpoints resolved."""
    return links.resolve_edges(Lake(spark, data_dir).sboms)


def sbom_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SBOM defects that would make a dependency scan miss or misattribute packages."""
    return links.find_anomalies(Lake(spark, data_dir).sboms)
