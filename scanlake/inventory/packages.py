"""Package inventory and version statistics across all SBOMs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import sum_if
from scanlake.functions.text import first_location_path
from scanlake.functions.versions import (
    is_commit_hash,
    is_numeric_version,
    newest_version,
    version_key,
)
from scanlake.schemas import ARTIFACT_SCHEMA
from scanlake.sources.bills import explode_sbom_artifacts


def build_package_inventory(sboms: DataFrame) -> DataFrame:
    """Return one row per artifact in each SBOM, including duplicates."""
    return explode_sbom_artifacts(sboms, *ARTIFACT_SCHEMA.names).select(
        "file_name",
        F.col("artifact_index").cast("bigint"),
        "repository",
        F.col("id").alias("artifact_id"),
        F.col("name").alias("package_name"),
        "version",
        F.col("type").alias("ecosystem"),
        "language",
        "purl",
        "found_by",
        first_location_path(F.col("locations")).alias("location"),
    )


def count_by_ecosystem(sboms: DataFrame) -> DataFrame:
    """Count artifacts per ecosystem and language, broken down by how their versions are pinned."""
    is_numeric = is_numeric_version(F.col("version"))
    is_commit = is_commit_hash(F.col("version"))
    return (
        sboms.select("file_name", F.explode("artifacts").alias("artifact"))
        .where(F.col("artifact").isNotNull())
        .select("file_name", "artifact.*")
        .groupBy(F.col("type").alias("ecosystem"), "language")
        .agg(
            F.count("*").alias("n_artifacts"),
            F.count_distinct("name").alias("n_packages"),
            F.count_distinct("file_name").alias("n_bills"),
            F.count_if(is_numeric).alias("n_plain"),
            F.count_if(is_commit).alias("n_commit"),
            F.count_if(~is_numeric & ~is_commit).alias("n_other"),
        )
    )


def compute_version_drift(sboms: DataFrame) -> DataFrame:
    """Return each package's version count, newest version and number of SBOMs on an older one."""
    package_key = ["ecosystem", "package_name"]
    version = F.col("version")
    artifacts = (
        explode_sbom_artifacts(sboms, "type", "name", "version")
        .withColumns({"ecosystem": F.col("type"), "package_name": F.lower("name")})
        .dropna(subset=package_key)
    )
    version_stats = (
        artifacts.select(*package_key, version)
        .distinct()
        .groupBy(package_key)
        .agg(
            F.count(version).alias("n_versions"),
            newest_version(version).alias("newest_version"),
        )
    )
    # Pre-aggregate SBOMs by their oldest version so that popular packages don't skew the join.
    sbom_counts_by_oldest = (
        artifacts.groupBy(*package_key, "file_name")
        .agg(F.min(version_key(version)).alias("oldest"))
        .groupBy(*package_key, "oldest")
        .count()
    )
    is_outdated = F.col("oldest") < version_key(F.col("newest_version"))
    return (
        sbom_counts_by_oldest.join(version_stats, package_key)
        .groupBy(*version_stats.columns)
        .agg(
            F.sum("count").alias("n_bills"),
            sum_if(is_outdated, "count").alias("n_behind"),
        )
        .select(*package_key, "n_bills", "n_versions", "newest_version", "n_behind")
    )
