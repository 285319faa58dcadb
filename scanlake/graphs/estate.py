"""Graph analysis across all SBOMs, repositories or advisories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import is_critical
from scanlake.graphs.within_bills import dependency_edges
from scanlake.operators.frames import union_by_name
from scanlake.operators.graph import (
    connected_components,
    find_nearest_origins,
    page_rank,
)
from scanlake.operators.joins import lookup_join
from scanlake.operators.similarity import find_similar_sets
from scanlake.plans.lineage import materialize
from scanlake.schemas import DEPENDENCY_FINDING_TYPE
from scanlake.sources.bills import explode_sbom_artifacts
from scanlake.sources.dependency_reports import report_matches
from scanlake.sources.documents import with_repository


def propagate_exposure(sboms: DataFrame, reports: DataFrame) -> DataFrame:
    """Return repositories with a critical vulnerability and their direct or transitive dependents."""
    sources = (
        report_matches(reports)
        .where(is_critical(F.col("vulnerability.severity")))
        .select(F.col("repository").alias("node"))
    )
    scanned_repos = union_by_name(
        *[with_repository(df).select("repository") for df in (sboms, reports)]
    )
    package_usages = explode_sbom_artifacts(sboms, "name").select(
        F.col("name").alias("source"), F.col("repository").alias("target")
    )
    internal_packages = scanned_repos.withColumnRenamed(
        "repository", "source"
    ).distinct()
    edges = lookup_join(
        package_usages, internal_packages, ["source"], "left_semi", reread=True
    ).distinct()
    return find_nearest_origins(edges, sources).toDF(
        "repository", "hops", "nearest_source"
    )


def merge_aliases(advisories: DataFrame, findings: DataFrame) -> DataFrame:
    """Group aliased vulnerability IDs and count the distinct affected repositories per group."""
    edges = advisories.select(
        F.col("vulnerability_id").alias("source"), F.explode("aliases").alias("target")
    )
    components = connected_components(edges).toDF("vulnerability_id", "group_id")
    affected_repos = materialize(
        findings.where(F.col("type") == DEPENDENCY_FINDING_TYPE)
        .select("vulnerability_id", "repository")
        .distinct()
    )
    members = materialize(
        union_by_name(
            components,
            advisories.select("vulnerability_id"),
            affected_repos.select("vulnerability_id"),
        )
        .groupBy("vulnerability_id")
        .agg(F.coalesce(F.min("group_id"), "vulnerability_id").alias("group_id"))
    )
    group_stats = (
        union_by_name(
            members,
            lookup_join(affected_repos, members, ["vulnerability_id"], reread=True),
        )
        .groupBy("group_id")
        .agg(
            F.count_if(F.col("repository").isNull()).alias("group_size"),
            F.count_distinct("repository").alias("n_repos"),
        )
    )
    return lookup_join(members, group_stats, ["group_id"], reread=True).select(
        "vulnerability_id", "group_id", "group_size", "n_repos"
    )


def rank_packages(
    sboms: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute package PageRank, weighting each edge by the number of SBOMs that contain it."""
    artifacts = explode_sbom_artifacts(sboms, "id", "type", "name").withColumn(
        "node", _package_key(F.col("type"), F.col("name"))
    )
    artifact_nodes = materialize(
        artifacts.groupBy("file_name", "id").agg(F.min_by("node", "artifact_index"))
    )
    edges = materialize(
        sboms.select("file_name", F.inline(dependency_edges()))
        .join(
            artifact_nodes.toDF("file_name", "child", "source"), ["file_name", "child"]
        )
        .join(
            artifact_nodes.toDF("file_name", "parent", "target"),
            ["file_name", "parent"],
        )
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count_distinct("file_name").alias("weight"))
    )
    scores = page_rank(
        artifacts.select("node").dropna().distinct(), edges, iterations, damping
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("n_dependents")
    )
    return (
        scores.join(in_degrees, "node", "left")
        .select("node.*", "score", "n_dependents")
        .fillna(0)
    )


def find_similar_repos(
    sboms: DataFrame, threshold: float = 0.8, min_packages: int = 10
) -> DataFrame:
    """Find pairs of repositories with near-duplicate package sets, ignoring versions."""
    packages = F.zip_with("artifacts.type", "artifacts.name", _package_key)
    serialized_packages = F.transform(
        F.array_compact(packages), lambda package: F.to_json(package)
    )
    package_sets = (
        with_repository(sboms)
        .groupBy(F.col("repository").alias("name"))
        # A repository has at most one SBOM per file extension, so usually only one is collected.
        .agg(
            F.array_distinct(F.flatten(F.collect_list(serialized_packages))).alias(
                "items"
            )
        )
        .where(F.array_size("items") >= min_packages)
    )
    return find_similar_sets(package_sets, threshold).toDF(
        "repo_a", "repo_b", "n_shared", "similarity"
    )


def _package_key(ecosystem: Column, name: Column) -> Column:
    """Build the key that identifies a package across SBOMs; null if ecosystem or name is null."""
    key = F.struct(ecosystem.alias("ecosystem"), F.lower(name).alias("package_name"))
    return F.when(ecosystem.isNotNull() & name.isNotNull(), key)
