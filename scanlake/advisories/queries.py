"""Advisory jobs over a data directory. Any output goes to a new directory on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.advisories import feed, scan
from scanlake.advisories.matching import extract_installed_packages, match_packages
from scanlake.advisories.native import resolve_undecided_matches
from scanlake.operators.batches import build_batch_predicates
from scanlake.plans.lineage import new_scratch_path
from scanlake.sources.lake import Lake


def match_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all SBOMs against the active advisories by package and version range."""
    lake = Lake(spark, data_dir)
    return match_packages(
        extract_installed_packages(lake.sboms),
        feed.get_active_advisories(lake.advisories),
    )


def match_native_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve pre-releases, snapshots, shorthand ranges, branches and commits by ecosystem rules."""
    lake = Lake(spark, data_dir)
    advisories = feed.get_active_advisories(lake.advisories)
    return resolve_undecided_matches(
        extract_installed_packages(lake.sboms), advisories, lake.package_refs
    )


def dependency_scan_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dependency stage, scanning only the SBOMs that have no cached report."""
    return scan.run_dependency_stage(
        Lake(spark, data_dir), new_scratch_path(spark, "dependency-scan")
    )


def scan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cached dependency reports with the active advisories."""
    lake = Lake(spark, data_dir)
    return scan.reconcile_reports(
        lake.sboms, lake.grype_reports, feed.get_active_advisories(lake.advisories)
    )


def advisory_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert the feed into a stored table in batches and return the active advisories."""
    revisions = Lake(spark, data_dir).advisories
    store = feed.advisory_store(spark, new_scratch_path(spark, "advisories"))
    for batch_predicate in build_batch_predicates(revisions, "revision_id", n_batches):
        feed.upsert_revisions(revisions.where(batch_predicate), store)
    return feed.read_active_advisories(store).select(
        "vulnerability_id",
        "revision_id",
        "modified_at",
        "ecosystem",
        "package_name",
        "version_constraint",
        "severity",
        "n_revisions",
    )


def severity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported severities with the advisory severity at detection time and now."""
    lake = Lake(spark, data_dir)
    return feed.compare_severities(lake.findings, lake.advisories)
