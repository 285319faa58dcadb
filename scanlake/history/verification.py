"""Verify closed dependency issues against the currently installed packages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.advisories.feed import winning_revisions
from scanlake.advisories.matching import extract_installed_packages
from scanlake.functions.versions import in_range, parse_range, version_key
from scanlake.history.sightings import collect_scan_history, scan_date_at
from scanlake.ledger.runs import get_processed_runs
from scanlake.operators.joins import lookup_join
from scanlake.schemas import DEPENDENCY_FINDING_TYPE
from scanlake.sources.documents import with_repository

_DEPENDENCY_ISSUE_KEY = ["repository", "vulnerability_id", "location", "package_name"]


def find_closed_issues(findings: DataFrame, step_results: DataFrame) -> DataFrame:
    """Find dependency issues absent from a later successful scan, with its date as ``closed_on``."""
    scan_history = collect_scan_history(
        findings.where(F.col("type") == DEPENDENCY_FINDING_TYPE),
        get_processed_runs(step_results),
        _DEPENDENCY_ISSUE_KEY,
    )
    closed_on = scan_date_at(F.array_max("held") + 1).alias("closed_on")
    return scan_history.select(*_DEPENDENCY_ISSUE_KEY, closed_on).where(
        F.col("closed_on").isNotNull()
    )


def verify_fixes(
    closed_issues: DataFrame, sboms: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Add the verification ``outcome`` of each closed issue.

    ``withdrawn``
        The advisory has been withdrawn.
    ``unverifiable``
        No advisory matches this package, or the repository has no SBOM with named packages.
    ``removed``
        The package is no longer in the SBOM.
    ``still_affected``, ``undecided``, ``safe_version``
        Respectively: an installed version is in the advisory's range, a version or the range
        cannot be parsed, or all installed versions are outside the range.
    """
    lowercase_name = F.lower("package_name").alias("folded_name")
    advisories = winning_revisions(revisions).select(
        "vulnerability_id",
        "withdrawn",
        "ecosystem",
        lowercase_name,
        parse_range(F.col("version_constraint")).alias("range"),
    )
    sboms_with_packages = with_repository(sboms).where(
        F.exists("artifacts.name", F.isnotnull)
    )
    installed = (
        extract_installed_packages(sboms)
        .groupBy("repository", "ecosystem", lowercase_name)
        .agg(F.collect_set("installed_version").alias("versions"))
    )
    repos_with_sbom = sboms_with_packages.select(
        "repository", F.lit(True).alias("has_bill")
    ).distinct()
    joined = lookup_join(closed_issues, advisories, ["vulnerability_id"], "left")
    joined = lookup_join(joined, repos_with_sbom, ["repository"], "left")
    joined = lookup_join(
        joined, installed, ["repository", "ecosystem", "folded_name"], "left"
    )

    version_keys = F.transform("versions", version_key)
    affected_range = F.col("range")
    is_verifiable = F.col("ecosystem").isNotNull() & (
        F.col("folded_name") == F.lower("package_name")
    )
    outcome = (
        F.when(F.col("withdrawn"), "withdrawn")
        .when(~(is_verifiable & F.col("has_bill")).eqNullSafe(True), "unverifiable")
        .when(F.col("versions").isNull(), "removed")
        .when(
            F.exists(version_keys, lambda key: in_range(key, affected_range)),
            "still_affected",
        )
        .when(affected_range.isNull() | F.exists(version_keys, F.isnull), "undecided")
        .otherwise("safe_version")
    )
    return joined.select(*closed_issues.columns, outcome.alias("outcome"))
