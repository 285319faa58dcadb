"""Match installed packages to advisories by name and version range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import normalize_severity
from scanlake.functions.versions import in_range, parse_range, version_key
from scanlake.operators.joins import lookup_join
from scanlake.sources.bills import explode_sbom_artifacts

INSTALLED_PACKAGE_KEY = ("repository", "ecosystem", "package_name", "installed_version")
MATCH_KEY = (*INSTALLED_PACKAGE_KEY, "vulnerability_id")


def extract_installed_packages(sboms: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per SBOM artifact, with columns renamed for matching and ``extra_fields``."""
    return (
        explode_sbom_artifacts(sboms, "type", "name", "version", *extra_fields)
        .withColumnsRenamed(
            {
                "type": "ecosystem",
                "name": "package_name",
                "version": "installed_version",
            }
        )
        .fillna({"installed_version": ""})
    )


def join_candidate_advisories(
    packages: DataFrame, advisories: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join packages to the advisories that may affect them and add a ``verdict`` column.

    The verdict is 'affected' if the version is in range, or 'undecided' if the version or range
    cannot be parsed as plain version numbers. Unaffected pairs are dropped. The result includes
    the advisory's id, severity, first fixed version and ``extra_cols``. Each range is parsed once,
    before the join.
    """
    lowercase_name = F.lower("package_name").alias("folded_name")
    advisory_ranges = advisories.select(
        "ecosystem",
        lowercase_name,
        "vulnerability_id",
        normalize_severity(F.col("severity")).alias("severity"),
        F.get("fix_versions", 0).alias("fixed_version"),
        parse_range(F.col("version_constraint")).alias("range"),
        *extra_cols,
    )
    keyed_packages = packages.select(
        "*", lowercase_name, version_key(F.col("installed_version")).alias("key")
    )
    affected = in_range(F.col("key"), F.col("range"))
    undecided = F.col("key").isNull() | F.col("range").isNull()
    return (
        lookup_join(
            keyed_packages, advisory_ranges, ["ecosystem", "folded_name"], reread=True
        )
        .where(undecided | affected)
        .withColumn("verdict", F.when(undecided, "undecided").otherwise("affected"))
        .drop("folded_name", "key", "range")
    )


def match_packages(
    packages: DataFrame, advisories: DataFrame, *extra_cols: str
) -> DataFrame:
    """Run :func:`join_candidate_advisories` and deduplicate the matches.

    Returns one row per repository, package version and advisory.
    """
    candidates = join_candidate_advisories(
        packages.select(*INSTALLED_PACKAGE_KEY), advisories, *extra_cols
    )
    return candidates.select(
        *MATCH_KEY, "verdict", "severity", "fixed_version", *extra_cols
    ).distinct()


def is_affected() -> Column:
    """Return a predicate for matches whose verdict is 'affected'."""
    return F.col("verdict") == "affected"
