"""Threat modelling: map findings to the attack tactics and techniques they enable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import null_string, or_empty_array
from scanlake.functions.severity import is_critical
from scanlake.operators.joins import lookup_join

_GROUP_KEY = ("run_date", "repository", "vulnerability_id", "package_name")


def attach_techniques(findings: DataFrame, techniques: DataFrame) -> DataFrame:
    """Join grouped critical findings to each applicable tactic and technique, or nulls if unmapped."""
    critical_findings = findings.where(is_critical(F.col("severity")))
    finding_counts = critical_findings.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("n_findings")
    )
    advisory_targets = _group_targets_by_advisory(
        techniques, F.struct("tactic_id", "technique_id")
    )
    return lookup_join(
        finding_counts, advisory_targets, ["vulnerability_id"], "left"
    ).select(*_GROUP_KEY, F.inline_outer(_applicable_targets()), "n_findings")


def roll_up_tactics(findings: DataFrame, techniques: DataFrame) -> DataFrame:
    """Count findings per run, tactic and parent technique, with tactic subtotals (null technique).

    Each finding's targets are deduplicated before counting, so it counts once per output row even
    when several mappings match.
    """
    rollup_levels = F.substring_index("technique_id", ".", 1), null_string()
    targets = [
        F.struct("tactic_id", level.alias("technique")) for level in rollup_levels
    ]
    advisory_targets = _group_targets_by_advisory(techniques, *targets)
    return (
        lookup_join(
            findings.select(*_GROUP_KEY),
            advisory_targets,
            ["vulnerability_id"],
            reread=True,
        )
        .select(*_GROUP_KEY, F.inline(_applicable_targets()))
        .groupBy("run_date", "tactic_id", "technique")
        .agg(
            F.count("*").alias("n_findings"),
            F.count_distinct("vulnerability_id").alias("n_vulnerabilities"),
            F.count_distinct("repository").alias("n_repos"),
        )
    )


def _group_targets_by_advisory(techniques: DataFrame, *targets: Column) -> DataFrame:
    """Collect each advisory's distinct targets into ``for_any`` (all packages) and ``by_package``.

    Array sizes are bounded by the catalogue of tactics and techniques.
    """
    package = F.col("package_name")
    package_entry = F.when(package.isNotNull(), F.struct(package, "targets"))
    return (
        techniques.dropna(subset=["tactic_id", "technique_id"])
        .withColumn("target", F.explode(F.array(*targets)))
        .groupBy("vulnerability_id", package)
        .agg(F.collect_set("target").alias("targets"))
        .groupBy("vulnerability_id")
        .agg(
            F.first(F.when(package.isNull(), F.col("targets")), ignorenulls=True).alias(
                "for_any"
            ),
            F.map_from_entries(F.collect_list(package_entry)).alias("by_package"),
        )
    )


def _applicable_targets() -> Column:
    package_targets = F.try_element_at("by_package", "package_name")
    return F.array_union(
        or_empty_array(F.col("for_any")), or_empty_array(package_targets)
    )
