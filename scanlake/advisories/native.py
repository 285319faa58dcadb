"""Resolve undecided advisory matches using ecosystem-specific versioning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.advisories.matching import MATCH_KEY, is_affected, match_packages
from scanlake.functions.expressions import eval_once
from scanlake.functions.native_versions import (
    max_version_key,
    min_version_key,
    native_version_key,
    parse_native_range,
)
from scanlake.functions.text import is_blank
from scanlake.functions.versions import in_range
from scanlake.operators.frames import empty_frame
from scanlake.operators.joins import lookup_join
from scanlake.schemas import PACKAGE_REF_SCHEMA

# A full or abbreviated commit hash, excluding strings that could be a numeric version.
_COMMIT_HASH_PATTERN = r"\A(?![0-9]{1,18}\z)[0-9a-f]{7,40}\z"
# Branches that track a project's latest code.
_MAIN_BRANCHES = ("main", "master", "trunk", "develop", "head", "latest", "nightly")


def resolve_undecided_matches(
    packages: DataFrame, advisories: DataFrame, refs: DataFrame | None = None
) -> DataFrame:
    """Resolve undecided matches using each ecosystem's versioning rules.

    ``verdict`` is 'affected', 'not_affected' or still 'undecided', and ``basis`` gives the reason:

    ``version_order``
        The version is compared using the ecosystem's ordering, including pre-releases and snapshots.
    ``first_fix``
        As above, but the advisory has no range, so all versions before its first fix are affected.
    ``branch_head``
        A main branch sorts after every release, so only a range with no upper bound affects it.
    ``named_commit``
        The advisory lists this exact commit, either as affected or as the fix.
    ``known_release``
        ``refs`` maps the commit or branch to a release, which is compared instead.
    ``every_version``
        The range is unbounded, so it matches any version.
    ``unreadable_range``, ``unplaced_commit``, ``unplaced_version``
        Undecided: the advisory and ``refs`` do not provide enough information.
    """
    ecosystem = F.col("ecosystem")
    version = F.col("installed_version")
    constraint = F.col("version_constraint")
    before_fix = F.concat(F.lit("<"), F.get("fix_versions", 0))
    effective_constraint = F.when(is_blank(constraint), before_fix).otherwise(
        constraint
    )
    advisory_ranges = advisories.select(
        "vulnerability_id",
        "version_constraint",
        "fix_versions",
        parse_native_range(ecosystem, effective_constraint).alias("range"),
    )
    undecided = match_packages(packages, advisories).where(~is_affected())
    refs = (
        empty_frame(packages.sparkSession, PACKAGE_REF_SCHEMA) if refs is None else refs
    )
    resolved_version = F.coalesce(
        "release", F.when(~version.rlike(_COMMIT_HASH_PATTERN), version)
    )
    affected = F.col("decision.affected")
    verdict = (
        F.when(affected, "affected")
        .when(~affected, "not_affected")
        .otherwise("undecided")
    )
    return (
        lookup_join(
            _resolve_refs_to_releases(undecided, refs),
            advisory_ranges,
            ["vulnerability_id"],
        )
        .withColumn(
            "key",
            eval_once(
                resolved_version, lambda text: native_version_key(ecosystem, text)
            ),
        )
        .withColumn(
            "decision",
            _evaluate_verdict(version, F.col("key"), constraint, F.col("range")),
        )
        .withColumns({"verdict": verdict, "basis": F.col("decision.basis")})
        .select(
            *MATCH_KEY,
            "version_constraint",
            "verdict",
            "basis",
            "severity",
            "fixed_version",
        )
    )


def _resolve_refs_to_releases(matches: DataFrame, refs: DataFrame) -> DataFrame:
    """Add a ``release`` column from the latest ``refs`` entry matching the commit or branch."""

    def build_join_key(ref: Column) -> Column:
        short_ref = F.when(
            ref.rlike(_COMMIT_HASH_PATTERN), F.left(ref, F.lit(7))
        ).otherwise(ref)
        return F.struct(
            "ecosystem", F.lower("package_name").alias("name"), short_ref.alias("stem")
        )

    version = F.col("installed_version")
    refs_by_key = (
        refs.dropna(subset=["ecosystem", "package_name", "ref"])
        .groupBy(build_join_key(F.col("ref")).alias("ref_key"))
        .agg(F.collect_set(F.struct("ref_id", "ref", "version")).alias("entries"))
    )
    matching_refs = F.filter(
        "entries", lambda e: (e["ref"] == version) | _is_same_commit(e["ref"], version)
    )
    joined = lookup_join(
        matches.withColumn("ref_key", build_join_key(version)),
        refs_by_key,
        ["ref_key"],
        "left",
    )
    return joined.select(
        *matches.columns, F.array_max(matching_refs)["version"].alias("release")
    )


def _is_same_commit(left: Column, right: Column) -> Column:
    both_are_hashes = left.rlike(_COMMIT_HASH_PATTERN) & right.rlike(
        _COMMIT_HASH_PATTERN
    )
    return both_are_hashes & (left.startswith(right) | right.startswith(left))


def _evaluate_verdict(
    version: Column, key: Column, constraint: Column, version_range: Column
) -> Column:
    def decision(basis: str, affected: Column | bool | None = None) -> Column:
        outcome = F.lit(affected).cast("boolean")
        return F.struct(F.lit(basis).alias("basis"), outcome.alias("affected"))

    is_commit = version.rlike(_COMMIT_HASH_PATTERN)
    is_main_branch = F.lower(version).isin(*_MAIN_BRANCHES)
    affected_refs = F.regexp_extract_all(constraint, F.lit(r"(?<!!)=\s*(\w+)"))

    def is_installed_commit(ref: Column) -> Column:
        return _is_same_commit(ref, version)

    return (
        F.when(
            F.exists("fix_versions", is_installed_commit),
            decision("named_commit", False),
        )
        .when(
            F.exists(affected_refs, is_installed_commit), decision("named_commit", True)
        )
        .when(version_range.isNull(), decision("unreadable_range"))
        .when(
            key.isNotNull() & F.isnotnull("release"),
            decision("known_release", in_range(key, version_range)),
        )
        .when(
            key.isNotNull() & is_blank(constraint),
            decision("first_fix", in_range(key, version_range)),
        )
        .when(key.isNotNull(), decision("version_order", in_range(key, version_range)))
        .when(
            F.exists(version_range, _matches_all_versions),
            decision("every_version", True),
        )
        .when(
            is_main_branch,
            decision("branch_head", in_range(max_version_key(), version_range)),
        )
        .when(is_commit, decision("unplaced_commit"))
        .otherwise(decision("unplaced_version"))
    )


def _matches_all_versions(clauses: Column) -> Column:
    version_range = F.array(clauses)
    has_exclusion = F.array_contains(clauses["operator"], "<>")
    return (
        in_range(min_version_key(), version_range)
        & in_range(max_version_key(), version_range)
        & ~has_exclusion
    )
