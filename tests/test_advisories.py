from __future__ import annotations

from datetime import timedelta

from scanlake.advisories import feed, scan
from scanlake.advisories.matching import (
    MATCH_KEY,
    extract_installed_packages,
    match_packages,
)
from scanlake.advisories.native import resolve_undecided_matches
from scanlake.advisories.queries import match_advisories, match_native_versions
from tests.builders import (
    NOON,
    artifact,
    collect_multiset,
    bill,
    collect_by_key,
    document,
    finding,
    report,
    revision,
    table,
)

HOUR = timedelta(hours=1)
COMMIT_SHA = "ab12" * 10


def test_package_names_match_case_insensitively_within_ecosystem():
    artifacts = [
        artifact("LIB"),
        artifact("LIB"),
        artifact("lib", "2"),
        artifact("lib", None),
    ]
    artifacts.append(artifact("lib", type="npm"))
    packages_df = extract_installed_packages(table("sboms", bill("app", artifacts)))
    matches_df = match_packages(
        packages_df, table("advisories", revision("<2", severity=None))
    )
    assert collect_multiset(
        matches_df, "package_name", "installed_version", "verdict", "severity"
    ) == {
        ("LIB", "1.0", "affected", "unknown"): 1,
        ("lib", "", "undecided", "unknown"): 1,
    }


def test_native_version_rules_resolve_matches_undecided_by_numeric_comparison():
    # (ecosystem, installed version, constraint, fix version, expected verdict, expected basis)
    cases = [
        ("python", "2.0rc1", "<2.0", None, "affected", "version_order"),
        ("python", "2.0", "<=2.0rc1", None, "not_affected", "version_order"),
        (
            "java-archive",
            "1.0-SNAPSHOT",
            ">=1.0",
            None,
            "not_affected",
            "version_order",
        ),
        ("go-module", "v3.1.0+incompatible", "=3.1", None, "affected", "version_order"),
        ("npm", "1.2.9", "~1.2", None, "affected", "version_order"),
        ("npm", "1.2.9", None, "1.3", "affected", "first_fix"),
        ("npm", "1.3", "", "1.3", "not_affected", "first_fix"),
        ("npm", "1.3", None, None, "undecided", "unreadable_range"),
        ("ci-action", "trunk", "<4", None, "not_affected", "branch_head"),
        ("ci-action", "main", ">=4", None, "affected", "branch_head"),
        ("ci-action", "old-work", "<4", None, "undecided", "unplaced_version"),
        ("ci-action", COMMIT_SHA, f"={COMMIT_SHA}", None, "affected", "named_commit"),
        ("ci-action", COMMIT_SHA, "<4", COMMIT_SHA, "not_affected", "named_commit"),
        ("ci-action", "12ab" * 10, "<4", None, "undecided", "unplaced_commit"),
        ("ci-action", COMMIT_SHA, ">=0", None, "affected", "every_version"),
    ]
    artifacts, advisories = [], []
    for i, (ecosystem, version, constraint, fix_version, *_) in enumerate(cases):
        key_fields = {"vulnerability_id": str(i), "package_name": str(i)}
        artifacts.append(artifact(str(i), version, type=ecosystem))
        advisories.append(
            revision(
                constraint,
                ecosystem=ecosystem,
                fix_versions=[fix_version],
                **key_fields,
            )
        )
    packages_df = extract_installed_packages(table("sboms", bill("app", artifacts)))
    resolved_df = resolve_undecided_matches(
        packages_df, table("advisories", *advisories)
    )
    assert collect_by_key(resolved_df, "vulnerability_id", "verdict", "basis") == {
        str(i): case[-2:] for i, case in enumerate(cases)
    }


def test_native_version_rules_cover_all_undecided_matches_and_resolve_most(
    spark, data_dir
):
    undecided_df = match_advisories(spark, data_dir).where("verdict = 'undecided'")
    resolved_df = match_native_versions(spark, data_dir)
    assert collect_multiset(resolved_df, *MATCH_KEY) == collect_multiset(
        undecided_df, *MATCH_KEY
    )
    verdict_counts = collect_multiset(resolved_df, "verdict")
    assert verdict_counts["undecided"] < verdict_counts.total() / 4


def test_upsert_is_idempotent_and_handles_late_revisions(spark, out):
    def upsert_and_read(*revisions):
        store = feed.advisory_store(spark, out)
        n_new = feed.upsert_revisions(table("advisories", *revisions), store)
        return n_new, collect_multiset(
            feed.read_active_advisories(store), "version_constraint", "n_revisions"
        )

    first = revision("first")
    withdrawal = revision(withdrawn=True, modified_at=NOON + 2 * HOUR)
    assert upsert_and_read(first) == (1, {("first", 1): 1})
    assert upsert_and_read(first) == (0, {("first", 1): 1})
    assert upsert_and_read(first, withdrawal) == (1, {})
    assert upsert_and_read(revision("late", modified_at=NOON + HOUR)) == (1, {})
    assert upsert_and_read(revision("revived", modified_at=NOON + 2 * HOUR)) == (
        1,
        {("revived", 4): 1},
    )


def test_severity_comparison_uses_revision_as_of_detection_time():
    revisions_df = table(
        "advisories",
        revision(severity="Low"),
        revision(severity="Medium"),
        revision(severity="Medium", modified_at=NOON + HOUR),
        revision(withdrawn=True, modified_at=NOON + 2 * HOUR),
    )
    rows = [finding(detected_at=NOON + hours * HOUR) for hours in (-1, 0, 1, 2)]
    comparison_df = feed.compare_severities(table("findings", *rows), revisions_df)
    assert collect_by_key(
        comparison_df, "severity_then", "severity_now", "n_findings"
    ) == {
        "absent": ("withdrawn", 1),
        "medium": ("withdrawn", 2),
        "withdrawn": ("withdrawn", 1),
    }


def test_repeated_dependency_scan_reuses_cached_reports(spark, out):
    vulnerable_artifacts = [
        artifact("lib", locations=[{"path": "/first"}]),
        artifact("lib"),
    ]
    repo_names = ("fresh", "cached", "broken")
    sboms_df = table(
        "sboms",
        *[bill(name, vulnerable_artifacts) for name in repo_names],
        bill("bare", None),
    )
    # Synthetic data: one of the reports is truncated.
    reports_df = table(
        "grype_reports",
        report("cached", "A", "A"),
        report("orphan"),
        document("broken.json", "{"),
    )
    advisories_df = table("advisories", revision(fix_versions=["2"], cwe_ids=["CWE-1"]))

    def run_scan(run_name):
        cache = scan.report_cache(spark, f"{out}/cache")
        return scan.scan_sboms(
            sboms_df, reports_df, advisories_df, cache, f"{out}/{run_name}"
        )

    first_df = run_scan("first")
    second_df = run_scan("second")
    assert collect_by_key(
        first_df, "file_name", "origin", "status", "n_packages", "n_findings"
    ) == {
        "fresh.json": ("scan", "success", 2, 1),
        "bare.json": ("scan", "success", 0, 0),
        "cached.json": ("cache", "success", 2, 2),
        "broken.json": ("cache", "failed", 2, 0),
    }
    assert collect_multiset(second_df, "origin") == {"cache": 4}
    assert collect_multiset(second_df.drop("origin")) == collect_multiset(
        first_df.drop("origin")
    )

    findings_df = spark.read.parquet(f"{out}/second/findings.parquet").where(
        "repository = 'fresh'"
    )
    assert collect_multiset(
        findings_df,
        "vulnerability_id",
        "location",
        "severity",
        "cwe_id",
        "fixed_version",
    ) == {("ADV-1", "/first", "high", "CWE-1", "2"): 1}
    assert spark.read.parquet(f"{out}/second/step_results.parquet").count() == 4
