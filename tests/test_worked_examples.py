"""Test queries on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from collections import Counter

import pytest

from scanlake.catalog import discover_queries
from tests.builders import (
    artifact,
    collect_multiset,
    bill,
    code_finding,
    document,
    finding,
    log,
    report,
    revision,
    step,
    get_week_start,
    write_lake,
)

RUN, HASH = get_week_start(0), "0a1b2c3d" * 5
FINDINGS = [
    finding(cwe_id="CWE-85"),
    finding(cwe_id="CWE-cwe-085", repository="web", severity="Critical"),
    finding(cwe_id="CWE-", repository="web", severity=None),
    code_finding("a:1", cwe_id="cwe-7", severity=" high"),
]


def make_grype_match(vulnerability_id: str, name: str, version: str) -> dict:
    return {
        "vulnerability": {"id": vulnerability_id},
        "artifact": {"name": name, "version": version},
    }


def on_package(name: str, constraint: str = "<2", **values) -> dict:
    return revision(
        constraint, vulnerability_id=name.upper(), package_name=name, **values
    )


def ref(ref_id: int, name: str, git_ref: str, version: str | None) -> dict:
    return {
        "ref_id": ref_id,
        "ecosystem": "python",
        "package_name": name,
        "ref": git_ref,
        "version": version,
    }


# Query name -> (input tables, columns to compare (all if empty), expected rows).
EXAMPLES = {
    "classify_repos": (
        {
            "repo_files": [
                {"repository": name, "path": path}
                for name, paths in {
                    "j": "pom.xml a.py",
                    "p": "x.py gradlew",
                    "n": "s/pom.xml",
                }.items()
                for path in paths.split()
            ]
        },
        (),
        [
            ("j", "java", "mvn compile -DskipTests -q", "java-code-scanning.qls", None),
            (
                "p",
                "python",
                "./gradlew compileJava -x test -q",
                "python-code-scanning.qls",
                None,
            ),
            ("n", None, None, None, "No supported language detected"),
        ],
    ),
    "coverage_matrix": (
        {
            "repos": [{"path": "c/app/"}, {"path": "App"}, {"path": "/"}],
            "sarif_logs": [log("app")],
            "sboms": [bill("app"), bill("a.js")],
            "grype_reports": [document("app.json", None)],
        },
        (),
        [
            ("app", True, True, True, True, True),
            ("App", True, False, False, False, False),
            ("a.js", False, False, True, False, False),
        ],
    ),
    "step_status_counts": (
        {
            "step_results": [
                step(),
                step("failed"),
                step("failed"),
                step("skipped", repo_name="web"),
            ]
        },
        (),
        [(RUN, "clone", 4, 1, 2, 1, 3, 2, 0.25)],
    ),
    "severity_shares": (
        {"findings": [*FINDINGS, finding(source_tool=None)]},
        (),
        [
            (RUN, "grype", 3, 2, 0.75, 2 / 3),
            (RUN, "codeql", 1, 0, 0.25, 0.0),
            (RUN, "Total General", 4, 2, 1.0, 0.5),
        ],
    ),
    "sbom_packages": (
        {
            "sboms": [
                bill("a.js", [artifact("lib", "", locations=[{"path": "/l"}]), None]),
                bill("b"),
            ]
        },
        (),
        [
            (
                "a.js.json",
                0,
                "a.js",
                "lib",
                "lib",
                "",
                "python",
                None,
                None,
                None,
                "/l",
            ),
            (
                "a.js.json",
                1,
                "a.js",
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                "unknown",
            ),
        ],
    ),
    "sbom_ecosystems": (
        {
            "sboms": [
                bill("a", [artifact("x", "v4"), artifact("x", HASH), None]),
                bill("b", [artifact(None, None), artifact("y", "1rc1", language="")]),
            ]
        },
        (),
        [("python", None, 3, 1, 2, 1, 1, 1), ("python", "", 1, 1, 1, 0, 0, 1)],
    ),
    "scan_reconciliation": (
        {
            "sboms": [
                bill("app", [artifact("a"), artifact("b"), artifact("c", "trunk")])
            ],
            "advisories": [on_package(name) for name in "abc"],
            "grype_reports": [
                document(
                    "app.json",
                    {
                        "matches": [
                            make_grype_match("A", "a", "1.0"),
                            make_grype_match("C", "c", "trunk"),
                            make_grype_match("Z", "a", "1.0"),
                        ]
                    },
                ),
                report("no-bill", "A"),
            ],
        },
        (),
        [
            ("app", "A", "a", "1.0", "confirmed"),
            ("app", "B", "b", "1.0", "missed"),
            ("app", "C", "c", "trunk", "undecided"),
            ("app", "Z", "a", "1.0", "report_only"),
        ],
    ),
    "blast_radius": (
        {"findings": FINDINGS},
        (),
        [
            (RUN, "ADV-1", 3, 2, 2, 1.0, "critical", "web"),
            (RUN, "py/rule", 1, 1, 1, 0.5, "unknown", "app"),
        ],
    ),
    "cwe_ranking": (
        {"findings": FINDINGS},
        (),
        [(RUN, "CWE-85", 2, 0, 2, 2, 1), (RUN, "CWE-7", 1, 1, 0, 1, 2)],
    ),
    "time_to_fix": (
        {
            "step_results": [step(run_date=get_week_start(week)) for week in range(5)],
            "findings": [finding(run_date=get_week_start(week)) for week in (0, 3, 4)]
            + [
                finding(run_date=get_week_start(week), location="other")
                for week in (0, 1, 2)
            ],
        },
        (),
        [("dependency", "high", 2, 1, 1, 14.0, 7, 21, 7.0)],
    ),
    "fix_verification": (
        {
            "step_results": [
                step(run_date=get_week_start(week), repo_name=repo)
                for week in (0, 1)
                for repo in ("app", "web")
            ],
            "findings": [
                finding(vulnerability_id=name.upper(), package_name=name)
                for name in "abcdef"
            ]
            + [finding(vulnerability_id="A", package_name="a", repository="web")]
            + [finding(run_date=get_week_start(1))],
            "advisories": [*map(on_package, "abcd"), on_package("e", withdrawn=True)],
            "sboms": [
                bill(
                    "app",
                    [
                        artifact("A"),
                        artifact("a", "3"),
                        artifact("b", "2"),
                        artifact("c", ""),
                    ],
                ),
                bill("web", [artifact(None)]),
            ],
        },
        ("repository", "vulnerability_id", "outcome"),
        [
            ("app", "A", "still_affected"),
            ("app", "B", "safe_version"),
            ("app", "C", "undecided"),
            ("app", "D", "removed"),
            ("app", "E", "withdrawn"),
            ("app", "F", "unverifiable"),
            ("web", "A", "unverifiable"),
        ],
    ),
    "match_native_versions": (
        {
            "sboms": [
                bill(
                    "app",
                    [
                        *(artifact(name, HASH[:8]) for name in "abc"),
                        artifact("d", "next"),
                    ],
                )
            ],
            "advisories": [on_package("a", f"={HASH}"), *map(on_package, "bcd")],
            "package_refs": [
                ref(1, "b", HASH, "3.0"),
                ref(2, "B", HASH[:7], "2.0rc1"),
                ref(3, "c", HASH, "1.0"),
                ref(4, "c", HASH, None),
                ref(5, "d", "next", "2.1"),
            ],
        },
        ("vulnerability_id", "verdict", "basis"),
        [
            ("A", "affected", "named_commit"),
            ("B", "affected", "known_release"),
            ("C", "undecided", "unplaced_commit"),
            ("D", "not_affected", "known_release"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, columns, expected = EXAMPLES[name]
    result_df = discover_queries()[name](spark, write_lake(tmp_path, **tables))
    assert collect_multiset(result_df, *columns) == Counter(expected)
