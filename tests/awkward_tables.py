"""Generate small random input tables from edge-case values to test their combinations.

All data is synthetic, including the deliberately corrupted documents.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.builders import get_week_start

REPOSITORIES = [
    "app",
    "App",
    "a.js",
    "ñu",
    "😀",
    "ｚ",
    "velmora-mono",
    "lib",
    "core",
    "x y",
]
VULNERABILITY_IDS = ["ADV-1", "ADV-2", "adv-1", "ADV-3", "ADV-4", "unknown", ""]
RULE_IDS = ["py/a", "py/b", "Py/a", "unknown", ""]
PACKAGES = ["lib", "LIB", "core", "app", "zed", "N/A", "", None]
ECOSYSTEMS = ["python", "python", "python", "npm", "", None]
VERSIONS = [
    *[
        "1",
        "v1",
        "1.0",
        "1.0.0",
        "01.2",
        "1.2",
        "1.10",
        "2.0.1",
        "0",
        "0.0",
        "9" * 18,
        "9" * 19,
    ],
    *["1.2rc1", "1.", "1.2\n", "V1", "trunk", "a1" * 20, "", None],
]
VERSION_CONSTRAINTS = [
    *[
        "<1.10",
        "<=1",
        ">=1.0,<2",
        "=v1.0",
        "> 1 . 2",
        "<1 || >=2.0.1",
        ">=0",
        "=0",
        "<1.2||=2.0.1",
    ],
    *["<2,", "||<2", "==1", "<2|>3", "~1.2", "1.2", "<2\n", "<1.3rc1", " ", "", None],
]
SEVERITIES = [
    *["critical", "critical", "high", "high", "medium", "low", "unknown", "negligible"],
    *["Critical", "HIGH", "high ", "Desconocida", "", None],
]
CWES = [
    "CWE-79",
    "cwe-079",
    "CWE-cwe-020",
    "CWE-0",
    "CWE-CWE-CWE-1",
    "CWE-7\n",
    "CWE-",
    "",
    None,
]
LOCATIONS = [
    "a.py:1",
    "src/a.py:2",
    "src//b/c.py:3:4",
    "/src/a.py",
    "src/",
    ":7",
    "unknown",
    "",
]
FILE_PATHS = [
    "pom.xml",
    "POM.xml",
    "gradlew",
    "build.gradle",
    "Pipfile",
    "a.py",
    "src/a.py",
    "b.java",
]
STEP_NAMES = ["clone", "codeql_db", "codeql_analyze", "syft", "syft", "grype"]
ERROR_MESSAGES = [
    "no 'a1' in 'b' at 12\r\nmore",
    "it's 7",
    " \t\r\n",
    " é\x0b ",
    "😀" * 2100,
    "",
    None,
]
IDS = [*"abcdefgh", "", None]
WRONG_TYPE_VALUES = ["text", 7, 1.5, True, [], {}]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self) -> datetime:
        # Daylight saving time starts in New York at 02:00 on this date, skipping an hour.
        minutes = self.pick(
            [0, 30, 60, 61, 90, 150, 24 * 60, 24 * 60 + 30, 23 * 24 * 60]
        )
        timestamp = datetime(2026, 3, 8, 1, 30) + timedelta(minutes=minutes)
        return timestamp + timedelta(microseconds=self.pick([0, 0, 0, 1, 500_000]))

    def several(self, factory, max_size: int = 3) -> list:
        return [
            None if self.chance(0.05) else factory()
            for _ in range(self.random.randint(0, max_size))
        ]

    def column_list(self, factory, max_size: int) -> list | None:
        return None if self.chance(0.1) else self.several(factory, max_size)

    def fields(self, **values) -> dict:
        """Return ``values`` as a dict with fields randomly omitted or set to null."""
        retained_fields = {
            key: value for key, value in values.items() if not self.chance(0.05)
        }
        return {
            key: None if self.chance(0.05) else value
            for key, value in retained_fields.items()
        }

    def spoil(self, value, probability: float):
        return self.pick(WRONG_TYPE_VALUES) if self.chance(probability) else value

    def text_of(self, content) -> str | None:
        text = json.dumps(
            content, indent=self.pick([None, 1]), ensure_ascii=self.chance(0.5)
        )
        corrupted_texts = [
            None,
            "",
            " \n",
            "null",
            "7",
            text[:-1],
            f"[{text}]",
            text + text,
            text + "]",
        ]
        return (
            self.pick([*corrupted_texts, text + ',"a":1', f" {text}\n"])
            if self.chance(0.2)
            else text
        )

    def files(self, extension: str) -> list[dict]:
        names = [f"{name}{extension}" for name in REPOSITORIES if self.chance(0.75)]
        names += [f"{name}.old" for name in REPOSITORIES if self.chance(0.3)]
        names += [f"extra-{number}{extension}" for number in range(15)]
        return [{"file_name": name, "written_at": self.time()} for name in names]

    def documents(self, extension: str, factory) -> list[dict]:
        return [
            file | {"content": self.text_of(factory())}
            for file in self.files(extension)
        ]

    def place(self, wrong_type_probability: float) -> dict:
        region = self.fields(
            startLine=self.spoil(self.pick([0, 1, 12, -3]), wrong_type_probability)
        )
        artifact_location = self.fields(uri=self.pick([*FILE_PATHS, "", 5]))
        return self.fields(
            physicalLocation=self.fields(
                artifactLocation=artifact_location, region=region
            )
        )

    def sarif(self) -> dict:
        levels = [
            "error",
            "WARNING",
            "note",
            "recommendation",
            "none",
            " error",
            "",
            None,
        ]
        tags = ["security", "external/cwe/cwe-020", "CWE-89", "cwe-1", "external/cwe/x"]

        def make_rule() -> dict:
            rule_tags = self.spoil(self.several(lambda: self.pick(tags)), 0.01)
            return self.fields(
                id=self.pick(RULE_IDS),
                defaultConfiguration=self.fields(level=self.pick(levels)),
                properties=self.fields(tags=rule_tags),
            )

        def make_thread_flow() -> dict:
            locations = self.several(lambda: self.fields(location=self.place(0.1)), 4)
            return self.fields(locations=self.spoil(locations, 0.1))

        def make_result() -> dict:
            code_flows = self.several(
                lambda: self.spoil({"threadFlows": self.several(make_thread_flow)}, 0.1)
            )
            return self.fields(
                ruleId=self.pick([*RULE_IDS, 7]),
                level=self.pick(levels),
                message=self.spoil(
                    self.fields(text=self.pick(['say "ñ"\n', "", True])), 0.01
                ),
                locations=self.several(lambda: self.place(0.01), 2),
                codeFlows=self.spoil(code_flows, 0.1),
            )

        def make_metric() -> dict:
            rule_id = self.pick(
                ["py/size/own-lines", "java/size/own-lines", "py/size/lines"]
            )
            return self.fields(
                ruleId=rule_id, value=self.spoil(self.pick([0, -1, 70, "900"]), 0.1)
            )

        def make_run() -> dict:
            artifacts = self.several(
                lambda: self.fields(location={"uri": self.pick(FILE_PATHS)}), 5
            )
            return self.fields(
                tool=self.fields(driver=self.fields(rules=self.several(make_rule, 6))),
                results=self.several(make_result, 6),
                artifacts=self.spoil(artifacts, 0.1),
                properties=self.spoil(
                    self.fields(metricResults=self.several(make_metric)), 0.1
                ),
            )

        return self.fields(runs=self.several(make_run))

    def report(self) -> dict:
        def make_scores(make_entry) -> list:
            entries = self.several(
                lambda: make_entry(self.spoil(self.pick([0.25, 7, 9.8, "10"]), 0.1))
            )
            return self.spoil(entries, 0.1)

        def make_match() -> dict:
            vulnerability = self.fields(
                id=self.pick(VULNERABILITY_IDS),
                severity=self.pick(SEVERITIES),
                description=self.pick(["text", "", 1.5]),
                cweIds=self.several(lambda: self.pick(CWES), 1),
                fix=self.spoil(self.fields(versions=self.several(self.version)), 0.01),
                cwes=self.spoil(self.several(lambda: {"cwe": self.pick(CWES)}), 0.1),
                cvss=make_scores(lambda score: {"metrics": {"baseScore": score}}),
                epss=make_scores(lambda score: {"epss": score}),
                knownExploited=self.spoil(self.pick([[], [], [{}]]), 0.1),
            )
            return self.fields(
                vulnerability=vulnerability, artifact=self.fields(**self.artifact())
            )

        return self.fields(matches=self.several(make_match, 10))

    def version(self) -> str | None:
        return self.pick(VERSIONS)

    def artifact(self) -> dict:
        return {
            "id": self.pick(IDS),
            "name": self.pick(PACKAGES),
            "version": self.version(),
            "type": self.pick(ECOSYSTEMS),
            "language": self.pick(["python", "", None]),
            "locations": self.column_list(
                lambda: {"path": self.pick(["/a.lock", "", None])}, 2
            ),
        }

    def bill(self) -> dict:
        artifacts = self.column_list(self.artifact, 20)
        node_ids = [item["id"] for item in artifacts or [] if item] + [
            "src",
            "stray",
            None,
        ]

        def make_relationship() -> dict:
            relationship_type = self.pick(["dependency-of"] * 6 + ["contains", None])
            return {
                "parent": self.pick(node_ids),
                "child": self.pick(node_ids),
                "type": relationship_type,
            }

        return {
            "source_id": self.pick(["src", "a", None]),
            "artifacts": artifacts,
            "files": self.column_list(
                lambda: {"id": self.pick(IDS), "path": self.pick(FILE_PATHS)}, 3
            ),
            "relationships": self.column_list(make_relationship, self.pick([8, 24])),
        }

    def finding(self) -> dict:
        detected_at = self.time()
        delay = self.pick(
            [timedelta(0), timedelta(days=1), timedelta(days=7), timedelta(days=-1)]
        )
        return {
            "vulnerability_id": self.pick(VULNERABILITY_IDS),
            "type": self.pick(["codeql", "dependency", "dependency", "code"]),
            "source_tool": self.pick(["grype", "grype", "Grype", "codeql", "", None]),
            "repository": self.pick([*REPOSITORIES, "unlisted", "other"]),
            "location": self.pick(LOCATIONS),
            "severity": self.pick(SEVERITIES),
            "description": self.pick(['a "b"\r\nñ ', "N/A", "", None]),
            "cwe_id": self.pick(CWES),
            "package_name": self.pick(PACKAGES),
            "installed_version": self.pick(["1", "", None]),
            "fixed_version": self.version(),
            "detected_at": detected_at,
            "run_date": get_week_start(self.random.randrange(6, 12)),
            "received_at": detected_at
            + delay
            + timedelta(microseconds=self.pick([0, 1])),
        }

    def findings(self) -> list[dict]:
        issue_key = (
            "repository",
            "type",
            "vulnerability_id",
            "location",
            "package_name",
        )
        issues = [self.finding() for _ in range(80)]
        rows = [
            self.finding() | {name: issue[name] for name in issue_key}
            for issue in self.random.choices(issues, k=700)
        ]
        return self.with_copies(rows)

    def step(self) -> dict:
        return {
            "repo_name": self.pick(REPOSITORIES),
            "step_name": self.pick(["clone", "codeql"]),
            "status": self.pick(["success"] * 4 + ["failed", "skipped"]),
            "output_path": self.pick(["out", None]),
            "error_message": self.pick(ERROR_MESSAGES),
        }

    def dataset(self):
        timestamps = [
            *[
                "2026-03-08T02:30:00",
                "2026-03-08T02:30:00.5Z",
                "2026-01-01T00:10:00.000001-00:30",
            ],
            *[
                "2026-01-01T00:10:00+05:45",
                "2026-02-30T00:00:00",
                "2026-03-08 02:30:00",
                "soon",
            ],
            *["2026-03-08T02:30:00.1234567", "2026-03-08", 20260308],
        ]

        def make_json_finding() -> dict:
            values = self.finding() | {
                "detected_at": self.pick(timestamps),
                "run_date": 1,
            }
            return self.fields(**(values | {"received_at": None}))

        findings = self.several(lambda: self.spoil(make_json_finding(), 0.02))
        summary = self.fields(
            step_results=self.spoil(
                self.several(lambda: self.fields(**self.step()), 4), 0.1
            ),
            repos_processed=self.spoil(self.pick([0, 1, 2]), 0.2),
            repos_failed=self.spoil(self.pick([0, 1, "1"]), 0.2),
            total_vulnerabilities=self.spoil(self.pick([0, 1, 2]), 0.2),
            started_at=self.pick(timestamps),
            finished_at=self.pick(timestamps),
        )
        envelope = self.fields(
            vulnerabilities=findings, summary=self.spoil(summary, 0.1)
        )
        return findings if self.chance(0.25) else envelope

    def call(self, call_id: int) -> dict:
        artifacts = self.spoil(
            self.several(lambda: self.spoil(self.artifact(), 0.1), 8), 0.1
        )
        text = self.text_of(
            self.pick([self.fields(artifacts=artifacts)] * 5 + [[1, 2]])
        )
        noise = [
            "",
            "",
            "",
            "\x1b[1;32m",
            "\ufeff",
            "log [x]\n",
            "{x} ",
            "\x1b[?25 l\r\n",
        ]
        started_at = self.time()
        return {
            "call_id": call_id,
            "repo_name": self.pick(REPOSITORIES),
            "step_name": self.pick(STEP_NAMES),
            "started_at": started_at,
            "finished_at": self.pick(
                [None, self.time(), started_at + timedelta(seconds=call_id)]
            ),
            "output_existed": self.chance(0.15),
            "timed_out": self.chance(0.1),
            "exit_code": self.pick([0, 0, 0, 0, 0, 1, None]),
            "stderr": self.pick(ERROR_MESSAGES),
            "stdout": (
                None if text is None else self.pick(noise) + text + self.pick(noise)
            ),
        }

    def revision(self, revision_id: int) -> dict:
        vulnerability_ids = [
            *VULNERABILITY_IDS,
            *(f"ADV-{number}" for number in range(5, 30)),
        ]
        return {
            "revision_id": revision_id,
            "vulnerability_id": self.pick(vulnerability_ids),
            "published_at": self.pick([datetime(2025, 1, 1), datetime(2026, 1, 1)]),
            "modified_at": self.time(),
            "withdrawn": self.chance(0.15),
            "ecosystem": self.pick(ECOSYSTEMS),
            "package_name": self.pick(PACKAGES),
            "version_constraint": self.pick(VERSION_CONSTRAINTS),
            "fix_versions": self.column_list(self.version, 2),
            "severity": self.pick(SEVERITIES),
            "description": self.pick(["remote code", "slow page", "?", "", None]),
            "cwe_ids": self.column_list(lambda: self.pick(CWES), 2),
            "aliases": self.column_list(
                lambda: self.pick([*vulnerability_ids, "VLN-1", "VLN-2"]), 1
            ),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    paths = [f"clones/{name}{suffix}" for name in REPOSITORIES for suffix in ("", "//")]
    repos = [
        {
            "path": generator.pick([*paths, "app", "/", "", None]),
            "url": generator.pick(["u1", "u2", " u1", " \t", "", None]),
            "stars": generator.pick([-1, 9, 10, 99, 1000, None, None]),
        }
        for _ in range(20)
    ]
    technique_mappings = [
        {
            "vulnerability_id": generator.pick(VULNERABILITY_IDS),
            "package_name": generator.pick([*PACKAGES, None, None]),
            "tactic_id": generator.pick(["TA1", "TA2", None]),
            "technique_id": generator.pick(["T1", "T1.001", "T1.002", "T2", None]),
        }
        for _ in range(40)
    ]
    steps = [
        generator.step()
        | {
            "run_date": get_week_start(generator.random.randrange(7, 13)),
            "logged_at": generator.time(),
        }
        for _ in range(160)
    ]
    return {
        "repos": generator.with_copies(repos),
        "repo_files": [
            {
                "repository": name,
                "path": path,
                "size_bytes": generator.pick([0, 90, None]),
            }
            for name in REPOSITORIES
            for path in FILE_PATHS
            if generator.chance(0.3)
        ],
        "tool_calls": generator.with_copies(
            [generator.call(call_id) for call_id in range(120)]
        ),
        "sarif_logs": generator.documents(".sarif", generator.sarif),
        "grype_reports": generator.documents(".json", generator.report),
        "dataset_files": generator.documents(".json", generator.dataset),
        "sboms": [file | generator.bill() for file in generator.files(".json")],
        "findings": generator.findings(),
        "step_results": generator.with_copies(steps),
        "advisories": [generator.revision(revision_id) for revision_id in range(90)],
        "techniques": generator.with_copies(technique_mappings),
        "code_findings": generator.findings(),
    }
