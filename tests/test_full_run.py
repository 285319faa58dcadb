from __future__ import annotations

import json
from pathlib import Path

import pytest

from scanlake import Lake, MiningOptions, capture_scan_and_mine
from scanlake.advisories.scan import run_dependency_stage
from scanlake.cli import main
from tests.builders import (
    artifact,
    collect_multiset,
    bill,
    call,
    log,
    report,
    revision,
    write_lake,
)

BILLS = "data/results/sboms"
REPORTS = "data/results/vulnerabilities"
SBOM_JSON = json.dumps(
    {
        "artifacts": [
            artifact("lib", locations=[{"path": path}]) for path in ("/z", "", "/a")
        ]
    }
)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    stdout_by_repo = {
        ".printed": f"noise {SBOM_JSON}",
        "listless": "{}",
        "silent": "",
        "saved": SBOM_JSON,
    }
    lake_dir = write_lake(
        tmp_path_factory.mktemp("lake"),
        repos=[{"path": name} for name in (*stdout_by_repo, "cached")],
        tool_calls=[
            call(repo_name=name, step_name="syft", stdout=stdout)
            for name, stdout in stdout_by_repo.items()
        ],
        sarif_logs=[log("cached", "rule")],
        sboms=[
            bill("saved", [artifact("lib", "1.5")]),
            bill("cached", [artifact("lib")]),
        ],
        grype_reports=[report("cached", "OLD")],
        advisories=[revision()],
    )
    return Lake(spark, lake_dir)


def test_run_respects_only_repo_and_skip_options(lake, out):
    run = capture_scan_and_mine(
        lake, out, MiningOptions(only_repo=".printed", skip=["grype"])
    )
    assert collect_multiset(run.step_results, "repo_name", "step_name", "status") == {
        (".printed", "syft", "success"): 1
    }
    assert not Path(out, REPORTS).exists()


def test_dry_run_lists_stages_per_repository(lake, out, capsys):
    assert (
        main(["mine", "--scan", "--data", lake.root, "--output", out, "--dry-run"]) == 0
    )
    assert {"cached: clone", "saved: clone, codeql, grype"} < set(
        capsys.readouterr().out.split("\n")
    )
    assert not Path(out).exists()


@pytest.mark.parametrize(
    ("command", "second_time"),
    [
        ("scan", "| cache|success|    2|"),
        ("archive", "6 outputs are archived"),
        ("update-advisories", "0 new revisions"),
        ("update-issues", "|updated|    2|"),
    ],
)
def test_commands_are_idempotent(lake, out, capsys, command, second_time):
    for _ in range(2):
        capsys.readouterr()
        assert main([command, "--data", lake.root, "--output", out]) == 0
    assert second_time in capsys.readouterr().out


def test_truncated_sbom_fails_without_caching_report(spark, tmp_path, out):
    lake = Lake(spark, write_lake(tmp_path / "lake", advisories=[revision()]))
    Path(lake.root, "sboms").mkdir()
    # Synthetic data: a truncated SBOM, followed by its repaired version.
    for content, expected in [
        (SBOM_JSON[:40], ("scan", "failed", 0)),
        (SBOM_JSON, ("scan", "success", 1)),
    ]:
        Path(lake.root, "sboms", "_site.json").write_text(content)
        assert collect_multiset(
            run_dependency_stage(lake, out), "origin", "status", "n_findings"
        ) == {expected: 1}
        steps_df = spark.read.parquet(
            str(max(Path(out).glob("runs/*/step_results.parquet")))
        )
        assert collect_multiset(steps_df, "status") == {expected[1]: 1}
