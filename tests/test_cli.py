from __future__ import annotations

import json
from pathlib import Path

import pytest

from scanlake.cli import main
from scanlake.reports.dashboard import open_dashboard_store
from scanlake.streaming.findings import severity_counts
from scanlake.streaming.scans import scan_lag
from tests.builders import (
    collect_multiset,
    collect_by_key,
    finding,
    log,
    report,
    write_lake,
)


@pytest.fixture
def scans(tmp_path):
    """Write raw scanner output, one file per tool and repository, and return its directory."""
    files = {
        "repos.json": json.dumps(
            {"repositories": [{"path": "clones/app"}, {"path": "clones/b"}]}
        ),
        "codeql/app.sarif": log("app", "rule")["content"],
        "codeql/b.sarif": "",
        "sboms/app.json": "{}",
        "vulnerabilities/app.json": report("app", "A", "B", severity="Critical")[
            "content"
        ],
    }
    for name, content in files.items():
        path = tmp_path / "scans" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    return str(tmp_path / "scans")


def test_mine_export_analyse_and_dashboard_end_to_end(spark, scans, out, capsys):
    assert main(["mine", "--data", scans, "--output", f"{out}/run"]) == 0
    assert "Total vulnerabilities: 3" in capsys.readouterr().out

    assert main(["export", "--data", f"{out}/run", "--output", f"{out}/json"]) == 0
    assert main(["analyse", "--data", f"{out}/json", "--output", f"{out}/report"]) == 0
    detail_df = spark.read.parquet(f"{out}/report/critical_detail.parquet")
    assert collect_multiset(detail_df, "vulnerability_id") == {"A": 1, "B": 1}

    assert main(["dashboard", "--data", f"{out}/run", "--output", f"{out}/board"]) == 0
    store = open_dashboard_store(spark, f"{out}/board")
    expected_kpis = {"total": 3, "critical": 2, "high": 0, "repositories": 1}
    assert collect_by_key(store.read("kpi"), "item", "n") == expected_kpis
    assert collect_multiset(
        store.read("run_summary"), "repos_processed", "repos_failed"
    ) == {(1, 1): 1}
    run_summary_df = spark.read.parquet(f"{out}/run/run_summary.parquet")
    assert collect_multiset(store.read("run_summary")) == collect_multiset(
        run_summary_df
    )


def test_dry_run_writes_no_output(scans, out, capsys):
    assert main(["mine", "--data", scans, "--output", out, "--dry-run"]) == 0
    assert "grype" in capsys.readouterr().out
    assert not Path(out).exists()


def test_output_is_required_unless_dry_run(scans):
    assert [
        main(["mine", "--data", scans, *flags]) for flags in ([], ["--dry-run"])
    ] == [1, 0]


def test_ingest_is_idempotent(scans, out, capsys):
    for _ in range(2):
        assert main(["ingest", "--data", scans, "--output", out]) == 0
    assert capsys.readouterr().out.splitlines() == ["3 new files", "0 new files"]


def test_streaming_jobs_read_raw_directories_and_single_files(spark, scans, out):
    write_lake(Path(scans), findings=[finding(), finding()])
    for job in ("scan_lag", "severity_counts", "severity_counts"):
        assert main(["stream", job, "--data", scans, "--output", f"{out}/{job}"]) == 0
    pairs_df = scan_lag().store(spark, f"{out}/scan_lag").read("pairs")
    assert collect_multiset(pairs_df, "file_name", "state") == {
        ("app.json", "scanned"): 1
    }
    counts_df = severity_counts().store(spark, f"{out}/severity_counts").read("counts")
    assert collect_multiset(counts_df, "n_findings") == {2: 1}


def test_missing_manifest_fails_with_error_message(tmp_path, out, caplog):
    assert main(["mine", "--data", str(tmp_path), "--output", out]) == 1
    assert "No manifest" in caplog.text
