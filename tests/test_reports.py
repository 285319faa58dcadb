from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from scanlake.reports import analysis, dashboard, summary
from tests.builders import (
    collect_multiset,
    collect_by_key,
    code_finding,
    finding,
    step,
    table,
)


@pytest.fixture
def findings():
    return table(
        "findings",
        finding(repository="a", severity="critical", package_name="lib"),
        finding(repository="b"),
        finding(repository="b", severity="High"),
        finding(repository="b", severity=None),
        finding(repository="c", source_tool=None, severity="low"),
        code_finding("x.py:1", repository="c", severity="negligible"),
    )


def read_output_rows(output_dir: str, table_name: str) -> list[dict]:
    part_files = sorted(Path(output_dir, f"{table_name}.parquet").glob("part-*"))
    return [
        row
        for path in part_files
        for row in pq.read_table(path).drop(["run_date"]).to_pylist()
    ]


def texts(output_dir: str) -> list[str]:
    return [path.read_text() for path in Path(output_dir, "text").rglob("part-*")]


def test_summary_is_rendered_as_text(findings, out):
    expected = (
        "Total vulnerabilities: 6\n\n"
        "By Severity:\n  critical: 1\n  high: 1\n  low: 1\n\n"
        "By Tool:\n  codeql: 1\n  grype: 4\n\n"
        "Top Repositories:\n  b: 3\n  c: 2\n  a: 1"
    )
    summary.write_summary(findings, out)
    assert texts(out) == [expected + "\n"]
    assert summary.render_latest_report(findings) == expected


def test_empty_summary_reports_no_vulnerabilities(out):
    summary.write_summary(table("findings"), out)
    assert texts(out) == ["No vulnerabilities found.\n"]
    assert (
        summary.render_latest_report(table("findings")) == "No vulnerabilities found."
    )


def test_null_and_literal_na_are_not_deduplicated_together():
    rows = [
        finding(severity="Critical", package_name=name)
        for name in (None, None, "N/A", "")
    ]
    critical_df = analysis.list_critical_findings(table("findings", *rows))
    assert collect_by_key(critical_df, "row_index", "package_name") == {
        0: "",
        1: "N/A",
        2: "N/A",
    }


def test_latest_findings_support_display_headers(findings):
    display_df = dashboard.with_display_headers(
        dashboard.get_latest_findings(findings, k=2)
    )
    assert collect_by_key(display_df, "Repositorio", "Severidad") == {
        "a": "critical",
        "b": None,
    }


def test_panel_labels_can_be_overridden(findings):
    items_df = dashboard.build_panel_items(
        findings, labels={"type": {"codeql": "Code"}}
    )
    assert set(collect_multiset(items_df.where("panel = 'type'"), "label")) == {
        "Code",
        "dependency",
    }


def test_analysis_handles_high_cardinality_severity(spark, out):
    rows = [finding(severity=f"level {i}") for i in range(1500)]
    analysis.write_analysis(table("findings", *rows), out)
    pivoted_row = (
        spark.read.parquet(f"{out}/top3.parquet")
        .where("repository = 'app'")
        .first()
        .asDict()
    )
    counts = pivoted_row.pop("other_labels") | {
        k: n for k, n in pivoted_row.items() if k.startswith("level")
    }
    assert counts == {row["severity"]: 1 for row in rows}
    assert pivoted_row[analysis.TOTAL_LABEL] == 1500
