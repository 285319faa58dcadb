from __future__ import annotations

from scanlake.code_analysis import hotspots, logs
from tests.builders import (
    collect_multiset,
    collect_by_key,
    code_finding,
    document,
    make_sarif_run,
    table,
)


def make_sarif_logs_df(*runs):
    return table("sarif_logs", document("app.sarif", {"runs": list(runs)}))


def test_rule_catalog_includes_untriggered_and_undeclared_rules():
    rules = [
        {"id": "r", "defaultConfiguration": {"level": "error"}},
        {"id": "r"},
        {"id": "quiet"},
    ]
    runs = make_sarif_run([{"ruleId": "r"}, {}], rules), make_sarif_run(
        [{"ruleId": "r"}]
    )
    assert set(
        collect_multiset(logs.build_rule_catalog(make_sarif_logs_df(*runs)))
    ) == {
        ("r", 1, 2, 1, 1, "warning"),
        ("quiet", 1, 0, 0, 0, "warning"),
        ("unknown", 0, 1, 1, 1, None),
    }


def test_taint_flow_uses_first_location_as_source_and_last_as_sink():
    def make_location(uri, line):
        physical_location = {
            "artifactLocation": {"uri": uri},
            "region": {"startLine": line},
        }
        return {"location": {"physicalLocation": physical_location}}

    thread_flows = [
        {"locations": [make_location("in.py", 1), None, make_location("out.py", "9")]},
        {"locations": []},
    ]
    results = [{"codeFlows": [{"threadFlows": thread_flows}, 7]}, {"codeFlows": "none"}]
    assert collect_multiset(
        logs.extract_taint_flows(make_sarif_logs_df(make_sarif_run(results)))
    ) == {("app", "unknown", "in.py", 1, "out.py", None, 3, 2): 1}


def test_finding_density_aggregates_all_runs_in_log():
    run = make_sarif_run([{}]) | {
        "artifacts": [{"location": {"uri": "a.py"}}],
        "properties": {
            "metricResults": [{"ruleId": "py/size/own-lines", "value": 500}]
        },
    }
    files = [{"repository": "app", "path": path} for path in ("a.py", "b.java", "c.md")]
    density_df = logs.compute_finding_density(
        make_sarif_logs_df(run, run), table("repo_files", *files)
    )
    assert collect_multiset(density_df) == {("app", 2, 500, 4.0, 2, 1, 0.5): 1}


def test_issues_roll_up_to_all_ancestor_directories():
    locations = [
        "src//io/a.py:1",
        "src//io/a.py:1",
        "src//io/a.py:2",
        "src/b.py",
        "unknown",
    ]
    rollup_df = hotspots.roll_up_directories(
        table("findings", *map(code_finding, locations))
    )
    assert collect_by_key(rollup_df, "directory", "depth", "n_issues", "n_files") == {
        "": (0, 4, 3),
        "src": (1, 3, 2),
        "src/io": (2, 2, 1),
    }
