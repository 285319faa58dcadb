from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

from scanlake.inventory import capture, links, packages
from tests.builders import (
    NOON,
    artifact,
    collect_multiset,
    bill,
    collect_by_key,
    call,
    depends,
    evaluate_column_function,
    table,
)

ONE_HOUR_LATER = NOON + timedelta(hours=1)


def printed(stdout, **overrides):
    text = (
        stdout
        if isinstance(stdout, str)
        else json.dumps(stdout, indent=1, ensure_ascii=False)
    )
    return call(step_name="syft", stdout=text, **overrides)


def test_recovers_json_from_noisy_stdout():
    # Synthetic console output.
    cases = {
        '\ufeff\x1b[1;32m{"a": 1}\x1b[0m\n': ("whole", '{"a": 1}'),
        'loading\n{"a": {}}\ndone': ("object", '{"a": {}}'),
        "using {defaults} [1, 2] ok": ("array", "[1, 2]"),
        '{"a": [1': None,
        "} {": None,
        "": None,
    }
    assert evaluate_column_function(capture.recover_json, list(cases)) == list(
        cases.values()
    )


def test_saves_latest_sbom_and_raw_text_of_failed_captures(spark, out):
    # Synthetic failure: the last call's stdout contains no JSON.
    malformed_call = printed("panic", started_at=ONE_HOUR_LATER)
    latest_sbom = {"source": {"id": "ñ\n"}}
    calls = [
        printed({"source": {}}),
        printed(latest_sbom, started_at=ONE_HOUR_LATER),
        malformed_call,
        malformed_call,
    ]
    outcomes_df = capture.save_captures(table("tool_calls", *calls), out)
    assert collect_multiset(outcomes_df, "status") == {"success": 2, "failed": 1}

    (line,) = "".join(
        p.read_text("utf-8") for p in Path(out, "bills").glob("part-*")
    ).splitlines()
    assert json.loads(line)["content"] == latest_sbom
    assert capture.read_captured_sboms(spark, out).first()[:3] == (
        "app.json",
        ONE_HOUR_LATER,
        "ñ\n",
    )
    assert collect_multiset(
        spark.read.parquet(f"{out}/failed_captures.parquet"), "raw_text"
    ) == {"panic": 1}
    assert collect_multiset(
        spark.read.parquet(f"{out}/step_results.parquet"), "status"
    ) == {"failed": 1}


def test_sbom_diff_reports_added_removed_and_changed_packages():
    saved_sbom = bill(
        "app", [artifact("same"), artifact("gone"), artifact("moved"), artifact(None)]
    )
    new_artifacts = [
        artifact("same"),
        artifact("new", None),
        artifact("moved"),
        artifact("moved", "2"),
        7,
    ]
    calls_df = table(
        "tool_calls",
        printed({"artifacts": new_artifacts}),
        printed([], started_at=ONE_HOUR_LATER),
    )
    changes_df = capture.diff_against_saved_sboms(
        calls_df, table("sboms", saved_sbom, bill("b", [artifact("x")]))
    )
    assert collect_by_key(
        changes_df, "package_name", "change", "old_versions", "new_versions"
    ) == {
        "gone": ("removed", ["1.0"], []),
        "new": ("added", [], [""]),
        "moved": ("changed", ["1.0"], ["1.0", "2"]),
    }


def test_edge_endpoints_resolve_within_same_sbom():
    sbom = bill(
        "a",
        [artifact(None, id="x"), artifact("second", id="x")],
        files=[{"id": "x", "path": "/hidden"}, {"id": "f", "path": "/lock"}],
        source_id="s",
        relationships=[depends("x", "f"), depends("s", "elsewhere"), None],
    )
    resolved_df = links.resolve_edges(
        table("sboms", sbom, bill("b", [artifact("elsewhere")]))
    )
    endpoint_columns = ("child_kind", "child_name", "parent_kind", "parent_name")
    assert collect_by_key(resolved_df, "edge_index", *endpoint_columns) == {
        0: ("package", None, "file", "/lock"),
        1: ("source", None, "missing", None),
        2: ("missing", None, "missing", None),
    }


def test_anomaly_counts_include_every_occurrence():
    valid_artifact = artifact("a", locations=[{"path": "/lock"}])
    relationships = [
        depends("a", "a"),
        depends("x", "x"),
        depends("a", None),
        depends("y", "z"),
    ]
    sboms_df = table(
        "sboms",
        bill("b", [valid_artifact, valid_artifact, None], relationships=relationships),
    )
    assert collect_by_key(links.find_anomalies(sboms_df), "anomaly", "n") == {
        "no_name": 1,
        "no_version": 1,
        "no_location": 1,
        "repeated_id": 1,
        "self_link": 2,
        "dangling_link": 3,
    }


def test_sbom_with_any_older_version_counts_as_outdated():
    sboms_df = table(
        "sboms",
        bill("a", [artifact("Lib", "v2"), artifact("lib", "1.9")]),
        bill("b", [artifact("lib", "2.0")]),
        bill("c", [artifact("lib", "3rc1"), artifact("lib", None)]),
    )
    assert collect_multiset(packages.compute_version_drift(sboms_df)) == {
        ("python", "lib", 3, 4, "2.0", 1): 1
    }
