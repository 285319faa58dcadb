from __future__ import annotations

from scanlake.risk import reach, techniques
from tests.builders import collect_by_key, finding, table


def make_technique_mapping(tactic_id, technique_id, package_name=None):
    fields = {
        "tactic_id": tactic_id,
        "technique_id": technique_id,
        "package_name": package_name,
    }
    return {"vulnerability_id": "ADV-1"} | fields


def test_attach_techniques_keeps_unmapped_critical_findings():
    rows = [
        finding(severity="critical", package_name=name)
        for name in ("lib", "lib", "zed")
    ]
    mappings_df = table(
        "techniques",
        *[make_technique_mapping("TA1", "T1", "lib")] * 2,
        make_technique_mapping(None, "T2"),
    )
    enriched_df = techniques.attach_techniques(
        table("findings", *rows, finding()), mappings_df
    )
    assert collect_by_key(
        enriched_df, "package_name", "technique_id", "n_findings"
    ) == {
        "lib": ("T1", 2),
        "zed": (None, 1),
    }


def test_rollup_counts_finding_once_across_multiple_mappings():
    mappings_df = table(
        "techniques",
        make_technique_mapping("TA1", "T1"),
        make_technique_mapping("TA1", "T1.001", "lib"),
        make_technique_mapping("TA1", "T2"),
    )
    findings_df = table(
        "findings", finding(package_name="lib"), finding(package_name="lib")
    )
    exposure_df = techniques.roll_up_tactics(findings_df, mappings_df)
    assert collect_by_key(exposure_df, "technique", "n_findings") == {
        "T1": 2,
        "T2": 2,
        None: 2,
    }


def test_exposure_includes_popularity_bands_without_findings():
    repos_df = table(
        "repos", *[{"path": "app", "stars": stars} for stars in (9, 10)], {"path": "b"}
    )
    exposure_df = reach.compute_exposure_by_popularity(
        repos_df, table("findings", finding(), finding())
    )
    assert collect_by_key(exposure_df, "band", "n_exposed", "n_priority") == {
        "under_100": (1, 2),
        "unknown": (0, 0),
    }
