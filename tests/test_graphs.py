from __future__ import annotations

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from scanlake.graphs import estate, queries, within_bills
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    artifact,
    collect_multiset,
    bill,
    collect_by_key,
    depends,
    document,
    get_physical_plan,
    report,
    table,
)


def make_sbom_from_edges(edges: str):
    """Build a single-SBOM DataFrame from letter pairs, where "ab" means a depends on b."""
    nodes = [artifact(letter) for letter in sorted(set(edges) - {" ", "?"})]
    return table(
        "sboms", bill("app", nodes, relationships=[depends(*e) for e in edges.split()])
    )


def test_depth_is_shortest_path_from_direct_dependency():
    depths_df = within_bills.compute_dependency_depth(
        make_sbom_from_edges("ab bc cd ad ad aa ?a xy yx")
    )
    assert collect_by_key(depths_df, "artifact_id", "depth", "n_dependents") == {
        "a": (0, 0),
        "b": (1, 1),
        "c": (2, 1),
        "d": (1, 2),
        "x": (None, 1),
        "y": (None, 1),
    }
    assert "Exchange" not in get_physical_plan(depths_df)


def test_find_cycles_excludes_nodes_between_cycles():
    cycles_df = within_bills.find_cycles(make_sbom_from_edges("ab bc ca cm mx xy yx"))
    assert collect_by_key(cycles_df, "artifact_id", "group_id") == dict(
        zip("abcxy", "aaaxx", strict=True)
    )


def test_long_dependency_chain_is_fully_traversed():
    names = [str(i) for i in range(20_000)]
    edges = [*map(depends, names, names[1:]), depends(names[-1], names[1])]
    sboms_df = table(
        "sboms", bill("app", list(map(artifact, names)), relationships=edges)
    )
    assert (
        within_bills.compute_dependency_depth(sboms_df).agg({"depth": "max"}).first()[0]
        == 19_999
    )
    assert collect_multiset(within_bills.find_cycles(sboms_df), "group_size") == {
        19_999: 19_999
    }

    matches = [
        {"artifact": {"id": name}, "vulnerability": {"id": name[-4:]}} for name in names
    ]
    reports_df = table(
        "grype_reports", document("app.json", {"matches": matches[5000:]})
    )
    assert within_bills.trace_exposure(sboms_df, reports_df).first()[-3:] == (
        15_000,
        10_000,
        5000,
    )


def test_exposure_counts_distinct_packages_and_vulnerabilities():
    matches = [
        {"artifact": {"id": artifact_id}, "vulnerability": {"id": vulnerability_id}}
        for artifact_id, vulnerability_id in [
            ("d", "A"),
            ("d", None),
            ("e", "A"),
            ("z", "B"),
            ("?", "C"),
        ]
    ]
    reports_df = table("grype_reports", document("app.json", {"matches": matches}))
    exposure_df = within_bills.trace_exposure(
        make_sbom_from_edges("ab ac bd cd de ed zz yy"), reports_df
    )
    metric_columns = ("n_vulnerable_packages", "n_vulnerabilities", "nearest_steps")
    assert collect_by_key(exposure_df, "artifact_id", *metric_columns) == {
        "a": (2, 2, 2),
        "z": (1, 1, 0),
    }


def test_exposure_propagates_from_source_without_sbom():
    dependencies_by_repo = {"user": ["y", "x", "user"], "far": ["user"], "cased": ["X"]}
    sboms_df = table(
        "sboms",
        *[
            bill(name, list(map(artifact, deps)))
            for name, deps in dependencies_by_repo.items()
        ],
    )
    reports_df = table(
        "grype_reports", *[report(name, "A", severity="Critical") for name in "xy"]
    )
    assert set(collect_multiset(estate.propagate_exposure(sboms_df, reports_df))) == {
        ("x", 0, "x"),
        ("y", 0, "y"),
        ("user", 1, "x"),
        ("far", 2, "x"),
    }


def package_of(item: dict | None) -> tuple[str, str] | None:
    has_package_key = item and item["type"] is not None and item["name"] is not None
    return (item["type"], item["name"].lower()) if has_package_key else None


def brute_force_ranks(sboms: list[dict]) -> dict:
    packages, weights = set(), Counter()
    for row in sboms:
        artifacts = [item for item in row["artifacts"] or [] if item]
        packages |= set(map(package_of, artifacts)) - {None}
        package_by_id = {
            item["id"]: package_of(item) for item in reversed(artifacts)
        } | {None: None}
        relationships = [
            r for r in row["relationships"] or [] if r and r["type"] == "dependency-of"
        ]
        edges = {
            (package_by_id.get(r["child"]), package_by_id.get(r["parent"]))
            for r in relationships
        }
        weights.update((a, b) for a, b in edges if a and b and a != b)

    out_weight = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(packages, 1 / len(packages))
    for _ in range(20):
        dangling_mass = 0.85 * sum(
            score for package, score in scores.items() if not out_weight[package]
        )
        next_scores = dict.fromkeys(packages, (0.15 + dangling_mass) / len(packages))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weight[source]
        scores = next_scores
    in_degree = Counter(target for _, target in weights)
    return {
        p: (pytest.approx(score, rel=1e-9), in_degree[p]) for p, score in scores.items()
    }


def test_centrality_matches_brute_force_pagerank(data_dir):
    sboms = (
        pq.read_table(f"{data_dir}/sboms.parquet").to_pylist()
        + generate_edge_case_tables(1)["sboms"]
    )
    ranked_rows = estate.rank_packages(table("sboms", *sboms)).collect()
    assert {row[:2]: row[2:] for row in ranked_rows} == brute_force_ranks(sboms)


def test_similar_repos_match_brute_force_jaccard(spark, data_dir):
    package_sets = {
        row["file_name"].rpartition(".")[0]: set(
            map(package_of, row["artifacts"] or [])
        )
        - {None}
        for row in pq.read_table(f"{data_dir}/sboms.parquet").to_pylist()
    }
    eligible_repos = sorted(
        name for name, packages in package_sets.items() if len(packages) >= 10
    )
    scored_pairs = [
        (
            a,
            b,
            len(package_sets[a] & package_sets[b]),
            len(package_sets[a] & package_sets[b])
            / len(package_sets[a] | package_sets[b]),
        )
        for a, b in combinations(eligible_repos, 2)
    ]
    expected = Counter(pair for pair in scored_pairs if pair[3] >= 0.8)
    assert expected
    assert collect_multiset(queries.similar_repos(spark, data_dir)) == expected
