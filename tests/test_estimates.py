from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scanlake.estimates import sketches
from scanlake.estimates.sampling import sample_issues
from scanlake.functions.severity import RATED_SEVERITIES
from scanlake.schemas import ISSUE_KEY_COLUMNS
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    collect_multiset,
    collect_by_key,
    finding,
    table,
    get_week_start,
)


@pytest.fixture(scope="module", params=["given", "awkward"])
def rows(request, data_dir):
    if request.param == "awkward":
        return generate_edge_case_tables(seed=2)
    table_names = ("findings", "tool_calls")
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


def issue_of(row) -> tuple:
    return tuple(row[name] for name in ISSUE_KEY_COLUMNS)


def test_distinct_counts_are_within_five_percent(spark, rows, out):
    store = sketches.sketch_store(spark, out)
    sketches.write_sketches(table("findings", *rows["findings"]), store)
    estimates = sketches.estimate_distinct_counts(store).collect()
    run_dates = {str(row["run_date"]) for row in rows["findings"]}
    assert {row.scope for row in estimates} == {"all", *run_dates}
    for scope, n_findings, *approx_counts in estimates:
        scope_rows = [
            row for row in rows["findings"] if scope in ("all", str(row["run_date"]))
        ]
        issues = set(map(issue_of, scope_rows))
        exact_counts = [
            len({issue[0] for issue in issues}),
            len({issue[2] for issue in issues}),
            len(issues),
        ]
        assert n_findings == len(scope_rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_merge_across_batches(spark, out):
    store = sketches.sketch_store(spark, out)
    later_batch = [
        finding(run_date=get_week_start(1)),
        finding(run_date=get_week_start(1), package_name=""),
    ]
    for batch in ([finding()], later_batch, later_batch):
        sketches.write_sketches(table("findings", *batch), store)
    estimates = collect_by_key(
        sketches.estimate_distinct_counts(store), "scope", "n_findings", "approx_issues"
    )
    assert estimates["all"] == (3, 2)


def assert_frequency_estimates_within_bounds(findings: list[dict]) -> None:
    exact_counts = Counter(
        (row["package_name"], row.get("installed_version") or "")
        for row in findings
        if row["package_name"]
    )
    total = exact_counts.total()
    frequent_df = sketches.estimate_frequent_versions(table("findings", *findings))
    approx_counts = {row[:2]: row.approx_findings for row in frequent_df.collect()}
    assert approx_counts.keys() >= {
        item for item, n in exact_counts.items() if n >= 0.002 * total
    }
    for item, estimate in approx_counts.items():
        assert exact_counts[item] >= 0.0015 * total
        assert abs(estimate - exact_counts[item]) <= math.ceil(0.0005 * total)


def test_frequent_version_estimates_are_within_error_bounds(rows):
    assert_frequency_estimates_within_bounds(rows["findings"])


def test_frequent_versions_are_found_when_cardinality_exceeds_sketch_capacity():
    def make_package_name(i: int) -> str:
        return {0: "heavy", 500: "heavy", 1: "light"}.get(i % 1000, str(i))

    assert_frequency_estimates_within_bounds(
        [finding(package_name=make_package_name(i)) for i in range(150_000)]
    )


def test_quantiles_are_observed_durations_within_rank_error(rows):
    durations = defaultdict(dict)
    for row in rows["tool_calls"]:
        if not row["output_existed"] and row["finished_at"]:
            seconds = (row["finished_at"] - row["started_at"]).total_seconds()
            if seconds >= 0:
                durations[row["step_name"]][row["call_id"]] = seconds

    estimates = sketches.estimate_duration_quantiles(
        table("tool_calls", *rows["tool_calls"])
    ).collect()
    assert {row.step_name for row in estimates} == set(durations)
    for row in estimates:
        observed = list(durations[row.step_name].values())
        assert (row.n_calls, row.max_seconds) == (len(observed), max(observed))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:], strict=True):
            assert estimate in observed
            assert sum(seconds < estimate for seconds in observed) <= (
                quantile + 0.005
            ) * len(observed)
            assert sum(seconds <= estimate for seconds in observed) >= (
                quantile - 0.005
            ) * len(observed)


def test_sample_is_stratified_representative_and_deterministic(rows):
    severities_by_issue = defaultdict(set)
    for row in rows["findings"]:
        severities_by_issue[issue_of(row)].add((row["severity"] or "").lower())
    strata = defaultdict(set)
    for issue, severities in severities_by_issue.items():
        strata[
            issue[1],
            next(
                (level for level in RATED_SEVERITIES if level in severities), "unknown"
            ),
        ].add(issue)

    sample = collect_multiset(sample_issues(table("findings", *rows["findings"])))
    shuffled_df = table(
        "findings", *reversed(rows["findings"]), *rows["findings"][:99]
    ).repartition(5)
    assert sample == collect_multiset(sample_issues(shuffled_df))
    for stratum, issues in strata.items():
        sampled_rows = [row for row in sample.elements() if (row[1], row[5]) == stratum]
        assert (
            len({row[:5] for row in sampled_rows} & issues)
            == len(sampled_rows)
            == min(50, len(issues))
        )
        assert {row[6] for row in sampled_rows} == {len(issues)}
        sample_counts = Counter(row[0] for row in sampled_rows)
        for repository, n in Counter(issue[0] for issue in issues).items():
            assert (
                abs(sample_counts[repository] / len(sampled_rows) - n / len(issues))
                <= 0.3
            )
