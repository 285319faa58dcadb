from __future__ import annotations

import json
import random
from datetime import timedelta
from hashlib import md5
from itertools import count

import pytest
from scanlake.history import episodes, issues
from scanlake.history.moves import track_moves
from scanlake.operators.graph import connected_components
from tests.builders import (
    NOON,
    collect_multiset,
    collect_by_key,
    code_finding,
    finding,
    log,
    step,
    table,
    get_week_start,
)

ONE_WEEK_LATER = NOON + timedelta(days=7)


def test_deduplication_keeps_one_intact_row_and_second_pass_removes_nothing():
    findings_df = table(
        "findings",
        finding(severity="critical", detected_at=ONE_WEEK_LATER),
        finding(severity=None, description="a"),
        finding(severity="low", description="z"),
        finding(package_name=""),
    )
    deduplicated_df = issues.deduplicate_findings(findings_df)
    assert collect_by_key(
        deduplicated_df, "package_name", "severity", "description", "n_copies"
    ) == {
        None: ("low", "z", 3),
        "": ("high", "text", 1),
    }
    assert collect_multiset(
        issues.deduplicate_findings(deduplicated_df), "n_copies"
    ) == {1: 2}


def test_deduplication_scales_partition_count_with_input_size(configure, monkeypatch):
    monkeypatch.setattr("scanlake.plans.sizing._ROWS_PER_TASK", 200)
    configure("spark.sql.shuffle.partitions", "2")
    findings_df = table("findings", *[finding(location=str(i)) for i in range(2000)])
    partition_sizes = collect_multiset(
        issues.deduplicate_findings(findings_df).selectExpr(
            "spark_partition_id() AS task"
        ),
        "task",
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 300


def test_deduplication_collapses_skewed_key_to_one_row():
    duplicates = [
        finding(detected_at=ONE_WEEK_LATER - timedelta(days=i % 8)) for i in range(1000)
    ]
    other_rows = [finding(location=str(i // 2)) for i in range(2000)]
    deduplicated_df = issues.deduplicate_findings(
        table("findings", *duplicates, *other_rows)
    )
    assert collect_multiset(deduplicated_df, "n_copies", "detected_at") == {
        (1000, NOON): 1,
        (2, NOON): 1000,
    }


def test_failed_scan_does_not_resolve_issue_or_split_episode():
    scans = [step(run_date=get_week_start(week)) for week in range(5)]
    steps_df = table("step_results", *scans, step("failed", run_date=get_week_start(1)))
    findings_df = table(
        "findings",
        finding(severity="low"),
        finding(severity="HIGH"),
        finding(run_date=get_week_start(2), severity="critical"),
        finding(run_date=get_week_start(4), severity=None),
    )
    episodes_df = episodes.build_episodes(findings_df, steps_df)
    assert collect_by_key(
        episodes_df, "episode", "opened_on", "closed_on", "n_runs", "severity"
    ) == {
        1: (get_week_start(0), get_week_start(3), 2, "high"),
        2: (get_week_start(4), None, 1, "unknown"),
    }
    changes_df = episodes.count_changes(findings_df, steps_df)
    assert collect_by_key(
        changes_df, "run_date", "previous_run", "n_new", "n_persisting", "n_resolved"
    ) == {
        get_week_start(0): (None, 1, 0, 0),
        get_week_start(2): (get_week_start(0), 0, 1, 0),
        get_week_start(3): (get_week_start(2), 0, 0, 1),
        get_week_start(4): (get_week_start(3), 1, 0, 0),
    }


def test_detects_only_plausible_moves():
    # One repository per scenario, mapped to (finding locations per run, expected moves).
    scenarios = {
        "chain": (
            ["src/a.py:10", "src/a.py:14", "lib/a.py:20", "lib/b.py:20"],
            {
                ("src/a.py:10", "src/a.py:14", "line_shifted"),
                ("src/a.py:14", "lib/a.py:20", "file_moved"),
                ("lib/a.py:20", "lib/b.py:20", "file_renamed"),
            },
        ),
        "all shift": (
            ["a:10 a:50", "a:55 a:95"],
            {("a:10", "a:55", "line_shifted"), ("a:50", "a:95", "line_shifted")},
        ),
        "one is fixed": (
            ["a:10 a:50 a:90", "a:47 a:87"],
            {("a:50", "a:47", "line_shifted"), ("a:90", "a:87", "line_shifted")},
        ),
        "one is added": (["a:50", "a:10 a:53"], {("a:50", "a:53", "line_shifted")}),
        "far, but the only one": (
            ["a:10", "a:900"],
            {("a:10", "a:900", "line_shifted")},
        ),
        "renamed and shifted": (
            ["s/a:10", "s/b:11"],
            {("s/a:10", "s/b:11", "file_renamed")},
        ),
        "still there": (["a:10", "a:10 a:12"], set()),
        "ambiguous": (["x/a:10", "y/a:10 z/a:10"], set()),
        "after a gap": (["a:10 unknown", "unknown", "a:11"], set()),
    }
    rows = [
        code_finding(location, repository=name, run_date=get_week_start(week))
        for name, (runs, _) in scenarios.items()
        for week, locations in enumerate(runs)
        for location in locations.split()
    ]
    reworded_rows = [
        code_finding("a:1"),
        code_finding("a:2", run_date=get_week_start(1), description="other"),
    ]
    tracked_rows = track_moves(
        table("findings", *rows, *rows, *reworded_rows)
    ).collect()

    assert {
        (row.repository, row.previous_location, row.location, row.arrival)
        for row in tracked_rows
        if row.arrival != "new"
    } == {
        (name, *move)
        for name, (_, expected_moves) in scenarios.items()
        for move in expected_moves
    }
    chain_tracks = {
        (row.track_id, row.tracked_since)
        for row in tracked_rows
        if row.repository == "chain"
    }
    assert [tracked_since for _, tracked_since in chain_tracks] == [get_week_start(0)]


def test_track_ids_match_ground_truth_under_random_edits():
    rng = random.Random(4)
    ground_truth = {}
    for file_index in range(40):
        directory, lines = f"d{file_index}", [
            100 * finding_index + 1000 for finding_index in range(rng.randint(1, 4))
        ]
        for run in range(6):
            if rng.random() < 0.15:
                directory += "/moved"
            elif rng.random() < 0.5:
                shift = rng.randint(-30, 30)
                lines = [line + shift for line in lines]
            for finding_index, line in enumerate(lines):
                ground_truth[
                    f"{directory}/f{file_index}.py:{line}", get_week_start(run)
                ] = (file_index, finding_index)

    rows = [
        code_finding(location, run_date=run_date) for location, run_date in ground_truth
    ]
    tracked_rows = track_moves(table("findings", *rows)).collect()
    id_pairs = {
        (row.track_id, ground_truth[row.location, row.first_run])
        for row in tracked_rows
    }
    assert (
        len(id_pairs)
        == len({track_id for track_id, _ in id_pairs})
        == len(set(ground_truth.values()))
    )
    assert sum(row.n_runs for row in tracked_rows) == len(ground_truth)


def test_findings_keep_identity_when_shifted_to_previously_occupied_line():
    occurrences = [(0, 10, "x"), (0, 20, "y"), (1, 20, "x"), (1, 30, "y")]
    rows = [
        code_finding(f"a:{line}", run_date=get_week_start(run), description=text)
        for run, line, text in occurrences
    ]
    moved_df = track_moves(table("findings", *rows)).where("arrival != 'new'")
    assert collect_by_key(moved_df, "previous_location", "location") == {
        "a:10": "a:20",
        "a:20": "a:30",
    }


def test_scan_without_code_findings_ends_track():
    rows = [
        code_finding("a:10"),
        finding(run_date=get_week_start(4)),
        code_finding("a:150", run_date=get_week_start(9)),
    ]
    assert collect_multiset(track_moves(table("findings", *rows)), "arrival") == {
        "new": 2
    }


def generate_edited_project(rng: random.Random) -> tuple[dict, list[dict]]:
    """Return ground-truth finding IDs and code diffs for files with closely spaced findings.

    A single run can combine line shifts, file renames, fixed findings and new findings.
    """
    ground_truth, diffs, id_counter = {}, [], count()
    for file_index in range(60):
        path = f"d{file_index // 2}/f{file_index}.py"
        line_by_id = {
            next(id_counter): line
            for line in rng.sample(range(1, 40), rng.randint(1, 5))
        }
        for run in range(6):
            ground_truth |= {
                (f"{path}:{line}", get_week_start(run)): finding_id
                for finding_id, line in line_by_id.items()
            }
            old_path, start, added = (
                path,
                rng.randint(1, 50),
                rng.choice([0, 1, 3, 10, 400]),
            )
            path = rng.choices([path, f"new/{path}", f"{path}x"], [8, 1, 1])[0]
            line_by_id = {
                k: n + added * (n >= start)
                for k, n in line_by_id.items()
                if rng.random() > 0.08
            }
            if rng.random() < 0.2:
                line_by_id[next(id_counter)] = max(
                    line_by_id.values(), default=0
                ) + rng.randint(1, 30)
            hunks = [{"start": start, "removed": 0, "added": added}] * 2 + [
                None,
                {"start": 1},
            ]
            file_diff = {"old_path": old_path, "new_path": path, "hunks": hunks}
            diffs += [
                {"repository": "app", "run_date": get_week_start(run + 1)} | file_diff
            ] * 2
    return ground_truth, diffs


@pytest.mark.parametrize(("with_diffs", "bar"), [(False, 0.9), (True, 0.98)])
def test_precision_and_recall_under_mixed_edits(with_diffs, bar):
    ground_truth, diffs = generate_edited_project(random.Random(9))
    rows = [
        code_finding(
            location, run_date=run_date, description=f"message {finding_id % 3}"
        )
        for (location, run_date), finding_id in ground_truth.items()
    ]
    tracked_df = track_moves(
        table("findings", *rows), table("code_diffs", *diffs) if with_diffs else None
    )
    predicted = {
        (row.location, row.first_run + timedelta(weeks=run)): row.track_id
        for row in tracked_df.collect()
        for run in range(row.n_runs)
    }

    def extract_moves(finding_ids: dict) -> set:
        locations = {
            (finding_id, run_date): location
            for (location, run_date), finding_id in finding_ids.items()
        }
        transitions = [
            (run_date, source, locations.get((finding_id, run_date + timedelta(7))))
            for (finding_id, run_date), source in locations.items()
        ]
        return {
            (run_date, source, target)
            for run_date, source, target in transitions
            if target not in (None, source)
        }

    true_positives = len(extract_moves(predicted) & extract_moves(ground_truth))
    assert predicted.keys() == ground_truth.keys()
    assert (
        min(
            true_positives / len(extract_moves(predicted)),
            true_positives / len(extract_moves(ground_truth)),
        )
        >= bar
    )


def test_tracks_use_bigint_vertex_ids_and_derive_track_id_from_first_occurrence(
    monkeypatch,
):
    edge_dtypes = set()

    def spy_connected_components(edges):
        edge_dtypes.update(dtype for _, dtype in edges.dtypes)
        return connected_components(edges)

    monkeypatch.setattr(
        "scanlake.history.moves.connected_components", spy_connected_components
    )
    rows = [
        code_finding(f"a:{9 - run}", run_date=get_week_start(run), description=None)
        for run in range(3)
    ]
    tracked_df = track_moves(table("findings", *rows))
    first_occurrence = {
        "first_run": "2026-01-05",
        "repository": "app",
        "vulnerability_id": "py/rule",
    }
    key_json = json.dumps(
        first_occurrence | {"location": "a:9", "edition": 0}, separators=(",", ":")
    )
    assert collect_multiset(tracked_df, "track_id") == {
        md5(key_json.encode()).hexdigest(): 3
    }
    assert edge_dtypes == {"bigint"}
