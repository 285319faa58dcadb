from __future__ import annotations

from scanlake.ledger import calls, failures, runs
from tests.builders import (
    collect_multiset,
    collect_by_key,
    call,
    evaluate_column_function,
    finding,
    step,
    table,
    get_week_start,
)


def test_tool_calls_map_to_status_and_error_message():
    cases = [
        (call(output_existed=True, timed_out=True), "skipped", None),
        (call(output_existed=True, step_name="grype"), "success", None),
        (call(timed_out=True), "failed", "Clone timed out after 600s"),
        (
            call(timed_out=True, step_name="codeql_db"),
            "failed",
            "Timed out after 1800s",
        ),
        (call(timed_out=True, step_name="syft"), "failed", "Timed out after 300s"),
        (call(stderr="noise"), "success", None),
        (call(exit_code=None, stderr=" \n"), "failed", None),
        (call(exit_code=1, stderr="\n" + "😀" * 600), "failed", "😀" * 500),
        (
            call(exit_code=1, step_name="grype", stderr="no\n"),
            "failed",
            "Grype failed for app: no",
        ),
    ]
    rows = [row for row, *_ in cases]
    outcomes_df = calls.get_call_outcomes(table("tool_calls", *rows, *rows))
    assert collect_by_key(outcomes_df, "call_id", "status", "error_message") == {
        row["call_id"]: (status, message) for row, status, message in cases
    }


def test_repo_counts_treat_any_failed_step_as_failure_and_ignore_skips():
    steps_df = table(
        "step_results",
        step(repo_name="good"),
        step("failed", repo_name="retried"),
        step(repo_name="retried"),
        step("skipped", repo_name="idle"),
    )
    summaries_df = runs.summarize_runs(
        steps_df, table("findings", finding(run_date=get_week_start(1)))
    )
    count_columns = (
        "repos_processed",
        "repos_failed",
        "n_steps",
        "total_vulnerabilities",
    )
    assert collect_by_key(summaries_df, "run_date", *count_columns) == {
        get_week_start(0): (1, 1, 4, 0),
        get_week_start(1): (0, 0, 0, 1),
    }


def test_error_signature_masks_quoted_strings_and_numbers():
    messages = ["no 'a1' in 'b' at 12\rmore", "it's 7", None]
    assert evaluate_column_function(failures.error_signature, messages) == [
        "no * in * at #",
        "it's #",
        "",
    ]


def test_failure_streak_continues_across_run_without_the_step():
    status_by_week = {
        0: "failed",
        2: "failed",
        3: "skipped",
        4: "failed",
        5: "failed",
        6: "failed",
    }
    steps = [
        step(status, run_date=get_week_start(week))
        for week, status in status_by_week.items()
    ]
    streaks_df = failures.find_failure_streaks(
        table("step_results", *steps, step(run_date=get_week_start(5)))
    )
    assert set(
        collect_multiset(streaks_df, "first_run", "last_run", "n_runs", "ongoing")
    ) == {
        (get_week_start(0), get_week_start(2), 2, False),
        (get_week_start(4), get_week_start(6), 3, True),
    }
