from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scanlake import Lake, MiningOptions, filesystem, mine
from scanlake.mining import archive, ingest, planning
from tests.builders import (
    NOON,
    collect_multiset,
    bill,
    collect_by_key,
    call,
    document,
    log,
    report,
    table,
    write_lake,
)

ONE_HOUR_LATER = NOON + timedelta(hours=1)
# Synthetic SARIF log, truncated so that it is invalid JSON.
TRUNCATED_SARIF_LOG = document("cut.sarif", '{"runs": [')


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake_dir = write_lake(
        tmp_path_factory.mktemp("lake"),
        repos=[
            {"path": f"clones/{name}"} for name in ("app", "app/", "lost", "cut", "new")
        ],
        tool_calls=[
            call(exit_code=1),
            call(started_at=ONE_HOUR_LATER),
            call(step_name="syft"),
            call(repo_name="lost"),
            call(repo_name="lost", started_at=ONE_HOUR_LATER, timed_out=True),
            call(repo_name="new", step_name="codeql_db", exit_code=None),
        ],
        sarif_logs=[
            log("app", "r2", "r1", "r1"),
            log("lost", "r"),
            log("unlisted", "r"),
            TRUNCATED_SARIF_LOG,
        ],
        sboms=[bill("app"), bill("unlisted")],
        grype_reports=[
            report("app", "A"),
            report("unlisted", "B", severity="Critical"),
            report("no-bill", "C"),
        ],
    )
    return Lake(spark, lake_dir)


def test_run_writes_sorted_findings_step_results_and_summary(lake, out):
    run = mine(lake, out)

    part_files = sorted(Path(out, "findings.parquet").glob("part-*"))
    written_rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert [(row["position"], row["vulnerability_id"]) for row in written_rows] == [
        (1, "B"),
        (2, "A"),
        (3, "r1"),
        (3, "r1"),
        (5, "r2"),
    ]
    failed_df = run.step_results.where("status = 'failed'")
    assert collect_by_key(failed_df, "repo_name", "step_name") == {
        "app": "clone",
        "lost": "clone",
        "cut": "codeql",
        "new": "codeql_db",
    }
    summary = run.summary.first()
    assert (summary.repos_processed, summary.repos_failed) == (1, 4)
    assert (summary.total_vulnerabilities, summary.n_steps) == (
        5,
        run.step_results.count(),
    )
    assert summary.started_at < summary.finished_at


def test_step_results_keep_retries_and_merge_file_status_into_tool_call(
    spark, tmp_path, out
):
    lake_dir = write_lake(
        tmp_path,
        repos=[{"path": "app"}, {"path": "cut"}],
        tool_calls=[
            call(step_name="grype", exit_code=1),
            call(step_name="grype", started_at=ONE_HOUR_LATER),
            call(repo_name="cut", step_name="codeql_analyze"),
        ],
        sarif_logs=[TRUNCATED_SARIF_LOG],
        sboms=[bill("app")],
        grype_reports=[report("app", "A")],
    )
    steps_df = mine(Lake(spark, lake_dir), out).step_results
    assert collect_multiset(
        steps_df, "step_name", "status", "output_path", "error_message"
    ) == {
        ("grype", "failed", None, None): 1,
        ("grype", "success", "data/results/vulnerabilities/app.json", None): 1,
        ("codeql_analyze", "failed", None, "Cannot read 'cut.sarif': invalid_json"): 1,
    }


def test_mines_single_repo_with_skipped_stages(lake, out):
    run = mine(lake, out, MiningOptions(only_repo="app", skip=["codeql", "syft"]))
    assert collect_multiset(run.findings, "vulnerability_id") == {"A": 1}
    assert set(collect_multiset(run.step_results, "repo_name", "step_name")) == {
        ("app", "clone"),
        ("app", "grype"),
    }


def test_skipped_stage_inputs_are_not_read(spark, tmp_path, out):
    lake_dir = write_lake(
        tmp_path, repos=[{"path": "app"}], sarif_logs=[log("app", "r")]
    )
    # Write an invalid Parquet file so that any attempt to read it fails.
    (tmp_path / "grype_reports.parquet").write_text("not a table")
    assert (
        mine(Lake(spark, lake_dir), out, MiningOptions(skip=["grype"])).findings.count()
        == 1
    )


def test_run_without_findings_writes_only_step_results_and_summary(lake, out):
    run = mine(lake, out, MiningOptions(only_repo="cut"))
    assert {path.stem for path in Path(out).iterdir()} == {
        "step_results",
        "run_summary",
    }
    assert collect_multiset(run.summary, "repos_failed", "total_vulnerabilities") == {
        (1, 0): 1
    }


def test_unknown_repo_logs_warning_and_writes_nothing(lake, out, caplog):
    run = mine(lake, out, MiningOptions(only_repo="unlisted"))
    assert "'unlisted'" in caplog.text
    assert run.findings.isEmpty()
    assert not Path(out).exists()


def test_dry_run_lists_pending_stages_and_writes_nothing(lake, out):
    run = mine(lake, out, MiningOptions(dry_run=True, skip=["syft", "grype"]))
    assert set(collect_multiset(run.pending)) == {
        ("lost", "clone", 1),
        ("cut", "clone", 0),
        ("new", "clone", 0),
        ("new", "codeql", 1),
    }
    assert not Path(out).exists()


def test_pending_stages_can_be_filtered_by_repo(lake):
    stages = collect_multiset(
        planning.find_pending_stages(lake, only_repo="cut"), "stage"
    )
    assert set(stages) == {"clone", "syft", "grype"}


def test_run_rejects_non_empty_output_directory(lake, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        mine(lake, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_mining_requires_manifest(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="manifest"):
        mine(Lake(spark, str(tmp_path)), out)


def test_only_scanner_stages_can_be_skipped():
    with pytest.raises(ValueError, match="clone"):
        MiningOptions(skip=["clone"])


def test_manifest_entries_without_name_are_quarantined(spark, out):
    entries_df = table(
        "repos", {"path": "a", "url": " "}, {"path": "//", "url": "u"}, {"url": "v"}
    )
    assert collect_multiset(planning.load_manifest(entries_df, out)) == {
        ("a", None, 1, 0, "no_url"): 1
    }
    assert set(
        collect_multiset(spark.read.parquet(f"{out}/nameless_entries.parquet"), "url")
    ) == {"u", "v"}


def test_ingest_recovers_from_failure_before_commit(spark, out, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    def run_ingest(logs, reports):
        store = ingest.open_ingest_store(spark, out)
        return ingest.ingest_new_files(
            table("sarif_logs", *logs), table("grype_reports", *reports), store
        )

    logs = [log("app", "r", "r"), TRUNCATED_SARIF_LOG]
    reports = [report("app", "A")]
    assert run_ingest(logs, []) == 2
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_marker", fail_commit)
        run_ingest(logs, reports)
    assert [run_ingest(logs, reports), run_ingest(logs, reports)] == [1, 0]

    store = ingest.open_ingest_store(spark, out)
    assert collect_multiset(store.read("findings"), "vulnerability_id") == {
        "r": 2,
        "A": 1,
    }
    assert collect_by_key(store.read("files"), "file_name", "attempt", "status") == {
        "app.sarif": (1, "success"),
        "cut.sarif": (1, "failed"),
        "app.json": (2, "success"),
    }


def test_archiving_is_idempotent_and_incremental(spark, out):
    store = archive.open_archive_store(spark, out)
    syft_call = call(step_name="syft", stdout="\ufeff ñ\r\n")

    def archive_and_read(*logs):
        calls_df = table("tool_calls", syft_call, syft_call)
        outputs_df = archive.collect_raw_outputs(
            table("sarif_logs", *logs), table("grype_reports"), calls_df
        )
        archive.archive_outputs(outputs_df, store)
        return collect_multiset(store.read("outputs"), "content")

    initial_contents = archive_and_read(document("a.sarif", None))
    assert (
        initial_contents
        == archive_and_read(document("a.sarif", None))
        == {None: 1, syft_call["stdout"]: 1}
    )
    assert archive_and_read(
        document("a.sarif", "{}", ONE_HOUR_LATER)
    ) - initial_contents == {"{}": 1}
