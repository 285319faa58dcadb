"""Test streaming jobs across restarts with late, duplicate and out-of-order input."""

from __future__ import annotations

import json
import os
import random
import shutil
import time
import uuid
from datetime import timedelta

import pytest

from scanlake.catalog import load_expected_sql
from scanlake.schemas import INPUT_SCHEMAS
from scanlake.sources.lake import Lake
from scanlake.sources.streams import stream_folder, read_table_stream
from scanlake.streaming import activity, findings, scans
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    NOON,
    artifact,
    collect_multiset,
    bill,
    collect_by_key,
    call,
    finding,
    revision,
    run_duckdb_sql,
    table,
    write_lake,
    write_rows,
)

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a helper that writes input rows, runs a job until caught up and returns its store."""

    def run_job(job, output_dir=out, **inputs):
        for name, rows in inputs.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                write_rows(tmp_path / name / f"{uuid.uuid4()}.parquet", name, rows)
        streams = [
            read_table_stream(spark, str(tmp_path / name), INPUT_SCHEMAS[name])
            for name in inputs
        ]
        job.start(output_dir, *streams).awaitTermination()
        return job.store(spark, output_dir)

    return run_job


def test_raw_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path, out):
    def run_ingest():
        streams = [
            stream_folder(
                spark, str(landing_dir), f".{extension}", f"{out}/_seen/{extension}"
            )
            for extension in ("sarif", "json")
        ]
        job.start(out, *streams).awaitTermination()
        return job.store(spark, out).next_batch_id()

    job = scans.scan_ingest()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "_died.sarif").touch()
    (landing_dir / ".github.sarif").write_text(
        json.dumps({"runs": [{"results": [{}, {}]}]})
    )
    # Synthetic example of a truncated report.
    (landing_dir / "cut.json").write_text('{"matches": [')
    assert run_ingest() == 1
    (landing_dir / "old.json").write_text(json.dumps({"matches": [{}]}))
    os.utime(landing_dir / "old.json", (86_400, 86_400))
    assert [run_ingest(), run_ingest()] == [2, 2]

    store = job.store(spark, out)
    assert collect_multiset(store.read("findings"), "repository") == {
        ".github": 2,
        "old": 1,
    }
    assert collect_multiset(store.read("quarantine"), "file_name", "reason") == {
        ("cut.json", "invalid_json"): 1,
        ("_died.sarif", "empty"): 1,
    }


def test_running_job_discovers_files_in_new_partition_directories(spark, tmp_path, out):
    def write_sbom_and_wait(name):
        partition_dir = tmp_path / "sboms" / f"team={name}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "draft").write_text('{"artifacts": []}')
        (partition_dir / "draft").rename(partition_dir / f"{name}.json")
        deadline = time.monotonic() + 40
        while f"{name}.json" not in collect_multiset(
            job.store(spark, out).read("pairs"), "file_name"
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.5)

    job = scans.scan_lag()
    lake = Lake(spark, str(tmp_path))
    streams = [lake.stream(name, out) for name in ("sboms", "grype_reports")]
    query = job.start(out, *streams, every="1 second")
    try:
        write_sbom_and_wait("a")
        write_sbom_and_wait("b")
    finally:
        query.stop()
    assert collect_multiset(spark.read.parquet(f"{out}/_seen/sboms"), "file_name") == {
        "a.json": 1,
        "b.json": 1,
    }


def test_batch_replay_after_crash_is_idempotent(deliver, tmp_path, out):
    job = findings.severity_counts()
    deliver(job, findings=[finding(), finding(received_at=NOON + DAY + MINUTE)])
    # Simulate a crash between the store's commit and Spark's checkpoint commit.
    crashed_dir = str(tmp_path / "crashed")
    shutil.copytree(out, crashed_dir, ignore=shutil.ignore_patterns("commits"))
    store = deliver(
        job, crashed_dir, findings=[finding(severity="High", received_at=NOON + DAY)]
    )
    assert collect_multiset(store.read("counts")) == {(NOON.date(), "high", 2, 1): 1}


def test_deduplicates_across_restarts(deliver):
    job = findings.unique_detections()
    late_finding = finding(location="overdue", received_at=NOON + 8 * DAY)
    deliver(
        job,
        findings=[
            finding(),
            finding(),
            finding(detected_at=NOON + 90 * DAY),
            late_finding,
        ],
    )
    store = deliver(
        job, findings=[finding(received_at=NOON + 7 * DAY), finding(package_name="")]
    )
    assert collect_multiset(
        store.read("detections"), "package_name", "detected_at"
    ) == {
        (None, NOON): 1,
        ("", NOON): 1,
        (None, NOON + 90 * DAY): 1,
    }
    assert collect_multiset(store.read("late"), "location") == {"overdue": 1}


def test_daily_counts_include_duplicate_late_and_early_rows(deliver):
    job = findings.daily_detections()
    deliver(job, findings=[finding(location="a"), finding(detected_at=NOON + 90 * DAY)])
    at_lateness_limit = [
        finding(received_at=NOON + 7 * DAY, location=location) for location in "abb"
    ]
    late_or_early = [finding(received_at=NOON + days * DAY) for days in (8, 8, -2)]
    counts_df = deliver(job, findings=at_lateness_limit + late_or_early).read("counts")
    assert collect_by_key(
        counts_df, "day", "n_detections", "n_copies", "n_late", "n_early"
    ) == {
        NOON.date(): (2, 2, 2, 1),
        (NOON + 90 * DAY).date(): (1, 0, 0, 0),
    }


def test_late_row_updates_alert_without_raising_duplicate(deliver):
    job = findings.first_alerts()
    deliver(job, findings=[finding(), finding(repository="calm", severity="low")])
    store = deliver(
        job, findings=[finding(severity="Critical", detected_at=NOON - DAY)]
    )
    columns = ("first_detected_at", "severity")
    assert collect_multiset(store.read("alerts"), *columns) == {
        (NOON - DAY, "critical"): 1
    }
    assert collect_multiset(store.read("raised"), *columns) == {(NOON, "high"): 1}


def test_advisory_revisions_insert_update_and_delete_alerts(deliver):
    def apply_revision(constraint, days, **overrides):
        advisory = revision(constraint, modified_at=NOON + days * DAY, **overrides)
        return collect_by_key(
            deliver(job, advisories=[advisory]).read("alerts"), "repository", "severity"
        )

    sboms_df = table(
        "sboms",
        bill("old", [artifact("lib", "1")]),
        bill("new", [artifact("lib", "2")]),
    )
    job = scans.advisory_alerts(sboms_df)
    assert apply_revision("<3", 1) == {"old": "high", "new": "high"}
    assert apply_revision("<2", 2, severity="Low") == {"old": "low"}
    assert apply_revision("<9", 0) == {"old": "low"}
    assert apply_revision("<2", 3, withdrawn=True) == {}


def test_late_tool_call_merges_two_sessions(deliver):
    job = activity.scan_sessions()
    first_call = call(exit_code=1)
    last_call = call(started_at=NOON + 60 * MINUTE)
    assert (
        deliver(job, tool_calls=[first_call, last_call]).read("sessions").count() == 2
    )
    store = deliver(job, tool_calls=[call(started_at=NOON + 30 * MINUTE), first_call])
    assert collect_multiset(store.read("sessions")) == {
        ("app", NOON, NOON + 60 * MINUTE, 3, 1): 1
    }


@pytest.mark.parametrize(
    ("query", "job", "result", "inputs"),
    [
        ("stream_run_progress", activity.run_progress, "progress", ["step_results"]),
        ("stream_scan_sessions", activity.scan_sessions, "sessions", ["tool_calls"]),
        ("stream_scan_lag", scans.scan_lag, "pairs", ["sboms", "grype_reports"]),
        (
            "stream_dedup_findings",
            findings.unique_detections,
            "detections",
            ["findings"],
        ),
        ("stream_daily_detections", findings.daily_detections, "counts", ["findings"]),
    ],
)
def test_result_is_independent_of_arrival_order(
    deliver, tmp_path, query, job, result, inputs
):
    tables = generate_edge_case_tables(seed=3)
    for rows in tables.values():
        random.Random(len(rows)).shuffle(rows)
    for batch_index in range(3):
        store = deliver(
            job(), **{name: tables[name][batch_index::3] for name in inputs}
        )
    expected = run_duckdb_sql(
        write_lake(tmp_path / "lake", **tables), load_expected_sql()[query]
    )
    assert collect_multiset(store.read(result)) == {
        tuple(row.values()): 1 for row in expected.to_pylist()
    }
