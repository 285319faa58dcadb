"""Queries that backfill the streaming jobs from a data directory.

Each writes its store to a new directory on shared storage and returns the final table. Some read
their input tables in place; the others replay them in batches, restarting the job between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.plans.lineage import new_scratch_path
from scanlake.sources.lake import Lake
from scanlake.streaming import activity, findings, scans
from scanlake.streaming.runner import run_until_caught_up, backfill


def stream_ingest_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving scanner file into the findings table exactly once."""
    lake = Lake(spark, data_dir)
    path = new_scratch_path(spark, "scan-ingest")
    input_dfs = [lake.sarif_logs, lake.grype_reports]
    return backfill(
        scans.scan_ingest(), path, input_dfs, "written_at", deliveries=3
    ).read("findings")


def stream_scan_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match arriving SBOMs to their reports and flag those not scanned within a day."""
    lake = Lake(spark, data_dir)
    path = new_scratch_path(spark, "scan-lag")
    return run_until_caught_up(
        scans.scan_lag(), path, lake, "sboms", "grype_reports"
    ).read("pairs")


def stream_advisory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the affected repositories as advisories are published, revised or withdrawn."""
    lake = Lake(spark, data_dir)
    path = new_scratch_path(spark, "advisory-alerts")
    job = scans.advisory_alerts(lake.sboms)
    return backfill(job, path, [lake.advisories], "revision_id").read("alerts")


def stream_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per day and severity, with late arrivals counted separately."""
    findings_df = Lake(spark, data_dir).findings.select(
        "severity", "detected_at", "received_at"
    )
    path = new_scratch_path(spark, "severity-counts")
    return backfill(
        findings.severity_counts(), path, [findings_df], "received_at"
    ).read("counts")


def stream_dedup_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered findings into a table with one row per detection."""
    lake = Lake(spark, data_dir)
    path = new_scratch_path(spark, "detections")
    return run_until_caught_up(
        findings.unique_detections(), path, lake, "findings"
    ).read("detections")


def stream_daily_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct detections, duplicates, late rows and early rows per day and severity."""
    lake = Lake(spark, data_dir)
    path = new_scratch_path(spark, "daily-counts")
    return run_until_caught_up(
        findings.daily_detections(), path, lake, "findings"
    ).read("counts")


def stream_first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert exactly once when a critical or high vulnerability first appears in a repository."""
    findings_df = Lake(spark, data_dir).findings.select(
        "repository",
        "vulnerability_id",
        "severity",
        "detected_at",
        "run_date",
        "received_at",
    )
    path = new_scratch_path(spark, "first-alerts")
    return backfill(findings.first_alerts(), path, [findings_df], "received_at").read(
        "alerts"
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each repository's state and latest step per run from the step results."""
    steps_df = Lake(spark, data_dir).step_results.drop("output_path", "error_message")
    path = new_scratch_path(spark, "run-progress")
    return backfill(activity.run_progress(), path, [steps_df], "logged_at").read(
        "progress"
    )


def stream_scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each repository's tool calls into sessions."""
    lake = Lake(spark, data_dir)
    path = new_scratch_path(spark, "scan-sessions")
    return run_until_caught_up(activity.scan_sessions(), path, lake, "tool_calls").read(
        "sessions"
    )
