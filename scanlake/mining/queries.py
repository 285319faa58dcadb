"""Mining jobs over a data folder. Any output is written to a new folder on shared storage."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.times import timestamp_ntz_literal
from scanlake.mining import archive, ingest, planning
from scanlake.mining.full_run import capture_scan_and_mine
from scanlake.mining.job import MiningOptions, mine
from scanlake.operators.frames import union_by_name
from scanlake.plans.lineage import new_scratch_path
from scanlake.plans.parallel import run_concurrently
from scanlake.schemas import CODE_TOOL, DEPENDENCY_TOOL
from scanlake.sources.lake import Lake


def mine_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full mining job and return the severity-ordered findings it wrote."""
    return mine(Lake(spark, data_dir), new_scratch_path(spark, "mining")).findings.drop(
        "run_date"
    )


def capture_scan_mine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save captured SBOMs, scan those without a report, and return all written findings."""
    run = capture_scan_and_mine(
        Lake(spark, data_dir), new_scratch_path(spark, "full-run")
    )
    return run.findings.drop("run_date")


def capture_scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return every step with its status and output path."""
    run = capture_scan_and_mine(
        Lake(spark, data_dir), new_scratch_path(spark, "full-run")
    )
    return run.step_results.select(
        "repo_name", "step_name", "call_id", "status", "output_path", "error_message"
    )


def mine_selected(
    spark: SparkSession, data_dir: str, only_repo: str = "velmora-mono"
) -> DataFrame:
    """Count the findings of a single-repository run and of one run with each scanner skipped."""
    options_by_mode = {
        "only_repo": MiningOptions(only_repo=only_repo),
        "skip_codeql": MiningOptions(skip=[CODE_TOOL]),
        "skip_grype": MiningOptions(skip=[DEPENDENCY_TOOL]),
    }
    output = new_scratch_path(spark, "mining")

    def run_mode(mode: str) -> DataFrame:
        run = mine(Lake(spark, data_dir), f"{output}/{mode}", options_by_mode[mode])
        return run.findings.withColumn("mode", F.lit(mode))

    return (
        union_by_name(
            *run_concurrently(
                spark, [partial(run_mode, mode) for mode in options_by_mode]
            )
        )
        .groupBy("mode", "repository", "source_tool", "severity")
        .agg(F.count("*").alias("n_findings"))
    )


def mine_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2026, 3, 31)
) -> DataFrame:
    """Ingest files written before ``stopped_at``, resume twice, and return the processed files."""
    lake = Lake(spark, data_dir)
    logs = lake.sarif_logs
    reports = lake.grype_reports
    store = ingest.open_ingest_store(spark, new_scratch_path(spark, "ingest"))
    is_before_cutoff = F.col("written_at") < timestamp_ntz_literal(stopped_at)
    ingest.ingest_new_files(
        logs.where(is_before_cutoff), reports.where(is_before_cutoff), store
    )
    for attempt in (2, 3):
        ingest.ingest_new_files(logs, reports, store, attempt)
    return store.read("files")


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw tool output and return the checksums of the stored data."""
    lake = Lake(spark, data_dir)
    store = archive.open_archive_store(spark, new_scratch_path(spark, "archive"))
    outputs = archive.collect_raw_outputs(
        lake.sarif_logs, lake.grype_reports, lake.tool_calls
    )
    archive.archive_outputs(outputs, store)
    return archive.compute_checksums(store)


def manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifest and flag repositories with missing or conflicting URLs."""
    return planning.load_manifest(
        Lake(spark, data_dir).repos, new_scratch_path(spark, "manifest")
    )


def classify_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis language, build command and query suite of each cloned repository."""
    return planning.classify_repositories(Lake(spark, data_dir).repo_files)


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scanner output coverage per repository, including those not in the manifest."""
    return planning.compute_scan_coverage(Lake(spark, data_dir))


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending stages of each manifest repository, as in a dry run."""
    return planning.find_pending_stages(Lake(spark, data_dir))
