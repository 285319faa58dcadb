"""Resumable end-to-end pipeline from captured SBOMs to the findings dataset.

The output folder persists across runs. It accumulates the SBOMs recovered from the tool's console
output and the reports generated for them, one file per repository, and each run adds a complete
dataset under ``runs``. Opening the folder as a dataset returns the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.advisories.feed import get_active_advisories
from scanlake.advisories.scan import build_reports, get_unreadable_sboms
from scanlake.datasets.reader import next_run_folder
from scanlake.functions.times import utc_now
from scanlake.inventory.capture import parse_sboms, get_latest_captured_sboms
from scanlake.ledger.calls import get_call_outcomes, find_failed_clones
from scanlake.mining.job import (
    MiningOptions,
    MiningRun,
    select_repositories,
    save_run,
    build_dry_run_result,
)
from scanlake.mining.normalize import broken_files, findings_of, scan_logs, scan_reports
from scanlake.mining.planning import find_pending_stages
from scanlake.mining.steps import (
    SBOM_FOLDER,
    REPORT_FOLDER,
    build_file_steps,
    with_output_paths,
)
from scanlake.operators.frames import union_by_name, union_with_labels
from scanlake.operators.joins import lookup_join, anti_join_by_key
from scanlake.plans.lineage import materialize, materialize_as_table
from scanlake.schemas import SBOM_TOOL, CODE_TOOL, DEPENDENCY_TOOL
from scanlake.sources.documents import read_folder, with_repository, write_documents
from scanlake.sources.lake import Lake

_RECORDED_CALLS = ("clone", "codeql_db", "codeql_analyze")


def capture_scan_and_mine(
    lake: Lake, output: str, options: MiningOptions | None = None
) -> MiningRun:
    """Save missing SBOMs, scan those without a report, and write all findings and the run ledger.

    Captured SBOMs are saved only for *active* repositories: those listed in the manifest whose
    latest clone did not fail. Saved SBOMs and reports are never overwritten. An unreadable SBOM
    produces a failed step and no report, so it is scanned once the file is repaired. A finding's
    ``origin`` is 'log', 'cache' for an existing report, or 'scan' for one generated by this run.

    Raises:
        FileNotFoundError: the manifest or the advisories are missing.
    """
    options = options or MiningOptions()
    started_at = utc_now()
    manifest_repos = select_repositories(lake, options)
    if manifest_repos is None or options.dry_run:
        return build_dry_run_result(_get_remaining_stages(lake, output, options))
    active_repos = materialize(
        manifest_repos.join(
            find_failed_clones(lake.tool_calls), "repository", "left_anti"
        )
    )

    sboms, sbom_steps = _collect_sboms(lake, output, active_repos, options)
    logs = scan_logs(options.files_of(CODE_TOOL, lake.sarif_logs), options.corrections)
    scanned_files = logs.join(active_repos, "repository").withColumn(
        "origin", F.lit("log")
    )
    if DEPENDENCY_TOOL not in options.skip:
        scanned_files = union_by_name(
            scanned_files, _scan_sboms(lake, output, sboms, options)
        )
    scanned_files = materialize_as_table(scanned_files)

    is_log = F.col("source_tool") == CODE_TOOL
    calls = options.calls_of(lake, manifest_repos).where(
        F.col("step_name").isin(*_RECORDED_CALLS)
    )
    files = union_by_name(
        broken_files(scanned_files.where(is_log)), scanned_files.where(~is_log)
    )
    steps = with_output_paths(
        union_by_name(get_call_outcomes(calls), sbom_steps, build_file_steps(files))
    )
    run_folder = next_run_folder(lake.spark, output)
    return save_run(findings_of(scanned_files, "origin"), steps, run_folder, started_at)


def _read_saved_outputs(
    lake: Lake, output: str, folder: str, options: MiningOptions
) -> DataFrame:
    return options.selected(
        with_repository(read_folder(lake.spark, f"{output}/{folder}", ".json"))
    )


def _get_remaining_stages(lake: Lake, output: str, options: MiningOptions) -> DataFrame:
    folders = {SBOM_TOOL: SBOM_FOLDER, DEPENDENCY_TOOL: REPORT_FOLDER}
    saved_outputs = {
        stage: _read_saved_outputs(lake, output, folder, options)
        for stage, folder in folders.items()
    }
    pending = find_pending_stages(lake, options.only_repo, options.skip)
    return pending.join(
        union_with_labels("stage", saved_outputs), ["repository", "stage"], "left_anti"
    )


def _collect_sboms(
    lake: Lake, output: str, active_repos: DataFrame, options: MiningOptions
) -> tuple[DataFrame, DataFrame]:
    """Save captured SBOMs that are missing, and return all SBOMs and the SBOM tool's steps."""
    input_sboms = options.selected(with_repository(lake.checked_sboms))
    saved_sboms = _read_saved_outputs(lake, output, SBOM_FOLDER, options).join(
        input_sboms, "repository", "left_anti"
    )
    calls = options.calls_of(lake, active_repos).where(F.col("step_name") == SBOM_TOOL)
    new_sboms = get_latest_captured_sboms(calls).join(
        union_by_name(input_sboms, saved_sboms), "repository", "left_anti"
    )
    output_sboms = materialize_as_table(
        union_with_labels("status", {"skipped": saved_sboms, "success": new_sboms})
    )
    write_documents(
        output_sboms.where(F.col("status") == "success"), f"{output}/{SBOM_FOLDER}"
    )

    # 'success' and 'skipped' both sort after 'failed', so max(status) prefers them.
    outcomes = union_with_labels(
        "status",
        {
            "skipped": input_sboms.select("repository"),
            "failed": calls.selectExpr("repo_name repository"),
        },
    )
    error_message = F.when(
        F.col("status") == "failed", "No call printed a bill of materials"
    )
    steps = (
        union_by_name(outcomes, output_sboms.select("repository", "status"))
        .where(F.lit(SBOM_TOOL not in options.skip))
        .join(active_repos, "repository")
        .groupBy(F.col("repository").alias("repo_name"))
        .agg(F.max("status").alias("status"))
        .withColumns({"step_name": F.lit(SBOM_TOOL), "error_message": error_message})
    )
    return union_by_name(input_sboms, parse_sboms(output_sboms)), steps


def _scan_sboms(
    lake: Lake, output: str, sboms: DataFrame, options: MiningOptions
) -> DataFrame:
    """Generate missing reports for readable SBOMs, and return the scan results for all SBOMs."""
    input_reports = options.selected(with_repository(lake.grype_reports))
    saved_reports = _read_saved_outputs(lake, output, REPORT_FOLDER, options).join(
        input_reports, "repository", "left_anti"
    )
    saved_reports = materialize_as_table(
        saved_reports.withColumn("written_at", _sbom_timestamp())
    )
    pending_sboms = materialize_as_table(
        anti_join_by_key(
            sboms, union_by_name(input_reports, saved_reports), ["repository"]
        )
    )

    readable_sboms = pending_sboms.where(F.col("defect").isNull())
    scan_targets = readable_sboms.groupBy("repository").agg(
        F.max("written_at").alias("written_at")
    )
    scan_targets = scan_targets.withColumn(
        "file_name", F.concat("repository", F.lit(".json"))
    )
    new_reports = materialize(
        build_reports(
            scan_targets, readable_sboms, get_active_advisories(lake.advisories)
        )
    )
    write_documents(new_reports, f"{output}/{REPORT_FOLDER}")

    cached_results = scan_reports(
        union_by_name(input_reports, saved_reports), options.corrections
    )
    return union_with_labels(
        "origin",
        {
            "cache": lookup_join(
                cached_results, sboms.select("repository").distinct(), ["repository"]
            ),
            "scan": union_by_name(
                scan_reports(new_reports, options.corrections),
                get_unreadable_sboms(pending_sboms),
            ),
        },
    )


def _sbom_timestamp() -> Column:
    """Return the timestamp of a generated report's SBOM, so reruns produce identical findings."""
    source_written_at = F.get_json_object("content", "$.source.written_at").try_cast(
        "timestamp_ntz"
    )
    return F.coalesce(source_written_at, "written_at")
