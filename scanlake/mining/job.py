"""The mining job, which builds one severity-ordered dataset from all scanner output."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake import filesystem
from scanlake.datasets.ordering import in_reading_order
from scanlake.functions.times import timestamp_ntz_literal, utc_now
from scanlake.ledger.calls import find_failed_clones, stage_for_step
from scanlake.ledger.runs import summarize_runs
from scanlake.mining.normalize import (
    NO_CORRECTIONS,
    Corrections,
    findings_of,
    scan_files,
)
from scanlake.mining.planning import find_pending_stages
from scanlake.mining.steps import build_run_ledger
from scanlake.operators.frames import empty_frame, union_with_labels
from scanlake.plans.lineage import materialize
from scanlake.plans.parallel import run_concurrently
from scanlake.schemas import (
    ARCHIVED_STEP_SCHEMA,
    SBOM_TOOL,
    CODE_TOOL,
    DATE,
    DEPENDENCY_TOOL,
    DOCUMENT_SCHEMA,
    FINDING_SCHEMA,
    INT,
    LONG,
    RUN_SUMMARY_SCHEMA,
    build_struct,
)
from scanlake.sinks.tables import write_table
from scanlake.sources.documents import with_repository
from scanlake.sources.lake import Lake
from scanlake.sources.manifest import get_distinct_repositories

LOG = logging.getLogger(__name__)

SKIPPABLE_STAGES = (CODE_TOOL, SBOM_TOOL, DEPENDENCY_TOOL)
MINED_FINDING_SCHEMA = build_struct(
    FINDING_SCHEMA, severity_rank=INT, position=LONG, run_date=DATE
)


@dataclass(frozen=True)
class MiningOptions:
    """Configuration for a mining run.

    Attributes:
        only_repo: restrict the run to this repository, which must be listed in the manifest.
        skip: stages to skip; their files are not read and their steps are not recorded.
        dry_run: only list the pending stages, without parsing or writing anything.
        corrections: corrections to apply when parsing scanner output.
    """

    only_repo: str | None = None
    skip: Collection[str] = ()
    dry_run: bool = False
    corrections: Corrections = NO_CORRECTIONS

    def __post_init__(self) -> None:
        if unknown_stages := sorted(set(self.skip) - set(SKIPPABLE_STAGES)):
            raise ValueError(
                f"Cannot skip {unknown_stages}; the stages to skip are {SKIPPABLE_STAGES}"
            )

    def selected(self, df: DataFrame, name_column: str = "repository") -> DataFrame:
        """Filter ``df`` to the repositories selected for this run."""
        return (
            df
            if self.only_repo is None
            else df.where(F.col(name_column) == self.only_repo)
        )

    def files_of(self, tool: str, documents: DataFrame) -> DataFrame:
        """Return a scanner's files for the selected repositories, or no rows if it is skipped."""
        if tool in self.skip:
            return empty_frame(documents.sparkSession, DOCUMENT_SCHEMA)
        return self.selected(with_repository(documents))

    def calls_of(self, lake: Lake, repositories: DataFrame) -> DataFrame:
        """Return the tool calls for ``repositories``, excluding skipped stages."""
        calls = lake.tool_calls.where(
            ~stage_for_step(F.col("step_name")).isin(list(self.skip))
        )
        repo_names = repositories.withColumnRenamed("repository", "repo_name")
        return self.selected(calls, "repo_name").join(
            repo_names, "repo_name", "left_semi"
        )


@dataclass(frozen=True)
class MiningRun:
    """The tables written by a run. In a dry run they are empty and ``pending`` lists the work."""

    findings: DataFrame
    step_results: DataFrame
    summary: DataFrame
    pending: DataFrame | None = None


def mine(lake: Lake, output: str, options: MiningOptions | None = None) -> MiningRun:
    """Write ``findings``, ``step_results`` and ``run_summary`` to the new folder ``output``.

    A malformed scanner file is recorded as a failed step and only its own findings are lost. A run
    without findings writes no findings table. The summary is written last as a completion marker.

    Raises:
        FileNotFoundError: the manifest is missing.
        FileExistsError: ``output`` is not empty.
    """
    options = options or MiningOptions()
    started_at = utc_now()
    manifest_repos = select_repositories(lake, options)
    if manifest_repos is None or options.dry_run:
        return build_dry_run_result(
            find_pending_stages(lake, options.only_repo, options.skip)
        )
    if filesystem.list_names(lake.spark, output):
        raise FileExistsError(
            f"Each run needs an output of its own, but {output} is not empty"
        )

    scanned_files = materialize(_scan_eligible_files(lake, manifest_repos, options))
    steps = build_run_ledger(options.calls_of(lake, manifest_repos), scanned_files)
    return save_run(findings_of(scanned_files), steps, output, started_at)


def select_repositories(lake: Lake, options: MiningOptions) -> DataFrame | None:
    """Return the manifest repositories to process, or None if ``only_repo`` is not listed."""
    manifest_repos = options.selected(get_distinct_repositories(lake.repos))
    if options.only_repo is not None and manifest_repos.isEmpty():
        LOG.warning("The manifest does not name the repository %r", options.only_repo)
        return None
    return manifest_repos


def build_dry_run_result(pending: DataFrame) -> MiningRun:
    """Build a result with empty tables and the ``pending`` work."""
    schemas = (MINED_FINDING_SCHEMA, ARCHIVED_STEP_SCHEMA, RUN_SUMMARY_SCHEMA)
    return MiningRun(
        *[empty_frame(pending.sparkSession, schema) for schema in schemas], pending
    )


def save_run(
    findings: DataFrame, steps: DataFrame, output: str, started_at: datetime
) -> MiningRun:
    """Write a run's severity-ordered findings and its ledger, followed by the run summary."""
    spark = findings.sparkSession
    run_date = F.lit(started_at.date())

    def write_findings() -> DataFrame:
        sorted_findings = in_reading_order(findings.withColumn("run_date", run_date))
        sorted_findings = sorted_findings.select(
            *dict.fromkeys([*MINED_FINDING_SCHEMA.names, *findings.columns])
        )
        if findings.isEmpty():
            LOG.warning("No findings, so no findings table is written to %s", output)
            return empty_frame(spark, sorted_findings.schema)
        return write_table(output, "findings", sorted_findings)

    timestamped_steps = steps.withColumns(
        {"run_date": run_date, "logged_at": timestamp_ntz_literal(utc_now())}
    )
    written_findings, written_steps = run_concurrently(
        spark,
        [
            write_findings,
            lambda: write_table(output, "step_results", timestamped_steps),
        ],
    )
    run_times = spark.range(1, numPartitions=1).withColumns(
        {
            "run_date": run_date,
            "started_at": timestamp_ntz_literal(started_at),
            "finished_at": timestamp_ntz_literal(utc_now()),
        }
    )
    summary = summarize_runs(written_steps, written_findings, run_times)
    return MiningRun(
        written_findings, written_steps, write_table(output, "run_summary", summary)
    )


def _scan_eligible_files(
    lake: Lake, manifest_repos: DataFrame, options: MiningOptions
) -> DataFrame:
    """Parse the logs of manifest repositories with no failed clone, and reports that have an SBOM.

    Nearly all files are eligible, so they are parsed first and the join shuffles their findings
    rather than their much larger raw text.
    """
    logs = options.files_of(CODE_TOOL, lake.sarif_logs)
    reports = options.files_of(DEPENDENCY_TOOL, lake.grype_reports)
    cloned_repos = manifest_repos.join(
        find_failed_clones(lake.tool_calls), "repository", "left_anti"
    )
    repos_with_sbom = with_repository(lake.sboms).select("repository").distinct()
    eligible_keys = union_with_labels(
        "source_tool", {CODE_TOOL: cloned_repos, DEPENDENCY_TOOL: repos_with_sbom}
    )
    return scan_files(logs, reports, options.corrections).join(
        eligible_keys, eligible_keys.columns
    )
