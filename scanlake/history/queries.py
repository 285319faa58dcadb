"""History jobs over a data directory. Any output is written to a new shared storage directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.history import episodes, issues, verification
from scanlake.history.moves import track_moves
from scanlake.plans.lineage import new_scratch_path
from scanlake.schemas import CODE_FINDING_TYPE
from scanlake.sinks.tables import write_table
from scanlake.sources.lake import Lake


def dedup_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finding and run, with its row count before deduplication."""
    return issues.deduplicate_findings(Lake(spark, data_dir).findings)


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, persisting and resolved issues between each repository's successful scans."""
    lake = Lake(spark, data_dir)
    return episodes.count_changes(lake.findings, lake.step_results)


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every issue: when it opened, when it closed and whether it reopened."""
    lake = Lake(spark, data_dir)
    history = episodes.build_episodes(lake.findings, lake.step_results)
    return write_table(new_scratch_path(spark, "history"), "episodes", history)


def time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to fix and open backlog age by type and severity."""
    lake = Lake(spark, data_dir)
    history = episodes.build_episodes(lake.findings, lake.step_results)
    return episodes.compute_fix_times(history, lake.step_results)


def fix_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check current SBOMs for whether closed dependency issues are removed, safe or still affected."""
    lake = Lake(spark, data_dir)
    closed_issues = verification.find_closed_issues(lake.findings, lake.step_results)
    return verification.verify_fixes(closed_issues, lake.sboms, lake.advisories)


def track_edited_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track findings in development copies using the diffs between their scans."""
    lake = Lake(spark, data_dir)
    return track_moves(
        lake.code_findings.withColumn("type", F.lit(CODE_FINDING_TYPE)), lake.code_diffs
    )


def track_moved_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track code findings across runs when their line shifts or their file is renamed."""
    return track_moves(Lake(spark, data_dir).findings)
