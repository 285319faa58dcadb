"""Ledger queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.ledger.calls import get_call_outcomes
from scanlake.ledger.failures import find_failure_streaks, count_failures_by_cause
from scanlake.ledger.runs import summarize_runs, count_step_outcomes
from scanlake.plans.lineage import new_scratch_path
from scanlake.sinks.tables import write_table
from scanlake.sources.lake import Lake


def step_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status and error message of every tool call to the step ledger table."""
    outcomes = get_call_outcomes(Lake(spark, data_dir).tool_calls)
    return write_table(new_scratch_path(spark, "ledger"), "step_ledger", outcomes)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary metrics for every run."""
    lake = Lake(spark, data_dir)
    summaries = summarize_runs(lake.step_results, lake.findings)
    return write_table(new_scratch_path(spark, "ledger"), "run_summary", summaries)


def step_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and skips per run and step."""
    return count_step_outcomes(Lake(spark, data_dir).step_results)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed steps by error signature."""
    return count_failures_by_cause(Lake(spark, data_dir).step_results)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scan coverage gaps: steps that failed for a repository in consecutive runs."""
    return find_failure_streaks(Lake(spark, data_dir).step_results)
