"""Run-level metrics aggregated from the step ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.operators.frames import union_by_name

STATUSES = ("success", "failed", "skipped")


def repository_state() -> Column:
    """Aggregate a repository's steps in one run to 'failed', 'processed' or 'skipped'.

    Any failure takes precedence over successes, regardless of order.
    """
    status = F.col("status")
    return (
        F.when(F.bool_or(status == "failed"), "failed")
        .when(F.bool_or(status == "success"), "processed")
        .otherwise("skipped")
    )


def get_processed_runs(steps: DataFrame) -> DataFrame:
    """Return each ``repository`` and ``run_date`` whose scan completed successfully."""
    return (
        steps.groupBy(F.col("repo_name").alias("repository"), "run_date")
        .agg(repository_state().alias("state"))
        .where(F.col("state") == "processed")
        .drop("state")
    )


def summarize_runs(
    steps: DataFrame,
    findings: DataFrame,
    run_spans: DataFrame | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Return summary metrics for every run that appears in any of the inputs.

    A run lasts from its first logged step to its last, or longer if ``run_spans`` has an earlier
    ``started_at`` or a later ``finished_at`` for it. If ``findings`` is pre-aggregated, pass the
    name of its count column as ``count_col``.
    """
    per_repository = steps.groupBy("run_date", "repo_name").agg(
        repository_state().alias("state"),
        F.count("*").alias("n_steps"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("finished_at"),
    )
    per_run = findings.groupBy("run_date").agg(
        F.sum(count_col or F.lit(1)).alias("n_findings")
    )
    if run_spans is not None:
        per_run = union_by_name(
            per_run, run_spans.select("run_date", "started_at", "finished_at")
        )
    return (
        union_by_name(per_repository, per_run)
        .groupBy("run_date")
        .agg(
            F.count_if(F.col("state") == "processed").alias("repos_processed"),
            F.count_if(F.col("state") == "failed").alias("repos_failed"),
            or_default(F.sum("n_steps"), 0).alias("n_steps"),
            or_default(F.sum("n_findings"), 0).alias("total_vulnerabilities"),
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
        )
    )


def count_step_outcomes(steps: DataFrame) -> DataFrame:
    """Count outcomes per run and step. Skipped steps count as unsuccessful."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    n_succeeded = F.count_if(F.col("status") == "success")
    return steps.groupBy("run_date", "step_name").agg(
        F.count("*").alias("n_total"),
        *status_counts,
        (F.count("*") - n_succeeded).alias("n_unsuccessful"),
        F.count_distinct("repo_name").alias("n_repos"),
        (n_succeeded / F.count("*")).alias("success_rate"),
    )
