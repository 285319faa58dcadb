"""Analyze the causes of scan failures and detect recurring ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default


def error_signature(message: Column) -> Column:
    """Return the first line of a message, masking quoted names with '*' and numbers with '#'."""
    first_line = F.regexp_extract(or_default(message, ""), r"\A[^\r\n]*", 0)
    return F.regexp_replace(F.regexp_replace(first_line, "'[^']*'", "*"), "[0-9]+", "#")


def count_failures_by_cause(steps: DataFrame) -> DataFrame:
    """Count failures by step and error signature, ignoring duplicate rows."""
    return (
        steps.where(F.col("status") == "failed")
        .distinct()
        .groupBy(
            "step_name", error_signature(F.col("error_message")).alias("signature")
        )
        .agg(
            F.count("*").alias("n_failures"),
            F.count_distinct("repo_name").alias("n_repos"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
    )


def find_failure_streaks(steps: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive failures for each repository and step.

    Runs without the step neither extend nor end a streak. Steps are aggregated to one row per run
    before the window functions are applied.
    """
    step_key = ["repo_name", "step_name"]
    run_window = Window.partitionBy(*step_key).orderBy("run_date")
    return (
        steps.groupBy(*step_key, "run_date")
        .agg(F.bool_or(F.col("status") == "failed").alias("failing"))
        .withColumns(
            {
                "good_runs_so_far": F.count_if(~F.col("failing")).over(run_window),
                "is_last": F.lead("run_date").over(run_window).isNull(),
            }
        )
        .where("failing")
        .groupBy(*step_key, "good_runs_so_far")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.count("*").alias("n_runs"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("n_runs") >= min_runs)
        .drop("good_runs_so_far")
    )
