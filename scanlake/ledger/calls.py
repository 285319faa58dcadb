"""Derive step outcomes from raw external tool calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import lookup, or_default
from scanlake.functions.text import null_if_empty, strip
from scanlake.functions.times import seconds_between
from scanlake.schemas import DEPENDENCY_TOOL

# Scan stages in execution order, and the mapping from tool step to stage.
STAGES = ("clone", "codeql", "syft", "grype")
STEP_STAGES = {"codeql_db": "codeql", "codeql_analyze": "codeql"}

# Per-step timeouts, in seconds.
STEP_TIMEOUT_SECONDS = {"clone": 600, "codeql_db": 1800, "codeql_analyze": 600}
DEFAULT_TIMEOUT_SECONDS = 300
# Maximum characters of stderr stored in the ledger; unlisted steps are not truncated.
MAX_MESSAGE_LENGTHS = {"clone": 500, "codeql_db": 2000, "codeql_analyze": 2000}
# Per-step error message prefixes, each followed by the repository name.
MESSAGE_PREFIXES = {
    "syft": "Failed to generate SBOM for ",
    "grype": "Grype failed for ",
}


def stage_for_step(step_name: Column) -> Column:
    """Return the stage that a step belongs to."""
    return F.coalesce(lookup(step_name, STEP_STAGES), step_name)


def call_failed() -> Column:
    """Return whether a call with no cached output timed out or had a null or nonzero exit code."""
    succeeded = ~F.col("timed_out") & F.col("exit_code").eqNullSafe(0)
    return ~F.col("output_existed") & ~succeeded


def call_duration_seconds() -> Column:
    """Return the call duration in fractional seconds, or null if it never finished."""
    return seconds_between(F.col("started_at"), F.col("finished_at")).cast("double")


def latest_call_value(value: Column) -> Column:
    """Aggregate to the ``value`` of the group's latest call by start time, breaking ties by ID."""
    return F.max_by(value, F.struct("started_at", "call_id"))


def get_call_outcomes(calls: DataFrame) -> DataFrame:
    """Return each call's ``status`` and ``error_message``, deduplicating redelivered calls."""
    outcomes = calls.select(
        "call_id", "repo_name", "step_name", _outcome().alias("outcome")
    )
    return outcomes.select("call_id", "repo_name", "step_name", "outcome.*").distinct()


def find_failed_clones(calls: DataFrame) -> DataFrame:
    """Return each ``repository`` whose latest clone attempt failed."""
    return (
        calls.where(F.col("step_name") == "clone")
        .groupBy(F.col("repo_name").alias("repository"))
        .agg(latest_call_value(call_failed()).alias("failed"))
        .where("failed")
        .select("repository")
    )


def _outcome() -> Column:
    # The dependency step re-reads its cached report, so a cache hit is a success, not a skip.
    is_skipped = F.col("output_existed") & (F.col("step_name") != DEPENDENCY_TOOL)
    status = (
        F.when(call_failed(), "failed").when(is_skipped, "skipped").otherwise("success")
    )
    message = F.when(F.col("timed_out"), _timeout_message()).otherwise(_error_message())
    return F.struct(
        status.alias("status"), F.when(call_failed(), message).alias("error_message")
    )


def _timeout_message() -> Column:
    step = F.col("step_name")
    prefix = F.when(step == "clone", "Clone timed out").otherwise("Timed out")
    timeout_seconds = or_default(
        lookup(step, STEP_TIMEOUT_SECONDS), DEFAULT_TIMEOUT_SECONDS
    )
    return F.format_string("%s after %ds", prefix, timeout_seconds)


def _error_message() -> Column:
    step = F.col("step_name")
    stderr = null_if_empty(strip(F.col("stderr")))
    prefix = F.concat(lookup(step, MESSAGE_PREFIXES), "repo_name", F.lit(": "))
    truncated = F.coalesce(F.left(stderr, lookup(step, MAX_MESSAGE_LENGTHS)), stderr)
    return F.concat(or_default(prefix, ""), truncated)
