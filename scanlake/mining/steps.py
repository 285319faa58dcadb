"""Build a mining run's ledger from its tool calls and the parse results of their output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import lookup
from scanlake.ledger.calls import get_call_outcomes, latest_call_value
from scanlake.mining.normalize import steps_of
from scanlake.operators.frames import union_by_name
from scanlake.schemas import CODE_TOOL, LONG, STEP_SCHEMA, build_struct

SBOM_FOLDER = "data/results/sboms"
REPORT_FOLDER = "data/results/vulnerabilities"
# Output path template for each step; %s is the repository name.
OUTPUT_PATHS = {
    "clone": "data/repos/%s",
    "codeql_db": "data/codeql-dbs/%s",
    "codeql_analyze": "data/results/codeql/%s.sarif",
    "codeql": "data/results/codeql/%s.sarif",
    "syft": f"{SBOM_FOLDER}/%s.json",
    "grype": f"{REPORT_FOLDER}/%s.json",
}
LEDGER_SCHEMA = build_struct(STEP_SCHEMA, call_id=LONG)


def with_output_paths(steps: DataFrame) -> DataFrame:
    """Return ledger rows with ``output_path``, which is null for failed steps and skipped clones."""
    step_name = F.col("step_name")
    status = F.col("status")
    has_output = (status != "failed") & ~(
        (status == "skipped") & (step_name == "clone")
    )
    output_path = F.when(
        has_output, F.printf(lookup(step_name, OUTPUT_PATHS), "repo_name")
    )
    return steps.withColumn("output_path", output_path).select(*LEDGER_SCHEMA.names)


def build_file_steps(scanned_files: DataFrame) -> DataFrame:
    """Build one step per repository and scanner, marked failed if any of its files is malformed."""
    return (
        steps_of(scanned_files)
        .groupBy("repo_name", "step_name")
        .agg(F.min("error_message").alias("error_message"))
        .withColumn(
            "status", _status_from_error(F.col("error_message"), F.lit("success"))
        )
    )


def build_run_ledger(calls: DataFrame, scanned_files: DataFrame) -> DataFrame:
    """Build one row per call, including retries, and one per scanned file with no matching call.

    If a file is malformed, the latest call of the step that writes it is marked as failed.
    """
    step_name = F.col("step_name")
    latest_scanner_calls = (
        calls.where(step_name.isin("codeql_analyze", "grype"))
        .withColumn(
            "step_name",
            F.when(step_name == "codeql_analyze", CODE_TOOL).otherwise(step_name),
        )
        .groupBy("repo_name", "step_name")
        .agg(latest_call_value(F.col("call_id")).alias("call_id"))
    )
    file_steps = build_file_steps(scanned_files).join(
        latest_scanner_calls, ["repo_name", "step_name"], "left"
    )
    file_errors = file_steps.select(
        "call_id", F.col("error_message").alias("defect")
    ).dropna()
    call_steps = (
        get_call_outcomes(calls)
        .join(file_errors, "call_id", "left")
        .withColumns(
            {
                "status": _status_from_error(F.col("defect"), F.col("status")),
                "error_message": F.coalesce("error_message", "defect"),
            }
        )
    )
    return with_output_paths(
        union_by_name(call_steps, file_steps.where(F.col("call_id").isNull()))
    )


def _status_from_error(error_message: Column, default_status: Column) -> Column:
    return F.when(error_message.isNotNull(), "failed").otherwise(default_status)
