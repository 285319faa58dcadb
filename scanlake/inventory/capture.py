"""Recover SBOMs from the SBOM tool's noisy console output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.expressions import eval_once, null_string, or_default
from scanlake.functions.strict_json import is_json
from scanlake.functions.text import is_blank, strip
from scanlake.ledger.calls import latest_call_value
from scanlake.operators.frames import union_by_name, with_column_evaluated_once
from scanlake.plans.lineage import materialize
from scanlake.plans.parallel import run_concurrently
from scanlake.schemas import ARTIFACT_SCHEMA, SBOM_TOOL, DOCUMENT_SCHEMA
from scanlake.sinks.tables import write_tables
from scanlake.sources.bills import explode_sbom_artifacts, parse_bills
from scanlake.sources.documents import with_repository

# Stripped before parsing: ANSI escape sequences, such as colour codes, and the byte-order mark.
_ANSI_ESCAPE_PATTERN = r"\x1B\[[0-9;?]*[ -/]*[@-~]"
_BYTE_ORDER_MARK = "\ufeff"
# Fallbacks when the full text is not valid JSON: match the first opening to last closing bracket.
_JSON_EXTRACT_PATTERNS = {
    "object": r"(?s)\A[^{]*+(\{.*\})",
    "array": r"(?s)\A[^\[]*+(\[.*\])",
}


def recover_json(output: Column) -> Column:
    """Extract JSON from console output as a struct of ``method`` and ``text``, or null if absent."""

    def try_candidate(method: str, candidate: Column) -> Column:
        def wrap_if_valid(text: Column) -> Column:
            result = F.struct(F.lit(method).alias("method"), text.alias("text"))
            return F.when(is_json(text), result)

        return eval_once(candidate, wrap_if_valid)

    def find_json(text: Column) -> Column:
        fallbacks = [
            try_candidate(name, F.regexp_extract(text, pattern, 1))
            for name, pattern in _JSON_EXTRACT_PATTERNS.items()
        ]
        return F.coalesce(try_candidate("whole", text), *fallbacks)

    cleaned = F.replace(
        F.regexp_replace(output, _ANSI_ESCAPE_PATTERN, ""), F.lit(_BYTE_ORDER_MARK)
    )
    return eval_once(strip(cleaned), find_json)


def captures(calls: DataFrame) -> DataFrame:
    """Parse the stdout of each SBOM tool call that exited with code 0.

    Each row has either the recovered ``document`` or a failure ``reason`` and the raw text.
    """
    successful_calls = calls.where(
        (F.col("step_name") == SBOM_TOOL) & (F.col("exit_code") == 0)
    )
    stdout = F.col("stdout")
    is_failure = F.col("recovered").isNull()
    reason = F.when(is_blank(stdout), "empty").otherwise("invalid")
    recovered = with_column_evaluated_once(
        successful_calls, "recovered", recover_json(stdout)
    ).select(
        "call_id",
        "repo_name",
        "started_at",
        F.when(is_failure, "failed").otherwise("success").alias("status"),
        "recovered.method",
        F.col("recovered.text").alias("document"),
        F.when(is_failure, reason).alias("reason"),
        F.when(is_failure, stdout).alias("raw_text"),
    )
    n_artifacts = F.array_size(_extract_artifacts_json(F.col("document"))).cast(
        "bigint"
    )
    return with_column_evaluated_once(recovered, "n_artifacts", n_artifacts)


def save_captures(calls: DataFrame, output: str) -> DataFrame:
    """Write the recovered documents and failures, and return one summary row per call.

    Each repository's latest document is written to ``bills`` as UTF-8 JSON Lines, for
    :func:`read_captured_sboms`. Calls with no valid JSON are written to ``failed_captures`` with
    their raw text, and to ``step_results``.
    """
    captured = materialize(captures(calls))
    is_success = F.col("status") == "success"
    json_lines = _to_json_lines(_get_latest_documents(captured.where(is_success)))
    failures = captured.where(~is_success).select(
        "call_id", "repo_name", "reason", "raw_text"
    )
    tables = {
        "failed_captures": failures.distinct(),
        "step_results": _build_failed_steps(failures),
    }
    writes = [
        lambda: json_lines.write.text(f"{output}/bills"),
        lambda: write_tables(output, **tables),
    ]
    run_concurrently(calls.sparkSession, writes)

    n_chars = F.length("document").cast("bigint").alias("n_chars")
    return captured.select(
        "call_id", "repo_name", "status", "method", "reason", n_chars, "n_artifacts"
    ).distinct()


def read_captured_sboms(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents written by :func:`save_captures` as rows of the ``sboms`` table."""
    return parse_bills(spark.read.json(f"{output}/bills", DOCUMENT_SCHEMA))


def get_latest_captured_sboms(calls: DataFrame) -> DataFrame:
    """Return the latest recovered document per ``repository``, with its call's start time."""
    return _get_latest_documents(
        captures(calls).where(F.col("status") == "success")
    ).select(
        F.col("repo_name").alias("repository"),
        F.concat("repo_name", F.lit(".json")).alias("file_name"),
        "written_at",
        F.col("document").alias("content"),
    )


def parse_sboms(documents: DataFrame) -> DataFrame:
    """Parse the ``artifacts`` of captured SBOMs permissively, or set ``defect`` if there is no list."""
    content = F.col("content")
    artifacts_json = F.when(is_json(content), _extract_artifacts_json(content))
    return with_column_evaluated_once(documents, "texts", artifacts_json).select(
        "repository",
        "file_name",
        "written_at",
        F.transform("texts", lambda text: F.from_json(text, ARTIFACT_SCHEMA)).alias(
            "artifacts"
        ),
        F.when(F.col("texts").isNull(), "no_artifacts_list").alias("defect"),
    )


def diff_against_saved_sboms(calls: DataFrame, sboms: DataFrame) -> DataFrame:
    """Find packages whose versions differ between a repository's saved and latest captured SBOM."""
    latest_captures = materialize(
        _get_latest_documents(captures(calls).where(F.col("n_artifacts").isNotNull()))
    ).withColumnRenamed("repo_name", "repository")
    new_packages = (
        latest_captures.select(
            "repository",
            F.explode(_extract_artifacts_json(F.col("document"))).alias("text"),
        )
        .withColumn(
            "artifact", F.from_json("text", "type string, name string, version string")
        )
        .select("repository", "artifact.*", F.lit(True).alias("is_new"))
    )
    old_packages = explode_sbom_artifacts(
        with_repository(sboms).join(latest_captures, "repository", "left_semi"),
        "type",
        "name",
        "version",
    ).withColumn("is_new", F.lit(False))

    def collect_versions(condition: Column) -> Column:
        return F.sort_array(
            F.collect_set(F.when(condition, or_default(F.col("version"), "")))
        )

    change_type = (
        F.when(F.array_size("old_versions") == 0, "added")
        .when(F.array_size("new_versions") == 0, "removed")
        .otherwise("changed")
    )
    return (
        union_by_name(new_packages, old_packages)
        .dropna(subset=["type", "name"])
        .withColumnsRenamed({"type": "ecosystem", "name": "package_name"})
        .groupBy("repository", "ecosystem", "package_name")
        .agg(
            collect_versions(~F.col("is_new")).alias("old_versions"),
            collect_versions(F.col("is_new")).alias("new_versions"),
        )
        .where(F.col("old_versions") != F.col("new_versions"))
        .withColumn("change", change_type)
        .select(
            "repository",
            "ecosystem",
            "package_name",
            "change",
            "old_versions",
            "new_versions",
        )
    )


def _extract_artifacts_json(document: Column) -> Column:
    """Return the elements of the ``artifacts`` array as JSON strings, or null if there is no array."""
    return F.from_json(document, "artifacts array<string>")["artifacts"]


def _get_latest_documents(captured: DataFrame) -> DataFrame:
    return captured.groupBy("repo_name").agg(
        latest_call_value(F.col("document")).alias("document"),
        F.max("started_at").alias("written_at"),
    )


def _to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document as ``{"file_name": ..., "written_at": ..., "content": DOCUMENT}``."""
    header = F.struct(
        F.concat("repo_name", F.lit(".json")).alias("file_name"), "written_at"
    )
    prefix = F.regexp_replace(F.to_json(header), r"\}\z", ',"content":')
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
    return documents.select(
        F.concat(prefix, F.translate("document", "\r\n", "  "), F.lit("}"))
    )


def _build_failed_steps(failures: DataFrame) -> DataFrame:
    return (
        failures.drop("raw_text")
        .distinct()
        .select(
            "repo_name",
            F.lit(SBOM_TOOL).alias("step_name"),
            F.lit("failed").alias("status"),
            null_string().alias("output_path"),
            F.format_string("Output of call %d is %s", "call_id", "reason").alias(
                "error_message"
            ),
        )
    )
