"""Archive of unmodified raw tool output, so that any finding can be traced to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.times import timestamp_ntz_literal, utc_now
from scanlake.operators.frames import union_with_labels
from scanlake.operators.joins import anti_join_by_key
from scanlake.schemas import (
    SBOM_TOOL,
    CODE_TOOL,
    DEPENDENCY_TOOL,
    DOCUMENT_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from scanlake.sinks.stores import TableStore, TableSpec

ARCHIVED_OUTPUT_SCHEMA = build_struct(
    DOCUMENT_SCHEMA, source_tool=TEXT, ingested_at=TIMESTAMP
)
# Later runs reuse file names, so the write timestamp is part of the deduplication key.
_DEDUP_KEY = ["source_tool", "file_name", "written_at"]


def open_archive_store(spark: SparkSession, path: str) -> TableStore:
    """Open the archive store, which has a single ``outputs`` table."""
    return TableStore(spark, path, {"outputs": TableSpec(ARCHIVED_OUTPUT_SCHEMA)})


def collect_raw_outputs(
    logs: DataFrame, reports: DataFrame, calls: DataFrame
) -> DataFrame:
    """Union all scanner files and the stdout of each SBOM tool call as documents."""
    sbom_outputs = (
        calls.where((F.col("step_name") == SBOM_TOOL) & F.col("stdout").isNotNull())
        .select(
            F.format_string("%s.%d.out", "repo_name", "call_id").alias("file_name"),
            F.col("started_at").alias("written_at"),
            F.col("stdout").alias("content"),
        )
        .distinct()
    )
    outputs_by_tool = {
        CODE_TOOL: logs,
        DEPENDENCY_TOOL: reports,
        SBOM_TOOL: sbom_outputs,
    }
    return union_with_labels("source_tool", outputs_by_tool)


def archive_outputs(outputs: DataFrame, store: TableStore) -> None:
    """Append outputs that are not yet archived, setting ``ingested_at`` to the current time."""
    new_outputs = anti_join_by_key(outputs, store.read("outputs"), _DEDUP_KEY)
    store.commit(
        {
            "outputs": new_outputs.withColumn(
                "ingested_at", timestamp_ntz_literal(utc_now())
            )
        }
    )


def compute_checksums(store: TableStore) -> DataFrame:
    """Compute the byte size and SHA-256 of each archived output from its stored content."""
    return store.read("outputs").select(
        *_DEDUP_KEY,
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
