"""Ingest scanner files into tables, with full loads, incremental loads and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.mining import normalize
from scanlake.operators.frames import union_with_labels
from scanlake.operators.joins import anti_join_by_key
from scanlake.plans.lineage import cached, materialize_and_measure
from scanlake.schemas import (
    CODE_TOOL,
    DEPENDENCY_TOOL,
    FINDING_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_struct,
)
from scanlake.sinks.stores import TableStore, TableSpec
from scanlake.sinks.tables import write_tables

PROCESSED_FILE_SCHEMA = build_struct(
    source_tool=TEXT, file_name=TEXT, attempt=INT, status=TEXT, n_findings=LONG
)


def write_findings(scanned_files: DataFrame, output: str) -> DataFrame:
    """Write ``findings`` and per-file ``step_results``, and return the findings table."""
    with cached(scanned_files):
        tables = write_tables(
            output,
            findings=normalize.findings_of(scanned_files),
            step_results=normalize.steps_of(scanned_files),
        )
    return tables["findings"]


def write_quarantine(scanned_files: DataFrame, output: str) -> DataFrame:
    """Write and return the ``quarantine`` table of malformed files, with failed ``step_results``."""
    with cached(
        normalize.broken_files(scanned_files).drop("findings")
    ) as malformed_files:
        tables = write_tables(
            output,
            quarantine=normalize.quarantine_of(malformed_files),
            step_results=normalize.steps_of(malformed_files),
        )
    return tables["quarantine"]


def open_ingest_store(spark: SparkSession, path: str) -> TableStore:
    """Open the store of ``findings`` and processed ``files`` used by :func:`ingest_new_files`."""
    return TableStore(
        spark,
        path,
        {
            "findings": TableSpec(FINDING_SCHEMA),
            "files": TableSpec(PROCESSED_FILE_SCHEMA),
        },
    )


def ingest_new_files(
    logs: DataFrame, reports: DataFrame, store: TableStore, attempt: int | None = None
) -> int:
    """Ingest the files that the store has not processed yet, and return their count.

    Findings and processed-file records are committed atomically, so an interrupted attempt is
    safe to retry. Processed files, including malformed ones, are not parsed again.
    Files are recorded under ``attempt``, which defaults to the 1-based number of this commit.
    """
    documents = union_with_labels(
        "source_tool", {CODE_TOOL: logs, DEPENDENCY_TOOL: reports}
    )
    new_documents = anti_join_by_key(
        documents, store.read("files"), ["source_tool", "file_name"]
    )
    is_log = F.col("source_tool") == CODE_TOOL
    scanned_files, n_files = materialize_and_measure(
        normalize.scan_files(new_documents.where(is_log), new_documents.where(~is_log)),
        F.count("*"),
    )
    if n_files:
        attempt_number = F.lit(attempt or store.next_batch_id() + 1)
        processed_files = normalize.with_outcome(scanned_files).withColumn(
            "attempt", attempt_number
        )
        store.commit(
            {"findings": normalize.findings_of(scanned_files), "files": processed_files}
        )
    return n_files
