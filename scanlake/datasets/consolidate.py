"""Consolidate the documents of multiple partial runs into one current dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.datasets import documents
from scanlake.datasets.ordering import sorted_for_reading
from scanlake.functions.expressions import lookup
from scanlake.operators.frames import union_by_name
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_and_measure
from scanlake.schemas import CODE_FINDING_TYPE, DEPENDENCY_FINDING_TYPE, FINDING_SCHEMA
from scanlake.sinks.tables import write_table, write_tables

LOG = logging.getLogger(__name__)

# Maps a step name to the finding type a repository was scanned for if that step succeeded.
_SCAN_STEP_TYPES = {
    "grype": DEPENDENCY_FINDING_TYPE,
    "codeql_analyze": CODE_FINDING_TYPE,
}
_SCAN_KEY = ["repository", "type"]


def consolidate(files: DataFrame, output: str) -> DataFrame:
    """Write and return the ``findings`` of the latest successful scan per repository and type.

    A newer scan with no findings supersedes older ones; a failed scan, a skipped stage or a
    malformed document does not. The result is a single run with the date of the latest document.
    ``winners`` records the source document of each scan, and invalid input is quarantined in
    ``broken_documents`` and ``unassigned_findings``.
    """
    datasets, run_date = materialize_and_measure(
        documents.parse_datasets(files), F.max("written_at").cast("date")
    )
    findings = documents.dataset_findings(datasets, "file_name", "written_at")
    has_scan_key = F.col("repository").isNotNull() & F.col("type").isNotNull()
    tables = write_tables(
        output,
        winners=_select_latest_documents(datasets, findings.where(has_scan_key)),
        broken_documents=documents.broken_documents(datasets),
        unassigned_findings=findings.where(~has_scan_key),
    )
    for name in ("broken_documents", "unassigned_findings"):
        if count := tables[name].count():
            LOG.warning(
                "%d rows are set aside in the table %s of %s", count, name, output
            )

    join_keys = ["file_name", *_SCAN_KEY]
    latest_findings = lookup_join(
        findings,
        tables["winners"].select(join_keys),
        join_keys,
        "left_semi",
        reread=True,
    )
    consolidated = latest_findings.select(
        "file_name",
        "row_index",
        *FINDING_SCHEMA.names,
        F.lit(run_date).cast("date").alias("run_date"),
    )
    return write_table(output, "findings", sorted_for_reading(consolidated))


def _select_latest_documents(datasets: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the latest document with a successful scan for each repository and finding type."""
    status = F.col("status")
    steps = documents.dataset_step_results(datasets, "file_name", "written_at").select(
        "file_name",
        "written_at",
        F.col("repo_name").alias("repository"),
        F.when(status == "success", lookup(F.col("step_name"), _SCAN_STEP_TYPES)).alias(
            "type"
        ),
        (status == "failed").alias("failed"),
    )
    return (
        union_by_name(findings.select("file_name", "written_at", *_SCAN_KEY), steps)
        .where(F.col("repository").isNotNull())
        .groupBy("file_name", "written_at", "repository")
        .agg(
            F.collect_set("type").alias("types"), F.count_if("failed").alias("n_failed")
        )
        .where(F.col("n_failed") == 0)
        .withColumn("type", F.explode("types"))
        .groupBy(_SCAN_KEY)
        .agg(F.max(F.struct("written_at", "file_name")).alias("newest"))
        .select(*_SCAN_KEY, "newest.*")
    )
