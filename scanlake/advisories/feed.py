"""Process the advisory revision feed, including late arrivals, duplicates and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.functions.severity import normalize_severity
from scanlake.operators.as_of import as_of_join
from scanlake.operators.frames import union_by_name
from scanlake.plans.lineage import materialize_and_measure
from scanlake.schemas import (
    ADVISORY_REVISION_SCHEMA,
    DEPENDENCY_FINDING_TYPE,
    LONG,
    build_struct,
    select_fields,
)
from scanlake.sinks.stores import TableStore, TableSpec

_REVISION_ORDER = ("modified_at", "revision_id")


def winning_revisions(revisions: DataFrame, *also: Column) -> DataFrame:
    """Return each advisory's latest revision, even if withdrawn, plus the aggregates ``also``."""
    fields = [
        name for name in ADVISORY_REVISION_SCHEMA.names if name != "vulnerability_id"
    ]
    latest_revision = F.max_by(F.struct(*fields), F.struct(*_REVISION_ORDER)).alias(
        "winner"
    )
    aggregated = revisions.groupBy("vulnerability_id").agg(latest_revision, *also)
    return aggregated.select("*", "winner.*").drop("winner")


def get_active_advisories(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each advisory, excluding withdrawn advisories."""
    return winning_revisions(revisions).where(~F.col("withdrawn"))


def advisory_store(spark: SparkSession, path: str) -> TableStore:
    """Open the store holding the ``advisories`` table and the ``applied`` revision ids."""
    tables = {
        "advisories": TableSpec(
            build_struct(ADVISORY_REVISION_SCHEMA, n_revisions=LONG),
            ("vulnerability_id",),
        ),
        "applied": TableSpec(select_fields(ADVISORY_REVISION_SCHEMA, "revision_id")),
    }
    return TableStore(spark, path, tables)


def upsert_revisions(revisions: DataFrame, store: TableStore) -> int:
    """Upsert a batch of revisions into the store and return the number of new revisions.

    Already applied revisions are skipped, so replayed or overlapping batches are safe. Withdrawn
    advisories are kept as tombstones so that a late-arriving older revision cannot reactivate them.
    """
    new_revisions, n_new = materialize_and_measure(
        revisions.join(store.read("applied"), "revision_id", "left_anti").distinct(),
        F.count("*"),
    )
    if n_new:
        existing = store.read("advisories").join(
            new_revisions, "vulnerability_id", "left_semi"
        )
        merged = winning_revisions(
            union_by_name(existing, new_revisions.withColumn("n_revisions", F.lit(1))),
            F.sum("n_revisions").alias("n_revisions"),
        )
        store.commit({"advisories": merged, "applied": new_revisions})
    return n_new


def read_active_advisories(store: TableStore) -> DataFrame:
    """Read the stored advisories that are not withdrawn."""
    return store.read("advisories").where(~F.col("withdrawn"))


def compare_severities(findings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count dependency findings by reported severity and advisory severity at detection and now."""
    severity = normalize_severity(F.col("severity"))
    advisory_severity = F.when(F.col("withdrawn"), "withdrawn").otherwise(severity)
    severity_history = revisions.withColumn("value", advisory_severity)
    dependency_findings = findings.where(
        F.col("type") == DEPENDENCY_FINDING_TYPE
    ).select("run_date", "repository", "vulnerability_id", "severity", "detected_at")
    return (
        as_of_join(
            dependency_findings,
            "detected_at",
            severity_history,
            "vulnerability_id",
            _REVISION_ORDER,
        )
        .groupBy(
            "run_date",
            severity.alias("severity_reported"),
            or_default(F.col("value_then"), "absent").alias("severity_then"),
            or_default(F.col("value_now"), "absent").alias("severity_now"),
        )
        .agg(
            F.count("*").alias("n_findings"),
            F.count_distinct("repository").alias("n_repos"),
        )
    )
