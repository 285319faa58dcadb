"""Deduplicate findings and maintain the persistent issue table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.expressions import lookup
from scanlake.mining.normalize import findings_of
from scanlake.operators.frames import group_in_balanced_partitions, union_by_name
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import cached
from scanlake.schemas import (
    FINDING_SCHEMA,
    FINDING_TYPE_BY_TOOL,
    BOOLEAN,
    ISSUE_KEY_COLUMNS,
    TEXT,
    TIMESTAMP,
    build_struct,
    select_fields,
)
from scanlake.sinks.stores import TableStore, TableSpec

ISSUE_SCHEMA = build_struct(
    select_fields(FINDING_SCHEMA, *ISSUE_KEY_COLUMNS),
    action=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    is_open=BOOLEAN,
)
_DEDUP_KEY = ("run_date", *ISSUE_KEY_COLUMNS, "installed_version")
_TIE_BREAKERS = ("source_tool", "severity", "description", "cwe_id", "fixed_version")


def deduplicate_findings(findings: DataFrame) -> DataFrame:
    """Keep the earliest detected row per finding and run, with the group size in ``n_copies``.

    Uses an aggregate rather than a window so that a skewed key can be spread across many tasks.
    """
    nulls_last = [
        sort_key for name in _TIE_BREAKERS for sort_key in (F.isnull(name), F.col(name))
    ]
    earliest = F.min(F.struct("detected_at", *nulls_last)).alias("first")
    columns = [
        name if name in _DEDUP_KEY else f"first.{name}" for name in FINDING_SCHEMA.names
    ]
    deduplicated = group_in_balanced_partitions(
        findings, _DEDUP_KEY, earliest, F.count("*").alias("n_copies")
    )
    return deduplicated.select("run_date", *columns, "n_copies")


def issue_store(spark: SparkSession, path: str) -> TableStore:
    """Return the store for ``issues``, where ``action`` records what the last merge did to a row."""
    return TableStore(
        spark, path, {"issues": TableSpec(ISSUE_SCHEMA, ISSUE_KEY_COLUMNS)}
    )


def seed_issues(findings: DataFrame, store: TableStore) -> None:
    """Initialize the issue table from archived findings, marking every issue as open."""
    issues = findings.groupBy(*ISSUE_KEY_COLUMNS).agg(
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
    )
    store.rewrite(
        {
            "issues": issues.withColumns(
                {"action": F.lit("inserted"), "is_open": F.lit(True)}
            )
        }
    )


def upsert_issues(scan_files: DataFrame, store: TableStore) -> None:
    """Upsert the findings from new scan files into the issue table.

    An issue absent from the files is closed only if its repository has a valid file of its type.
    Otherwise it is left unchanged, so a missing or malformed scan never closes an issue.
    """
    with cached(scan_files):
        coverage = scan_files.where(F.col("defect").isNull()).select(
            "repository",
            lookup(F.col("source_tool"), FINDING_TYPE_BY_TOOL).alias("type"),
            F.lit(True).alias("covered"),
        )
        incoming = findings_of(scan_files).select(*ISSUE_KEY_COLUMNS, "detected_at")
        combined = (
            union_by_name(store.read("issues"), incoming)
            .groupBy(*ISSUE_KEY_COLUMNS)
            .agg(
                F.min(F.least("first_seen", "detected_at")).alias("first_seen"),
                F.max(F.greatest("last_seen", "detected_at")).alias("last_seen"),
                (F.count("detected_at") > 0).alias("is_fresh"),
                F.bool_or("is_open").alias("was_open"),
            )
        )
        action = (
            F.when(F.col("was_open").isNull(), "inserted")
            .when(F.col("is_fresh"), "updated")
            .when(F.col("covered"), "closed")
            .otherwise("kept")
        )
        is_open = F.when(action == "kept", F.col("was_open")).otherwise(
            F.col("is_fresh")
        )
        merged = lookup_join(
            combined, coverage.distinct(), ["repository", "type"], "left"
        )
        store.rewrite(
            {"issues": merged.withColumns({"action": action, "is_open": is_open})}
        )
