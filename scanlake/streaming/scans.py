"""Streaming jobs that process scanner files and advisories."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.advisories.feed import winning_revisions
from scanlake.advisories.matching import (
    INSTALLED_PACKAGE_KEY,
    join_candidate_advisories,
    extract_installed_packages,
    is_affected,
)
from scanlake.functions.times import seconds_between
from scanlake.mining import normalize
from scanlake.operators.frames import union_by_name
from scanlake.plans.lineage import new_scratch_path
from scanlake.schemas import FINDING_SCHEMA, LONG, TEXT, TIMESTAMP, build_struct
from scanlake.sinks.stores import TableStore, TableSpec, build_changeset
from scanlake.streaming.runner import StreamJob

SCAN_PAIR_SCHEMA = build_struct(
    file_name=TEXT, sbom_at=TIMESTAMP, state=TEXT, report_at=TIMESTAMP, lag_seconds=LONG
)
ADVISORY_ALERT_SCHEMA = build_struct(
    vulnerability_id=TEXT,
    repository=TEXT,
    revision_id=LONG,
    severity=TEXT,
    n_packages=LONG,
)


def scan_ingest() -> StreamJob:
    """Build a job that parses SARIF logs and Grype reports and appends to ``findings``.

    Malformed files are routed to ``quarantine``.
    """

    def compute_changes(
        parsed_df: DataFrame, _store: TableStore
    ) -> dict[str, DataFrame]:
        return {
            "findings": normalize.findings_of(parsed_df),
            "quarantine": normalize.quarantine_of(parsed_df),
        }

    tables = {
        "findings": TableSpec(FINDING_SCHEMA),
        "quarantine": TableSpec(normalize.QUARANTINED_FILE),
    }
    return StreamJob(tables, normalize.scan_files, compute_changes, holds_state=False)


def scan_lag(deadline: timedelta = timedelta(hours=24)) -> StreamJob:
    """Build a job that records in ``pairs`` whether each SBOM was scanned within ``deadline``.

    An SBOM is marked overdue until its report arrives. The streams are unioned and aggregated,
    because a stream-stream outer join would delay the newest SBOMs and drop late reports.
    """

    def match_sboms_to_reports(sboms_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        timestamps_df = union_by_name(
            sboms_df.select("file_name", F.col("written_at").alias("sbom_at")),
            reports_df.select("file_name", F.col("written_at").alias("report_at")),
        )
        return timestamps_df.groupBy("file_name").agg(
            F.max("sbom_at").alias("sbom_at"), F.max("report_at").alias("report_at")
        )

    def compute_changes(
        updated_df: DataFrame, _store: TableStore
    ) -> dict[str, DataFrame]:
        lag_seconds = seconds_between(F.col("sbom_at"), F.col("report_at"))
        is_on_time = lag_seconds.between(0, int(deadline.total_seconds()))
        status_columns = {
            "state": F.when(is_on_time, "scanned").otherwise("overdue"),
            "report_at": F.when(is_on_time, F.col("report_at")),
            "lag_seconds": F.when(is_on_time, F.floor(lag_seconds).cast("bigint")),
        }
        return {
            "pairs": updated_df.where(F.col("sbom_at").isNotNull()).withColumns(
                status_columns
            )
        }

    return StreamJob(
        {"pairs": TableSpec(SCAN_PAIR_SCHEMA, ("file_name",))},
        match_sboms_to_reports,
        compute_changes,
    )


def advisory_alerts(sboms_df: DataFrame) -> StreamJob:
    """Build a job that maintains ``alerts`` for affected repositories from advisory revisions.

    Each batch matches only the advisories it updates and replaces all of their alerts. Reads of
    installed packages and of alerts are pruned to the buckets those advisories reference.
    """
    key_columns = ("vulnerability_id", "repository")
    spark = sboms_df.sparkSession
    lookup_name = F.lower("package_name").alias("lookup_name")
    installed_df = (
        extract_installed_packages(sboms_df)
        .select(*INSTALLED_PACKAGE_KEY, lookup_name)
        .distinct()
    )
    inventory_tables = {
        "packages": TableSpec(installed_df.schema, bucket_by="lookup_name")
    }
    inventory_store = TableStore(
        spark, new_scratch_path(spark, "inventory"), inventory_tables
    )
    inventory_store.commit({"packages": installed_df})

    def compute_changes(
        updated_df: DataFrame, store: TableStore
    ) -> dict[str, DataFrame]:
        packages_df = inventory_store.read(
            "packages", only=updated_df.select(lookup_name)
        )
        alerts_df = (
            join_candidate_advisories(
                packages_df, updated_df.where(~F.col("withdrawn")), "revision_id"
            )
            .where(is_affected())
            .groupBy(*key_columns, "revision_id", "severity")
            .agg(F.count("*").alias("n_packages"))
        )
        return {
            "alerts": build_changeset(
                store.read("alerts", only=updated_df).select(*key_columns), alerts_df
            )
        }

    alerts_spec = TableSpec(
        ADVISORY_ALERT_SCHEMA, key_columns, bucket_by="vulnerability_id"
    )
    return StreamJob({"alerts": alerts_spec}, winning_revisions, compute_changes)
