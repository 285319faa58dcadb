"""Streaming jobs that process findings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.functions.severity import (
    is_priority,
    normalize_severity,
    severity_from_rank,
    worst_severity_rank,
)
from scanlake.operators.batches import filter_unstored_rows
from scanlake.operators.frames import union_by_name
from scanlake.plans.lineage import materialize
from scanlake.schemas import (
    ARCHIVED_FINDING_SCHEMA,
    DATE,
    ISSUE_KEY_COLUMNS,
    LONG,
    TEXT,
    TIMESTAMP,
    build_struct,
    select_fields,
)
from scanlake.sinks.stores import TableStore, TableSpec
from scanlake.streaming.runner import StreamJob

DETECTION_SCHEMA = select_fields(
    ARCHIVED_FINDING_SCHEMA, *ISSUE_KEY_COLUMNS, "installed_version", "detected_at"
)
DAILY_COUNT_SCHEMA = build_struct(day=DATE, severity=TEXT, n_findings=LONG, n_late=LONG)
FIRST_ALERT_SCHEMA = build_struct(
    repository=TEXT,
    vulnerability_id=TEXT,
    first_detected_at=TIMESTAMP,
    first_run=DATE,
    severity=TEXT,
)


def severity_counts(late_after: timedelta = timedelta(hours=24)) -> StreamJob:
    """Build a job that maintains daily ``counts`` by severity, counting late rows separately."""

    def count_by_severity(findings_df: DataFrame) -> DataFrame:
        is_late = _is_late(late_after)
        return findings_df.groupBy(
            F.col("detected_at").cast("date").alias("day"),
            normalize_severity(F.col("severity")).alias("severity"),
        ).agg(
            F.count_if(~is_late).alias("n_findings"),
            F.count_if(is_late).alias("n_late"),
        )

    tables = {"counts": TableSpec(DAILY_COUNT_SCHEMA, ("day", "severity"))}
    return StreamJob(
        tables, count_by_severity, lambda updated_df, _store: {"counts": updated_df}
    )


def unique_detections(late_after: timedelta = timedelta(days=7)) -> StreamJob:
    """Build a job that appends deduplicated ``detections`` and routes late rows to ``late``.

    Rows are deduplicated against the stored table, so the job needs no streaming state.
    """

    def compute_changes(batch_df: DataFrame, store: TableStore) -> dict[str, DataFrame]:
        is_late = _is_late(late_after)
        new_df = filter_unstored_rows(
            batch_df.where(~is_late), store.read("detections"), "detected_at"
        )
        return {"detections": new_df, "late": batch_df.where(is_late)}

    tables = {
        "detections": TableSpec(DETECTION_SCHEMA),
        "late": TableSpec(ARCHIVED_FINDING_SCHEMA),
    }
    return StreamJob(
        tables, lambda findings_df: findings_df, compute_changes, holds_state=False
    )


def daily_detections(
    late_after: timedelta = timedelta(days=7), clock_skew: timedelta = timedelta(days=1)
) -> StreamJob:
    """Build a job that counts every row in daily ``counts`` by severity, regardless of read order.

    A row received more than ``late_after`` after its detection is counted in ``n_late``, and one
    received more than ``clock_skew`` before it in ``n_early``. Among the rest, each distinct
    detection counts once in ``n_detections`` and its duplicates count in ``n_copies``. The job is
    stateless: each batch is deduplicated against the stored ``detections`` in its time range.
    """
    key_columns = ("day", "severity")
    count_columns = ("n_detections", "n_copies", "n_late", "n_early")
    day = F.col("detected_at").cast("date").alias("day")

    def compute_changes(batch_df: DataFrame, store: TableStore) -> dict[str, DataFrame]:
        is_late = _is_late(late_after)
        is_early = F.col("received_at") < F.col("detected_at") - F.lit(clock_skew)
        on_time_df = batch_df.where(~is_late & ~is_early)
        new_df = materialize(
            filter_unstored_rows(on_time_df, store.read("detections"), "detected_at")
        )
        batch_counts_df = batch_df.groupBy(day, "severity").agg(
            F.count_if(~is_late & ~is_early).alias("n_copies"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(is_early).alias("n_early"),
            F.lit(True).alias("touched"),
        )
        first_seen_deltas_df = new_df.select(
            day, "severity", F.lit(1).alias("n_detections"), F.lit(-1).alias("n_copies")
        )
        sum_exprs = [or_default(F.sum(name), 0).alias(name) for name in count_columns]
        # The stored counts have one row per day and severity, regardless of the number of findings.
        counts = union_by_name(
            store.read("counts"), batch_counts_df, first_seen_deltas_df
        ).groupBy(*key_columns)
        counts = counts.agg(*sum_exprs, F.bool_or("touched").alias("touched")).where(
            "touched"
        )
        return {"counts": counts, "detections": new_df}

    def select_detection_columns(findings_df: DataFrame) -> DataFrame:
        severity = normalize_severity(F.col("severity")).alias("severity")
        return findings_df.select(*DETECTION_SCHEMA.names, severity, "received_at")

    tables = {
        "counts": TableSpec(
            build_struct(day=DATE, severity=TEXT, **dict.fromkeys(count_columns, LONG)),
            key_columns,
        ),
        "detections": TableSpec(build_struct(DETECTION_SCHEMA, severity=TEXT)),
    }
    return StreamJob(
        tables, select_detection_columns, compute_changes, holds_state=False
    )


def first_alerts() -> StreamJob:
    """Build a job that upserts one ``alerts`` row per repository and critical or high vulnerability.

    Later rows may update an alert. Each alert is appended to ``raised`` only when first seen, so
    send notifications from that table.
    """
    key_columns = ("repository", "vulnerability_id")

    def aggregate_first_detections(findings_df: DataFrame) -> DataFrame:
        return (
            findings_df.where(is_priority(F.col("severity")))
            # In a stream this is the micro-batch timestamp, which stays the same on retry.
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*key_columns)
            .agg(
                F.min("detected_at").alias("first_detected_at"),
                F.min("run_date").alias("first_run"),
                severity_from_rank(worst_severity_rank(F.col("severity"))).alias(
                    "severity"
                ),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def compute_changes(
        updated_df: DataFrame, _store: TableStore
    ) -> dict[str, DataFrame]:
        return {"alerts": updated_df, "raised": updated_df.where("is_new")}

    tables = {
        "alerts": TableSpec(FIRST_ALERT_SCHEMA, key_columns),
        "raised": TableSpec(FIRST_ALERT_SCHEMA),
    }
    return StreamJob(tables, aggregate_first_detections, compute_changes)


def _is_late(allowed_lateness: timedelta) -> Column:
    return F.col("received_at") > F.col("detected_at") + F.lit(allowed_lateness)
