"""Streaming jobs that monitor in-progress runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.functions.times import epoch_seconds
from scanlake.ledger.calls import call_failed
from scanlake.ledger.runs import repository_state
from scanlake.operators.batches import filter_unstored_rows
from scanlake.operators.frames import union_by_name
from scanlake.plans.lineage import materialize
from scanlake.schemas import DATE, BOOLEAN, LONG, TEXT, TIMESTAMP, build_struct
from scanlake.sinks.stores import TableStore, TableSpec, build_changeset
from scanlake.streaming.runner import StreamJob

PROGRESS_SCHEMA = build_struct(
    run_date=DATE,
    repo_name=TEXT,
    state=TEXT,
    n_steps=LONG,
    last_step=TEXT,
    last_status=TEXT,
    last_logged_at=TIMESTAMP,
)
SESSION_SCHEMA = build_struct(
    repo_name=TEXT,
    first_call_at=TIMESTAMP,
    last_call_at=TIMESTAMP,
    n_calls=LONG,
    n_failed=LONG,
)
_SEEN_CALL_SCHEMA = build_struct(
    call_id=LONG, repo_name=TEXT, started_at=TIMESTAMP, failed=BOOLEAN
)


def run_progress() -> StreamJob:
    """Build a job that aggregates step results into ``progress`` per run and repository."""

    def aggregate_progress(steps_df: DataFrame) -> DataFrame:
        latest_step = F.max(F.struct("logged_at", "step_name", "status"))
        return steps_df.groupBy("run_date", "repo_name").agg(
            repository_state().alias("state"),
            F.count("*").alias("n_steps"),
            latest_step["step_name"].alias("last_step"),
            latest_step["status"].alias("last_status"),
            latest_step["logged_at"].alias("last_logged_at"),
        )

    tables = {"progress": TableSpec(PROGRESS_SCHEMA, ("run_date", "repo_name"))}
    return StreamJob(
        tables, aggregate_progress, lambda updated_df, _store: {"progress": updated_df}
    )


def scan_sessions(gap: timedelta = timedelta(minutes=30)) -> StreamJob:
    """Build a job that groups tool calls at most ``gap`` apart into ``sessions``.

    New calls are merged with the stored sessions of their repositories, so a call can bridge two
    sessions no matter how late it arrives. ``calls`` records counted calls for deduplication.
    """

    def compute_changes(batch_df: DataFrame, store: TableStore) -> dict[str, DataFrame]:
        new_calls_df = materialize(
            filter_unstored_rows(batch_df, store.read("calls"), "started_at")
        )
        affected_df = store.read("sessions", only=new_calls_df)
        merged_df = _merge_spans(
            union_by_name(affected_df, _preaggregate_calls(new_calls_df, gap)), gap
        )
        stale_keys_df = affected_df.select("repo_name", "first_call_at")
        return {
            "calls": new_calls_df,
            "sessions": build_changeset(stale_keys_df, merged_df),
        }

    def select_call_columns(calls_df: DataFrame) -> DataFrame:
        return calls_df.withColumn("failed", call_failed()).select(
            *_SEEN_CALL_SCHEMA.names
        )

    sessions_spec = TableSpec(
        SESSION_SCHEMA, ("repo_name", "first_call_at"), bucket_by="repo_name"
    )
    tables = {"sessions": sessions_spec, "calls": TableSpec(_SEEN_CALL_SCHEMA)}
    return StreamJob(tables, select_call_columns, compute_changes, holds_state=False)


def _preaggregate_calls(calls_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate calls into time buckets of length ``gap``, whose calls always share a session.

    This bounds the downstream window to a few rows per repository per day, regardless of volume.
    """
    time_bucket = F.floor(epoch_seconds(F.col("started_at")) / int(gap.total_seconds()))
    spans_df = calls_df.groupBy("repo_name", time_bucket).agg(
        F.min("started_at").alias("first_call_at"),
        F.max("started_at").alias("last_call_at"),
        F.count("*").alias("n_calls"),
        F.count_if("failed").alias("n_failed"),
    )
    return spans_df.select(*SESSION_SCHEMA.names)


def _merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each repository's time spans that overlap or are at most ``gap`` apart."""
    repo_window = Window.partitionBy("repo_name").orderBy(
        "first_call_at", "last_call_at"
    )
    max_previous_end = F.max("last_call_at").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens",
            or_default(F.col("first_call_at") > max_previous_end + F.lit(gap), True),
        )
        .withColumn("session", F.count_if("opens").over(repo_window))
        .groupBy("repo_name", "session")
        .agg(
            F.min("first_call_at").alias("first_call_at"),
            F.max("last_call_at").alias("last_call_at"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_failed").alias("n_failed"),
        )
    )
