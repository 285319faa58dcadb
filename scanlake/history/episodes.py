"""Issue lifecycles across the runs in which their repository was fully scanned.

Other runs are ignored, so a failed scan neither resolves an issue nor splits its episode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import sum_if
from scanlake.functions.severity import severity_from_rank
from scanlake.history.sightings import (
    collect_scan_history,
    scan_date_at,
    sighting_severity_rank,
    sighting_on,
    find_consecutive_spans,
)
from scanlake.ledger.runs import get_processed_runs
from scanlake.operators.frames import union_by_name
from scanlake.schemas import ISSUE_KEY_COLUMNS


def build_episodes(findings: DataFrame, step_results: DataFrame) -> DataFrame:
    """Return one row per span of consecutive scans reporting an issue, with its initial severity."""
    opened_on = scan_date_at(F.col("first"))
    return find_consecutive_spans(
        collect_scan_history(
            findings,
            get_processed_runs(step_results),
            ISSUE_KEY_COLUMNS,
            sighting_severity_rank(),
        )
    ).select(
        *ISSUE_KEY_COLUMNS,
        F.col("number").alias("episode"),
        opened_on.alias("opened_on"),
        scan_date_at(F.col("last")).alias("last_seen_on"),
        scan_date_at(F.col("last") + 1).alias("closed_on"),
        "n_runs",
        severity_from_rank(sighting_on(opened_on)["rank"]).alias("severity"),
    )


def count_changes(findings: DataFrame, step_results: DataFrame) -> DataFrame:
    """Count each scan's new, persisting and resolved issues since the repository's previous scan.

    An episode counts as new in the scan that opens it and as resolved in the scan that closes it.
    Persisting issues opened earlier and are still open, so the window needs only one row per scan.
    """
    scans = get_processed_runs(step_results)
    event_types = ["new", "resolved"]
    events = (
        find_consecutive_spans(collect_scan_history(findings, scans, ISSUE_KEY_COLUMNS))
        .withColumns(
            {
                "new": scan_date_at(F.col("first")),
                "resolved": scan_date_at(F.col("last") + 1),
            }
        )
        .unpivot("repository", event_types, "event", "run_date")
        .dropna()
    )
    run_window = Window.partitionBy("repository").orderBy("run_date")
    n_open = F.sum(F.col("n_new") - F.col("n_resolved")).over(run_window)
    return (
        union_by_name(scans, events)
        .groupBy("repository", "run_date")
        .agg(
            *[
                F.count_if(F.col("event") == event_type).alias(f"n_{event_type}")
                for event_type in event_types
            ]
        )
        .select(
            "repository",
            "run_date",
            F.lag("run_date").over(run_window).alias("previous_run"),
            "n_new",
            (n_open - F.col("n_new")).alias("n_persisting"),
            "n_resolved",
        )
    )


def compute_fix_times(episodes: DataFrame, step_results: DataFrame) -> DataFrame:
    """Summarize the duration of closed episodes and the age of open ones by type and severity.

    Episodes are aggregated into a histogram of days, which gives exact percentiles from few rows.
    """
    group_cols = ["type", "severity"]
    last_run = step_results.agg(F.max("run_date")).scalar()
    is_closed = F.col("closed")
    days = F.col("days")
    n = F.col("n")
    histogram = (
        episodes.withColumns(
            {
                "closed": F.col("closed_on").isNotNull(),
                "days": F.datediff(F.coalesce("closed_on", last_run), "opened_on").cast(
                    "bigint"
                ),
            }
        )
        .groupBy(*group_cols, "closed", "days")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("episode") > 1).alias("n_reopened"),
        )
    )
    group_window = Window.partitionBy(*group_cols, "closed")
    cumulative = histogram.withColumns(
        {
            "n_within": F.sum(n).over(group_window.orderBy(days)),
            "n_all": F.sum(n).over(group_window),
        }
    )

    def mean_days(condition: Column) -> Column:
        return F.sum(F.when(condition, days * n)) / F.sum(F.when(condition, n))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                is_closed & (100 * F.col("n_within") >= percent * F.col("n_all")), days
            )
        )

    return cumulative.groupBy(group_cols).agg(
        sum_if(is_closed, "n").alias("n_closed"),
        sum_if(~is_closed, "n").alias("n_open"),
        F.sum("n_reopened").alias("n_reopened"),
        mean_days(is_closed).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        mean_days(~is_closed).alias("mean_open_days"),
    )
