"""Approximate queries over a data directory. Output goes to a new directory on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.estimates import sketches
from scanlake.estimates.sampling import sample_issues
from scanlake.plans.lineage import new_scratch_path
from scanlake.sources.lake import Lake


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-run sketches and estimate distinct repositories, vulnerabilities and issues."""
    store = sketches.sketch_store(spark, new_scratch_path(spark, "sketches"))
    sketches.write_sketches(Lake(spark, data_dir).findings, store)
    return sketches.estimate_distinct_counts(store)


def approx_heavy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which package versions account for a large share of all findings."""
    return sketches.estimate_frequent_versions(Lake(spark, data_dir).findings)


def approx_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentile and maximum durations per tool, for tuning timeouts."""
    return sketches.estimate_duration_quantiles(Lake(spark, data_dir).tool_calls)


def triage_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 issues per type and severity."""
    return sample_issues(Lake(spark, data_dir).findings)
