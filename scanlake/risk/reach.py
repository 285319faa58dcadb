"""Metrics for the spread of vulnerabilities and CWEs across repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import sum_if
from scanlake.functions.severity import (
    canonical_cwe,
    is_priority,
    severity_from_rank,
    worst_severity_rank,
)
from scanlake.schemas import CODE_FINDING_TYPE, DEPENDENCY_FINDING_TYPE
from scanlake.sources.manifest import filter_named_entries

# Popularity bands and their exclusive upper bounds on star count.
STAR_BANDS = {"under_10": 10, "under_100": 100, "under_1000": 1000}
TOP_BAND = "1000_up"
UNKNOWN_BAND = "unknown"


def measure_reach(findings: DataFrame) -> DataFrame:
    """Count findings, locations and repositories per run and vulnerability or rule, with worst severity."""
    reach = (
        findings.groupBy("run_date", "vulnerability_id", "repository")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("location").alias("n_places"),
            worst_severity_rank(F.col("severity")).alias("rank"),
        )
        .groupBy("run_date", "vulnerability_id")
        .agg(
            F.sum("n").alias("n_findings"),
            F.count("*").alias("n_repos"),
            F.sum("n_places").alias("n_places"),
            severity_from_rank(F.min("rank")).alias("worst_severity"),
            F.min(F.struct(-F.col("n"), "repository"))["repository"].alias(
                "top_repository"
            ),
        )
    )
    repos_per_run = findings.groupBy("run_date").agg(
        F.count_distinct("repository").alias("n_in_run")
    )
    # Safe to broadcast: one row per run.
    return reach.join(F.broadcast(repos_per_run), "run_date").select(
        "run_date",
        "vulnerability_id",
        "n_findings",
        "n_repos",
        "n_places",
        (F.col("n_repos") / F.col("n_in_run")).alias("repo_share"),
        "worst_severity",
        "top_repository",
    )


def rank_weaknesses(findings: DataFrame) -> DataFrame:
    """Rank each run's CWEs by the number of affected repositories."""
    # Window partitions are small: one row per CWE, and the catalogue has about a thousand.
    rank_window = Window.partitionBy("run_date").orderBy(F.desc("n_repos"))
    return (
        findings.withColumn("cwe", canonical_cwe(F.col("cwe_id")))
        .where(F.col("cwe").isNotNull())
        .groupBy("run_date", "cwe")
        .agg(
            F.count("*").alias("n_findings"),
            F.count_if(F.col("type") == CODE_FINDING_TYPE).alias("n_code"),
            F.count_if(F.col("type") == DEPENDENCY_FINDING_TYPE).alias("n_dependency"),
            F.count_distinct("repository").alias("n_repos"),
        )
        .withColumn("place", F.rank().over(rank_window).cast("bigint"))
    )


def compute_exposure_by_popularity(
    entries: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count manifest repositories with critical or high findings per run and popularity band."""
    stars = F.max("stars")
    band_cases = [F.when(stars < limit, band) for band, limit in STAR_BANDS.items()]
    band = F.coalesce(
        F.when(stars.isNull(), UNKNOWN_BAND), *band_cases, F.lit(TOP_BAND)
    )
    repo_bands = (
        filter_named_entries(entries).groupBy("repository").agg(band.alias("own_band"))
    )
    band_sizes = repo_bands.groupBy(F.col("own_band").alias("band")).agg(
        F.count("*").alias("n_repos")
    )

    # Expand every run to all five bands, including those with no findings.
    in_band = F.col("own_band") == F.col("band")
    exposure = (
        findings.groupBy("run_date", "repository")
        .agg(F.count_if(is_priority(F.col("severity"))).alias("n"))
        .join(repo_bands, "repository", "left")
        .withColumn("band", F.explode(F.lit([UNKNOWN_BAND, *STAR_BANDS, TOP_BAND])))
        .groupBy("run_date", "band")
        .agg(
            F.count_if(in_band & (F.col("n") > 0)).alias("n_exposed"),
            sum_if(in_band, "n").alias("n_priority"),
        )
    )
    exposed_share = (F.col("n_exposed") / F.col("n_repos")).alias("exposed_share")
    return exposure.join(band_sizes, "band").select(
        "run_date", "band", "n_repos", "n_exposed", "n_priority", exposed_share
    )
