"""Aggregate code findings by directory to identify hotspots in each repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import is_priority
from scanlake.functions.text import file_of, parent_directories
from scanlake.schemas import CODE_FINDING_TYPE


def roll_up_directories(findings: DataFrame) -> DataFrame:
    """Count distinct code issues across all runs for every ancestor directory ('' is the root).

    Issues are pre-aggregated per file, so only file-level rows are exploded by directory.
    """
    directory = F.array_join(F.slice("folders", 1, F.col("depth")), "/")
    return (
        findings.where(F.col("type") == CODE_FINDING_TYPE)
        .groupBy("repository", "vulnerability_id", "location")
        .agg(F.bool_or(is_priority(F.col("severity"))).alias("priority"))
        .groupBy("repository", file_of(F.col("location")).alias("file"))
        .agg(F.count("*").alias("n_issues"), F.count_if("priority").alias("n_priority"))
        .withColumn("folders", parent_directories(F.col("file")))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("folders"))))
        .groupBy("repository", directory.alias("directory"), "depth")
        .agg(
            F.sum("n_issues").alias("n_issues"),
            F.sum("n_priority").alias("n_priority"),
            F.count("*").alias("n_files"),
        )
    )
