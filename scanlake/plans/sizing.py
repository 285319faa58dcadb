"""Broadcast and shuffle sizing based on the session configuration."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sorting this many rows of a finding's width takes a few hundred megabytes.
_ROWS_PER_TASK = 500_000
# This cap is exceeded only if the session configures more shuffle partitions.
_MAX_TASKS = 4096
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}
# Plan operators whose output can be far larger than Spark's size estimate.
_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"(?m)^[ :+-]*(Generate|Join|Expand|MapIn|FlatMap|LogicalRDD|LocalRel)"
)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return int(amount) * _BYTE_UNITS[unit]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if partitions are too large to sort in memory."""
    return max(
        get_shuffle_partitions(spark),
        min(math.ceil(n_rows / _ROWS_PER_TASK), _MAX_TASKS),
    )


def is_known_broadcastable(df: DataFrame) -> bool:
    """Return whether file sizes show that ``df`` can be broadcast, without running a job."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if _EXPANDING_OPERATOR_PATTERN.search(plan.toString()):
        return False
    leaves = plan.collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return sum(sizes) <= broadcast_limit(df.sparkSession)


def size_in_bytes() -> Column:
    """Return an aggregate of the rows' size as JSON, which approximates their broadcast size."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
