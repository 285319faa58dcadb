"""Approximate distinct counts, frequent items and quantiles using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from scanlake.functions.expressions import null_safe_hash, or_default
from scanlake.ledger.calls import call_duration_seconds
from scanlake.operators.frames import union_by_name
from scanlake.schemas import DATE, ISSUE_KEY_COLUMNS, LONG, build_struct
from scanlake.sinks.stores import RunStore

_DISTINCT_COUNT_KEYS = {
    "repos": ("repository",),
    "vulnerabilities": ("vulnerability_id",),
    "issues": ISSUE_KEY_COLUMNS,
}
# 2^14 HyperLogLog registers use at most 16 KB and give a standard error of 0.8%.
_LOG2_REGISTERS = 14

# At this size, a frequent-items sketch has a count error of at most 0.022% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
_SKETCHES_PER_MERGE = 256

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def sketch_store(spark: SparkSession, path: str) -> RunStore:
    """Return the store for the ``sketches`` table, which has one row per run."""
    schema = build_struct(
        run_date=DATE,
        n_findings=LONG,
        **dict.fromkeys(_DISTINCT_COUNT_KEYS, BinaryType()),
    )
    return RunStore(spark, path, {"sketches": schema}, anchor="sketches")


def write_sketches(findings: DataFrame, store: RunStore) -> None:
    """Write HyperLogLog sketches for each run in ``findings``, replacing that run's existing ones."""
    sketch_aggs = [
        F.hll_sketch_agg(null_safe_hash(*columns), _LOG2_REGISTERS).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    per_run = findings.groupBy("run_date").agg(
        F.count("*").alias("n_findings"), *sketch_aggs
    )
    store.publish({"sketches": per_run})


def estimate_distinct_counts(store: RunStore) -> DataFrame:
    """Estimate distinct repositories, vulnerabilities and issues per run and overall ('all').

    Reads only the stored sketches.
    """
    per_run = store.read("sketches").withColumn(
        "scope", F.col("run_date").cast("string")
    )
    overall = per_run.agg(
        F.lit("all").alias("scope"),
        or_default(F.sum("n_findings"), 0).alias("n_findings"),
        *[F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_KEYS],
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in _DISTINCT_COUNT_KEYS
    ]
    return union_by_name(per_run, overall).select("scope", "n_findings", *estimates)


def estimate_frequent_versions(
    findings: DataFrame, min_share: float = 0.00175
) -> DataFrame:
    """Estimate which package versions account for at least ``min_share`` of package findings.

    Each task shuffles a single sketch instead of its rows. Sketches are merged in two stages so
    that no single task has to merge the sketches of the entire cluster.
    """
    item = F.struct(
        "package_name",
        or_default(F.col("installed_version"), "").alias("installed_version"),
    )
    max_items_tracked = F.lit(_MAX_ITEMS_TRACKED)
    top_k = F.lit(2 * math.ceil(1 / min_share))
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    return (
        findings.where(F.col("package_name") != "")
        .select(
            F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge"),
            F.to_json(item).alias("item"),
        )
        .groupBy("merge")
        .agg(
            F.call_function("approx_top_k_accumulate", "item", max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("n").alias("n"),
        )
        .select("n", F.inline("top"))
        .where(F.col("count") >= min_share * F.col("n"))
        .select(
            F.json_tuple("item", "package_name", "installed_version").alias(
                "package_name", "installed_version"
            ),
            F.col("count").alias("approx_findings"),
        )
    )


def estimate_duration_quantiles(
    calls: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles per step over calls that ran the tool, including failures."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("seconds", fractions, _QUANTILE_ACCURACY)
    return (
        calls.where(
            ~F.col("output_existed") & (F.col("finished_at") >= F.col("started_at"))
        )
        .select(
            "call_id",
            "step_name",
            "timed_out",
            call_duration_seconds().alias("seconds"),
        )
        .distinct()
        .groupBy("step_name")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("timed_out").alias("n_timed_out"),
            F.max("seconds").alias("max_seconds"),
            *[
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
