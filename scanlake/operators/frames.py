"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanlake.operators.salting import row_salt
from scanlake.plans.sizing import estimate_sort_partitions

_SAMPLES_PER_TASK = 100


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, missing: list[str]) -> None:
        super().__init__(f"Missing required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a single error listing all of the ``columns`` that are missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that Spark can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).where(F.lit(False)).select(*null_columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply :func:`union_by_name`, adding each DataFrame's label as ``label_column``."""
    return union_by_name(
        *[
            df.withColumn(label_column, F.lit(label))
            for label, df in dfs_by_label.items()
        ]
    )


def group_by_wide_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for sort-based aggregations, such as collecting lists.

    Prefixing the grouping key with its hash means the sort rarely has to compare key strings.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def group_in_balanced_partitions(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Variant of :func:`group_by_wide_key` for cheap-to-reread wide rows with mostly unique keys.

    Partial aggregation before the shuffle would save little and sort a whole input split in each
    task. Rows are instead repartitioned by key first, with the partition count scaled to the row
    count. Sampling detects hot keys that would fill half a partition; those are salted across all
    partitions and aggregated in two stages.
    """
    n_rows = df.count()
    n_partitions = estimate_sort_partitions(df.sparkSession, n_rows)
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    sampled_hashes = hashed.select("_hash").sample(
        min(1.0, _SAMPLES_PER_TASK * n_partitions / max(n_rows, 1)), 0
    )
    # Yields at most about two hot keys per partition.
    hot_keys = (
        sampled_hashes.groupBy("_hash")
        .count()
        .where(F.col("count") > _SAMPLES_PER_TASK / 2)
    )
    is_hot = F.col("_hash").isin([key_hash for key_hash, _ in hot_keys.collect()])
    subsets = (
        hashed.where(~is_hot).repartition(n_partitions, "_hash"),
        hashed.where(is_hot).repartition(n_partitions, row_salt(df)),
    )
    return union_by_name(
        *[subset.groupBy("_hash", *keys).agg(*aggregates) for subset in subsets]
    ).drop("_hash")


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Spark does not push such filters below a generator.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))
