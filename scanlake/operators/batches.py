"""Helpers for incremental batch processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.operators.frames import union_by_name


def build_batch_predicates(
    df: DataFrame, order_column: str, n_batches: int
) -> list[Column]:
    """Build range predicates on ``order_column`` that split rows into roughly equal batches.

    Every row of any table with that column matches exactly one predicate.
    """
    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    (upper_bounds,) = df.agg(
        F.percentile_approx(order_column, quantiles).cast("array<string>")
    ).first()
    data_type = df.schema[order_column].dataType
    predicates, in_earlier_batch = [], F.lit(False)
    for bound in (upper_bounds or [])[:-1]:
        within_bound = F.col(order_column).isNull() | (
            F.col(order_column) <= F.lit(bound).cast(data_type)
        )
        predicates.append(within_bound & ~in_earlier_batch)
        in_earlier_batch = within_bound
    return [*predicates, ~in_earlier_batch]


def filter_unstored_rows(
    batch: DataFrame, stored: DataFrame, time_column: str
) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``stored``; nulls compare as equal.

    Duplicates share the same ``time_column`` value, so only the batch's time range is read, and
    Parquet statistics prune the rest of the stored table.
    """
    data_type = batch.schema[time_column].dataType
    time_range = batch.agg(
        F.min(time_column).cast("string"), F.max(time_column).cast("string")
    ).first()
    stored_in_range = stored.where(
        F.col(time_column).between(
            *[F.lit(bound).cast(data_type) for bound in time_range]
        )
    )
    # A single aggregation both deduplicates before the shuffle and detects already stored rows.
    return (
        union_by_name(batch, stored_in_range.withColumn("_stored", F.lit(True)))
        .groupBy(stored.columns)
        .agg(F.count("_stored").alias("_stored"))
        .where(F.col("_stored") == 0)
        .drop("_stored")
    )
