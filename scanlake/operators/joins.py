"""Skew-resistant joins that stay distributed when one key holds much of the data."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.operators.frames import empty_frame
from scanlake.operators.salting import (
    SALT_COUNT_COLUMN,
    SALT_COLUMN,
    find_hot_keys,
    replicate_per_salt,
    add_salt,
)
from scanlake.plans.lineage import cached, materialize, materialize_and_measure
from scanlake.plans.sizing import (
    broadcast_limit,
    is_known_broadcastable,
    get_shuffle_partitions,
    size_in_bytes,
)

ROWS_PER_TILE = 1024


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured ``size`` is within the broadcast threshold."""
    return F.broadcast(df) if size <= broadcast_limit(df.sparkSession) else df


def anti_join_by_key(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing_df``.

    Intended for wide rows that are unique per key; only the key columns are compared. A frequently
    run job has few new keys, so broadcasting them avoids shuffling the full rows, however large
    ``existing_df`` is.
    """
    key = list(key)
    if existing_df.isEmpty():
        return df
    new_keys_df = df.select(key).join(existing_df, key, "left_anti")
    new_keys_df, size = materialize_and_measure(new_keys_df, size_in_bytes())
    if size == 0:
        return empty_frame(df.sparkSession, df.schema)
    return df.join(broadcast_if_small(new_keys_df, size), key, "left_semi")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    reread: bool = False,
) -> DataFrame:
    """Join a fact table with a lookup table that has few rows per key but may grow with the data.

    The lookup is broadcast if it fits the session's broadcast threshold; it is measured only when
    its file sizes are inconclusive. Otherwise this is a shuffle join, and every key with more than
    one partition's share of the fact rows is salted across as many partitions as it needs. Finding
    those hot keys takes an extra pass, so ``fact_df`` is checkpointed unless it is cheap to
    ``reread``. ``how`` must be inner, left, left_semi or left_anti.
    """
    on = list(on)
    if is_known_broadcastable(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), on, how)
    lookup_df, size = materialize_and_measure(lookup_df, size_in_bytes())
    if size <= broadcast_limit(fact_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), on, how)

    fact_df = fact_df if reread else materialize(fact_df)
    hot_keys_df = find_hot_keys(materialize(fact_df.groupBy(on).count()), on)
    replicated_df = replicate_per_salt(lookup_df.join(hot_keys_df, on, "left"))
    # Null join keys never match, so their rows can be spread across all partitions.
    has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
    salt_count = F.when(
        has_null_key, get_shuffle_partitions(fact_df.sparkSession)
    ).otherwise(F.col(SALT_COUNT_COLUMN))
    salted_df = add_salt(
        fact_df.join(hot_keys_df, on, "left").withColumn(SALT_COUNT_COLUMN, salt_count)
    )
    return salted_df.join(replicated_df, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


class RepeatedJoin(ExitStack):
    """Join the same large ``fact_df`` with a new lookup table in each iteration of a loop.

    A small lookup is broadcast. For a large one, the fact table is salted on its hot keys,
    repartitioned once and cached until the context exits, so later joins shuffle only the lookup.
    """

    def __init__(self, fact_df: DataFrame, key: str) -> None:
        super().__init__()
        self._facts, self._key = materialize(fact_df), key

    def join(self, lookup_df: DataFrame, size: int, how: str = "inner") -> DataFrame:
        """Join the fact table with a lookup of at most ``size`` bytes and one row per key."""
        if size <= broadcast_limit(lookup_df.sparkSession):
            return self._facts.join(F.broadcast(lookup_df), self._key, how)
        partitioned_df, hot_keys_df = self._placed
        replicated_df = replicate_per_salt(
            lookup_df.join(hot_keys_df, self._key, "left")
        ).hint("merge")
        return partitioned_df.join(replicated_df, [self._key, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    @cached_property
    def _placed(self) -> tuple[DataFrame, DataFrame]:
        fact_df, key = self._facts, self._key
        hot_keys_df = F.broadcast(
            materialize(find_hot_keys(materialize(fact_df.groupBy(key).count()), [key]))
        )
        salted_df = add_salt(fact_df.join(hot_keys_df, key, "left"))
        partitioned_df = salted_df.repartition(
            get_shuffle_partitions(fact_df.sparkSession), key, SALT_COLUMN
        )
        partitioned_df = self.enter_context(
            cached(partitioned_df.sortWithinPartitions(key, SALT_COLUMN))
        )
        # Spark reuses a cached table's partitioning and sort order only once the cache is populated.
        partitioned_df.count()
        return partitioned_df, hot_keys_df


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join on many-to-many keys, salting those with many left rows.

    Such a key has a small input but a large output, so adaptive query execution does not detect it
    as skew. Its left rows are split into tiles, and its right rows are replicated for each tile.
    """
    on = list(on)
    hot_keys_df, n_hot_keys = materialize_and_measure(
        left_df.groupBy(on)
        .agg(F.ceil(F.count("*") / rows_per_tile).alias("_tiles"))
        .where(F.col("_tiles") > 1),
        F.count("*"),
    )
    if n_hot_keys:
        left_df = add_salt(lookup_join(left_df, hot_keys_df, on, "left"), "_tiles")
        right_df = replicate_per_salt(
            lookup_join(right_df, hot_keys_df, on, "left"), "_tiles"
        )
        on = [*on, SALT_COLUMN]
    # An explicit partition count stops Spark from coalescing the small inputs into a few tasks.
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    return (
        left_df.repartition(n_partitions, *on)
        .join(right_df.repartition(n_partitions, *on), on)
        .drop(SALT_COLUMN)
    )
