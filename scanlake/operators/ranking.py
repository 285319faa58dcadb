"""Top-k, row numbering and ranking for groups too large for a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scanlake.functions.expressions import or_default
from scanlake.operators.salting import row_salt
from scanlake.plans.lineage import materialize
from scanlake.plans.sizing import estimate_sort_partitions
from scanlake.schemas import BOOLEAN, LONG, build_struct

TASK_COLUMN = "_task"
_SAMPLES_PER_TASK = 100
_MIN_ROWS_PER_TASK = 1000
_SLICE_KEY = ("_group", "_slice")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the ``place`` column.

    Spark keeps only ``k`` rows per group and partition before the shuffle (``WindowGroupLimit``),
    so a large group is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each of a few large groups, such as runs.

    ``order_by`` must break all ties between distinct rows, or a retried task may number them
    differently.
    """
    row_number = start + F.col("_offset") + F.col("_row") - F.col("_first_row")
    with_offsets_df = _with_offsets(_slice(df, group_by, order_by), F.lit(1))
    return with_offsets_df.select(*df.columns, row_number.alias(output_col))


def with_exclusive_cumsum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` over the preceding rows of each group.

    Supports any number and size of groups. Only a group that continues from an earlier slice needs
    an offset, and each slice has at most one such group, which bounds the broadcast size.
    """
    sliced_df = _slice(df, group_by, order_by)
    offsets_df = _compute_slice_offsets(sliced_df, F.col(value_col)).where(
        F.col("_offset") != 0
    )
    local_cumsum = _exclusive_cumsum(
        value_col, Window.partitionBy(*_SLICE_KEY).orderBy(*order_by)
    )
    cumsum = or_default(F.col("_offset"), 0) + local_cumsum
    joined_df = sliced_df.join(F.broadcast(offsets_df), list(_SLICE_KEY), "left")
    return joined_df.select(*df.columns, cumsum.alias(output_col))


def sort_with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort a few large groups and add each row's rank: 1 plus the count of strictly earlier rows.

    Rows are shuffled once and ranked within their slices. The offsets come from per-slice row
    counts, which read only the key columns.
    """
    sliced_df, n_partitions = _with_key_ranges(df, [*group_by, *order_by])
    sliced_df = sliced_df.withColumn("_group", F.struct(*group_by))
    # At most two rows per partition plus one per group, which bounds the broadcast size.
    counts_df = sliced_df.groupBy(*_SLICE_KEY).count()
    offset = _exclusive_cumsum(
        "count", Window.partitionBy("_group").orderBy("_slice")
    ).alias("_offset")
    local_rank = F.rank().over(
        Window.partitionBy(TASK_COLUMN, *group_by, "_slice").orderBy(*order_by)
    )
    with_offsets_df = sliced_df.join(
        F.broadcast(counts_df.select(*_SLICE_KEY, offset)), list(_SLICE_KEY)
    )
    # The window's sort already leaves each partition in its final order.
    rank = (F.col("_offset") + local_rank).alias(output_col)
    return with_offsets_df.repartitionById(n_partitions, F.col(TASK_COLUMN)).select(
        *df.columns, rank
    )


def rank_sorted_files(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the same ranks as :func:`sort_with_rank` for rows read from pre-sorted files.

    Each file must hold one group, and a group's files must be ordered by name. A row's rank is then
    the row number of the first row it ties with, which is in the same file block unless the block
    starts with that tie. Only per-block summaries are shuffled; rows are ranked as they are read.
    """
    row_id = F.col("_row")
    sort_key = F.struct(*order_by)
    indexed_df = df.withColumns(
        {
            "_row": F.monotonically_increasing_id(),
            "_file": F.input_file_name(),
            "_start": F.input_file_block_start(),
        }
    ).withColumn("_block", F.xxhash64("_file", "_start"))

    # One row per file block, which bounds the broadcast size.
    block_cols = ["_block", "_file", "_start", *group_by]
    edges_df = _with_tie_starts(
        indexed_df.select("_row", *block_cols, *order_by), order_by
    ).where("_edge")
    blocks_df = edges_df.groupBy(block_cols).agg(
        (F.max(row_id) - F.min(row_id) + 1).alias("_size"),
        F.min(row_id).alias("_first_row"),
        F.min(sort_key).alias("_first_tie"),
        F.max(
            F.struct(sort_key.alias("tie"), (-F.col("_first")).alias("before"))
        ).alias("_last"),
    )
    block_window = Window.partitionBy(*group_by).orderBy("_file", "_start")
    offset = _exclusive_cumsum("_size", block_window) + 1 - F.col("_first_row")
    last_tie = F.col("_last").withField(
        "before", F.col("_last.before") - F.col("_shift")
    )
    prev_tie = F.max(last_tie).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_rank = F.when(
        prev_tie["tie"] == F.col("_first_tie"), -prev_tie["before"]
    ).alias("_carried")
    blocks_df = blocks_df.withColumn("_shift", offset).select(
        "_block", "_first_row", "_shift", carried_rank
    )

    first_tie_rank = F.when(F.col("_first") == F.col("_first_row"), F.col("_carried"))
    rank = F.coalesce(first_tie_rank, F.col("_first") + F.col("_shift")).alias(
        output_col
    )
    tie_starts_df = _with_tie_starts(indexed_df.drop("_file", "_start"), order_by)
    return tie_starts_df.join(F.broadcast(blocks_df), "_block").select(
        *df.columns, rank
    )


def _with_tie_starts(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_first``, the ``_row`` of the first row with the same sort key in a sorted ``_block``.

    Also add ``_edge``, which flags a few rows, including the first and last of every block.
    """

    def mark_tie_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key, prev_tie_start = None, 0
        for batch in batches:
            key_arrays = batch.select(["_block", *order_by]).columns
            codes = [
                array.dictionary_encode("encode").indices.to_numpy()
                for array in key_arrays
            ]
            changed = np.diff(codes, prepend=-1) != 0
            is_tie_start = changed.any(axis=0)
            is_edge = changed[0] | np.roll(changed[0], -1)
            is_tie_start[0] = [array[0] for array in key_arrays] != prev_key
            tie_starts = np.maximum.accumulate(
                np.where(is_tie_start, batch["_row"].to_numpy(), prev_tie_start)
            )
            prev_key = [array[-1] for array in key_arrays]
            prev_tie_start = tie_starts[-1]
            marked_batch = batch.append_column("_first", pa.array(tie_starts))
            yield marked_batch.append_column("_edge", pa.array(is_edge))

    return df.mapInArrow(
        mark_tie_starts, build_struct(df.schema, _first=LONG, _edge=BOOLEAN)
    )


def partition_by_key_range(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ascending ``key`` and add the partition ID as ``_task``.

    Windows and aggregations whose keys include ``_task`` need no further shuffle.
    """
    sliced_df, n_partitions = _with_key_ranges(df, key)
    return sliced_df.drop("_slice").repartitionById(n_partitions, F.col(TASK_COLUMN))


def _with_key_ranges(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with ``_task`` and ``_slice`` columns, along with the partition count.

    ``_slice`` increases with the key and never splits a tie. The range bounds are sampled once and
    then fixed, so every pass over ``df`` uses the same ones. A key equal to a bound gets its own
    slice. A key frequent enough to appear as several bounds is salted across that many partitions.
    """
    sort_key = F.struct(*key)
    keys_df = df.select(sort_key.alias("tie"))
    json_bounds = _sample_range_bounds(keys_df)
    bounds = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"), ArrayType(keys_df.schema["tie"].dataType)
    )
    bound_counts = Counter(json_bounds)
    salt_counts = F.from_json(
        F.lit(str([bound_counts[bound] for bound in json_bounds])), "array<int>"
    )

    # Binary search for the number of bounds below the key, using one projection per step.
    bound_index = F.col("_below")
    search_df = df.select("*", sort_key.alias("_tie"), F.lit(0).alias("_below"))
    for bit in reversed(range(len(json_bounds).bit_length())):
        exceeds_bound = F.get(bounds, bound_index + (2**bit - 1)) < F.col("_tie")
        search_df = search_df.withColumn(
            "_below", F.when(exceeds_bound, bound_index + 2**bit).otherwise(bound_index)
        )
    is_bound = F.get(bounds, bound_index).eqNullSafe(F.col("_tie"))
    salt = F.pmod(row_salt(df), F.get(salt_counts, bound_index))
    sliced_df = search_df.select(
        *df.columns,
        (2 * bound_index + is_bound.cast("int")).alias("_slice"),
        (bound_index + F.when(is_bound, salt).otherwise(0))
        .cast("int")
        .alias(TASK_COLUMN),
    )
    return sliced_df, len(json_bounds) + 1


def _sample_range_bounds(keys_df: DataFrame) -> list[str]:
    """Return ascending ``tie`` values, as JSON, that split the rows into roughly equal partitions."""
    n_rows = keys_df.count()
    n_partitions = min(
        estimate_sort_partitions(keys_df.sparkSession, n_rows),
        n_rows // _MIN_ROWS_PER_TASK,
    )
    if n_partitions < 2:
        return []
    sample_size = _SAMPLES_PER_TASK * n_partitions
    sample_df = (
        keys_df.sample(sample_size / n_rows, seed=0)
        .orderBy("tie")
        .limit(2 * sample_size)
    )
    sample = [key for (key,) in sample_df.select(F.to_json("tie")).collect()]
    return [sample[len(sample) * i // n_partitions] for i in range(1, n_partitions)]


def _slice(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the groups into sorted, numbered slices, each with consecutive ``_row`` IDs.

    The result is materialized because the range bounds are sampled and must not change between the
    passes that read it.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols)).withColumn(
        "_group", F.struct(*group_by)
    )


def _with_offsets(sliced_df: DataFrame, weight: Column) -> DataFrame:
    """Add each group's ``_first_row`` per slice and ``_offset``, its total weight in prior slices."""
    # At most one row per slice plus one per group, which bounds the broadcast size.
    return sliced_df.join(
        F.broadcast(_compute_slice_offsets(sliced_df, weight)), list(_SLICE_KEY)
    )


def _compute_slice_offsets(sliced_df: DataFrame, weight: Column) -> DataFrame:
    offset = _exclusive_cumsum(
        "_weight", Window.partitionBy("_group").orderBy("_slice")
    )
    return (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(F.sum(weight).alias("_weight"), F.min("_row").alias("_first_row"))
        .select(*_SLICE_KEY, "_first_row", offset.alias("_offset"))
    )


def _exclusive_cumsum(value_col: str, window: WindowSpec) -> Column:
    return or_default(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)), 0
    )
