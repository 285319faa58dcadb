"""Exact deduplication by most-significant-digit radix partitioning, without content hashes.

Documents are partitioned by their leading bytes, then recursively by the following bytes, until a
partition holds a single document or its texts are exhausted. A *digit* is the chunk of bytes
compared at one level. Digits widen with each level, so even very long duplicates need few levels.

A partition that exceeds the per-task row count or byte limit is split by additional Spark jobs.
Every other partition is shuffled once, to a task that finishes splitting it locally. A large
duplicate group is never shuffled to a single task: the row to keep is chosen by partial aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.arrays import runs, rebatch_by_group
from scanlake.llm.columns import WHITESPACE, doc_id_nulls_last, text_or_empty
from scanlake.operators.frames import union_by_name
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_as_table
from scanlake.plans.sizing import get_shuffle_partitions

PARTITION_BYTES = 2**24
# Added to each row's text size, so that a partition of many short rows also counts as large.
_ROW_OVERHEAD_BYTES = 2**11
_SMALL_GROUP_ROWS = 256
_INITIAL_CHUNK_BYTES = 64
_CHUNK_GROWTH_FACTOR = 8
_MAX_CHUNK_BYTES = 2**20
_BRANCH_KEY = ("node", "digit")


def remove_whitespace(text: Column) -> Column:
    """Return the comparison key of a text: its UTF-8 bytes with ASCII whitespace removed."""
    stripped = reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)
    return F.coalesce(stripped, F.lit("")).cast("binary")


def mark_duplicates(
    docs: DataFrame, max_partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are duplicates if they are identical after removing whitespace; null, empty and blank
    texts form one group. The row with the most characters is kept, with ties broken by smallest id
    (nulls last). Identical rows are counted separately, and exactly one row per group is ``kept``.
    ``max_partition_bytes`` limits how much of one radix partition a task holds, and does not
    affect the result.
    """
    pending_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(
            (-F.length(text_or_empty())).alias("size"), doc_id_nulls_last().alias("id")
        ).alias("rank"),
        F.lit(0).cast("bigint").alias("node"),
    )
    text = F.col("row.text").cast("string")
    small_partitions, large_groups = [], []
    offset, width = 0, _INITIAL_CHUNK_BYTES
    rows_per_task = docs.count() // get_shuffle_partitions(docs.sparkSession)
    is_oversized = (F.col("n") > max(rows_per_task, _SMALL_GROUP_ROWS)) | (
        F.col("load") > max_partition_bytes
    )
    while True:
        pending_df = pending_df.withColumn("digit", _text_chunk(text, offset, width))
        estimated_bytes = F.sum(
            F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_OVERHEAD_BYTES
        )
        oversized_df = materialize_as_table(
            pending_df.groupBy(*_BRANCH_KEY)
            .agg(F.count("*").alias("n"), estimated_bytes.alias("load"))
            .where((F.col("n") > 1) & is_oversized)
            .select(*_BRANCH_KEY, F.monotonically_increasing_id().alias("child"))
        )
        partition_key = F.xxhash64(F.lit(offset), *_BRANCH_KEY).alias("part")
        if oversized_df.isEmpty():
            small_partitions.append(pending_df.select("row", "rank", partition_key))
            break
        joined_df = lookup_join(
            pending_df, oversized_df, _BRANCH_KEY, "left", reread=True
        )
        small_partitions.append(
            joined_df.where(F.col("child").isNull()).select(
                "row", "rank", partition_key
            )
        )
        next_level_df = materialize_as_table(
            joined_df.where(F.col("child").isNotNull()).select(
                "row",
                "rank",
                F.col("child").alias("node"),
                (F.length("digit") < width).alias("ended"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        large_groups.append(
            next_level_df.where("ended").withColumn("offset", F.lit(offset))
        )
        pending_df = next_level_df.where(~F.col("ended")).select("row", "rank", "node")
        offset = offset + width
        width = min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)

    marked_dfs = [_mark_within_partitions(union_by_name(*small_partitions))]
    if large_groups:
        marked_dfs.append(_mark_large_groups(union_by_name(*large_groups)))
    added_cols = ("keep_id", "group_size", "kept")
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return union_by_name(*marked_dfs).select(*input_cols, *added_cols)


def drop_exact_duplicates(
    docs: DataFrame, max_partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Return the rows that :func:`mark_duplicates` keeps, with their original columns."""
    packed_df = docs.select("doc_id", "text", _pack_other_columns(docs).alias("others"))
    deduped_df = (
        mark_duplicates(packed_df, max_partition_bytes)
        .where("kept")
        .select("doc_id", "text", "others.*")
    )
    return deduped_df.select(*[deduped_df[f"`{name}`"] for name in docs.columns])


def group_equal_texts(texts: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield the indices of each group of identical texts."""
    stack = [(list(range(len(texts))), 0, _INITIAL_CHUNK_BYTES)]
    while stack:
        indices, offset, width = stack.pop()
        buckets = defaultdict(list)
        for index in indices:
            buckets[texts[index][offset : offset + width]].append(index)
        for digit, bucket in buckets.items():
            if len(bucket) == 1 or len(digit) < width:
                yield bucket
            else:
                stack.append(
                    (
                        bucket,
                        offset + width,
                        min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES),
                    )
                )


def _text_chunk(text: Column, offset: int, width: int) -> Column:
    """Return up to ``width`` bytes of the comparison key, starting at ``offset``.

    A prefix of the text is usually enough; the full text is the fallback.
    """

    def extract_chunk(source: Column) -> Column:
        return F.substring(remove_whitespace(source), offset + 1, width)

    prefix_chunk = extract_chunk(
        F.left(text, F.lit(min(2 * (offset + width), 2**31 - 1)))
    )
    return F.when(F.length(prefix_chunk) == width, prefix_chunk).otherwise(
        extract_chunk(text)
    )


def _pack_other_columns(docs: DataFrame) -> Column:
    return F.struct("*", F.lit(True).alias("_filler")).dropFields("doc_id", "text")


def _mark_within_partitions(df: DataFrame) -> DataFrame:
    """Shuffle each radix partition to a single task and mark its duplicates there.

    Hash collisions on ``part`` are harmless: the colliding partitions are processed together.
    """
    schema = df.select("row").schema
    schema = (
        schema.add("keep_id", "long").add("group_size", "long").add("kept", "boolean")
    )
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "part")
        .sortWithinPartitions("part")
        .mapInArrow(_mark_batches, schema)
    )


def _mark_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whitespace = WHITESPACE.encode()
    for batch in rebatch_by_group(batches, ["part"]):
        row, rank = batch["row"], batch["rank"]
        texts = row.field("text").cast(pa.binary()).fill_null(b"")
        sort_keys = list(
            zip(rank.field("size").to_pylist(), rank.field("id").to_pylist())
        )
        keep_index = np.arange(len(batch))
        group_size = np.ones(len(batch), np.int64)
        starts, sizes = runs(batch["part"].to_numpy())
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            partition = texts[start : start + size].to_pylist()
            for group in group_equal_texts(
                [text.translate(None, whitespace) for text in partition]
            ):
                indices = [start + index for index in group]
                keep_index[indices] = min(indices, key=sort_keys.__getitem__)
                group_size[indices] = len(group)
        yield pa.record_batch(
            {
                "row": row,
                "keep_id": row.field("doc_id").cast(pa.int64()).take(keep_index),
                "group_size": group_size,
                "kept": keep_index == np.arange(len(batch)),
            }
        )


def _mark_large_groups(df: DataFrame) -> DataFrame:
    best_row = F.min(
        F.struct("rank", "serial", F.col("row.doc_id").cast("bigint").alias("doc_id"))
    )
    groups_df = df.groupBy("offset", "node").agg(
        best_row.alias("best"), F.count("*").alias("group_size")
    )
    return lookup_join(df, groups_df, ["offset", "node"], reread=True).select(
        "row",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("best.serial")).alias("kept"),
    )
