"""Exact substring deduplication using a distributed suffix sort with hash-based comparisons.

Suffixes that share their first ``length`` bytes have the same anchor at the same offset, so the
suffix array of the corpus can be built bucket by bucket, with one bucket per anchor:

1. Shuffle only the anchor hashes to find the buckets that contain more than one suffix.
2. Extract the segments of those buckets, then sort and deduplicate them map-side. A heavily
   duplicated passage is therefore shuffled only once per batch.
3. Shuffle the remaining segments by bucket and sort all their suffixes. Among equal adjacent
   entries in the suffix array, keep the earliest occurrence.

A hot anchor, shared by very many documents, would produce a skewed bucket. Its suffixes are instead
partitioned individually by the hash of their full window. Hashes only determine which suffixes are
compared; removal is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scanlake.llm.anchors import AnchorSegmenter, Segments
from scanlake.llm.arrays import (
    build_binary_array,
    changes,
    find_in_sorted,
    flatten_binary_array,
    sizes_to_offsets,
    concat_ranges,
    runs,
    split_last_group,
)
from scanlake.llm.columns import text_bytes
from scanlake.llm.suffix_sort import HashedText
from scanlake.operators.frames import union_by_name
from scanlake.plans.sizing import get_shuffle_partitions

HOT_ANCHOR_THRESHOLD = 4096
_SAMPLES_PER_HOT_ANCHOR = 32
_MAX_HOT_ANCHORS = 2**20
_SEGMENTS_PER_SORT = 2**14
_SEGMENTS_PER_SPLIT = 2**8

# Segments that still need sorting carry their bytes. Null bytes mark a confirmed duplicate.
_SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "n_windows": pa.int32(),
        "lead": pa.int32(),
        "bytes": pa.binary(),
    }
)
_SEGMENT_SORT_KEYS = ("key", "doc_id", "start")


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, skew_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings may overlap, never span documents, and are matched against the original input.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, ``[start, end)``) and
    ``kept`` (the remaining bytes; a span boundary may split a multi-byte character).

    Nothing is removed from null, empty or short texts, or from rows with a null id, which cannot be
    ordered. Rows with the same id are deduplicated, keeping the text that sorts first. Other
    columns are ignored. ``skew_threshold`` is the document count at which an anchor's bucket is
    split; it does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    input_df = docs.select("doc_id", text_bytes().alias("bytes"))
    # A redundant cast would leave an alias in the plan that prevents Spark from reusing the shuffle.
    if input_df.dtypes[0][1] != "bigint":
        input_df = input_df.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    texts_df = input_df.where(F.col("doc_id").isNotNull())
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts_df, length, skew_threshold)
    )

    shared_anchors_df = (
        _extract_anchors(texts_df, length, hot_anchors)
        .withColumn("n", F.count("*").over(Window.partitionBy("key")))
        .where(F.col("n") > 1)
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("shared"))
    )
    # Both joins below reuse this single shuffle of the texts.
    unique_docs_df = (
        texts_df.repartition(num_partitions, "doc_id")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("bytes"))
        )
        .where(F.col("copy") == 1)
        .drop("copy")
    )
    duplicate_windows_df = (
        unique_docs_df.join(shared_anchors_df.hint("merge"), "doc_id", "left")
        .mapInArrow(
            partial(_extract_and_deduplicate_segments, length, hot_anchors),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        .repartition(num_partitions, "key")
        .sortWithinPartitions(*_SEGMENT_SORT_KEYS)
        .mapInArrow(
            partial(_find_duplicates_in_buckets, length),
            from_arrow_schema(_SEGMENT_SCHEMA),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "n_windows"))).alias(
                "windows"
            )
        )
    )
    annotated_df = union_by_name(
        unique_docs_df.join(duplicate_windows_df.hint("merge"), "doc_id", "left"),
        input_df.where(F.col("doc_id").isNull()),
    )
    spans = F.coalesce(_merge_windows_into_spans(F.col("windows"), length), F.array())
    return annotated_df.withColumn("spans", spans).select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("bytes"), F.col("spans")).alias("kept"),
    )


def _extract_anchors(
    texts_df: DataFrame, length: int, left_out: Broadcast | None = None
) -> DataFrame:
    return texts_df.mapInArrow(
        partial(_emit_anchors, length, left_out), "key bigint, doc_id bigint"
    )


def _find_hot_anchors(
    texts_df: DataFrame, length: int, skew_threshold: int
) -> np.ndarray:
    """Return the sorted keys of anchors whose document count, estimated from a sample, is high.

    An anchor is hot when its estimated count is at least ``skew_threshold``.
    """
    sample_interval = max(1, skew_threshold // _SAMPLES_PER_HOT_ANCHOR)
    hot_anchors_df = (
        _extract_anchors(
            texts_df.where(F.pmod(F.xxhash64("doc_id"), sample_interval) == 0), length
        )
        .groupBy("key")
        .count()
        .where(F.col("count") * sample_interval >= skew_threshold)
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors_df.toArrow()["key"].to_numpy())


def _merge_windows_into_spans(windows: Column, length: int) -> Column:
    """Merge sorted, disjoint runs of windows into the maximal byte spans they cover."""

    def end_offset(run: Column) -> Column:
        return run["start"] + run["n_windows"] + (length - 1)

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(end_offset(left) < right["start"], F.lit(True))

    first_runs = F.filter(windows, lambda run, i: has_gap(F.get(windows, i - 1), run))
    last_runs = F.filter(windows, lambda run, i: has_gap(run, F.get(windows, i + 1)))
    return F.zip_with(
        first_runs,
        last_runs,
        lambda a, b: F.struct(a["start"].alias("start"), end_offset(b).alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    fragments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(fragments, "").cast("binary")


def _iter_segments(
    batch: pa.RecordBatch, segmenter: AnchorSegmenter
) -> Iterator[tuple[Segments, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield segments with their row indices, plus the batch's flattened bytes and offsets."""
    data, offsets = flatten_binary_array(batch["bytes"])
    for segments in segmenter.segments(data, offsets):
        if len(segments.key):
            yield segments, np.searchsorted(
                offsets, segments.start, "right"
            ) - 1, data, offsets


def _emit_anchors(
    length: int, left_out: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchor keys, excluding those in ``left_out``.

    Two rows per anchor are enough to detect a duplicate within a document.
    """
    segmenter = AnchorSegmenter(length)
    for batch in batches:
        for segments, row_indices, _, _ in _iter_segments(batch, segmenter):
            order = np.argsort(segments.key, kind="stable")
            keys = segments.key[order]
            row_indices = row_indices[order]
            emit_mask = concat_ranges(0, runs(keys, row_indices)[1]) < 2
            if left_out is not None:
                emit_mask &= find_in_sorted(left_out.value, keys) < 0
            yield pa.record_batch(
                {
                    "key": keys[emit_mask],
                    "doc_id": batch["doc_id"].take(row_indices[emit_mask]),
                }
            )


def _extract_and_deduplicate_segments(
    length: int, crowded: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the segments of shared anchors and deduplicate them map-side.

    Segments of the hot anchors in ``crowded`` are exploded into single windows to avoid skew.
    """
    segmenter = AnchorSegmenter(length)
    for segments in _extract_shared_segments(segmenter, crowded.value, batches):
        sorted_segments = segments.sort_by(
            [(name, "ascending") for name in _SEGMENT_SORT_KEYS]
        )
        unique_segments, duplicates = _deduplicate_segments(sorted_segments)
        yield duplicates
        is_hot = find_in_sorted(crowded.value, unique_segments["key"].to_numpy()) >= 0
        yield unique_segments.filter(~is_hot)
        hot_segments = unique_segments.filter(is_hot)
        for start in range(0, len(hot_segments), _SEGMENTS_PER_SPLIT):
            yield _explode_windows(
                hot_segments[start : start + _SEGMENTS_PER_SPLIT], segmenter
            )


def _extract_shared_segments(
    segmenter: AnchorSegmenter, crowded: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for segments, row_indices, data, offsets in _iter_segments(batch, segmenter):
            shared_keys = np.sort(
                batch["shared"][row_indices[0] : row_indices[-1] + 1]
                .flatten()
                .to_numpy()
            )
            candidates = np.flatnonzero(
                (find_in_sorted(shared_keys, segments.key) >= 0)
                | (find_in_sorted(crowded, segments.key) >= 0)
            )
            for chunk_start in range(0, len(candidates), _SEGMENTS_PER_SORT):
                chunk = candidates[chunk_start : chunk_start + _SEGMENTS_PER_SORT]
                key, start, n_windows, lead = (column[chunk] for column in segments)
                sizes = n_windows + segmenter.length - 1
                segment_bytes = build_binary_array(
                    data[concat_ranges(start, sizes)], sizes_to_offsets(sizes)
                )
                doc_id = batch["doc_id"].take(row_indices[chunk])
                start = start - offsets[row_indices[chunk]]
                pending.append(
                    pa.record_batch(
                        [key, doc_id, start, n_windows, lead, segment_bytes],
                        _SEGMENT_SCHEMA,
                    )
                )
                if sum(map(len, pending)) >= _SEGMENTS_PER_SORT:
                    yield pa.concat_batches(pending)
                    pending = []
    if pending:
        yield pa.concat_batches(pending)


def _explode_windows(
    segments: pa.RecordBatch, segmenter: AnchorSegmenter
) -> pa.RecordBatch:
    """Return one segment per window, keyed by the hash of the full window."""
    data, offsets = flatten_binary_array(segments["bytes"])
    _, doc_id, start, n_windows, _ = _numeric_columns(segments)
    windows = sliding_window_view(data, segmenter.length)[
        concat_ranges(offsets[:-1], n_windows)
    ]
    ones = np.ones(len(windows), np.int32)
    columns = [
        segmenter.window_keys(windows),
        np.repeat(doc_id, n_windows),
        concat_ranges(start, n_windows),
        ones,
        np.zeros_like(ones),
        build_binary_array(windows.ravel(), sizes_to_offsets(ones * segmenter.length)),
    ]
    return pa.record_batch(columns, _SEGMENT_SCHEMA)


def _find_duplicates_in_buckets(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find all duplicates in a stream of buckets, buffering only a bucket's distinct segments."""
    buffered = pa.RecordBatch.from_pylist([], _SEGMENT_SCHEMA)
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null())
        candidates = pa.concat_batches(
            [buffered, batch.filter(batch["bytes"].is_valid())]
        )
        unique_segments, duplicates = _deduplicate_segments(candidates)
        complete_buckets, buffered = split_last_group(unique_segments, ["key"])
        yield duplicates
        yield _find_duplicate_windows(complete_buckets, length)
    yield _find_duplicate_windows(buffered, length)


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate segments by sorting on their full bytes; a match covers all their windows.

    The input must be sorted by key and position. Returns the unique segments, in the same order,
    and the duplicates.
    """
    data, offsets = flatten_binary_array(segments["bytes"])
    key, doc_id, start, n_windows, _ = _numeric_columns(segments)
    order, is_duplicate = HashedText(data).sort_suffixes(
        offsets[:-1], np.diff(offsets), key
    )
    duplicate_idx = order[is_duplicate]
    unique_segments = segments.take(np.sort(order[~is_duplicate]))
    return unique_segments, _build_duplicate_rows(
        doc_id[duplicate_idx], start[duplicate_idx], n_windows[duplicate_idx]
    )


def _find_duplicate_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Sort all suffixes of complete buckets by their first ``length`` bytes; return duplicates."""
    _, sizes = runs(segments["key"].to_numpy())
    segments = segments.filter(np.repeat(sizes > 1, sizes))
    data, offsets = flatten_binary_array(segments["bytes"])
    key, doc_id, start, n_windows, lead = _numeric_columns(segments)

    segment_idx = np.repeat(np.arange(len(key)), n_windows)
    window_offset = concat_ranges(0, n_windows)
    bucket = (np.cumsum(changes(key)) * length + lead)[segment_idx] - window_offset
    bucket_order = np.argsort(bucket, kind="stable")
    order, is_duplicate = HashedText(data).sort_suffixes(
        (offsets[segment_idx] + window_offset)[bucket_order],
        np.full(len(segment_idx), length),
        bucket[bucket_order],
    )
    duplicate_idx = np.sort(bucket_order[order[is_duplicate]])
    run_starts, run_lengths = runs(
        segment_idx[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    segment_idx = segment_idx[duplicate_idx[run_starts]]
    window_offset = window_offset[duplicate_idx[run_starts]]
    return _build_duplicate_rows(
        doc_id[segment_idx], start[segment_idx] + window_offset, run_lengths
    )


def _build_duplicate_rows(
    doc_id: np.ndarray, start: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    """Build rows for duplicates, merging adjacent runs. ``doc_id`` serves as the partition key."""
    order = np.lexsort((start, doc_id))
    doc_id = doc_id[order]
    start = start[order]
    cum_windows = sizes_to_offsets(n_windows[order])
    run_starts, run_lengths = runs(doc_id, start - cum_windows[:-1])
    doc_id = doc_id[run_starts]
    merged_counts = cum_windows[run_starts + run_lengths] - cum_windows[run_starts]
    null_bytes = pa.nulls(len(run_starts), pa.binary())
    return pa.record_batch(
        [
            doc_id,
            doc_id,
            start[run_starts],
            merged_counts,
            np.zeros_like(merged_counts),
            null_bytes,
        ],
        _SEGMENT_SCHEMA,
    )


def _numeric_columns(segments: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in segments.columns[:-1]]
