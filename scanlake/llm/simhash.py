"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so a group of exact copies takes only one entry in the index in
:mod:`~scanlake.llm.byte_index`. Each block of that index emits a spanning forest instead of all
matching pairs, and the forests are merged using distributed connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import lookup
from scanlake.llm.arrays import make_binary_udf, rebatch_by_group
from scanlake.llm.byte_index import build_block_masks, link_within_blocks
from scanlake.llm.columns import MAX_DOC_ID, doc_id_nulls_last, text_bytes
from scanlake.operators.graph import connected_components
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_as_table
from scanlake.plans.sizing import get_shuffle_partitions

SEED = 42
HOT_BLOCK_THRESHOLD = 256
_HASHES_PER_BATCH = 2**15
_NODE_TYPE = "struct<id:bigint,text_hash:bigint>"


def fingerprint(text: bytes, shingle_length: int) -> int:
    """Compute the 64-bit SimHash: each bit is set if over half the word-shingle hashes set it.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_length`` words forms a
    single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle_length, len(words)))])
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_length: int = 3,
    max_distance: int = 2,
    skew_threshold: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, or null if all
    its ids are null. Null and blank texts have fingerprint 0 and are linked like any other text.
    Duplicate rows are preserved, and other columns are ignored. ``skew_threshold`` is the size
    above which a block is split; it does not affect the result.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_length)
    clusters_df = materialize_as_table(
        _cluster_fingerprints(fingerprints_df, max_distance, skew_threshold)
    )
    return lookup_join(
        fingerprints_df.drop("node"), clusters_df, ["fingerprint"], reread=True
    ).select(
        "doc_id",
        "fingerprint",
        F.nullif("component.id", F.lit(MAX_DOC_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per connected component: the one with the smallest id."""
    clusters_df = _cluster_fingerprints(
        _materialize_fingerprints(docs, shingle_length),
        max_distance,
        HOT_BLOCK_THRESHOLD,
    )
    representatives_df = clusters_df.where(F.col("node") == F.col("component")).select(
        "node.*"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id", "text_hash").orderBy("id")
    )
    return (
        docs.select(F.struct("*").alias("row"), _node_key().alias("node"))
        .select("row", "node.*")
        .withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .join(representatives_df, ["id", "text_hash"], "left_semi")
        .select("row.*")
    )


def _node_key() -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return F.struct(
        doc_id_nulls_last().alias("id"), F.xxhash64(text_bytes()).alias("text_hash")
    )


def _materialize_fingerprints(docs: DataFrame, shingle_length: int) -> DataFrame:
    if shingle_length < 1:
        raise ValueError("shingle_length must be positive")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_length) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint_col = make_binary_udf(lambda: compute_fingerprints, "bigint")(
        text_bytes()
    )
    columns = [
        "doc_id",
        _node_key().alias("node"),
        fingerprint_col.alias("fingerprint"),
    ]
    return materialize_as_table(docs.select(columns))


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its minimum ``node`` and that of its ``component``."""
    distinct_df = materialize_as_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    edges_df = (
        _assign_blocking_keys(distinct_df, max_distance, skew_threshold)
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), "mask", "key"
        )
        .sortWithinPartitions("mask", "key", "node")
        .mapInArrow(
            partial(_link_blocks, max_distance),
            f"source {_NODE_TYPE}, target {_NODE_TYPE}",
        )
    )
    clusters_df = distinct_df.join(connected_components(edges_df), "node", "left")
    return clusters_df.withColumn("component", F.coalesce("component", "node"))


def _assign_blocking_keys(
    distinct_df: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Explode each fingerprint into one row per block (``mask``, ``key``) that it belongs to."""
    masks = {
        np.int64(mask): np.array(fine_masks, np.int64)
        for mask, fine_masks in build_block_masks(max_distance).items()
    }
    blocking_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    coarse_df = distinct_df.withColumn(
        "mask", F.explode(F.lit(list(masks)))
    ).withColumn("key", blocking_key)
    hot_blocks_df = (
        coarse_df.groupBy("mask", "key").count().where(F.col("count") > skew_threshold)
    )
    fine_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        lookup(F.col("mask"), masks)
    )
    flagged_df = lookup_join(
        coarse_df,
        materialize_as_table(hot_blocks_df),
        ["mask", "key"],
        "left",
        reread=True,
    )
    refined_df = flagged_df.select(
        "fingerprint", "node", F.explode(fine_masks).alias("mask")
    )
    return refined_df.withColumn("key", blocking_key)


def _link_blocks(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["mask", "key"]):
        fingerprints = batch["fingerprint"]
        masks = batch["mask"]
        nodes = batch["node"]
        roots = link_within_blocks(
            fingerprints.to_numpy(), masks.to_numpy(), max_distance
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"source": nodes.take(non_roots), "target": nodes.take(roots[non_roots])}
        )
