"""Set similarity join using MinHash LSH to avoid an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.operators.frames import union_by_name
from scanlake.operators.joins import lookup_join, tiled_join
from scanlake.operators.ranking import with_row_number
from scanlake.plans.lineage import materialize, materialize_and_measure
from scanlake.plans.sizing import get_shuffle_partitions

_HASHES_PER_BAND = 7
_HOT_BUCKET_THRESHOLD = 32
_ROUNDING_TOLERANCE = 1e-9


def compute_band_count(threshold: float, miss_rate: float) -> int:
    """Return the LSH band count for a false negative rate below ``miss_rate`` at ``threshold``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log(1 - threshold**_HASHES_PER_BAND))


def find_similar_sets(
    sets_df: DataFrame, threshold: float, miss_rate: float = 0.002
) -> DataFrame:
    """Return the pairs of rows whose ``items`` have a Jaccard similarity of at least ``threshold``.

    ``sets_df`` must have a unique ``name`` and a non-empty array of distinct ``items``. The result
    has ``name_a`` < ``name_b``, ``n_shared`` and ``similarity``.

    Identical sets are deduplicated before the search and always match. Other sets become candidates
    if they share a MinHash band, and every candidate pair is then verified exactly. There are no
    false positives, and a qualifying pair is missed with probability at most ``miss_rate``.
    """
    fingerprint = F.unhex(F.sha2(F.to_json(F.array_sort("items")), 256))
    fingerprinted_df = materialize(sets_df.withColumn("set_id", fingerprint))
    distinct_df = _with_item_ids(
        fingerprinted_df.select("set_id", "items").dropDuplicates(["set_id"])
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*[f"{name}_{suffix}" for name in df.columns])

    union_size = F.array_size("items_a") + F.array_size("items_b") - F.col("n_shared")
    pairs_df = find_candidate_pairs(
        distinct_df, threshold, compute_band_count(threshold, miss_rate)
    )
    # A template's set appears in very many pairs, so both joins must be able to salt its key.
    for suffix in "ab":
        pairs_df = lookup_join(
            pairs_df, add_suffix(distinct_df, suffix), [f"set_id_{suffix}"]
        )
    similar_df = (
        pairs_df.withColumn(
            "n_shared", F.array_size(F.array_intersect("items_a", "items_b"))
        )
        .withColumn("similarity", F.col("n_shared") / union_size)
        .where(F.col("similarity") >= threshold)
        .drop("items_a", "items_b")
    )
    identical_df = distinct_df.select(
        F.col("set_id").alias("set_id_a"),
        F.col("set_id").alias("set_id_b"),
        F.array_size("items").alias("n_shared"),
        F.lit(1.0).alias("similarity"),
    )

    names_df = fingerprinted_df.select("set_id", "name")
    named_df = materialize(
        tiled_join(
            add_suffix(names_df, "a"),
            union_by_name(similar_df, identical_df),
            ["set_id_a"],
        )
    )
    return (
        tiled_join(add_suffix(names_df, "b"), named_df, ["set_id_b"])
        .where(
            (F.col("set_id_a") != F.col("set_id_b"))
            | (F.col("name_a") < F.col("name_b"))
        )
        .select(
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
            F.col("n_shared").cast("bigint"),
            "similarity",
        )
    )


def find_candidate_pairs(
    sets_df: DataFrame, threshold: float, n_bands: int
) -> DataFrame:
    """Return candidate ``set_id`` pairs that share an LSH bucket, with the smaller set first."""
    hashed_df = sets_df.select(
        "set_id", F.transform("items", lambda i: F.xxhash64(i)).alias("hashes")
    )
    buckets_df = _split_hot_buckets(
        _assign_lsh_buckets(hashed_df, n_bands), hashed_df, threshold
    )
    size_and_id = F.struct("size", "set_id")
    pairs_df = tiled_join(
        buckets_df.where("as_smaller").select("bucket", size_and_id.alias("a")),
        buckets_df.select("bucket", size_and_id.alias("b")),
        ["bucket"],
    )
    return (
        pairs_df.where(
            (F.col("a") < F.col("b")) & (F.col("a.size") / F.col("b.size") >= threshold)
        )
        .select(
            F.col("a.set_id").alias("set_id_a"), F.col("b.set_id").alias("set_id_b")
        )
        .distinct()
    )


def _with_item_ids(sets_df: DataFrame) -> DataFrame:
    """Dictionary-encode the items so that candidate pairs carry integer IDs instead of strings."""
    items_df = materialize(sets_df.select("set_id", F.explode("items").alias("item")))
    item_ids_df = with_row_number(
        items_df.select("item").distinct(), [], ["item"], "number"
    )
    encoded_df = lookup_join(items_df, item_ids_df, ["item"], reread=True)
    return materialize(
        encoded_df.groupBy("set_id").agg(F.collect_list("number").alias("items"))
    )


def _assign_lsh_buckets(hashed_df: DataFrame, n_bands: int) -> DataFrame:
    """Assign one ``bucket`` per set and band, shared by sets with equal MinHashes in that band."""

    def minhash(seed: int) -> Column:
        hashes = F.transform(
            "hashes", lambda item: F.xxhash64(item, "band", F.lit(seed))
        )
        return F.array_min(hashes)

    bucket = F.xxhash64("band", *[minhash(seed) for seed in range(_HASHES_PER_BAND)])
    # Hashing is expensive relative to its input size, so spread it across all shuffle partitions.
    return materialize(
        hashed_df.repartition(get_shuffle_partitions(hashed_df.sparkSession), "set_id")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .select(
            bucket.alias("bucket"),
            "set_id",
            F.array_size("hashes").alias("size"),
            F.lit(True).alias("as_smaller"),
        )
    )


def _split_hot_buckets(
    buckets_df: DataFrame, hashed_df: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets by their sets' rarest items, without losing any qualifying pair.

    Otherwise, sets that merely share a large common subset would all be compared with each other.
    """
    hot_buckets_df, n_hot_buckets = materialize_and_measure(
        buckets_df.groupBy("bucket")
        .count()
        .where(F.col("count") > _HOT_BUCKET_THRESHOLD),
        F.count("*"),
    )
    if not n_hot_buckets:
        return buckets_df

    flagged_df = materialize(
        lookup_join(buckets_df, hot_buckets_df, ["bucket"], "left", reread=True)
    )
    hot_sets_df = flagged_df.where(F.col("count").isNotNull()).drop("as_smaller")
    prefix_df = _select_prefix_items(
        hashed_df.join(hot_sets_df, "set_id", "left_semi"), threshold
    )
    split_df = hot_sets_df.join(prefix_df, "set_id").withColumn(
        "bucket", F.xxhash64("bucket", "item")
    )
    return materialize(
        union_by_name(flagged_df.where(F.col("count").isNull()), split_df).select(
            buckets_df.columns
        )
    )


def _select_prefix_items(hashed_df: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: its rarest items, at least one of which any similar set must share.

    A shorter prefix, flagged by ``as_smaller``, suffices for the smaller set of a pair. This is the
    prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """

    def is_in_prefix(overlap_ratio: float) -> Column:
        min_overlap = F.ceil(F.col("n_items") * overlap_ratio - _ROUNDING_TOLERANCE)
        return F.col("place") <= F.col("n_items") - min_overlap

    items_df = materialize(
        hashed_df.select("set_id", F.explode("hashes").alias("item"))
    )
    set_window = Window.partitionBy("set_id")
    position = F.row_number().over(set_window.orderBy("count", "item")) - 1
    return (
        lookup_join(items_df, items_df.groupBy("item").count(), ["item"], reread=True)
        .withColumns({"place": position, "n_items": F.count("*").over(set_window)})
        .where(is_in_prefix(threshold))
        .withColumn("as_smaller", is_in_prefix(2 * threshold / (1 + threshold)))
        .select("set_id", "item", "as_smaller")
    )
