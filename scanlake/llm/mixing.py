"""Mix sources to target weights using only DataFrame operations.

Each source is first repeated for as many full epochs as fit in its target. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006): each document gets an exponentially distributed key divided by its quality, and
documents are selected in key order until their sizes add up to the remainder. This yields one
cut-off key per source, so the documents themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default, sum_if
from scanlake.llm.columns import (
    MARKUP_SYMBOLS,
    deterministic_uniform,
    text_or_empty,
    word_count,
)
from scanlake.operators.joins import lookup_join
from scanlake.operators.ranking import with_row_number, with_exclusive_cumsum
from scanlake.plans.lineage import materialize_as_table

_MIN_QUALITY = 1e-9


def cycling_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign a ``weight`` from ``cycle`` round-robin, ordered by ``source`` with nulls last."""
    numbered = with_row_number(
        sources, [], [F.asc_nulls_last("source")], "weight", start=0
    )
    cycle_idx = (F.col("weight") % len(cycle)).cast("int")
    return numbered.withColumn("weight", F.get(F.lit(list(cycle)), cycle_idx))


def prose_quality() -> Column:
    """Score a text by markup density: 1 with no markup symbols, 0.5 with one per 50 bytes."""
    n_symbols = F.regexp_count(text_or_empty(), F.lit(f"[{MARKUP_SYMBOLS}]"))
    return 1 / (
        1 + 50.0 * n_symbols / F.greatest(F.octet_length(text_or_empty()), F.lit(1))
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weigh`` adds a ``weight`` column to a DataFrame with one row per ``source``. The budget,
    ``budget_share`` times the total word count, is split in proportion to these weights. Each
    source is capped at ``max_epochs`` times its own size, and any excess is redistributed among the
    others. ``quality`` returns a document's sampling weight.
    """

    weigh: Callable[[DataFrame], DataFrame] = cycling_weights
    budget_share: float = 1.0
    max_epochs: int = 3
    quality: Callable[[], Column] = prose_quality
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are in words, and each source's total is within half a document of its target. A null text
    has size 0 and a null source is treated as its own source. A source with a null or negative
    weight gets no budget, and a document with a null or negative quality is sampled last. The
    sampling key is derived from the id, or from the text if the id is null, so reruns are
    deterministic and duplicate rows are selected together.
    """
    sampling_keys = _materialize_sampling_keys(docs, config)
    return lookup_join(
        sampling_keys, _compute_quotas(sampling_keys, config), ["origin"], reread=True
    ).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def apply_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row unchanged, repeated by its ``copies`` count from :func:`plan_mix`."""
    keyed_docs = docs.select(F.struct("*").alias("row"), *_sampling_columns(config))
    with_quotas = lookup_join(
        keyed_docs,
        _compute_quotas(_materialize_sampling_keys(docs, config), config),
        ["origin"],
        reread=True,
    )
    return with_quotas.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
    ).select("row.*")


def allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    Uses water-filling: each iteration redistributes the budget left by the capped sources among the
    others, until no additional source reaches its cap.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize_as_table(sources.withColumn("weight", weight))
    capacity = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            sum_if(is_capped, "source_size"),
            sum_if(~is_capped, "weight"),
        ).first()
        next_words_per_weight = (
            uncapped_weight
            and (total_size * budget_share - capped_size * max_epochs) / uncapped_weight
        )
        if not next_words_per_weight or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the source, wrapped in a struct for null-safe joins, and the sampling key."""
    uniform = deterministic_uniform(
        F.lit(config.seed), "doc_id", F.when(F.col("doc_id").isNull(), text_or_empty())
    )
    quality = F.greatest(
        F.nanvl(config.quality().cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    join_key = F.struct(F.col("source").cast("string").alias("source"))
    return [join_key.alias("origin"), (-F.log(uniform) / quality).alias("key")]


def _materialize_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize_as_table(
        docs.select("doc_id", word_count().alias("size"), *_sampling_columns(config))
    )


def _compute_quotas(sampling_keys: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and sampling cut-off (``last_key``)."""
    sizes = sampling_keys.groupBy(F.col("origin.source").alias("source"))
    sizes = sizes.agg(F.sum("size").alias("source_size"))
    epochs = or_default(F.floor(F.try_divide("target", "source_size")), 0).cast("int")
    sources = allocate_budget(
        config.weigh(sizes), config.budget_share, config.max_epochs
    ).select(
        F.struct("source").alias("origin"),
        "source_size",
        "target",
        epochs.alias("epochs"),
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    candidates = (
        lookup_join(sampling_keys, sources, ["origin"], reread=True)
        .select("origin", "key", "size", remainder.alias("rest"))
        .where(F.col("rest") > 0)
    )
    cut_offs = (
        with_exclusive_cumsum(candidates, ["origin"], ["key", "size"], "size", "before")
        .where(F.col("before") + F.col("size") / 2 < F.col("rest"))
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"))
    )
    return materialize_as_table(sources.join(cut_offs, "origin", "left"))


def _copy_count() -> Column:
    return F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
