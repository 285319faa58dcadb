"""Point-in-time (as-of) joins between facts and slowly changing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_and_measure


def as_of_join(
    facts: DataFrame,
    time_column: str,
    versions: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add each fact's ``value_then`` (as of ``time_column``) and latest ``value_now`` by ``key``.

    ``versions`` has the key, a non-null ``value`` and the ``order_by`` columns. The first of these
    is the version's effective timestamp, and the others break ties. The value is null if no
    version applies.

    Each fact is joined to a single row holding its key's history, which is then binary searched.
    A range join would compare the fact with every version, and a window would shuffle all facts
    for a key into one task.
    """
    previous_value = F.lag("value").over(Window.partitionBy(key).orderBy(*order_by))
    changes = F.sort_array(F.collect_list(F.struct(*order_by, "value")))
    histories, max_history_length = materialize_and_measure(
        versions.withColumn("_repeats", previous_value.eqNullSafe(F.col("value")))
        .where(~F.col("_repeats"))
        .groupBy(key)
        .agg(changes[order_by[0]].alias("_times"), changes["value"].alias("_values")),
        F.max(F.array_size("_times")),
    )

    joined = lookup_join(facts, histories, [key], "left", reread=True).withColumn(
        "_at", F.lit(-1)
    )
    for power in reversed(range((max_history_length or 0).bit_length())):
        candidate_index = F.col("_at") + 2**power
        is_effective = F.get("_times", candidate_index) <= F.col(time_column)
        joined = joined.withColumn(
            "_at", F.when(is_effective, candidate_index).otherwise(F.col("_at"))
        )
    return joined.select(
        *facts.columns,
        F.get("_values", "_at").alias("value_then"),
        F.try_element_at("_values", F.lit(-1)).alias("value_now"),
    )
