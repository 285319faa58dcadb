"""Iterative distributed graph algorithms.

An edge table has the columns ``source`` and ``target``. Neighbours are only joined and aggregated,
never collected into adjacency lists, and every iteration is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.operators.frames import union_by_name
from scanlake.operators.joins import RepeatedJoin, broadcast_if_small, lookup_join
from scanlake.plans.lineage import (
    materialize,
    materialize_and_measure,
    materialize_as_table,
)
from scanlake.plans.sizing import get_shuffle_partitions, size_in_bytes

_LEVELS_PER_CHECKPOINT = 8


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``origins`` (column ``node``), to any depth.

    Returns ``node``, ``hops`` and ``origin`` for every reachable node; ties between equidistant
    origins go to the smallest. Each level joins only the current frontier.
    """
    frontier, size_bytes = materialize_and_measure(
        origins.distinct().select(
            "node", F.col("node").alias("origin"), F.lit(0).alias("hops")
        ),
        size_in_bytes(),
    )
    visited, hops = frontier, 0
    with RepeatedJoin(edges, "source") as outgoing_edges:
        while size_bytes > 0:
            hops += 1
            neighbours, size_bytes = materialize_and_measure(
                outgoing_edges.join(
                    frontier.withColumnRenamed("node", "source"), size_bytes
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.min("origin").alias("origin"), F.lit(hops).alias("hops")),
                size_in_bytes(),
            )
            # Broadcast a small level to avoid shuffling the entire visited set.
            already_visited = visited.join(
                broadcast_if_small(neighbours, size_bytes), "node", "left_semi"
            )
            frontier, size_bytes = materialize_and_measure(
                neighbours.join(
                    broadcast_if_small(already_visited, size_bytes), "node", "left_anti"
                ),
                size_in_bytes(),
            )
            visited = union_by_name(visited, frontier)
            if hops % _LEVELS_PER_CHECKPOINT == 0:
                visited = materialize(
                    visited.coalesce(get_shuffle_partitions(edges.sparkSession))
                )
    return visited.select("node", "hops", "origin")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with the smallest node in its ``component``.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain converges in O(log n) iterations.
    """
    canonical_edges = edges.where(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    canonical_edges = materialize_as_table(canonical_edges.distinct())
    previous_checksum = None
    while (checksum := _edge_checksum(canonical_edges)) != previous_checksum:
        canonical_edges = materialize_as_table(
            _small_star(_large_star(canonical_edges))
        )
        previous_checksum = checksum

    members = F.explode(F.array("high", "low")).alias("node")
    return canonical_edges.select(members, F.col("low").alias("component")).distinct()


def _edge_checksum(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, ["low"], "left", reread=True).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` of every ``node`` after a fixed number of PageRank iterations.

    Edges carry a ``weight``; dangling nodes distribute their score evenly across all nodes. A
    score is the sum of incoming contributions plus a uniform term. Since scores sum to 1, that
    term follows from the total contribution, so each iteration needs one join and one sum.
    """
    nodes, (n_nodes, size_bytes) = materialize_and_measure(
        nodes, F.array(F.count("*"), size_in_bytes())
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )

    def compute_score(contributions: DataFrame) -> Column:
        total = or_default(contributions.agg(F.sum("arrived")).scalar(), 0.0)
        return or_default(F.col("arrived"), 0.0) + (1 - total) / max(n_nodes, 1)

    contributions = nodes.select("node", F.lit(0.0).alias("arrived"))
    with RepeatedJoin(transitions, "node") as outgoing_edges:
        for _ in range(iterations):
            contributions = materialize(
                outgoing_edges.join(contributions, size_bytes, "left")
                .withColumn("passed", compute_score(contributions) * F.col("share"))
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum("passed").alias("arrived"))
            )
    joined = nodes.join(broadcast_if_small(contributions, size_bytes), "node", "left")
    return joined.withColumn("score", compute_score(contributions)).drop("arrived")
