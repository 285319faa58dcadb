"""Resolve the relationships within SBOMs and detect data quality anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import (
    array_length,
    null_string,
    or_default,
    or_empty_array,
)
from scanlake.operators.frames import union_by_name, with_column_evaluated_once
from scanlake.plans.lineage import materialize

_EDGE_ENDPOINTS = ("parent", "child")


def resolve_edges(sboms: DataFrame) -> DataFrame:
    """Return one row per relationship, with the kind and name of the node at each endpoint.

    Endpoints are joined on file name and id, since an in-row search is quadratic in SBOM size.
    """
    nodes = materialize(_build_node_lookup(sboms))
    edges = _explode_edges(sboms)
    for endpoint in _EDGE_ENDPOINTS:
        endpoint_nodes = nodes.toDF(
            "file_name", endpoint, f"{endpoint}_kind", f"{endpoint}_name"
        )
        edges = edges.join(endpoint_nodes, ["file_name", endpoint], "left").fillna(
            {f"{endpoint}_kind": "missing"}
        )
    detail_cols = [
        f"{endpoint}_{field}"
        for endpoint in _EDGE_ENDPOINTS
        for field in ("kind", "name")
    ]
    return edges.select(
        "file_name", "edge_index", *_EDGE_ENDPOINTS, "type", *detail_cols
    )


def find_anomalies(sboms: DataFrame) -> DataFrame:
    """Count the occurrences of each anomaly type in each SBOM."""
    artifacts = F.col("artifacts")

    def count_blank(field: str) -> Column:
        return array_length(
            F.filter(artifacts[field], lambda text: or_default(text, "") == "")
        )

    ids = F.array_compact(or_empty_array(artifacts["id"]))
    counts = {
        "no_artifacts": (array_length(artifacts["id"]) == 0).cast("bigint"),
        "no_name": count_blank("name"),
        "no_version": count_blank("version"),
        "no_location": array_length(
            F.filter(
                artifacts["locations"], lambda locations: array_length(locations) == 0
            )
        ),
        "repeated_id": array_length(ids) - array_length(F.array_distinct(ids)),
        "self_link": array_length(
            F.filter("relationships", lambda r: r["parent"] == r["child"])
        ),
    }
    known_ids = F.concat(ids, or_empty_array(F.col("files.id")), F.array("source_id"))
    endpoint_ids = F.concat(
        *[F.col("relationships")[endpoint] for endpoint in _EDGE_ENDPOINTS]
    )
    unknown_ids = F.array_except(endpoint_ids, F.array_compact(known_ids))
    # Compute the counts in one pass, keeping relationships only for SBOMs with an unknown endpoint.
    sbom_stats = materialize(
        with_column_evaluated_once(sboms, "unknown", unknown_ids).select(
            "file_name",
            "unknown",
            F.when(F.array_size("unknown") > 0, F.col("relationships")).alias(
                "relationships"
            ),
            *[n.alias(name) for name, n in counts.items()],
        )
    )
    return union_by_name(
        sbom_stats.unpivot("file_name", list(counts), "anomaly", "n").where(
            F.col("n") > 0
        ),
        _count_dangling_edges(sbom_stats).withColumn("anomaly", F.lit("dangling_link")),
    )


def _explode_edges(sboms: DataFrame) -> DataFrame:
    exploded = sboms.select(
        "file_name", F.posexplode("relationships").alias("edge_index", "link")
    )
    return exploded.select("file_name", F.col("edge_index").cast("bigint"), "link.*")


def _build_node_lookup(sboms: DataFrame) -> DataFrame:
    """Map each id in an SBOM to its kind and name, preferring package, then file, then source."""

    def build_nodes(kind: str, ids: Column, names: Column) -> Column:
        def build_node(node_id: Column, name: Column) -> Column:
            return F.struct(
                node_id.alias("id"), F.lit(kind).alias("kind"), name.alias("name")
            )

        return or_empty_array(F.zip_with(ids, names, build_node))

    nodes_by_priority = F.concat(
        build_nodes("package", F.col("artifacts.id"), F.col("artifacts.name")),
        build_nodes("file", F.col("files.id"), F.col("files.path")),
        build_nodes("source", F.array("source_id"), F.array(null_string())),
    )
    return (
        sboms.select(
            "file_name", F.posexplode(nodes_by_priority).alias("place", "target")
        )
        .groupBy("file_name", "target.id")
        .agg(F.min_by("target", "place").alias("first"))
        .select("file_name", "id", "first.kind", "first.name")
    )


def _count_dangling_edges(sbom_stats: DataFrame) -> DataFrame:
    """Count each SBOM's relationships that have an endpoint among its ``unknown`` ids."""
    unknown_ids = sbom_stats.select("file_name", F.explode("unknown").alias("id"))
    endpoints = _explode_edges(sbom_stats).withColumn(
        "id", F.explode(F.array(*_EDGE_ENDPOINTS))
    )
    # A struct join key is null-safe, so a null endpoint matches a null unknown id.
    join_key = F.struct("file_name", "id").alias("key")
    return (
        endpoints.select("file_name", "edge_index", join_key)
        .join(unknown_ids.select(join_key), "key", "left_semi")
        .groupBy("file_name")
        .agg(F.count_distinct("edge_index").alias("n"))
    )
