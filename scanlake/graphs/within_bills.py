"""Depth, cycles and vulnerability exposure in the dependency graph of each SBOM.

Edges never cross SBOMs and each SBOM is one row, so each graph is traversed in the task that reads
it, in Arrow batches. This takes one pass and no shuffle at any depth, whereas iterative joins would
shuffle every edge in the dataset once per level of the deepest SBOM.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scanlake.functions.expressions import or_default, or_empty_array
from scanlake.graphs import walks
from scanlake.schemas import INT, LONG, TEXT, build_struct_array
from scanlake.sources.dependency_reports import parse_reports

# Pickle the traversal code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(walks)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPENDENCY_RELATIONSHIP_TYPE = "dependency-of"


def dependency_edges() -> Column:
    """Return the SBOM relationships in which the ``child`` depends on the ``parent``."""
    return or_empty_array(
        F.filter(
            "relationships", lambda edge: edge["type"] == DEPENDENCY_RELATIONSHIP_TYPE
        )
    )


def compute_dependency_depth(sboms: DataFrame) -> DataFrame:
    """Compute each package's dependent count and distance from a root (a package with none)."""
    return _walk(
        _prepare_graph_inputs(sboms), _iter_depth_rows, depth=INT, n_dependents=LONG
    )


def find_cycles(sboms: DataFrame) -> DataFrame:
    """Find packages in dependency cycles, labelling each group with its smallest artifact id."""
    return _walk(
        _prepare_graph_inputs(sboms), _iter_cycle_rows, group_id=TEXT, group_size=LONG
    )


def trace_exposure(sboms: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the direct dependencies that pull in vulnerable packages at any depth."""
    vulnerabilities = (
        parse_reports(reports)
        .where(F.array_size("document.matches") > 0)
        .select(
            "file_name",
            F.col("document.matches.artifact.id").alias("flawed_ids"),
            F.col("document.matches.vulnerability.id").alias("flaws"),
        )
        .withColumn(
            "flaws",
            F.transform("flaws", lambda vuln_id: or_default(vuln_id, "unknown")),
        )
    )
    return _walk(
        _prepare_graph_inputs(sboms).join(vulnerabilities, "file_name"),
        _iter_exposure_rows,
        "flawed_ids",
        "flaws",
        n_vulnerable_packages=LONG,
        n_vulnerabilities=LONG,
        nearest_steps=INT,
    )


def _prepare_graph_inputs(sboms: DataFrame) -> DataFrame:
    """Project each SBOM to the string arrays needed for graph traversal."""
    return sboms.select(
        "file_name",
        or_empty_array(F.col("artifacts.id")).alias("ids"),
        F.col("artifacts.name").alias("names"),
        dependency_edges()["child"].alias("children"),
        dependency_edges()["parent"].alias("parents"),
    )


def _walk(
    graphs: DataFrame,
    traverse: Callable[..., Iterator[tuple]],
    *input_cols: str,
    **output_types: DataType,
) -> DataFrame:
    """Apply ``traverse(graph, ids, *input_cols)`` to each SBOM and return one row per result.

    Each yielded tuple holds a node index followed by one value per field in ``output_types``.
    """
    result_type = build_struct_array(node=INT, **output_types)
    arrow_type = to_arrow_type(result_type)

    def traverse_sbom(*row: pa.ListScalar) -> list[tuple]:
        ids, children, parents, *extra_args = (
            c.values.to_numpy(False).tolist() for c in row
        )
        return list(
            traverse(
                walks.build_graph(ids, zip(children, parents, strict=True)),
                ids,
                *extra_args,
            )
        )

    @F.arrow_udf(result_type)
    def traverse_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(map(traverse_sbom, *columns), arrow_type)

    def resolve_node(result: Column) -> Column:
        return F.struct(
            F.get("ids", result["node"]).alias("artifact_id"),
            F.get("names", result["node"]).alias("package_name"),
            *[result[name].alias(name) for name in output_types],
        )

    traversed = graphs.withColumn(
        "answers", traverse_batch("ids", "children", "parents", *input_cols)
    )
    return traversed.select("file_name", F.inline(F.transform("answers", resolve_node)))


def _iter_depth_rows(graph: walks.Graph, _ids: list[str]) -> Iterator[tuple]:
    dependents = walks.reverse(graph)
    depths = walks.shortest_distances(
        graph, [node for node in graph if not dependents[node]]
    )
    return ((node, depths.get(node), len(dependents[node])) for node in graph)


def _iter_cycle_rows(graph: walks.Graph, ids: list[str]) -> Iterator[tuple]:
    for component in walks.strongly_connected_components(graph):
        if len(component) > 1:
            min_id = min(ids[node] for node in component)
            yield from ((node, min_id, len(component)) for node in component)


def _iter_exposure_rows(
    graph: walks.Graph, ids: list[str], flawed_ids: list[str], flaws: list[str]
) -> Iterator[tuple]:
    node_by_id = {ids[node]: node for node in graph}
    nodes_by_vuln: dict[str, set[int]] = defaultdict(set)
    for artifact_id, vuln_id in zip(flawed_ids, flaws, strict=True):
        if artifact_id in node_by_id:
            nodes_by_vuln[vuln_id].add(node_by_id[artifact_id])
    vulnerable_nodes = set().union(*nodes_by_vuln.values())

    dependents = walks.reverse(graph)
    n_packages = walks.count_reachable_labels(
        graph, [[node] for node in vulnerable_nodes]
    )
    n_vulnerabilities = walks.count_reachable_labels(
        graph, list(nodes_by_vuln.values())
    )
    for node, distance in walks.shortest_distances(
        dependents, vulnerable_nodes
    ).items():
        if not dependents[node]:
            yield node, n_packages[node], n_vulnerabilities[node], distance
