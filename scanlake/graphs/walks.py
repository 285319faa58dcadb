"""Traversals of a single SBOM's dependency graph, run inside Spark tasks.

A node is the index of the first artifact with a given ID. A graph maps each node to its direct
dependencies. All traversals are iterative, so chain length is not bound by the recursion limit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

Graph = dict[int, set[int]]

_LABELS_PER_BLOCK = 4096


def build_graph(
    ids: list[str | None], edges: Iterable[tuple[str | None, str | None]]
) -> Graph:
    """Build a graph from ``(dependent, dependency)`` edges, skipping self-loops and unknown IDs."""
    node_by_id: dict[str, int] = {}
    for index, artifact_id in enumerate(ids):
        if artifact_id is not None:
            node_by_id.setdefault(artifact_id, index)
    graph: Graph = {node: set() for node in node_by_id.values()}
    for dependent, dependency in edges:
        if (
            dependent != dependency
            and dependent in node_by_id
            and dependency in node_by_id
        ):
            graph[node_by_id[dependent]].add(node_by_id[dependency])
    return graph


def reverse(graph: Graph) -> Graph:
    """Return the graph with all edges reversed, mapping each node to its dependents."""
    reversed_graph: Graph = {node: set() for node in graph}
    for node, targets in graph.items():
        for target in targets:
            reversed_graph[target].add(node)
    return reversed_graph


def shortest_distances(graph: Graph, sources: Iterable[int]) -> dict[int, int]:
    """Return the shortest distance from any of ``sources`` to each reachable node, using BFS."""
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for node in queue:
        for target in graph[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def strongly_connected_components(graph: Graph) -> Iterator[list[int]]:
    """Yield the strongly connected components (Kosaraju), each after all of its dependencies."""
    unvisited, postorder = reverse(graph), []
    for start in graph:
        stack = [(start, unvisited.pop(start))] if start in unvisited else []
        while stack:
            node, neighbors = stack[-1]
            if not neighbors:
                postorder.append(stack.pop()[0])
            elif (target := neighbors.pop()) in unvisited:
                stack.append((target, unvisited.pop(target)))

    unassigned = set(graph)
    for start in reversed(postorder):
        if start in unassigned:
            unassigned.remove(start)
            component = [start]
            for node in component:
                discovered = graph[node] & unassigned
                unassigned -= discovered
                component.extend(discovered)
            yield component


def count_reachable_labels(
    graph: Graph, labels: Sequence[Iterable[int]]
) -> Counter[int]:
    """Count the ``labels`` reachable from each node, where a label is given as the nodes that have it.

    Labels are propagated to dependents as bitsets, one block at a time and only through the
    ancestors of that block's nodes, so memory use stays proportional to the SBOM size.
    """
    dependents, counts = reverse(graph), Counter()
    for start in range(0, len(labels), _LABELS_PER_BLOCK):
        bitsets: dict[int, int] = defaultdict(int)
        for bit, labeled_nodes in enumerate(labels[start : start + _LABELS_PER_BLOCK]):
            for node in labeled_nodes:
                bitsets[node] |= 1 << bit
        ancestors = set(shortest_distances(dependents, bitsets))
        subgraph = {node: graph[node] & ancestors for node in ancestors}
        for component in strongly_connected_components(subgraph):
            union = reduce(
                or_,
                (
                    bitsets[other]
                    for node in component
                    for other in (node, *subgraph[node])
                ),
            )
            for node in component:
                bitsets[node] = union
                counts[node] += union.bit_count()
    return counts
