"""Brute-force reference implementations used to verify the distributed graph algorithms."""

from collections.abc import Hashable, Iterable

import numpy as np


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def shortest_paths(
    edges: list[tuple[int, int, int]],
) -> dict[tuple[int, int], tuple[int, int]]:
    """Compute the minimum (cost, hops) for each reachable pair of distinct nodes using Floyd-Warshall."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    # Encode each distance as cost * node count + hops, so a single number orders paths by cost, then by hops.
    dist = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, cost in edges:
        dist[nodes.index(source), nodes.index(target)] = cost * len(nodes) + 1
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    reachable_pairs = np.argwhere(np.isfinite(dist))
    return {
        (nodes[i], nodes[j]): divmod(int(dist[i, j]), len(nodes))
        for i, j in reachable_pairs
        if i != j
    }


def page_rank(edges: list[tuple[int, int, int]], damping: float) -> dict[int, float]:
    """Compute each node's PageRank by solving the linear system for the stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))
