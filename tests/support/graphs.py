"""Single-machine reference implementations for validating the distributed graph algorithms."""

from collections import Counter

import numpy as np


def connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for edge in edges for node in edge[:2]}
    while mismatched_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def page_rank(nodes: list, edges: list[tuple]) -> dict:
    """Solve the PageRank linear system with a damping factor of 0.85."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(1) == 0] = 1
    transitions = weights / weights.sum(1, keepdims=True)
    teleport = np.full(len(nodes), 0.15) / len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T, teleport
            ).tolist(),
        )
    )


def undirected_weights(edges: list[tuple]) -> Counter:
    """Return the total edge weight for each node pair, keyed by both (a, b) and (b, a)."""
    weights = Counter()
    for a, b, weight in edges:
        weights.update({(a, b): weight, (b, a): weight})
    return weights


def modularity(edges: list[tuple], community: dict) -> float:
    weights = undirected_weights(edges)
    strength = Counter()
    for (node, _), weight in weights.items():
        strength[community[node]] += weight
    coverage = sum(
        w / weights.total()
        for (a, b), w in weights.items()
        if community[a] == community[b]
    )
    return coverage - sum((value / weights.total()) ** 2 for value in strength.values())
