"""Brute-force reference implementations used to compute expected results in tests."""

import numpy as np


def exact_pagerank(edges: list[tuple], damping: float) -> dict:
    """Compute exact PageRank for (source, target, weight) edges by solving a linear system."""
    nodes = sorted({source for source, _, _ in edges})
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        if target is not None:
            transition[nodes.index(source), nodes.index(target)] += weight
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition.T, teleport),
        )
    )
