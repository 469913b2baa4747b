"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable, Sequence

import numpy as np


def exact_percentile(values: Sequence[float], percent: int) -> float:
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def exact_page_rank(
    nodes: Sequence, edges: Iterable[tuple], damping: float = 0.85
) -> np.ndarray:
    node_index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    return np.linalg.solve(
        np.eye(size) - damping * weights / weights.sum(axis=0),
        np.full(size, (1 - damping) / size),
    )
