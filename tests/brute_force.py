"""Brute-force reference implementations of graph algorithms."""

import numpy as np


def compute_stationary_distribution(
    edges: dict[tuple[str, str], int], damping: float
) -> dict[str, float]:
    """Compute each node's stationary probability from a high power of the transition matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0].tolist()))


def merge_overlapping_sets(sets: list[set]) -> list[set]:
    """Merge sets that overlap, directly or transitively."""
    merged = []
    for current in sets:
        overlapping = [group for group in merged if group & current]
        merged = [group for group in merged if not group & current] + [
            current.union(*overlapping)
        ]
    return merged
