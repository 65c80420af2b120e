"""Burkhard-Keller trees over 64-bit values under Hamming distance, built and searched in batches.

A tree is stored as two arrays: its values in breadth-first order, and each value's incoming edge, encoded as
``parent position * FAN_OUT + distance to the parent`` (``ROOT`` for the root). Edges are sorted, so a node's children
within a distance range are contiguous. Trees are concatenated into flat arrays, with their offsets in ``bounds``.
"""

from collections.abc import Iterator

import numpy as np

from wordkin.llm import ragged

FAN_OUT = 66
ROOT = -1
PROBE_BATCH_SIZE = 2048


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per row of distinct ``values``, level by level, and return the value and edge arrays."""
    tree_values = np.empty_like(values)
    tree_edges = np.empty(len(values), np.int32)
    trees = ragged.row_indices(bounds)
    edges = np.full(len(values), ROOT)
    n_placed = np.zeros(len(bounds) - 1, np.int64)
    while len(values):
        order = np.lexsort((edges, trees))
        values = values[order]
        trees = trees[order]
        edges = edges[order]

        # The first value on each edge becomes the child node. The rest are inserted into its subtree.
        is_child = np.append(True, (np.diff(trees) != 0) | (np.diff(edges) != 0))
        n_children = np.bincount(trees[is_child], minlength=len(n_placed))
        positions = ragged.concat_ranges(n_placed, n_children)
        slots = bounds[trees[is_child]] + positions
        tree_values[slots], tree_edges[slots] = values[is_child], edges[is_child]
        n_placed += n_children

        parents = np.cumsum(is_child)[~is_child] - 1
        values = values[~is_child]
        trees = trees[~is_child]
        edges = positions[parents] * FAN_OUT + distance(
            values, tree_values[slots[parents]]
        )
    return tree_values, tree_edges


def search(
    values: np.ndarray,
    edges: np.ndarray,
    bounds: np.ndarray,
    probes: np.ndarray,
    trees: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of probes and their matches within ``radius``. Probe ``i`` searches tree ``trees[i]``.

    By the triangle inequality, a probe at distance d from a node need only follow edges from d - radius to d + radius.
    """
    edges = edges + np.repeat(bounds[:-1], np.diff(bounds)) * FAN_OUT
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        active_probes = probes[start : start + PROBE_BATCH_SIZE]
        nodes = bounds[trees[start : start + PROBE_BATCH_SIZE]]
        matches = []
        while len(nodes):
            distances = distance(active_probes, values[nodes])
            matches.append(
                (active_probes[distances <= radius], values[nodes[distances <= radius]])
            )
            first = np.searchsorted(
                edges, nodes * FAN_OUT + np.maximum(distances - radius, 0)
            )
            stop = np.searchsorted(
                edges,
                nodes * FAN_OUT + np.minimum(distances + radius, 64),
                side="right",
            )
            active_probes = np.repeat(active_probes, stop - first)
            nodes = ragged.concat_ranges(first, stop - first)
        yield tuple(map(np.concatenate, zip(*matches)))
