"""Task-local union-find, so that each task emits only a spanning forest of its edges."""

import numpy as np
import pyarrow as pa

EDGE_SCHEMA = "id long, other long"


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place. ``roots`` maps each row to its component's lowest row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_root_edges(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return ``EDGE_SCHEMA`` edges from each row's id to its root's id, excluding self-loops."""
    is_non_root = ids != ids[roots]
    return pa.table({"id": ids[is_non_root], "other": ids[roots[is_non_root]]})
