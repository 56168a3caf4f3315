"""Executor-side distance computations between a block of points and a small set of cluster centres.

Points and centres are in original units; ``weights`` holds the per-feature scaling factors.
"""

from __future__ import annotations

import numpy as np

_CACHE_BLOCK_ROWS = 2048


def squared_distances(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute weighted squared Euclidean distances, with one row per point and one column per centre.

    Subtracting first ensures that a point equal to a centre has distance exactly 0 and identical centres tie exactly.
    """
    distances = np.empty((len(points), len(centres)))
    for start in range(0, len(points), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        for centre_index, centre in enumerate(centres):
            diffs = (points[block] - centre) * weights
            distances[block, centre_index] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def totals_by_centre(
    points: np.ndarray, assignments: np.ndarray, num_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and vector sum of the points assigned to each centre."""
    membership = assignments == np.arange(num_centres)[:, None]
    return membership.sum(axis=1), membership.astype(float) @ points
