"""Executor-side k-means (Lloyd's algorithm).

Each step computes mergeable ``ClusterStats`` over partitions of a group's points, then updates the state
from the merged statistics. The same code therefore runs in a single task or across thousands.

This includes greedy k-means++ initialization (Arthur and Vassilvitskii, 2007). To sample a point in proportion
to its squared distance from the nearest centre, divide that distance by an exponential variate hashed from
the point's coordinates and take the largest resulting sampling key. Row order and partitioning have no effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from flowprofile.functions.geometry import squared_distances, totals_by_centre
from flowprofile.functions.hashing import mix64

# Number of candidates sampled per initial centre; the one that reduces the cost most is selected.
NUM_CANDIDATES = 4
# Relative tolerance for treating costs as tied, so that summation order does not affect the result.
_TIE_TOLERANCE = 1e-9
# Number of values processed per chunk, which bounds the size of each intermediate array.
_SHARE_VALUES = 2**17


class LloydState(NamedTuple):
    """Per-group state: target ``k``, current centres, ``candidates`` for the next one and iteration count (``moves``)."""

    k: int
    centres: np.ndarray
    candidates: np.ndarray
    moves: int

    @classmethod
    def from_row(cls, row: dict, num_features: int) -> LloydState:
        point_lists = (row.get(name) or [] for name in ("centres", "candidates"))
        return cls(
            row["wanted"],
            *(np.reshape(rows, (len(rows), num_features)) for rows in point_lists),
            row.get("moves", 0),
        )


class ClusterStats(NamedTuple):
    """Mergeable sufficient statistics for one k-means step.

    ``sums`` has one row per centre: point count, cost and vector sum. ``trial_costs`` holds the total cost after
    adding each candidate. ``bids`` holds the largest sampling key per draw and ``bidders`` the corresponding points.
    """

    sums: np.ndarray
    trial_costs: np.ndarray
    bids: np.ndarray
    bidders: np.ndarray

    def plus(self, other: ClusterStats) -> ClusterStats:
        sampled_points = np.where(
            (self.bids >= other.bids)[:, None], self.bidders, other.bidders
        )
        sampling_keys = np.maximum(self.bids, other.bids)
        return ClusterStats(
            self.sums + other.sums,
            self.trial_costs + other.trial_costs,
            sampling_keys,
            sampled_points,
        )

    def to_row(self) -> dict:
        return {name: values.ravel() for name, values in self._asdict().items()}

    @classmethod
    def from_row(cls, row: dict, num_features: int) -> ClusterStats:
        shapes = (-1, num_features + 2), -1, -1, (NUM_CANDIDATES, num_features)
        return cls(
            *(np.reshape(row[name], shape) for name, shape in zip(cls._fields, shapes))
        )


@dataclass(frozen=True)
class LloydOptimizer:
    """Run up to ``iterations`` updates, stopping once the relative cost reduction would not exceed ``tolerance``.

    With ``keep_identity``, the centre of an empty cluster is left unchanged. Otherwise centres are sorted
    lexicographically, and empty or missing clusters are reinitialized using ``seed``.
    """

    weights: np.ndarray
    iterations: int
    tolerance: float
    keep_identity: bool
    seed: int = 0

    def totals(self, points: np.ndarray, state: LloydState) -> ClusterStats:
        num_centres = len(state.centres)
        num_features = len(self.weights)
        cluster_sums = np.zeros((num_centres, num_features + 2))
        min_distances = np.ones(len(points))
        if num_centres:
            distances = squared_distances(points, state.centres, self.weights)
            assignments = distances.argmin(axis=1)
            min_distances = distances[np.arange(len(points)), assignments]
            counts, sums = totals_by_centre(points, assignments, num_centres)
            cluster_sums = np.column_stack(
                [counts, np.bincount(assignments, min_distances, num_centres), sums]
            )
        trial_costs = np.minimum(
            squared_distances(points, state.candidates, self.weights),
            min_distances[:, None],
        ).sum(axis=0)
        if num_centres == state.k or len(state.candidates) or not len(points):
            return ClusterStats(
                cluster_sums,
                trial_costs,
                np.zeros(NUM_CANDIDATES),
                np.zeros((NUM_CANDIDATES, num_features)),
            )
        sampling_keys = min_distances[:, None] / self._exponentials(points, num_centres)
        return ClusterStats(
            cluster_sums,
            trial_costs,
            sampling_keys.max(axis=0),
            points[sampling_keys.argmax(axis=0)],
        )

    def advance(self, state: LloydState, stats: ClusterStats) -> LloydState | None:
        """Return the next state, or None on convergence or at the iteration limit."""
        counts, costs, means = _summarize_clusters(state.centres, stats)
        if len(state.candidates):
            best = state.candidates[
                (
                    stats.trial_costs <= stats.trial_costs.min() * (1 + _TIE_TOLERANCE)
                ).argmax()
            ]
            return state._replace(
                centres=self._arranged([*state.centres, best]),
                candidates=state.candidates[:0],
            )
        if not len(state.centres):
            return state._replace(centres=stats.bidders[:1])
        if stats.bids.any():
            return state._replace(candidates=stats.bidders)
        if not self.keep_identity and not counts.all():
            return state._replace(centres=state.centres[counts > 0])
        cost_reduction = counts @ (((means - state.centres) * self.weights) ** 2).sum(
            axis=1
        )
        if (
            state.moves < self.iterations
            and cost_reduction > self.tolerance * costs.sum()
        ):
            return state._replace(centres=self._arranged(means), moves=state.moves + 1)
        return None

    def run(
        self, points: np.ndarray, state: LloydState
    ) -> tuple[np.ndarray, ClusterStats]:
        """Run k-means on a group that fits in memory and return the final centres and their statistics."""
        chunk_size = max(_SHARE_VALUES // (len(self.weights) + NUM_CANDIDATES), 1)
        chunks = np.split(points, range(chunk_size, len(points), chunk_size))
        while True:
            stats = reduce(
                ClusterStats.plus, (self.totals(chunk, state) for chunk in chunks)
            )
            if not (next_state := self.advance(state, stats)):
                return state.centres, stats
            state = next_state

    def _arranged(self, centres: np.ndarray | list) -> np.ndarray:
        return np.array(centres if self.keep_identity else sorted(map(tuple, centres)))

    def _exponentials(self, points: np.ndarray, step: int) -> np.ndarray:
        """Return an exponential variate per point and draw. Duplicate points get the same variates, so they count once."""
        point_hashes = mix64(
            (points + 0.0).view(np.uint64), np.arange(points.shape[1])
        ).sum(axis=1)
        bits = mix64(
            mix64(point_hashes, self.seed)[:, None],
            step * NUM_CANDIDATES + np.arange(NUM_CANDIDATES),
        )
        return -np.log(((bits >> np.uint64(12)) + 0.5) * 2.0**-52)


def build_profiles_with_stats(
    centres: np.ndarray, stats: ClusterStats, ids: list[int] | None = None
) -> list[dict]:
    """Build one profile row per centre with its statistics, numbered from 0 unless ``ids`` is provided."""
    fields = ("profile_id", "centre", "flow_count", "cost", "mean")
    return [
        dict(zip(fields, row))
        for row in zip(
            ids or range(len(centres)), centres, *_summarize_clusters(centres, stats)
        )
    ]


def _summarize_clusters(
    centres: np.ndarray, stats: ClusterStats
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-cluster counts, costs and means. The mean of a zero-cost cluster is exactly its centre."""
    counts = stats.sums[:, :1]
    costs = stats.sums[:, 1:2]
    sums = stats.sums[:, 2:]
    return (
        counts.ravel().astype(int),
        costs.ravel(),
        np.where(costs > 0, sums / np.maximum(counts, 1), centres),
    )
