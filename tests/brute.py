"""Brute-force NumPy reference implementations of the learning algorithms, intended for small test data."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa

from flowprofile.sources.tables import SIGNATURE_FEATURES
from tests.tables import load


def zero_fill(values) -> np.ndarray:
    return np.nan_to_num(np.array(values, dtype=float), nan=0.0, posinf=0.0, neginf=0.0)


def sample_stddevs(matrix: np.ndarray) -> np.ndarray:
    """Return each column's sample standard deviation, using infinity for constant columns so they scale to 0."""
    return np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0, ddof=1), np.inf)


class Flows:
    """An in-memory flow table with feature selection, zero imputation and scaling applied."""

    def __init__(self, data_dir: str):
        table = load(data_dir, "flows")
        self.columns = table.to_pydict()
        self.labels = np.array(self.columns["label"], dtype=object)
        self.ids = np.array(self.columns["flow_id"])
        self.candidates = [
            field.name
            for field in table.schema
            if field.type in (pa.int32(), pa.float64())
        ]
        self.features = [name for name in self.candidates if self._is_feature(name)]
        self.scaled = self.filled(self.features) / sample_stddevs(
            self.filled(self.features)
        )

        self.signature_scale = sample_stddevs(self.filled(SIGNATURE_FEATURES))
        self.signatures: dict[str, dict[int, np.ndarray]] = {}
        for row in load(data_dir, "signatures").sort_by("profile_id").to_pylist():
            centre = np.array([row[name] for name in SIGNATURE_FEATURES])
            self.signatures.setdefault(row["label"], {})[row["profile_id"]] = centre

    def filled(self, column_names) -> np.ndarray:
        return np.column_stack([zero_fill(self.columns[name]) for name in column_names])

    def of(self, label: str) -> np.ndarray:
        return self.scaled[self.labels == label]

    def main_labels(self) -> list[str]:
        counts = Counter(label for label in self.labels if label is not None)
        top_labels = sorted(counts, key=lambda label: (-counts[label], label))[:7]
        return [
            label
            for label in [name for name in top_labels if name.lower() != "benign"][:6]
            if counts[label] >= 3
        ]

    def _is_feature(self, name: str) -> bool:
        values = np.array(
            [value for value in self.columns[name] if value is not None], dtype=float
        )
        return np.isnan(values).any() or len(set(values[np.isfinite(values)])) > 1


@cache
def flows_in(data_dir: str) -> Flows:
    return Flows(data_dir)


def squared_distances(points: np.ndarray, centres, scale=1.0) -> np.ndarray:
    return (((points[:, None, :] - np.array(centres)[None]) / scale) ** 2).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centres, iterations: int, scale=1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm for the given number of iterations, and return the centres and cluster sizes."""
    centres = np.array(centres, dtype=float)
    for _ in range(iterations):
        assignments = squared_distances(points, centres, scale).argmin(axis=1)
        for cluster_id in set(assignments):
            centres[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centres, np.bincount(
        squared_distances(points, centres, scale).argmin(axis=1), minlength=len(centres)
    )


def assert_valid_clustering(points: np.ndarray, profiles: list, k: int = 3) -> None:
    """Assert that the profiles form ``k`` non-empty, approximately converged clusters with correct counts and costs."""
    profiles = sorted(profiles, key=lambda row: row.profile_id)
    assert [row.profile_id for row in profiles] == list(
        range(min(k, len(np.unique(points, axis=0))))
    )
    centres = [row.centre for row in profiles]
    distances = squared_distances(points, centres)
    assignments = distances.argmin(axis=1)
    costs = distances.min(axis=1)
    assert [row.flow_count for row in profiles] == np.bincount(
        assignments, minlength=len(centres)
    ).tolist()
    assert all(row.flow_count > 0 for row in profiles)
    if "cost" in profiles[0]:
        np.testing.assert_allclose(
            [row.cost for row in profiles], np.bincount(assignments, costs), 1e-8, 1e-12
        )
    assert (
        squared_distances(points, run_lloyd_kmeans(points, centres, 1)[0])
        .min(axis=1)
        .sum()
        >= 0.98 * costs.sum() - 1e-12
    )


def silhouette(points: np.ndarray, assignments: np.ndarray) -> float:
    scores = []
    for point, cluster_id in zip(points, assignments):
        distances = ((points - point) ** 2).sum(axis=1)
        peer_count = (assignments == cluster_id).sum() - 1
        a = distances[assignments == cluster_id].sum() / max(peer_count, 1)
        b = min(
            distances[assignments == other_id].mean()
            for other_id in np.unique(assignments)
            if other_id != cluster_id
        )
        scores.append((b - a) / max(a, b) if peer_count else 0.0)
    return float(np.mean(scores))


def compute_pca(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two principal components and their explained variance ratios, computed by SVD."""
    _, singular_values, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    oriented_components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:2]
    ]
    return (
        np.array(oriented_components),
        (singular_values**2 / (singular_values**2).sum())[:2],
    )


def estimate_assignment_probabilities(
    points: np.ndarray, centres: np.ndarray, noise_stddev: float, trials: int
) -> np.ndarray:
    """Estimate the probability that a point with added Gaussian noise is assigned to each centre."""
    samples = np.resize(
        points, (max(trials // len(points), 1) * len(points), points.shape[1])
    )
    samples = samples + np.random.default_rng(1).normal(0, noise_stddev, samples.shape)
    return np.bincount(
        squared_distances(samples, centres).argmin(axis=1), minlength=len(centres)
    ) / len(samples)


def fit_greedy_tree(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a depth-10, 32-bin Gini tree on a 10% sample, and return its accuracy on all rows and feature importances."""
    one_hot_labels = labels[:, None] == np.unique(labels)
    train_mask = np.random.default_rng(0).random(len(labels)) < 0.1
    splits = [
        (feature, threshold)
        for feature, column in enumerate(features[train_mask].T)
        for threshold in set(np.quantile(column, np.arange(32) / 32))
    ]
    split_masks = np.column_stack(
        [features[:, feature] <= threshold for feature, threshold in splits]
    )
    importances = np.zeros(features.shape[1])

    def weighted_purity(counts: np.ndarray) -> np.ndarray:
        return (counts**2).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1)

    def fit_and_score_subtree(rows: np.ndarray, depth: int) -> int:
        train_rows = rows[train_mask[rows]]
        counts = one_hot_labels[train_rows].sum(axis=0)
        left_counts = split_masks[train_rows].T @ one_hot_labels[train_rows].astype(
            float
        )
        gains = (
            weighted_purity(left_counts)
            + weighted_purity(counts - left_counts)
            - weighted_purity(counts)
        )
        if depth == 10 or gains.max() < 1e-9:
            return one_hot_labels[rows, counts.argmax()].sum()
        importances[splits[gains.argmax()][0]] += gains.max()
        left_mask = split_masks[rows, gains.argmax()]
        return fit_and_score_subtree(
            rows[left_mask], depth + 1
        ) + fit_and_score_subtree(rows[~left_mask], depth + 1)

    return (
        fit_and_score_subtree(np.arange(len(labels)), 0) / len(labels),
        importances / importances.sum(),
    )


def factor_loss(
    ratings: dict[tuple[str, str], float], profile_factors: dict, action_factors: dict
) -> float:
    observations = [
        (rating, np.array(profile_factors[key]), np.array(action_factors[action]))
        for (key, action), rating in ratings.items()
    ]
    return sum(
        (rating - p @ q) ** 2 + 0.1 * (p @ p + q @ q) for rating, p, q in observations
    )


def fit_reference_factors(ratings: dict[tuple[str, str], float]) -> tuple[dict, dict]:
    """Minimise ``factor_loss`` by projected gradient descent with random restarts, and return the best factors."""
    profile_keys, actions = (sorted(set(values)) for values in zip(*ratings))
    matrix = np.array(
        [
            [ratings.get((key, action), np.nan) for action in actions]
            for key in profile_keys
        ]
    )
    observed_mask = ~np.isnan(matrix)
    matrix = np.nan_to_num(matrix)
    runs = []
    for seed in range(3):
        rng = np.random.default_rng(seed)
        p = rng.uniform(0, 0.5, (len(profile_keys), 5))
        q = rng.uniform(0, 0.5, (len(actions), 5))
        for _ in range(4000):
            p = np.maximum(
                p
                - 0.7
                * (
                    (observed_mask * (p @ q.T - matrix))
                    @ q
                    / observed_mask.sum(axis=1)[:, None]
                    + 0.1 * p
                ),
                0,
            )
            q = np.maximum(
                q
                - 0.7
                * (
                    (observed_mask * (p @ q.T - matrix)).T
                    @ p
                    / observed_mask.sum(axis=0)[:, None]
                    + 0.1 * q
                ),
                0,
            )
        runs.append((dict(zip(profile_keys, p)), dict(zip(actions, q))))
    return min(runs, key=lambda run: factor_loss(ratings, *run))
