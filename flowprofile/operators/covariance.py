"""Per-group covariance matrices, and the correlations and principal components derived from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from flowprofile.functions.arrow import (
    merge_partials,
    build_result_schema,
    split_groups,
    to_matrix,
)
from flowprofile.functions.sql import compiled_total, double_literal, string_array
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.relational import LookupTable

REDUNDANT_CORRELATION = 0.95
LOADING_TOLERANCE = 1e-8
CELL_SIZE = 0.25

_GROUPS_PER_FLUSH = 10_000


def compute_correlations(
    points: DataFrame,
    space: FeatureSpace,
    redundancy_threshold: float = REDUNDANT_CORRELATION,
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either feature is constant."""
    names = space.names

    def build_correlation_rows(scatter: np.ndarray) -> list[dict]:
        norms = np.sqrt(np.diag(scatter))
        norm_products = np.outer(norms, norms)
        correlations = np.clip(
            scatter / np.where(norm_products > 0, norm_products, 1), -1, 1
        )
        return [
            {
                "feature_a": a,
                "feature_b": b,
                "correlation": correlations[i, j] if norm_products[i, j] else None,
            }
            for i, a in enumerate(names)
            for j, b in enumerate(names)
            if a < b
        ]

    correlations_df = _map_scatter_matrices(
        points,
        space,
        (),
        build_correlation_rows,
        "feature_a string, feature_b string, correlation double",
    )
    return correlations_df.withColumn(
        "redundant", coalesce(F.abs("correlation") >= redundancy_threshold, lit(False))
    )


@dataclass(frozen=True)
class PcaProjection:
    """Each group's top two principal components in scaled space, used to visualize its flows in 2D."""

    space: FeatureSpace
    groups: LookupTable

    @classmethod
    def fit(
        cls, points: DataFrame, space: FeatureSpace, keys: Sequence[str] = ("label",)
    ) -> PcaProjection:
        """Fit all groups in one scan. Each component's largest loading is made positive for a deterministic sign."""

        def compute_components(scatter: np.ndarray) -> list[dict]:
            eigenvalues, eigenvectors = np.linalg.eigh(scatter)
            components = []
            for eigenvalue, vector in zip(eigenvalues[::-1][:2], eigenvectors.T[::-1]):
                loadings = vector * np.sign(vector[np.abs(vector).argmax()])
                loadings[np.abs(loadings) < 1e-14] = 0.0
                variance_ratio = (
                    max(eigenvalue, 0.0) / scatter.trace() if scatter.any() else None
                )
                components.append(
                    {"loadings": loadings, "variance_share": variance_ratio}
                )
            return [{"components": components}]

        output_ddl = (
            "components array<struct<loadings: array<double>, variance_share: double>>"
        )
        return cls(
            space,
            LookupTable.of(
                _map_scatter_matrices(
                    points, space, keys, compute_components, output_ddl
                ),
                *keys,
            ),
        )

    def loadings(self) -> DataFrame:
        """Return one loading per group, component and feature, with the component's explained variance ratio."""
        keys = self.groups.keys
        components_df = self.groups.table.selectExpr(
            *keys, "posexplode(components) AS (i, axis)"
        )
        loadings_df = components_df.selectExpr(
            "*", "posexplode(axis.loadings) AS (j, loading)"
        )
        return loadings_df.selectExpr(
            *keys,
            "i + 1 AS component",
            f"get({string_array(self.space.names)}, j) AS feature",
            f"IF(abs(loading) < {double_literal(LOADING_TOLERANCE)}, 0D, loading) AS loading",
            "axis.variance_share",
        )

    def project(self, points: DataFrame) -> DataFrame:
        """Add ``pc1`` and ``pc2``, without subtracting the mean. ``pc2`` is null if there is only one feature."""
        space = self.space
        # Scale the axes instead of the points, so each feature needs only one multiplication.
        axes = [
            f"{space.scaled(f'get(components, {i}).loadings')} AS _axis{i + 1}"
            for i in (0, 1)
        ]
        lookup = self.groups.narrowed(
            self.groups.table.selectExpr(*self.groups.keys, *axes)
        )

        def build_projection_sql(axis: int) -> str:
            if space.width < axis:
                return "double(NULL)"
            return compiled_total(
                [
                    f"{x} * {a}"
                    for x, a in zip(space.elements(), space.elements(f"_axis{axis}"))
                ]
            )

        projected_df = lookup.join(points).selectExpr(
            "*",
            f"{build_projection_sql(1)} AS pc1",
            f"{build_projection_sql(2)} AS pc2",
        )
        return projected_df.drop("_axis1", "_axis2")

    def density(self, points: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
        """Bin the projected flows into a 2D histogram, which can be plotted regardless of the number of flows."""
        size_sql = double_literal(cell_size)
        binned_df = self.project(points).selectExpr(
            *self.groups.keys,
            f"floor(coalesce(pc1, 0D) / {size_sql}) AS cell_x",
            f"floor(coalesce(pc2, 0D) / {size_sql}) AS cell_y",
        )
        return binned_df.groupBy(*binned_df.columns).agg(count("*").alias("flow_count"))


def _map_scatter_matrices(
    points: DataFrame,
    space: FeatureSpace,
    keys: Sequence[str],
    func: Callable[[np.ndarray], list[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group's scatter matrix in scaled space and return the resulting rows.

    Each task pre-aggregates its rows into per-group moments, so only the partial aggregates are shuffled.
    """
    points = points.select(*keys, "point")
    weights = space.weights
    partial_schema, partial_arrow_schema = build_result_schema(
        points, keys, "n bigint, mean array<double>, scatter array<double>"
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, dict] = {}
        for batch in batches:
            matrix = to_matrix(batch["point"], len(weights))
            for key, rows in split_groups(batch, keys):
                moments = dict(zip(keys, key)) | _compute_moments(matrix[rows])
                groups[key] = (
                    _merge_moments(groups[key], moments) if key in groups else moments
                )
            if len(groups) >= _GROUPS_PER_FLUSH:
                yield pa.RecordBatch.from_pylist(
                    list(groups.values()), partial_arrow_schema
                )
                groups = {}
        yield pa.RecordBatch.from_pylist(list(groups.values()), partial_arrow_schema)

    def finalize_group(group: dict) -> list[dict]:
        scales = np.outer(weights, weights)
        return [
            group | row
            for row in func(np.reshape(group["scatter"], scales.shape) * scales)
        ]

    partials_df = points.mapInArrow(aggregate_partition, partial_schema)
    return merge_partials(
        partials_df,
        keys,
        _merge_moments,
        finalize_group,
        build_result_schema(points, keys, output_ddl)[0],
    )


def _compute_moments(points: np.ndarray) -> dict:
    """Compute the count, mean and flattened scatter matrix.

    Values are shifted by the first point so that a constant feature has a scatter of exactly 0.
    """
    offsets = points - points[0]
    mean_offset = offsets.mean(axis=0)
    offsets -= mean_offset
    return {
        "n": len(points),
        "mean": points[0] + mean_offset,
        "scatter": (offsets.T @ offsets).ravel(),
    }


def _merge_moments(left: dict, right: dict) -> dict:
    n = left["n"] + right["n"]
    delta = np.subtract(right["mean"], left["mean"])
    between_scatter = np.outer(delta, delta).ravel() * (left["n"] * right["n"] / n)
    scatter = between_scatter + left["scatter"] + right["scatter"]
    return left | {
        "n": n,
        "mean": delta * (right["n"] / n) + left["mean"],
        "scatter": scatter,
    }
