"""Feature selection, imputation and scaling for comparing flows.

The order matters. Columns are screened on their raw values, so ``5, null, 5`` is constant. Null, NaN
and infinite values are then replaced with 0. Scales are fitted on the zero-filled values of all rows,
regardless of label, so that distances are comparable across labels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, size, when

from flowprofile.functions.sql import (
    double_array,
    double_literal,
    finite_or_null,
    quoted,
    balanced_sum,
    zero_filled,
)
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.relational import LookupTable, build_string_index
from flowprofile.operators.statistics import summarize
from flowprofile.runtime import run_concurrently, create_local_df

# Per-column statistics required for screening and scaling.
_COLUMN_STAT_EXPRS = {
    "has_nan": "bool_or(isnan({value}))",
    "has_gaps": "bool_or({finite} IS NULL)",
    "minimum": "min({finite})",
    "maximum": "max({finite})",
    "deviation": "stddev_samp({filled})",
}


@dataclass(frozen=True)
class FeatureSpace:
    """Feature names and their scales. A scale of 0 marks a constant feature, which is excluded from distances.

    Points and centroids are arrays in original units; scaling is applied when computing distances. Methods
    accept and return vectors as SQL expressions.
    """

    names: tuple[str, ...]
    scales: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def weights(self) -> np.ndarray:
        return np.array([1 / scale if scale else 0.0 for scale in self.scales])

    def locate(self, flows: DataFrame, *keep: str) -> DataFrame:
        """Select the ``keep`` expressions and assemble the zero-filled features into the vector ``point``."""
        return flows.selectExpr(
            *keep, f"{zero_filled_vector_sql(flows, self.names)} AS point"
        )

    def elements(self, vector: str = "point") -> list[str]:
        return [f"get({vector}, {position})" for position in range(self.width)]

    def aggregate(self, agg_func: str, vector: str = "point") -> str:
        """Build SQL that applies an aggregate such as ``avg`` element-wise to a group's vectors."""
        return double_array(f"{agg_func}({value})" for value in self.elements(vector))

    def pick(self, vector: str, names: Sequence[str]) -> list[str]:
        """Select vector elements by column name, using null for columns that are not features."""
        elements_by_name = dict(zip(self.names, self.elements(vector)))
        return [elements_by_name.get(name, "double(NULL)") for name in names]

    def named(self, vector: str = "point") -> list[str]:
        """Expand a vector into one expression per element, aliased to its feature name."""
        return [
            f"{value} AS {quoted(name)}"
            for value, name in zip(self.elements(vector), self.names)
        ]

    def scaled(self, vector: str = "point") -> str:
        """Build SQL that divides each element by its scale, without centring."""
        pairs = zip(self.elements(vector), self.scales)
        return double_array(
            f"{value} / {double_literal(scale)}" if scale else "0D"
            for value, scale in pairs
        )

    def squared_gaps(self, left: str, right: str) -> list[str]:
        """Return the squared, scaled per-feature differences that ``squared_distance`` sums."""
        triples = zip(self.elements(left), self.elements(right), self.weights)
        return [
            f"pow(({a} - {b}) * {double_literal(weight)}, 2D)"
            for a, b, weight in triples
            if weight
        ]

    def squared_distance(self, left: str, right: str) -> str:
        return balanced_sum(self.squared_gaps(left, right))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.names)), self.names, self.scales)
        return create_local_df(
            spark, rows, "feature_index int, feature string, scale double"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureSpace:
        rows = sorted(df.select("feature_index", "feature", "scale").collect())
        return cls(tuple(row.feature for row in rows), tuple(row.scale for row in rows))


def fit_features(
    flows: DataFrame, candidate_cols: Sequence[str] | None = None
) -> FeatureSpace:
    """Select the candidate columns that pass screening and fit their scales in a single pass."""
    column_stats = _compute_column_stats(
        flows, numeric_columns(flows) if candidate_cols is None else candidate_cols
    )
    return _build_feature_space(
        [stats for stats in column_stats if _get_screening_status(stats) == "kept"]
    )


def fit_scales(flows: DataFrame, feature_cols: Sequence[str]) -> FeatureSpace:
    """Fit scales (sample standard deviations after zero-filling) for the given features, without screening."""
    return _build_feature_space(_compute_column_stats(flows, feature_cols))


def screen_columns(flows: DataFrame) -> DataFrame:
    """Report whether each non-label column is selected as a feature.

    ``verdict`` is ``wrong_type``, ``no_values`` (only nulls and infinities), ``constant`` or ``kept``.
    A candidate containing NaN is always kept. ``feature_index`` is a kept column's position in feature vectors.
    """
    statuses = {
        stats.feature: _get_screening_status(stats)
        for stats in _compute_column_stats(flows, numeric_columns(flows))
    }
    feature_cols = [name for name, status in statuses.items() if status == "kept"]
    rows = [
        (
            name,
            statuses.get(name, "wrong_type"),
            feature_cols.index(name) if name in feature_cols else None,
        )
        for name in flows.columns
        if name != "label"
    ]
    return create_local_df(
        flows.sparkSession,
        rows,
        "column_name string, verdict string, feature_index int",
    )


def fill_missing(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values in ``columns`` with 0, preserving their types."""
    dtypes = dict(flows.dtypes)
    missing_conditions = {
        name: expr(finite_or_null(quoted(name), dtypes[name])).isNull()
        for name in columns
    }
    return flows.withColumns(
        {
            name: when(is_missing, 0).otherwise(expr(quoted(name))).cast(dtypes[name])
            for name, is_missing in missing_conditions.items()
        }
    )


def assemble_features(
    flows: DataFrame, feature_cols: Sequence[str], *keep: str
) -> DataFrame:
    """Assemble the zero-filled features into the array ``features`` and count the imputed values in ``filled``.

    The array's column metadata lists the features under ``names``.
    """
    dtypes = dict(flows.dtypes)
    nullable_df = flows.selectExpr(
        *keep,
        f"{double_array(finite_or_null(quoted(name), dtypes[name]) for name in feature_cols)} AS _found",
    )
    values = [f"get(_found, {position})" for position in range(len(feature_cols))]
    assembled_df = nullable_df.selectExpr(
        *keep,
        f"{double_array(f'coalesce({value}, 0D)' for value in values)} AS features",
        f"int({balanced_sum([f'int(isnull({value}))' for value in values])}) AS filled",
    )
    return assembled_df.withMetadata("features", {"names": list(feature_cols)})


def zero_filled_vector_sql(flows: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL array expression of the zero-filled ``columns``."""
    dtypes = dict(flows.dtypes)
    return double_array(zero_filled(quoted(name), dtypes[name]) for name in columns)


def vectors_to_points(
    df: DataFrame, column: str, num_features: int, *keep: str
) -> tuple[DataFrame, FeatureSpace]:
    """Convert a vector column to points and fit their feature space, dropping vectors of the wrong length."""
    vectors_df = df.where(size(column) == num_features)
    exploded_df = vectors_df.selectExpr(f"posexplode({column}) AS (position, entry)")
    scales = {
        row.position: _compute_scale(row)
        for row in summarize(
            exploded_df, ["entry"], _COLUMN_STAT_EXPRS, ["position"]
        ).collect()
    }
    space = FeatureSpace(
        *zip(*[(f"{column}_{i}", scales.get(i, 0.0)) for i in range(num_features)])
    )
    return (
        vectors_df.selectExpr(
            *keep, f"transform({column}, entry -> {zero_filled('entry')}) AS point"
        ),
        space,
    )


@dataclass(frozen=True)
class Preprocessor:
    """Feature scales and label indices that were fitted together and can be applied to new data."""

    space: FeatureSpace
    labels: LookupTable

    @classmethod
    def fit(cls, flows: DataFrame) -> Preprocessor:
        space, labels = run_concurrently(
            flows.sparkSession,
            lambda: fit_features(flows),
            lambda: LookupTable.of(
                build_string_index(flows, "label", "label_idx"), "label"
            ),
        )
        return cls(space, labels)

    @classmethod
    def from_tables(cls, scales: DataFrame, labels: DataFrame) -> Preprocessor:
        return cls(FeatureSpace.from_table(scales), LookupTable.of(labels, "label"))

    def to_tables(self) -> dict[str, DataFrame]:
        return {
            "scales": self.space.to_table(self.labels.table.sparkSession),
            "labels": self.labels.table,
        }

    def transform(self, flows: DataFrame, *keep: str) -> DataFrame:
        """Return each flow's ``label_idx`` (null for a missing or unseen label) and ``scaled`` vector."""
        indexed_df = self.labels.join(self.space.locate(flows, *keep, "label"), "left")
        return indexed_df.selectExpr(
            *keep, "label", "label_idx", f"{self.space.scaled()} AS scaled"
        )


def _compute_column_stats(flows: DataFrame, columns: Sequence[str]) -> list[Row]:
    stats_by_column = {
        row.feature: row
        for row in summarize(flows, columns, _COLUMN_STAT_EXPRS).collect()
    }
    return [stats_by_column[name] for name in columns]


def _get_screening_status(column: Row) -> str:
    if column.has_nan or column.minimum != column.maximum:
        return "kept"
    return "no_values" if column.minimum is None else "constant"


def _compute_scale(column: Row) -> float:
    """Return the standard deviation, or exactly 0 despite rounding error if the zero-filled column is constant."""
    extremes = {column.minimum, column.maximum, 0.0 if column.has_gaps else None} - {
        None
    }
    if len(extremes) < 2:
        return 0.0
    if not math.isfinite(column.deviation):
        raise ValueError(
            f"The values of {column.feature!r} are too large to measure their spread."
        )
    return column.deviation


def _build_feature_space(column_stats: Sequence[Row]) -> FeatureSpace:
    return FeatureSpace(
        tuple(stats.feature for stats in column_stats),
        tuple(map(_compute_scale, column_stats)),
    )
