"""Find each feature's exact best split threshold for separating the labels, using all rows.

Sorting every value of every feature would shuffle the table many times over. Instead, a first scan
builds label histograms with a few hundred bins per feature. That gives the gain at each bin edge and an
upper bound on the gain within each bin. A second scan counts individual values only in the bins whose
bound reaches the best gain at any edge. The choice of bin edges affects the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from flowprofile.functions.arrow import rebatch, to_matrix
from flowprofile.functions.draws import SEED
from flowprofile.functions.sql import double_literal
from flowprofile.operators.features import zero_filled_vector_sql
from flowprofile.operators.labels import count_labels, drop_unlabelled
from flowprofile.operators.relational import LookupTable, add_running_totals
from flowprofile.runtime import create_local_df, materialize

# Gains within this tolerance are treated as tied, and the lowest threshold is chosen.
GAIN_TOLERANCE = 1e-12

CUTS = 400

_COUNTING_BYTES = 64 * 2**20


@dataclass(frozen=True)
class _LabelCounts:
    """The ``flow_count`` of each label, with the sum and sum of squares of those counts."""

    sizes: LookupTable
    rows: int
    squares: int

    @classmethod
    def of(cls, flows: DataFrame) -> _LabelCounts:
        counts = LookupTable.of(count_labels(flows), "label")
        sums = counts.table.selectExpr(
            "sum(flow_count)",
            f"sum({_decimal_product_sql('flow_count', 'flow_count')})",
        ).first()
        return cls(counts, *(int(value or 0) for value in sums))


def find_best_single_splits(flows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Find each zero-filled feature's ``threshold`` with the highest Gini ``gain`` and the row count at or below it."""
    points = drop_unlabelled(flows).selectExpr(
        "label", f"{zero_filled_vector_sql(flows, features)} AS point"
    )
    label_counts = _LabelCounts.of(points)
    # Use the values of a small random sample as edges to get roughly equal-frequency bins.
    sample = (
        points.sample(min(1.0, CUTS / max(label_counts.rows, 1)), SEED)
        .limit(2 * CUTS)
        .toArrow()
    )
    bin_edges = [
        np.union1d(values, [np.inf])
        for values in to_matrix(sample["point"], len(features)).T
    ]

    edge_gains = _compute_gini_gains(
        _count_labels_by_threshold(points, bin_edges),
        label_counts,
        thresholds=2 * CUTS + 1,
    )
    candidate_bins = _find_candidate_intervals(edge_gains, label_counts.rows).collect()
    bins_by_feature = [
        [row for row in candidate_bins if row.position == i]
        for i in range(len(features))
    ]
    refine_masks = [
        np.isin(edges, [row.cut for row in bins])
        for edges, bins in zip(bin_edges, bins_by_feature)
    ]
    max_thresholds = (
        2 * CUTS
        + 1
        + max((sum(row.inside for row in bins) for bins in bins_by_feature), default=0)
    )
    candidates = _compute_gini_gains(
        _count_labels_by_threshold(points, bin_edges, refine_masks),
        label_counts,
        max_thresholds,
    )
    candidates = materialize(candidates.where(col("left_flows") < label_counts.rows))

    # Safe to broadcast: there is only one row per feature.
    max_gains = candidates.groupBy("position").agg(F.max("gain").alias("highest"))
    best_splits = (
        candidates.join(broadcast(max_gains), "position")
        .where(col("gain") >= col("highest") - GAIN_TOLERANCE)
        .groupBy("position")
        .agg(expr("min(struct(threshold, gain, left_flows)) AS best"))
    )
    feature_names = create_local_df(
        flows.sparkSession, enumerate(features), "position int, feature string"
    )
    return feature_names.join(best_splits, "position", "left").selectExpr(
        "feature",
        "best.threshold",
        "coalesce(best.gain, 0D) AS gain",
        "best.left_flows",
    )


def _count_labels_by_threshold(
    points: DataFrame,
    bin_edges: list[np.ndarray],
    refine_masks: list[np.ndarray] | None = None,
) -> DataFrame:
    """Count labels per feature by upper bin edge, or by exact value in the bins selected by ``refine_masks``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _COUNTING_BYTES):
            encoded = batch["label"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            labels = encoded.dictionary
            for position, column in enumerate(
                to_matrix(batch["point"], len(bin_edges)).T
            ):
                values = np.ascontiguousarray(column)
                thresholds = bin_edges[position]
                if refine_masks:
                    thresholds = np.union1d(
                        thresholds,
                        values[refine_masks[position][thresholds.searchsorted(values)]],
                    )
                flat_idx, counts = np.unique(
                    thresholds.searchsorted(values) * len(labels) + codes,
                    return_counts=True,
                )
                bin_idx, label_idx = np.divmod(flat_idx, len(labels))
                columns = [
                    np.full(len(counts), position, np.int32),
                    thresholds[bin_idx],
                    labels.take(label_idx),
                    counts,
                ]
                yield pa.record_batch(
                    columns, names=["position", "threshold", "label", "n"]
                )

    partial_counts = points.mapInArrow(
        count_partition, "position int, threshold double, label string, n bigint"
    )
    return partial_counts.groupBy("position", "threshold", "label").agg(
        F.sum("n").alias("n")
    )


def _compute_gini_gains(
    histogram: DataFrame, label_counts: _LabelCounts, thresholds: int
) -> DataFrame:
    """Compute ``gain`` and ``left_flows`` at each threshold. ``thresholds`` bounds their number per feature.

    If L and R are a label's row counts left and right of the split, the gain needs only the sums of L^2 and
    R^2 over the labels. Each count changes those sums by a known delta, so two running totals are enough,
    with no need for a column per label.
    """
    with_totals = label_counts.sizes.join(histogram)
    cumulative = add_running_totals(
        with_totals,
        ["position", "label"],
        ["threshold"],
        {"so_far": col("n")},
        thresholds,
    )
    deltas = cumulative.groupBy("position", "threshold").agg(
        expr("sum(n) AS moved"),
        expr(f"sum({_decimal_product_sql('n', '2 * so_far - n')}) AS left_step"),
        expr(
            f"sum({_decimal_product_sql('n', '2 * (flow_count - so_far) + n')}) AS right_step"
        ),
    )
    totals = {
        "left_flows": col("moved"),
        "left_squares": col("left_step"),
        "right_loss": col("right_step"),
    }
    left_term = "double(left_squares) / left_flows"
    right_term = f"try_divide(double({label_counts.squares}BD - right_loss), {label_counts.rows}L - left_flows)"
    parent_term = double_literal(label_counts.squares / max(label_counts.rows, 1))
    return add_running_totals(
        deltas, ["position"], ["threshold"], totals, thresholds
    ).selectExpr(
        "position",
        "threshold",
        "left_flows",
        f"greatest(({left_term} + {right_term} - {parent_term}) / {label_counts.rows}L, 0D) AS gain",
    )


def _find_candidate_intervals(gains: DataFrame, row_count: int) -> DataFrame:
    """Return the upper edge (``cut``) and row count (``inside``) of each bin that may hold the best threshold.

    The gain equals |D|^2 / (left rows * right rows), where D is the deviation of the left side's label counts
    from those expected under the overall label distribution. One row changes D by at most sqrt(2), which
    bounds |D| within a bin, and the denominator is smallest at one of the bin's edges.
    """
    edges = gains.selectExpr(
        "*", f"double(left_flows) * ({row_count}L - left_flows) AS sides"
    )
    window_sql = "OVER (PARTITION BY position ORDER BY threshold)"
    intervals = edges.selectExpr(
        "position",
        "threshold AS cut",
        f"sqrt(gain * sides) + lag(sqrt(gain * sides), 1, 0D) {window_sql} AS imbalance",
        f"left_flows - lag(left_flows, 1, 0L) {window_sql} AS inside",
        f"least(sides, lag(sides, 1, 0D) {window_sql}) AS sides",
        "max(gain) OVER (PARTITION BY position) AS best",
    )
    margin = double_literal(1000 * GAIN_TOLERANCE)
    is_candidate = (
        f"pow((imbalance + sqrt(2) * inside) / 2, 2) >= (best - {margin}) * sides"
    )
    return intervals.where(is_candidate).select("position", "cut", "inside")


def _decimal_product_sql(left: str, right: str) -> str:
    """Build SQL that multiplies two counts as decimals, since a long would overflow on large tables."""
    return f"CAST({left} AS decimal(18)) * CAST({right} AS decimal(18))"
