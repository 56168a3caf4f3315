"""Test that per-task memory overhead during clustering stays small relative to the input size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from flowprofile.functions.arrow import to_vectors
from flowprofile.functions.lloyd import LloydOptimizer, LloydState
from flowprofile.operators import kmeans
from flowprofile.operators.features import FeatureSpace

NUM_FEATURES = 24


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(100_000, NUM_FEATURES)) + 5 * rng.integers(
        3, size=(100_000, 1)
    )


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def to_arrow_batches(points, **columns):
    return iter(pa.table({"point": to_vectors(points), **columns}).to_batches(3000))


def test_single_task_fit_has_bounded_memory_overhead(points):
    optimizer = LloydOptimizer(
        np.ones(NUM_FEATURES), kmeans.ITERATIONS, kmeans.TOLERANCE, keep_identity=False
    )
    state = LloydState.from_row({"wanted": 3}, NUM_FEATURES)
    (centres, totals), peak_bytes = measure_peak_memory(optimizer.run, points, state)
    assert peak_bytes < points.nbytes / 4

    while next_state := optimizer.advance(
        state, full_batch_totals := optimizer.totals(points, state)
    ):
        state = next_state
    assert centres == pytest.approx(state.centres, rel=1e-9)
    assert totals.sums == pytest.approx(full_batch_totals.sums, rel=1e-9)


def test_group_is_collected_and_sorted_without_extra_copy(points):
    sort_keys = np.random.default_rng(1).permutation(len(points)) - 500
    matrix, peak_bytes = measure_peak_memory(
        kmeans._collect_sorted_points,
        to_arrow_batches(points, _order=sort_keys),
        NUM_FEATURES,
    )
    assert np.array_equal(matrix, points[np.argsort(sort_keys)])
    assert peak_bytes < 1.5 * points.nbytes


@pytest.mark.parametrize("groups", [1, 2, 200])
def test_block_packing_preserves_all_points_with_bounded_buffering(
    points, monkeypatch, groups
):
    monkeypatch.setattr(kmeans, "_PACKING_BYTES", 4 * 2**20)
    labels = np.arange(len(points)) % groups
    packed_counts = np.zeros(groups, int)

    def verify_blocks():
        for block in kmeans._fill_blocks(
            to_arrow_batches(points, label=labels), ["label"], NUM_FEATURES
        ):
            label, num_rows = block["label"], block["rows"]
            assert 0 < num_rows <= kmeans.BLOCK_ROWS
            expected = points[label::groups][packed_counts[label] :][:num_rows]
            assert np.array_equal(
                np.frombuffer(block["block"]).reshape(num_rows, NUM_FEATURES), expected
            )
            packed_counts[label] += num_rows

    _, peak_bytes = measure_peak_memory(verify_blocks)
    assert np.array_equal(packed_counts, np.bincount(labels))
    assert peak_bytes < points.nbytes / 2


def test_arrow_batch_size_is_bounded_for_large_groups(spark, monkeypatch):
    original_measure_blocks = kmeans._measure_blocks
    batch_sizes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_blocks_spy(blocks_df, *args):
        batch_sizes.extend(
            row.size
            for row in blocks_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        return original_measure_blocks(blocks_df, *args)

    monkeypatch.setattr(kmeans, "_measure_blocks", measure_blocks_spy)
    monkeypatch.setattr(kmeans, "TASK_VALUES", 2_000)
    feature_space = FeatureSpace(
        tuple(f"x{i}" for i in range(NUM_FEATURES)), (1.0,) * NUM_FEATURES
    )
    ids_df = spark.newSession().range(0, 100_000, 1, 1)
    points_df = ids_df.selectExpr(
        "'line' AS label", f"array_repeat(double(id), {NUM_FEATURES}) AS point"
    )
    [profile] = kmeans.fit_profiles(points_df, feature_space, k=1).table.collect()
    assert (profile.flow_count, profile.centre) == (100_000, [49_999.5] * NUM_FEATURES)
    assert max(batch_sizes) < 8 * 2**20
