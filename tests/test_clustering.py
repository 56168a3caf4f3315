"""Test k-means profiles and PCA projections against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from flowprofile.operators import kmeans, profiles
from flowprofile.operators.covariance import PcaProjection
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.profiles import Profiles
from flowprofile.plans import clustering
from flowprofile.runtime import create_local_df
from flowprofile.sources.store import Store
from flowprofile.sources.tables import SIGNATURE_FEATURES, read_flows
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.tables import load

FEATURE_SPACE_2D = FeatureSpace(("x", "y"), (1.0, 1.0))


@pytest.fixture(params=["in one task", "across tasks"])
def either_path(request):
    if request.param == "across tasks":
        request.getfixturevalue("as_if_large")


def create_2d_points(spark, rows, num_partitions=3):
    df = create_local_df(spark, rows, "label string, x double, y double").repartition(
        num_partitions
    )
    return FEATURE_SPACE_2D.locate(df, "label")


def group_rows(df, *keys):
    groups = defaultdict(list)
    for row in df.collect():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.mark.usefixtures("either_path")
def test_profiles_converge_for_main_labels(spark, data_dir):
    flows = brute.flows_in(data_dir)
    profiles_by_group = group_rows(
        clustering.fit_profiles(spark, data_dir), "label", "label_flows"
    )
    assert sorted(profiles_by_group) == sorted(
        (label, len(flows.of(label))) for label in flows.main_labels()
    )
    for (label, _), rows in profiles_by_group.items():
        brute.assert_valid_clustering(flows.of(label), rows)


def test_saved_model_reproduces_fitted_flow_counts(spark, tiny, tmp_path):
    profiles_df = clustering.fit_profiles(spark, tiny, str(tmp_path))
    snapshot = Store.at(spark, str(tmp_path), "profiles").latest()
    model = Profiles.from_tables(snapshot.read("scales"), snapshot.read("centres"))
    counts_df = (
        model.score(read_flows(spark, tiny)).groupBy("label", "profile_id").count()
    )
    assert_same_rows(
        collect_rows(counts_df),
        collect_rows(profiles_df.select("label", "profile_id", "flow_count")),
    )


@pytest.mark.usefixtures("either_path")
def test_every_sensor_and_attack_label_is_clustered(spark, awkward):
    flows = brute.flows_in(awkward)
    sensors = np.array(flows.columns["sensor_id"])
    group_sizes = Counter(
        pair for pair in zip(sensors, flows.labels) if pair[1] is not None
    )
    expected = [
        (*pair, n)
        for pair, n in group_sizes.items()
        if n >= 3 and "benign" not in pair[1].lower()
    ]
    profiles_by_group = group_rows(
        clustering.sensor_profiles(spark, awkward), "sensor_id", "label", "group_flows"
    )
    assert sorted(profiles_by_group) == sorted(expected)
    for (sensor, label, _), rows in profiles_by_group.items():
        brute.assert_valid_clustering(
            flows.scaled[(sensors == sensor) & (flows.labels == label)], rows
        )


@pytest.mark.usefixtures("either_path")
def test_fit_handles_synthetic_clusters_outliers_and_small_groups(spark):
    noise = np.random.default_rng(0).normal(0, 0.1, (900, 2))
    rows = [("planted", 10.0 * (i % 3) + dx, dy) for i, (dx, dy) in enumerate(noise)]
    rows += [("needles", 0.1, 0.1)] * 2000 + [
        ("needles", 0.2, 0.1),
        ("needles", 9.0, 9.0),
    ]
    rows += [("same", 0.1, 0.7)] * 1000 + [
        ("two", float(i % 2), -0.0) for i in range(5)
    ]
    rows += [("too few", 1.0, 2.0), ("too few", 3.0, 4.0)] + [(None, 1.0, 1.0)] * 5
    profile_rows = kmeans.fit_profiles(
        create_2d_points(spark, rows), FEATURE_SPACE_2D
    ).table.collect()
    actual = sorted(
        (row.label, row.profile_id, row.flow_count, round(row.centre[0], 1))
        for row in profile_rows
    )
    assert actual == [
        ("needles", 0, 2000, 0.1),
        ("needles", 1, 1, 0.2),
        ("needles", 2, 1, 9.0),
        ("planted", 0, 300, 0.0),
        ("planted", 1, 300, 10.0),
        ("planted", 2, 300, 20.0),
        ("same", 0, 1000, 0.1),
        ("two", 0, 3, 0.0),
        ("two", 1, 2, 1.0),
    ]


def test_centres_are_independent_of_row_order_partitioning_and_execution_path(
    spark, request
):
    rows = [
        ("blob", x, y)
        for x, y in np.random.default_rng(0).normal(size=(1500, 2)).round(1)
    ]
    baseline = collect_rows(
        kmeans.fit_profiles(create_2d_points(spark, rows, 1), FEATURE_SPACE_2D).table
    )
    assert (
        collect_rows(
            kmeans.fit_profiles(
                create_2d_points(spark, rows[::-1], 7), FEATURE_SPACE_2D
            ).table
        )
        == baseline
    )
    assert (
        collect_rows(
            kmeans.fit_profiles(
                create_2d_points(spark, rows), FEATURE_SPACE_2D, seed=1
            ).table
        )
        != baseline
    )

    request.getfixturevalue("as_if_large")
    for ordered_rows, num_partitions in [(rows, 2), (rows[::-1], 7), (sorted(rows), 7)]:
        assert_same_rows(
            collect_rows(
                kmeans.fit_profiles(
                    create_2d_points(spark, ordered_rows, num_partitions),
                    FEATURE_SPACE_2D,
                ).table
            ),
            baseline,
        )


def expected_from_first_flows(data_dir):
    flows, expected = brute.flows_in(data_dir), []
    for label, flow_count in Counter(flows.labels).items():
        if label is not None and flow_count >= 3:
            sorted_points = flows.of(label)[
                np.argsort(flows.ids[flows.labels == label])
            ]
            centres, counts = brute.run_lloyd_kmeans(
                flows.of(label), list(dict.fromkeys(map(tuple, sorted_points)))[:3], 20
            )
            expected += [
                (label, i, centres[i].tolist(), int(counts[i]))
                for i in range(len(centres))
            ]
    return expected


@pytest.mark.usefixtures("either_path")
def test_all_labels_match_reference_after_twenty_iterations(spark, data_dir):
    assert_same_rows(
        collect_rows(clustering.fit_all_labels_resumable(spark, data_dir)),
        expected_from_first_flows(data_dir),
    )


@pytest.mark.usefixtures("either_path")
def test_interrupted_fit_resumes_from_last_checkpoint(
    spark, tiny, tmp_path, monkeypatch
):
    original_replace = Store.replace

    def save_and_interrupt(store, tables):
        original_replace(store, tables)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "replace", save_and_interrupt)
        clustering.fit_all_labels_resumable(spark, tiny, str(tmp_path))
    store = Store.at(spark, str(tmp_path), "all_label_profiles")
    assert store.latest().read("progress").first().iterations_done == 5

    monkeypatch.delattr(kmeans, "first_distinct_points")
    for _ in range(2):
        resumed_df = clustering.fit_all_labels_resumable(spark, tiny, str(tmp_path))
        assert_same_rows(collect_rows(resumed_df), expected_from_first_flows(tiny))
    assert store.latest().number == 4


def test_completed_fit_is_not_resumed_for_different_input(
    spark, tiny, awkward, tmp_path
):
    clustering.fit_all_labels_resumable(spark, tiny, str(tmp_path))
    refitted_df = clustering.fit_all_labels_resumable(spark, awkward, str(tmp_path))
    assert_same_rows(collect_rows(refitted_df), expected_from_first_flows(awkward))


@pytest.mark.usefixtures("either_path")
def test_refined_signatures_preserve_profile_ids(spark, data_dir):
    flows, expected = brute.flows_in(data_dir), []
    for label, signatures in flows.signatures.items():
        points = flows.filled(SIGNATURE_FEATURES)[flows.labels == label]
        centres, counts = brute.run_lloyd_kmeans(
            points, list(signatures.values()), 20, flows.signature_scale
        )
        for (profile_id, initial_centre), centre, n in zip(
            signatures.items(), centres, counts
        ):
            shift = float(
                np.linalg.norm((centre - initial_centre) / flows.signature_scale)
            )
            expected.append((label, profile_id, centre.tolist(), int(n), shift))
    assert_same_rows(
        collect_rows(clustering.refine_signatures(spark, data_dir)), expected
    )


@pytest.mark.usefixtures("either_path")
def test_embeddings_are_clustered_per_label(spark, awkward):
    valid_rows = [
        row
        for row in load(awkward, "embeddings").to_pylist()
        if row["label"] is not None and len(row["embedding"] or []) == 64
    ]
    filled_vectors = brute.zero_fill([row["embedding"] for row in valid_rows])
    scaled_by_id = dict(
        zip(
            (row["vec_id"] for row in valid_rows),
            filled_vectors / brute.sample_stddevs(filled_vectors),
        )
    )
    label_counts = Counter(row["label"] for row in valid_rows)

    rows_by_label = group_rows(clustering.vector_profiles(spark, awkward), "label")
    assert {label: len(rows) for (label,), rows in rows_by_label.items()} == {
        k: n for k, n in label_counts.items() if n >= 3
    }
    for rows in rows_by_label.values():
        points, assignments = np.array(
            [scaled_by_id[row.vec_id] for row in rows]
        ), np.array([row.profile_id for row in rows])
        assert set(assignments) == set(range(min(3, len(np.unique(points, axis=0)))))
        sq_distances = brute.squared_distances(
            points,
            [points[assignments == i].mean(axis=0) for i in sorted(set(assignments))],
        )
        assigned_sq_distances = sq_distances[np.arange(len(assignments)), assignments]
        np.testing.assert_allclose(
            [row.distance for row in rows], np.sqrt(assigned_sq_distances), atol=1e-9
        )
        assert sq_distances.min(axis=1).sum() >= 0.98 * assigned_sq_distances.sum()


def test_principal_components(spark, data_dir):
    flows, expected = brute.flows_in(data_dir), []
    for label in flows.main_labels():
        for component, (axis, variance_ratio) in enumerate(
            zip(*brute.compute_pca(flows.of(label))), 1
        ):
            loadings = np.where(np.abs(axis) < 1e-8, 0.0, axis).tolist()
            expected += [
                (label, component, *entry, float(variance_ratio))
                for entry in zip(flows.features, loadings)
            ]
    assert_same_rows(
        collect_rows(clustering.principal_components(spark, data_dir)), expected
    )


def test_projected_flows_and_density_grid_match_reference(spark, data_dir):
    flows, expected_points = brute.flows_in(data_dir), []
    for label in flows.main_labels():
        coordinates = flows.of(label) @ brute.compute_pca(flows.of(label))[0].T
        expected_points += [
            (i, label, *xy)
            for i, xy in zip(
                flows.ids[flows.labels == label].tolist(), coordinates.tolist()
            )
        ]
    projected_df = clustering.project_profiles(spark, data_dir)
    assert_same_rows(collect_rows(projected_df.drop("profile_id")), expected_points)

    profiles_df = clustering.fit_profiles(spark, data_dir).select(
        "label", "profile_id", "flow_count"
    )
    assert_same_rows(
        collect_rows(projected_df.groupBy("label", "profile_id").count()),
        collect_rows(profiles_df),
    )

    cell_counts = Counter(
        (label, int(x // 0.25), int(y // 0.25)) for _, label, x, y in expected_points
    )
    assert_same_rows(
        collect_rows(clustering.projection_density(spark, data_dir)),
        [(*cell, n) for cell, n in cell_counts.items()],
    )


def test_projection_handles_identical_points_and_single_feature(spark):
    points_df = create_2d_points(spark, [("same", 0.1, 0.7)] * 7)
    assert {
        row.variance_share
        for row in PcaProjection.fit(points_df, FEATURE_SPACE_2D).loadings().collect()
    } == {None}

    feature_space_1d = FeatureSpace(("x",), (2.0,))
    points_df = feature_space_1d.locate(
        create_local_df(spark, [("a", 2.0), ("a", 6.0)], "label string, x double"),
        "label",
    )
    pca = PcaProjection.fit(points_df, feature_space_1d)
    assert collect_rows(pca.loadings()) == [("a", 1, "x", 1.0, 1.0)]
    assert_same_rows(
        collect_rows(pca.project(points_df).select("pc1", "pc2")),
        [(1.0, None), (3.0, None)],
    )
    assert_same_rows(
        collect_rows(pca.density(points_df)), [("a", 4, 0, 1), ("a", 12, 0, 1)]
    )


@pytest.mark.parametrize("compiled_terms", [0, 512])
def test_assignment_with_many_centres_breaks_ties_by_id(
    spark, monkeypatch, compiled_terms
):
    monkeypatch.setattr(profiles, "MAX_COMPILED_TERMS", compiled_terms)
    rows = [("a", 10 * i, [float(-i), 0.0]) for i in range(40)] + [("b", 5, [0.0, 0.0])]
    model = Profiles.from_centres(
        create_local_df(
            spark, rows, "label string, profile_id int, centre array<double>"
        ),
        FEATURE_SPACE_2D,
    )
    points_df = create_2d_points(
        spark, [("a", -38.5, 0.0), ("b", -3.0, 4.0), ("c", 0.0, 0.0), (None, 0.0, 0.0)]
    )
    assigned_df = model.assign(points_df, keep_unmatched=True).select(
        "label", "profile_id", "distance"
    )
    assert_same_rows(
        collect_rows(assigned_df),
        [("a", 380, 0.5), ("b", 5, 5.0), ("c", None, None), (None, None, None)],
    )
