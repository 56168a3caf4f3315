"""Tests for profile stability, silhouette scores and reproducibility."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from flowprofile.operators import stability
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.validation import (
    compare_profile_counts,
    compute_refit_agreement,
)
from flowprofile.plans import clustering, validation
from flowprofile.plans.inputs import flows_and_signatures
from flowprofile.runtime import create_local_df
from flowprofile.sources.tables import SIGNATURE_FEATURES
from tests import brute
from tests.compare import assert_same_rows, collect_rows

FEATURE_SPACE_2D = FeatureSpace(("x", "y"), (1.0, 1.0))


def scaled_signatures(flows, label):
    signatures = flows.signatures[label]
    return list(signatures), np.array(list(signatures.values())) / flows.signature_scale


def create_two_profiles(spark, centre_distance):
    rows = [("a", 0, [0.0, 0.0]), ("a", 1, [centre_distance, 0.0])]
    return Profiles.from_centres(
        create_local_df(
            spark, rows, "label string, profile_id int, centre array<double>"
        ),
        FEATURE_SPACE_2D,
    )


def create_keyed_points(spark, rows):
    df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id long, label string, x double, y double",
    )
    return FEATURE_SPACE_2D.locate(df, "id", "label")


def test_two_centre_stability_matches_normal_cdf(spark):
    scores = stability.compute_centre_stability(
        create_two_profiles(spark, 0.4), noise=0.2, trials=50_000
    ).collect()
    assert [row.stability_pct for row in scores] == pytest.approx(
        [100 * NormalDist().cdf(1)] * 2, abs=0.7
    )


def test_profile_stability_matches_reference(spark, data_dir):
    flows = brute.flows_in(data_dir)
    rows = validation.profile_stability(spark, data_dir).collect()
    assert len(rows) == sum(map(len, flows.signatures.values()))
    for row in rows:
        profile_ids, centres = scaled_signatures(flows, row.label)
        centre_idx = profile_ids.index(row.profile_id)
        p = brute.estimate_assignment_probabilities(
            centres[[centre_idx]], centres, 0.2, 20_000
        )[centre_idx]
        assert abs(row.hits - 500 * p) <= 5 * math.sqrt(500 * p * (1 - p)) + 3
        assert (row.trials, row.profile_name) == (500, f"Profile {row.profile_id}")
        assert (row.stability_pct, row.score_text) == (
            row.hits / 5,
            f"{row.hits / 5:.2f}",
        )
    hits = {(row.label, row.profile_id): row.hits for row in rows}
    assert hits["Infiltration", 2] == 0, "it coincides with profile 1"
    assert sorted(rows) == sorted(
        validation.profile_stability(spark, data_dir).collect()
    )


def test_noise_sweep_matches_reference(spark, awkward):
    flows = brute.flows_in(awkward)
    actual = {
        row[:4]: row.trial_pct
        for row in validation.stability_noise_sweep(spark, awkward).collect()
    }
    expected = {}
    for label in flows.signatures:
        profile_ids, centres = scaled_signatures(flows, label)
        for noise_pct in (20, 50, 100):
            for centre_idx, profile_id in enumerate(profile_ids):
                probabilities = brute.estimate_assignment_probabilities(
                    centres[[centre_idx]], centres, noise_pct / 100, 150_000
                )
                expected |= {
                    (noise_pct, label, profile_id, assigned_id): 100 * p
                    for assigned_id, p in zip(profile_ids, probabilities)
                }
                assert sum(
                    actual[noise_pct, label, profile_id, assigned_id]
                    for assigned_id in profile_ids
                ) == pytest.approx(100)
    assert actual == pytest.approx(expected, abs=1.2)


def test_flow_noise_stability_matches_reference(spark, data_dir):
    flows = brute.flows_in(data_dir)
    points = flows.filled(SIGNATURE_FEATURES)
    rows = validation.flow_noise_stability(spark, data_dir).collect()
    assert sum(row.flow_count for row in rows) == sum(
        label in flows.signatures for label in flows.labels
    )
    for row in rows:
        profile_ids, centres = scaled_signatures(flows, row.label)
        centre_idx = profile_ids.index(row.profile_id)
        label_mask = flows.labels == row.label
        unscaled_centres = list(flows.signatures[row.label].values())
        assignments = brute.squared_distances(
            points[label_mask], unscaled_centres, flows.signature_scale
        ).argmin(axis=1)
        cluster_points = (
            points[label_mask][assignments == centre_idx] / flows.signature_scale
        )
        assert (row.flow_count, row.trials) == (
            len(cluster_points),
            5 * len(cluster_points),
        )
        expected = (
            100
            * brute.estimate_assignment_probabilities(
                cluster_points, centres, 0.2, 100_000
            )[centre_idx]
        )
        assert abs(row.stability_pct - expected) <= 270 / math.sqrt(row.trials)


def test_flow_stability_is_independent_of_order_partitioning_and_chunk_size(
    spark, awkward, monkeypatch
):
    flows_df, signatures = flows_and_signatures(spark, awkward)
    baseline = sorted(
        collect_rows(stability.compute_flow_stability(flows_df, signatures))
    )
    monkeypatch.setattr(stability, "TRIALS_PER_CHUNK", 7)
    assert (
        sorted(
            collect_rows(
                stability.compute_flow_stability(
                    flows_df.repartition(5, "src_ip"), signatures
                )
            )
        )
        == baseline
    )


def test_duplicate_flows_get_independent_noise(spark):
    duplicates_df = create_local_df(
        spark,
        [(1, "a", 0.0, 0.0)] * 4000,
        "flow_id long, label string, x double, y double",
    )
    [row] = stability.compute_flow_stability(
        duplicates_df, create_two_profiles(spark, 0.4)
    ).collect()
    assert row.stability_pct == pytest.approx(100 * NormalDist().cdf(1), abs=1.2)


def test_profile_counts_are_compared_by_exact_silhouette_score(spark, awkward):
    flows = brute.flows_in(awkward)
    rows = validation.choose_profile_count(spark, awkward).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (label, k) for label in flows.main_labels() for k in range(2, 7)
    )
    for row in rows:
        points = flows.of(row.label)
        squared_distances = brute.squared_distances(points, row.centres)
        assert len(row.centres) == row.k
        assert row.cost == pytest.approx(squared_distances.min(axis=1).sum())
        assert row.silhouette == pytest.approx(
            brute.silhouette(points, squared_distances.argmin(axis=1))
        )
        assert (
            brute.squared_distances(
                points, brute.run_lloyd_kmeans(points, row.centres, 1)[0]
            )
            .min(axis=1)
            .sum()
            >= 0.98 * row.cost
        )
        assert row.best == (
            row.silhouette
            == max(other.silhouette for other in rows if other.label == row.label)
        )


@pytest.mark.usefixtures("as_if_large")
def test_best_profile_count_matches_true_cluster_count(spark):
    noise = np.random.default_rng(0).normal(0, 0.1, (800, 2))
    rows = [
        ("four", 5.0 * (i % 2) + dx, 5.0 * (i // 2 % 2) + dy)
        for i, (dx, dy) in enumerate(noise)
    ]
    rows += [("two points", float(i % 2), 0.0) for i in range(800)]
    result = compare_profile_counts(
        create_keyed_points(spark, rows), FEATURE_SPACE_2D
    ).collect()
    assert sorted((row.label, row.k) for row in result if row.best) == [
        ("four", 4),
        ("two points", 2),
    ]
    assert [row.k for row in result if row.label == "two points"] == [2]


def test_label_granularity_study_clusters_specific_and_generic_labels(spark, data_dir):
    flows = brute.flows_in(data_dir)
    attack_labels = [
        label for label in flows.main_labels() if "benign" not in label.lower()
    ]
    points_by_group = {("specific", label): flows.of(label) for label in attack_labels}
    points_by_group["generic", "ATTACK"] = np.vstack(list(points_by_group.values()))
    rows = (
        validation.label_granularity_study(spark, data_dir)
        .orderBy("profile_id")
        .collect()
    )
    assert {row[:2] for row in rows} == set(points_by_group)
    for group, points in points_by_group.items():
        group_rows = [row for row in rows if row[:2] == group]
        brute.assert_valid_clustering(points, group_rows)
        centres = np.array([row.centre for row in group_rows])
        for centre_idx, row in enumerate(group_rows):
            assert row.label_flows == len(points)
            assert (
                abs(
                    row.stability_pct
                    - 100
                    * brute.estimate_assignment_probabilities(
                        centres[[centre_idx]], centres, 0.2, 5000
                    )[centre_idx]
                )
                <= 12
            )


def test_separated_clusters_are_reproducible_and_uniform_ring_clusters_are_not(spark):
    rng = np.random.default_rng(0)
    rows = [
        ("real", 10.0 * (i % 3) + dx, dy)
        for i, (dx, dy) in enumerate(rng.normal(0, 0.1, (600, 2)))
    ]
    rows += [
        ("ring", math.cos(angle), math.sin(angle))
        for angle in np.linspace(0, 2 * math.pi, 3000)
    ]
    result = compute_refit_agreement(
        create_keyed_points(spark, rows), FEATURE_SPACE_2D, key="id"
    ).collect()
    separated_rows, ring_rows = (
        [row for row in result if row.label == label] for label in ("real", "ring")
    )
    assert [(row.refits, row.recovered, row.min_jaccard) for row in separated_rows] == [
        (5, 5, 1)
    ] * 3
    assert {row.verdict for row in separated_rows} == {"reproducible"}
    assert (
        max(row.centre_shift for row in separated_rows)
        < 0.05
        < min(row.centre_shift for row in ring_rows)
    )
    assert len(ring_rows) == 3 and all(row.min_jaccard < 0.75 for row in ring_rows)


def test_refit_agreement_covers_every_learned_profile(spark, awkward):
    flows = brute.flows_in(awkward)
    rows = validation.refit_agreement(spark, awkward).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (label, i) for label in flows.main_labels() for i in range(3)
    )
    assert all(
        0 < row.min_jaccard <= row.mean_jaccard + 1e-12 <= 1 + 1e-9 for row in rows
    )


def test_learned_profiles_map_to_most_frequent_signature(spark, awkward):
    flows, expected = brute.flows_in(awkward), []
    fitted_profiles = (
        clustering.fit_profiles(spark, awkward).orderBy("profile_id").collect()
    )
    for label in flows.main_labels():
        assignments = brute.squared_distances(
            flows.of(label),
            [row.centre for row in fitted_profiles if row.label == label],
        ).argmin(axis=1)
        points = flows.filled(SIGNATURE_FEATURES)[flows.labels == label]
        distances = np.sqrt(
            brute.squared_distances(
                points, list(flows.signatures[label].values()), flows.signature_scale
            )
        )
        for profile_id in range(3):
            cluster_distances = distances[assignments == profile_id]
            top_signature_idx = int(
                np.bincount(cluster_distances.argmin(axis=1)).argmax()
            )
            matched_distances = cluster_distances[
                cluster_distances.argmin(axis=1) == top_signature_idx, top_signature_idx
            ]
            expected.append(
                (
                    label,
                    profile_id,
                    len(cluster_distances),
                    top_signature_idx,
                    len(matched_distances) / len(cluster_distances),
                    float(matched_distances.mean()),
                )
            )
    assert_same_rows(
        collect_rows(validation.learned_against_signatures(spark, awkward)), expected
    )
