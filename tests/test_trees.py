"""Test the feature-ranking decision tree and its importances, rules and confusion matrix."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from flowprofile.operators import splits, trees
from flowprofile.plans import ranking, selection
from flowprofile.runtime import create_local_df
from tests import brute
from tests.compare import assert_same_rows, collect_rows

FEATURES = ["noise", "port", "size", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic flows where scans differ from benign traffic only in port, and floods only in size."""
    noise = np.random.default_rng(0).random(6000)
    labels = ["Benign", "BENIGN", "Scan", "Scan", "Scan", "Flood"]
    rows = [
        (
            i,
            labels[i % 6],
            noise[i],
            22 if labels[i % 6] == "Scan" else 80,
            9.0 if i % 6 == 5 else None,
            1,
        )
        for i in range(6000)
    ]
    return create_local_df(
        spark,
        rows,
        "id long, label string, noise double, port int, size double, constant int",
    )


def test_informative_features_rank_first(planted):
    importances = trees.fit_label_tree(planted, FEATURES, ["id"]).importances()
    assert [name for name, _ in importances[:2]] == ["port", "size"]
    assert importances[-1] == ("constant", 0.0)
    assert sum(importance for _, importance in importances) == pytest.approx(1)


def test_top_feature_distinguishes_each_attack_from_benign(planted):
    ranked_df = trees.rank_against_benign(
        planted, FEATURES, ["Scan", "Flood", "Absent"], ["id"]
    )
    expected = [
        ("Scan", "port", 1.0, 1),
        ("Flood", "size", 1.0, 1),
        ("Absent", "constant", 0.0, 1),
    ]
    assert_same_rows(collect_rows(ranked_df.where("rank = 1")), expected)


def test_single_label_produces_single_leaf(planted):
    scans_df = planted.where("label = 'Scan'")
    tree = trees.fit_label_tree(scans_df, FEATURES, ["id"])
    assert tree.importances() == [(name, 0.0) for name in sorted(FEATURES)]
    rules_df = trees.extract_tree_rules(
        tree, trees.count_flows_per_leaf(tree, scans_df, ["id"])
    )
    assert collect_rows(rules_df) == [(1, None, None, "Scan", 3000, 3000)]


def test_hundreds_of_separable_labels_are_classified_correctly(spark):
    bits = {f"bit_{i}": expr(f"int(getbit(id, {i}))") for i in range(9)}
    flows_df = spark.range(102_400).withColumns(
        {"label": expr("string(id % 512)"), **bits}
    )
    tree = trees.fit_label_tree(flows_df, list(bits), ["id"])
    confusion = trees.compute_confusion_matrix(
        trees.count_flows_per_leaf(tree, flows_df, ["id"])
    ).collect()
    assert len(tree.nodes) == tree.model.numNodes
    assert (
        sum(row.flow_count for row in confusion if row.label == row.predicted_label)
        == 102_400
    )


def test_importances_cover_all_candidate_features(spark, data_dir):
    flows = brute.flows_in(data_dir)
    overall = ranking.feature_importance(spark, data_dir).orderBy("rank").collect()
    assert [row.selected for row in overall] == [
        rank < 10 for rank in range(len(overall))
    ]
    per_label = (
        ranking.attack_feature_importance(spark, data_dir).orderBy("rank").collect()
    )
    assert {row.label for row in per_label} == set(flows.main_labels())
    for rows in [
        overall,
        *(
            [row for row in per_label if row.label == label]
            for label in flows.main_labels()
        ),
    ]:
        assert sorted(row.feature for row in rows) == sorted(flows.candidates)
        assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
        assert sum(row.importance for row in rows) == pytest.approx(1)
        assert (
            next(row.importance for row in rows if row.feature == "urg_flag_count") == 0
        )


def test_rules_and_confusion_matrix_match_tree_traversal(spark, data_dir):
    flows = brute.flows_in(data_dir)
    is_training = np.isin(
        flows.ids,
        [row.flow_id for row in selection.sample_rows(spark, data_dir).collect()],
    )
    node_masks = {1: np.array([label is not None for label in flows.labels])}
    pair_counts, holdout_counts = Counter(), Counter()
    for node in ranking.label_tree_rules(spark, data_dir).orderBy("node_id").collect():
        mask = node_masks.pop(node.node_id)
        training_counts = Counter(flows.labels[mask & is_training])
        assert node.node_id < 2**11
        assert training_counts[node.predicted_label] == max(training_counts.values())
        assert (node.flow_count, node.matching) == (
            mask.sum(),
            (flows.labels[mask] == node.predicted_label).sum(),
        )
        if node.feature is None:
            pair_counts.update(
                (label, node.predicted_label) for label in flows.labels[mask]
            )
            holdout_counts.update(
                (label, node.predicted_label)
                for label in flows.labels[mask & ~is_training]
            )
        else:
            left_mask = brute.zero_fill(flows.columns[node.feature]) <= node.threshold
            node_masks |= {
                2 * node.node_id: mask & left_mask,
                2 * node.node_id + 1: mask & ~left_mask,
            }
    assert not node_masks

    label_counts = Counter(flows.labels)
    expected = [
        (*pair, n, holdout_counts[pair], label_counts[pair[0]])
        for pair, n in pair_counts.items()
    ]
    assert_same_rows(
        collect_rows(ranking.label_tree_confusion(spark, data_dir)), expected
    )


def test_accuracy_is_comparable_to_reference_greedy_tree(spark, small):
    flows = brute.flows_in(small)
    has_label = np.array([label is not None for label in flows.labels])
    accuracy, importances = brute.fit_greedy_tree(
        flows.filled(flows.candidates)[has_label], flows.labels[has_label]
    )

    rows = ranking.label_tree_confusion(spark, small).collect()
    assert (
        sum(row.flow_count for row in rows if row.label == row.predicted_label)
        / has_label.sum()
        >= accuracy - 0.06
    )
    correct_holdout_count = sum(
        row.unseen_flows for row in rows if row.label == row.predicted_label
    )
    assert correct_holdout_count / sum(row.unseen_flows for row in rows) > 0.75
    selected = [
        row.feature
        for row in ranking.feature_importance(spark, small).where("selected").collect()
    ]
    assert importances[np.isin(flows.candidates, selected)].sum() >= 0.5


def test_finds_optimal_split_threshold_between_bin_boundaries(spark):
    values = np.random.default_rng(0).permutation(20_000).tolist()
    rows = [("high" if value > 12_345 else "low", value, 7) for value in values]
    df = create_local_df(spark, rows, "label string, value int, constant int")
    left_fraction = 12_346 / 20_000
    expected = [
        ("value", 12_345.0, 2 * left_fraction * (1 - left_fraction), 12_346),
        ("constant", None, 0.0, None),
    ]
    assert_same_rows(
        collect_rows(splits.find_best_single_splits(df, ["value", "constant"])),
        expected,
    )
