"""Jobs that rank features by how well they separate traffic classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowprofile.operators import splits, trees
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.labels import select_attack_labels
from flowprofile.plans.inputs import FLOW_KEY
from flowprofile.sources.tables import read_flows


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate features by decision tree importance and flag the top ten as ``selected``."""
    _, tree = _load_flows_and_fit_tree(spark, data_dir)
    return tree.ranking(spark).withColumn("selected", col("rank") <= trees.TOP_FEATURES)


def label_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decision tree's threshold rules, with the number of labelled flows at each node."""
    flows, tree = _load_flows_and_fit_tree(spark, data_dir)
    return trees.extract_tree_rules(
        tree, trees.count_flows_per_leaf(tree, flows, FLOW_KEY)
    )


def label_tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision tree's confusion matrix, which indicates how reliable its feature ranking is."""
    flows, tree = _load_flows_and_fit_tree(spark, data_dir)
    return trees.compute_confusion_matrix(
        trees.count_flows_per_leaf(tree, flows, FLOW_KEY)
    )


def attack_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well they separate each top attack label from benign traffic."""
    flows = read_flows(spark, data_dir)
    return trees.rank_against_benign(
        flows, numeric_columns(flows), select_attack_labels(flows), FLOW_KEY
    )


def best_single_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold for separating the labels, to rank features without sampling."""
    flows = read_flows(spark, data_dir)
    return splits.find_best_single_splits(flows, numeric_columns(flows))


def _load_flows_and_fit_tree(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, trees.LabelTree]:
    flows = read_flows(spark, data_dir)
    return flows, trees.fit_label_tree(flows, numeric_columns(flows), FLOW_KEY)
