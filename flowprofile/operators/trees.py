"""Feature importance ranking with an MLlib decision tree, and helpers for interpreting the tree."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, lit, struct, when

from flowprofile.functions.draws import SEED
from flowprofile.functions.text import is_benign
from flowprofile.operators.features import zero_filled_vector_sql
from flowprofile.operators.labels import count_labels, filter_labels, drop_unlabelled
from flowprofile.operators.sampling import (
    TRAINING_SAMPLE_FRACTION,
    in_training_sample,
    sample_rows,
)
from flowprofile.runtime import cached, run_concurrently, create_local_df, new_work_dir

MAX_DEPTH = 10
TOP_FEATURES = 10

# MLlib defaults for maxBins (bins per feature) and maxMemoryInMB (histogram aggregation memory per pass).
_BINS = 32
_COUNTER_MB = 256


class Node(NamedTuple):
    """A decision tree node.

    Rows at or below the threshold go from node ``n`` to ``2n``, others to ``2n + 1``. Leaves have no
    feature or threshold.
    """

    node_id: int
    feature: str | None
    threshold: float | None


@dataclass(frozen=True)
class LabelTree:
    """A decision tree (Gini impurity) that predicts the label from zero-filled, unscaled features.

    ``labels`` holds the classes seen in training, most frequent first. ``model`` is None if there were
    fewer than two classes or no features, in which case the tree is a single leaf.
    """

    features: tuple[str, ...]
    labels: tuple[str, ...]
    model: DecisionTreeClassificationModel | None

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's normalized impurity gain in descending order, breaking ties by name."""
        scores = (
            self.model.featureImportances.toArray().tolist()
            if self.model
            else [0.0] * len(self.features)
        )
        return sorted(zip(self.features, scores), key=lambda pair: (-pair[1], pair[0]))

    def ranking(self, spark: SparkSession) -> DataFrame:
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(self.importances(), 1)
        ]
        return create_local_df(
            spark, rows, "feature string, importance double, rank int"
        )

    @cached_property
    def nodes(self) -> list[Node]:
        """The nodes in preorder, read from the Parquet data of the saved MLlib model."""
        if not self.model:
            return [Node(1, None, None)]
        writer = self.model.write()
        path = new_work_dir(writer.sparkSession, "tree")
        writer.save(path)
        nodes, node_ids = [], {0: 1}
        nodes_df = writer.sparkSession.read.parquet(f"{path}/data").select(
            "id", "leftChild", "rightChild", "split"
        )
        for mllib_id, left, right, split in sorted(nodes_df.collect()):
            node_id = node_ids[mllib_id]
            if left < 0:
                nodes.append(Node(node_id, None, None))
            else:
                nodes.append(
                    Node(
                        node_id,
                        self.features[split.featureIndex],
                        split.leftCategoriesOrThreshold[0],
                    )
                )
                node_ids |= {left: 2 * node_id, right: 2 * node_id + 1}
        return nodes

    def predict(self, flows_df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``, which is null if the training set was empty."""
        assembled_df = flows_df.select(
            struct("*").alias("flow"), _assemble_features(flows_df, self.features)
        )
        predictions_df = (
            self.model.transform(assembled_df)
            if self.model
            else assembled_df.withColumn("prediction", lit(0))
        )
        label = get(
            lit(list(self.labels)).cast("array<string>"), col("prediction").cast("int")
        )
        return predictions_df.select("flow.*", label.alias(output_col))

    def route(self, flows_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Return ``columns`` for each flow, plus the id of the ``leaf`` it reaches."""
        if not self.model:
            return flows_df.select(*columns, lit(1).alias("leaf"))
        leaf_model = (
            self.model.copy()
            .setLeafCol("leaf")
            .setPredictionCol("")
            .setProbabilityCol("")
            .setRawPredictionCol("")
        )
        routed_df = leaf_model.transform(
            flows_df.select(*columns, _assemble_features(flows_df, self.features))
        )
        leaf_ids = ", ".join(
            str(node.node_id) for node in self.nodes if node.feature is None
        )
        return routed_df.withColumn(
            "leaf", expr(f"coalesce(array({leaf_ids})[int(leaf)], 1)")
        ).drop("features")


def fit_label_tree(
    flows_df: DataFrame,
    features: Sequence[str],
    key: Sequence[str] = (),
    fraction: float = TRAINING_SAMPLE_FRACTION,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
) -> LabelTree:
    """Fit a decision tree on a sample of the labelled flows."""
    with cached(
        _build_training_set(drop_unlabelled(flows_df), features, key, fraction, seed)
    ) as training:
        return _fit_tree(training, features, seed, max_depth)


def rank_against_benign(
    flows_df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    key: Sequence[str] = (),
    fraction: float = TRAINING_SAMPLE_FRACTION,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Rank the features for each label using a tree that classifies that label versus benign traffic.

    The trees share one training sample and are fitted concurrently.
    """
    spark = flows_df.sparkSession
    relabelled_df = flows_df.withColumn(
        "label", when(is_benign("label"), "benign").otherwise(col("label"))
    )
    with cached(
        _build_training_set(
            filter_labels(relabelled_df, [*labels, "benign"]),
            features,
            key,
            fraction,
            seed,
        )
    ) as training:
        subset_dfs = [filter_labels(training, [label, "benign"]) for label in labels]
        trees = run_concurrently(
            spark,
            *[partial(_fit_tree, df, features, seed, max_depth) for df in subset_dfs],
        )
    ranking_dfs = [
        tree.ranking(spark).select(lit(label).alias("label"), "*")
        for label, tree in zip(labels, trees)
    ]
    empty_df = create_local_df(
        spark, [], "label string, feature string, importance double, rank int"
    )
    return reduce(DataFrame.union, ranking_dfs, empty_df)


def count_flows_per_leaf(
    tree: LabelTree,
    flows_df: DataFrame,
    key: Sequence[str],
    fraction: float = TRAINING_SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Count the flows per leaf and label, both in total and within the ``fit_label_tree`` training sample."""
    routed_df = tree.route(
        drop_unlabelled(flows_df),
        "label",
        in_training_sample(key, fraction, seed).alias("trained"),
    )
    return routed_df.groupBy("leaf", "label").agg(
        count("*").alias("flow_count"), count_if("trained").alias("trained")
    )


def extract_tree_rules(tree: LabelTree, leaf_counts_df: DataFrame) -> DataFrame:
    """Return each node's split rule, majority training label and counts rolled up from ``count_flows_per_leaf``."""
    ancestors_sql = "explode(transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))) AS node_id"
    label_counts_df = (
        leaf_counts_df.selectExpr("*", ancestors_sql)
        .groupBy("node_id", "label")
        .agg(F.sum("flow_count").alias("flows"), F.sum("trained").alias("trained"))
    )
    node_stats_df = label_counts_df.groupBy("node_id").agg(
        expr("sum(flows) AS flow_count"),
        expr("min(struct(-trained, label, flows)) AS best"),
    )
    nodes_df = create_local_df(
        leaf_counts_df.sparkSession,
        tree.nodes,
        "node_id int, feature string, threshold double",
    )
    return nodes_df.join(node_stats_df, "node_id", "left").selectExpr(
        *nodes_df.columns,
        "best.label AS predicted_label",
        "coalesce(flow_count, 0L) AS flow_count",
        "coalesce(best.flows, 0L) AS matching",
    )


def compute_confusion_matrix(leaf_counts_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix from ``count_flows_per_leaf`` output, for all flows and for held-out flows."""
    predicted_label = F.min(struct(-col("trained"), "label")).over(
        Window.partitionBy("leaf")
    )["label"]
    return (
        leaf_counts_df.withColumn("predicted_label", predicted_label)
        .groupBy("label", "predicted_label")
        .agg(
            expr("sum(flow_count) AS flow_count"),
            expr("sum(flow_count - trained) AS unseen_flows"),
        )
        .withColumn(
            "label_flows", F.sum("flow_count").over(Window.partitionBy("label"))
        )
    )


def _build_training_set(
    flows_df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample the flows and return their labels and feature vectors.

    Each partition shuffles a full set of histograms per tree level, so the sampled partitions are coalesced.
    """
    sample_df = sample_rows(flows_df, key, fraction, seed).select(
        "label", _assemble_features(flows_df, features)
    )
    parallelism = flows_df.sparkSession.sparkContext.defaultParallelism
    return sample_df.coalesce(
        max(parallelism, int(sample_df.rdd.getNumPartitions() * fraction))
    )


def _fit_tree(
    training: DataFrame, features: Sequence[str], seed: int, max_depth: int
) -> LabelTree:
    """Index the labels by frequency and fit a decision tree.

    Collecting the labels to the driver is safe: they are smaller than the model, which stores a count per
    label at every node.
    """
    label_counts = count_labels(training.select(col("label").cast("string"))).collect()
    labels = tuple(
        label
        for label, _ in sorted(
            label_counts, key=lambda row: (-row.flow_count, row.label)
        )
    )
    if len(labels) < 2 or not features:
        return LabelTree(tuple(features), labels, None)
    indexed_df = StringIndexerModel.from_labels(
        list(labels), "label", "class"
    ).transform(training)
    node_memory_mb = math.ceil(8 * _BINS * len(features) * len(labels) / 2**20)
    classifier = DecisionTreeClassifier(
        labelCol="class",
        maxDepth=max_depth,
        maxBins=_BINS,
        maxMemoryInMB=max(_COUNTER_MB, node_memory_mb),
        seed=seed,
    )
    return LabelTree(tuple(features), labels, classifier.fit(indexed_df))


def _assemble_features(flows_df: DataFrame, features: Sequence[str]) -> Column:
    values = expr(zero_filled_vector_sql(flows_df, features))
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(features)}}
    )
