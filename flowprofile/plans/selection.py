"""Jobs that select labels and sample rows for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofile.analysis import DEFAULT_LABELS
from flowprofile.operators import labels, sampling
from flowprofile.operators.features import fill_missing
from flowprofile.plans.inputs import FLOW_KEY
from flowprofile.sources.captures import PRESET_FEATURES
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_table


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's flow count, share and index, and whether it has enough flows to profile."""
    return labels.summarize_labels(read_table(spark, data_dir, "flows"))


def top_attack_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent labels to profile, excluding ``benign`` (case-insensitive exact match)."""
    return labels.top_attack_labels(read_table(spark, data_dir, "flows"))


def attack_labels_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent attack labels per target host."""
    return labels.attack_labels_by_target(read_table(spark, data_dir, "flows"))


def select_preset_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled preset features for flows whose label is a preset that meets the minimum support."""
    preset_flows = labels.filter_by_min_support(
        read_table(spark, data_dir, "flows"), DEFAULT_LABELS
    )
    return fill_missing(preset_flows, PRESET_FEATURES).select(
        "flow_id", "label", *PRESET_FEATURES, "label_flows"
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a deterministic 5% sample stratified by label. The strata and their fractions are stored as a table."""
    flows = read_table(spark, data_dir, "flows")
    Store.at(spark, output_dir, "sample").replace(
        {"strata": sampling.get_strata_fractions(flows)}
    )
    return sampling.stratified_sample(flows, FLOW_KEY).select(
        "flow_id", "label", "started_at"
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's deterministic 10% training sample, flagging flows also in the 5% demo sample."""
    sample = sampling.sample_rows(read_table(spark, data_dir, "flows"), FLOW_KEY)
    return sample.select(
        "flow_id", "label", sampling.in_demo_sample(FLOW_KEY).alias("in_demo_sample")
    )


def demo_fingerprint_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label's preset feature means in a 5% sample and in the full data, with the standard error."""
    errors = sampling.compute_sampling_error(
        labels.drop_unlabelled(read_table(spark, data_dir, "flows")), PRESET_FEATURES
    )
    return errors.select(
        "label",
        "feature",
        "flow_count",
        "full_mean",
        "standard_error",
        "sample_flows",
        "sample_mean",
    )
