"""Jobs that score flows against analyst-defined signatures.

Each flow is assigned to the nearest signature with the same label. Distance is Euclidean over the
signature features, each scaled by its standard deviation across all flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, lit

from flowprofile.functions.text import profile_key
from flowprofile.operators import fingerprints, inspection, neighbours, reports
from flowprofile.operators.columns import numeric_columns
from flowprofile.plans.inputs import flows_and_signatures
from flowprofile.sources.store import Store
from flowprofile.sources.tables import SIGNATURE_FEATURES, read_flows


def assign_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's assigned profile and distance. Both are null if its label has no signature."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    scored = signatures.score(flows, "flow_id", keep_unmatched=True)
    return scored.select("flow_id", "label", "profile_id", profile_key(), "distance")


def profile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's flow count and feature means."""
    return fingerprints.compute_fingerprints(*flows_and_signatures(spark, data_dir))


def fingerprint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fingerprints into a report table with one row per feature and one column per profile."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    means = fingerprints.compute_mean_vectors(flows, signatures)
    return reports.build_fingerprint_table(
        reports.unpivot_fingerprints(means, signatures.space, SIGNATURE_FEATURES)
    )


def profile_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features in which each attack profile differs most from benign traffic."""
    flows = read_flows(spark, data_dir)
    _, signatures = flows_and_signatures(spark, data_dir)
    return fingerprints.compare_with_benign(flows, signatures, numeric_columns(flows))


def profile_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most representative flows per profile, with detail columns for analyst review."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    return inspection.find_exemplars(
        flows, signatures, details=["src_ip", "dst_ip", "payload_hint"]
    )


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier flows that fit none of their label's profiles, suggesting new variants or label errors."""
    return inspection.find_outliers(*flows_and_signatures(spark, data_dir))


def triage_unknown_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a profile and a runner-up for each flow whose label is null or has no signature."""
    return neighbours.triage_unprofiled_flows(*flows_and_signatures(spark, data_dir))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely mislabelled flows, each with the label of a much closer signature."""
    return neighbours.find_label_mismatches(*flows_and_signatures(spark, data_dir))


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar attack profiles across different labels, since the same mitigations may apply."""
    return neighbours.find_similar_profiles(*flows_and_signatures(spark, data_dir))


def daily_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile's daily share of its label's flows and its drift from its signature."""
    return fingerprints.compute_daily_drift(*flows_and_signatures(spark, data_dir))


def profile_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source, target and port counts per profile, to assess whether blocking them is practical."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    cols_by_alias = {
        "sources": "src_ip",
        "targets": "dst_ip",
        "ports": "destination_port",
    }
    return fingerprints.estimate_distinct_counts(flows, signatures, cols_by_alias)


def write_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scored flows, partitioned by label, and their fingerprints, then read back and summarise both."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    scored = signatures.score(flows, "flow_id").selectExpr(
        "flow_id", "label", "profile_id", *signatures.space.named()
    )
    with Store.at(spark, output_dir, "results").new_version() as version:
        version.write("assignments", scored, by_label=True)
        by_profile = version.read("assignments").groupBy("label", "profile_id")
        version.write(
            "fingerprints",
            by_profile.agg(*[avg(name).alias(name) for name in SIGNATURE_FEATURES]),
        )

    def read_dataset(dataset: str) -> DataFrame:
        return version.read(dataset).select(
            lit(dataset).alias("dataset"), "label", "profile_id", "flow_duration"
        )

    return (
        read_dataset("assignments")
        .union(read_dataset("fingerprints"))
        .groupBy("dataset", "label")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("profile_id").cast("int").alias("profiles"),
            avg("flow_duration").alias("mean_duration"),
        )
    )
