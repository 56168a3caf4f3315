"""Jobs that cluster flows into profiles and project them to 2D with PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofile.functions.sql import column, compiled_total
from flowprofile.operators import kmeans
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.features import fit_features, vectors_to_points
from flowprofile.operators.labels import exclude_benign, drop_unlabelled
from flowprofile.operators.relational import compute_content_hash
from flowprofile.plans.inputs import flows_and_signatures, load_top_attack_cohort
from flowprofile.runtime import run_concurrently
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_flows, read_raw_table


def fit_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three profiles for each top attack label and save the model for scoring in later runs."""
    profiles = load_top_attack_cohort(spark, data_dir).fit_profiles()
    Store.at(spark, output_dir, "profiles").replace(profiles.to_tables())
    return profiles.report()


def fit_all_labels_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit profiles for every label, initializing from its first three distinct flows for deterministic centres.

    Rerunning on the same flows with the same ``output_dir`` resumes from the last checkpointed iteration.
    """
    flows_df = read_flows(spark, data_dir)
    flows_df = flows_df.select(
        "flow_id", "label", *map(column, numeric_columns(flows_df))
    )
    fit = kmeans.ResumableFit(
        Store.at(spark, output_dir, "all_label_profiles"),
        compute_content_hash(flows_df),
    )
    initial_model, completed_iterations = fit.progress() or (None, 0)
    space = initial_model.space if initial_model else fit_features(flows_df)
    points_df = space.locate(flows_df, "flow_id", "label")
    initial_model = initial_model or kmeans.first_distinct_points(
        points_df, space, order="flow_id"
    )
    return (
        fit.finish(points_df, initial_model, completed_iterations)
        .report()
        .select("label", "profile_id", "centre", "flow_count")
    )


def refine_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the analysts' signatures. ``shift`` is the distance each centre moved."""
    flows_df, signatures = flows_and_signatures(spark, data_dir)
    space = signatures.space
    refined_model = kmeans.refine_profiles(space.locate(flows_df, "label"), signatures)
    joined_df = refined_model.table.join(
        signatures.table.withColumnRenamed("centre", "signature"),
        ["label", "profile_id"],
    )
    shift_sql = f"sqrt({space.squared_distance('centre', 'signature')}) AS shift"
    return joined_df.selectExpr(
        "label", "profile_id", "centre", "flow_count", shift_sql
    )


def sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit profiles separately for each combination of sensor and attack label."""
    flows_df = read_flows(spark, data_dir)
    space = fit_features(flows_df)
    group_keys = ["sensor_id", "label"]
    return kmeans.fit_profiles(
        space.locate(exclude_benign(flows_df), *group_keys), space, group_keys
    ).report("group_flows")


def vector_profiles(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """Cluster labelled embeddings and return each vector's profile and distance from that profile's mean."""
    vectors_df = drop_unlabelled(read_raw_table(spark, data_dir, "embeddings"))
    points_df, space = vectors_to_points(
        vectors_df, "embedding", width, "vec_id", "label"
    )
    assigned_df = (
        kmeans.fit_profiles(points_df, space)
        .assign(points_df)
        .selectExpr("*", "profile.mean")
    )
    distance_sql = (
        f"sqrt({compiled_total(space.squared_gaps('point', 'mean'))}) AS distance"
    )
    return assigned_df.selectExpr("vec_id", "label", "profile_id", distance_sql)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components per top attack label."""
    return load_top_attack_cohort(spark, data_dir).fit_projection().loadings()


def project_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-label PCA coordinates and assigned profile of every flow in the top attack labels."""
    cohort = load_top_attack_cohort(spark, data_dir, "flow_id", staged=True)
    profiles, projection = run_concurrently(
        spark, cohort.fit_profiles, cohort.fit_projection
    )
    return projection.project(profiles.assign(cohort.points)).select(
        "flow_id", "label", "profile_id", "pc1", "pc2"
    )


def projection_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each top attack label's PCA projection into a 2D histogram that can be plotted at any data size."""
    cohort = load_top_attack_cohort(spark, data_dir)
    return cohort.fit_projection().density(cohort.points)
