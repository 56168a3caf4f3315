"""Jobs that evaluate profile quality and stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofile.operators import reports, stability, validation
from flowprofile.operators.kmeans import fit_profiles
from flowprofile.operators.labels import exclude_benign
from flowprofile.plans.inputs import flows_and_signatures, load_top_attack_cohort
from flowprofile.runtime import run_concurrently
from flowprofile.sources.tables import read_flows

SWEEP_NOISE_LEVELS = (0.2, 0.5, 1.0)
SWEEP_TRIALS = 50_000


def profile_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's stability table: how often each signature is assigned to itself after adding noise."""
    _, signatures = flows_and_signatures(spark, data_dir)
    return reports.build_stability_table(stability.compute_centre_stability(signatures))


def stability_noise_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion rates between signatures at increasing noise levels."""
    _, signatures = flows_and_signatures(spark, data_dir)
    return stability.count_noisy_assignments(
        signatures, SWEEP_NOISE_LEVELS, SWEEP_TRIALS
    ).selectExpr(
        "int(rint(100 * noise)) AS noise_pct",
        "label",
        "profile_id",
        "assigned_id",
        f"100D * picks / {SWEEP_TRIALS} AS trial_pct",
    )


def flow_noise_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per profile, how often flows keep their assignment after noise is added to them."""
    return stability.compute_flow_stability(*flows_and_signatures(spark, data_dir))


def profile_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cohesion of each signature's flows and their separation from the label's other clusters."""
    return validation.compute_profile_silhouettes(
        *flows_and_signatures(spark, data_dir)
    )


def choose_profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and silhouette for two to six profiles per top attack label, and flag the best count."""
    cohort = load_top_attack_cohort(spark, data_dir, staged=True)
    return validation.compare_profile_counts(cohort.points, cohort.space)


def refit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each learned profile is reproduced by refitting with different flows and initialisations."""
    cohort = load_top_attack_cohort(spark, data_dir, "flow_id", staged=True)
    return validation.compute_refit_agreement(
        cohort.points, cohort.space, key="flow_id"
    )


def learned_against_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match learned profiles to signatures. A profile far from every signature indicates undocumented behaviour."""
    learned_profiles, (_, signatures) = run_concurrently(
        spark,
        lambda: load_top_attack_cohort(spark, data_dir).fit_profiles(),
        lambda: flows_and_signatures(spark, data_dir),
    )
    return validation.match_to_signatures(
        read_flows(spark, data_dir), learned_profiles, signatures
    )


def label_granularity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost and stability of per-label profiles with profiles fitted on a single generic ATTACK label."""
    cohort = load_top_attack_cohort(spark, data_dir)
    schemes_expr = "stack(2, 'specific', label, 'generic', 'ATTACK') AS (scheme, label)"
    group_keys = ["scheme", "label"]
    profiles = fit_profiles(
        exclude_benign(cohort.points).selectExpr(schemes_expr, "point"),
        cohort.space,
        group_keys,
    )
    metrics = profiles.report().join(
        stability.compute_centre_stability(profiles), [*group_keys, "profile_id"]
    )
    return metrics.select(
        *group_keys,
        "profile_id",
        "centre",
        "flow_count",
        "label_flows",
        "cost",
        "stability_pct",
    )
