"""Cluster validation: how well separated the profiles are, and how stable they are across refits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit

from flowprofile.functions.draws import SEED, uniform
from flowprofile.functions.sql import quoted
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.kmeans import PROFILES_PER_GROUP, fit_profiles
from flowprofile.operators.profiles import Profiles
from flowprofile.runtime import run_concurrently

# Conventional thresholds for the Jaccard similarity between a cluster and its match in a refit (Hennig, 2007).
RECOVERED_THRESHOLD = 0.75
DISSOLVED_THRESHOLD = 0.5


def compute_silhouette_scores(points_df: DataFrame, model: Profiles) -> DataFrame:
    """Return each point's profile and exact silhouette ``score`` using squared distance, without a pairwise join.

    The mean squared distance to a profile's points equals the squared distance to their mean plus their
    variance, so the statistics in ``model`` must have been computed on these same points. A point in a
    singleton profile scores 0. The score is null if the point's group has no other non-empty profile.
    """
    variance_sql = f"try_divide(p.cost, p.flow_count) - {model.space.squared_distance('p.mean', 'p.centre')}"
    fields = ", ".join(
        f"p.{field} AS {field}"
        for field in ("profile_id", "centre", "mean", "flow_count")
    )
    groups_df = model.groups.table.withColumn(
        "profiles",
        expr(
            f"transform(profiles, p -> struct({fields}, abs({variance_sql}) AS variance))"
        ),
    )
    assigned_df = model.revised(groups_df).assign(points_df, also=["mean"])

    def mean_squared_distance_sql(slot: str) -> str:
        return f"(get(mean_distances, {slot}) + get(profiles, {slot}).variance)"

    other_distances = [
        f"IF(slot = {slot}, NULL, {mean_squared_distance_sql(str(slot))})"
        for slot in range(model.slots)
    ]
    distances_df = assigned_df.selectExpr(
        *model.keys,
        "profile_id",
        f"try_divide({mean_squared_distance_sql('slot')} * profile.flow_count, profile.flow_count - 1) AS own",
        f"least({', '.join(other_distances)}, NULL) AS other",
    )
    score_sql = "nvl2(other, coalesce(try_divide(other - own, greatest(own, other)), 0D), NULL) AS score"
    return distances_df.selectExpr(*model.keys, "profile_id", score_sql)


def compute_profile_silhouettes(flows_df: DataFrame, profiles: Profiles) -> DataFrame:
    """Compute the size, cost and mean silhouette score of each non-empty profile."""
    join_keys = [*profiles.keys, "profile_id"]
    points_df = profiles.space.locate(flows_df, *profiles.keys)
    model = profiles.measured(points_df)
    scores_df = (
        compute_silhouette_scores(points_df, model)
        .groupBy(*join_keys)
        .agg(avg("score").alias("silhouette"))
    )
    return model.table.join(scores_df, join_keys).select(
        *join_keys, "flow_count", "cost", "silhouette"
    )


def compare_profile_counts(
    points_df: DataFrame,
    space: FeatureSpace,
    k_values: Sequence[int] = (2, 3, 4, 5, 6),
    seed: int = SEED,
) -> DataFrame:
    """Cluster each label with every k in ``k_values`` for which it has enough distinct points.

    ``best`` flags each label's highest silhouette score, breaking ties by the smallest k.
    """
    model = fit_profiles(points_df, space, k=k_values, seed=seed).where(
        "size(profiles) = k"
    )
    exploded_df = points_df.withColumn("k", explode(lit(list(k_values))))
    scores_df = (
        compute_silhouette_scores(exploded_df, model)
        .groupBy("label", "k")
        .agg(avg("score").alias("silhouette"))
    )
    return model.groups.table.join(scores_df, ["label", "k"]).selectExpr(
        "label",
        "k",
        f"transform(profiles, p -> {space.scaled('p.centre')}) AS centres",
        "aggregate(profiles.cost, 0D, (sum, cost) -> sum + cost) AS cost",
        "silhouette",
        "row_number() OVER (PARTITION BY label ORDER BY silhouette DESC, k) = 1 AS best",
    )


def match_to_signatures(
    flows_df: DataFrame, learned_profiles: Profiles, signatures: Profiles
) -> DataFrame:
    """Match each learned profile to the signature its flows are most often assigned to.

    ``agreement`` is the fraction of its flows assigned to that signature, and ``signature_distance`` is
    their mean distance from it. The signature id and both metrics are null for labels without signatures.
    """
    feature_cols = [quoted(name) for name in signatures.space.names]
    assigned_df = learned_profiles.score(flows_df, *feature_cols).selectExpr(
        "label", "profile_id AS learned_id", *feature_cols
    )
    overlaps_df = (
        signatures.score(assigned_df, "learned_id", keep_unmatched=True)
        .groupBy("label", "learned_id", "profile_id")
        .agg(expr("count(*) AS n"), expr("avg(distance) AS distance"))
    )
    matches_df = overlaps_df.groupBy("label", "learned_id").agg(
        expr("sum(n) AS flow_count"),
        expr("min(struct(-n, profile_id, n, distance)) AS main"),
    )
    return matches_df.selectExpr(
        "label",
        "learned_id AS profile_id",
        "flow_count",
        "main.profile_id AS signature_profile_id",
        "nvl2(main.profile_id, main.n / flow_count, NULL) AS agreement",
        "main.distance AS signature_distance",
    )


def compute_refit_agreement(
    points_df: DataFrame,
    space: FeatureSpace,
    key: str,
    num_refits: int = 5,
    fraction: float = 0.5,
    k: int = PROFILES_PER_GROUP,
    seed: int = SEED,
) -> DataFrame:
    """Measure the stability of each label's profiles by refitting on random subsamples.

    Each refit uses its own random ``fraction`` of the flows and its own random initialization; all refits
    run as one grouped fit. All flows are then assigned under the original model and each refit, and each
    original profile is matched to the refitted profile with the highest Jaccard similarity.
    ``centre_shift`` is the mean distance between the matched centres.
    """

    def replicate_per_refit(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"explode(sequence(1, {num_refits})) AS refit")

    resampled_df = replicate_per_refit(points_df).where(
        f"{uniform(seed, 'refit', key, 'refit')} < {fraction}"
    )
    original_model, refit_model = run_concurrently(
        points_df.sparkSession,
        lambda: fit_profiles(points_df, space, k=k, seed=seed),
        lambda: fit_profiles(
            resampled_df, space, ["label", "refit"], k, seed, min_rows=1
        ),
    )
    assigned_df = original_model.assign(points_df).selectExpr(
        "label", "profile_id AS origin", "point"
    )
    overlaps_df = (
        refit_model.assign(replicate_per_refit(assigned_df))
        .groupBy("label", "refit", "origin", "profile_id")
        .count()
    )

    def cluster_size(profile_col: str):
        return F.sum("count").over(Window.partitionBy("label", "refit", profile_col))

    matches_df = (
        overlaps_df.withColumn(
            "jaccard",
            col("count")
            / (cluster_size("origin") + cluster_size("profile_id") - col("count")),
        )
        .join(refit_model.table, ["label", "refit", "profile_id"])
        .groupBy("label", "refit", "origin")
        .agg(expr("max(struct(jaccard, centre)) AS match"))
        .withColumnRenamed("origin", "profile_id")
    )
    grouped = original_model.table.join(
        matches_df, ["label", "profile_id"], "left"
    ).groupBy("label", "profile_id", "flow_count")
    agreement_df = grouped.agg(
        expr("int(count(match)) AS refits"),
        expr(f"int(count_if(match.jaccard >= {RECOVERED_THRESHOLD})) AS recovered"),
        expr("avg(match.jaccard) AS mean_jaccard"),
        expr("min(match.jaccard) AS min_jaccard"),
        expr(
            f"avg(sqrt({space.squared_distance('match.centre', 'centre')})) AS centre_shift"
        ),
    )
    verdict_sql = f"""CASE
        WHEN mean_jaccard >= {RECOVERED_THRESHOLD} THEN 'reproducible'
        WHEN mean_jaccard > {DISSOLVED_THRESHOLD} THEN 'uncertain'
        ELSE 'dissolved' END"""
    return agreement_df.selectExpr("*", f"{verdict_sql} AS verdict")


def evaluate_on_later_flows(model: Profiles, scored_df: DataFrame) -> DataFrame:
    """Compare each profile's training flow count and cost with those of later flows scored by ``model``."""
    join_keys = [*model.keys, "profile_id"]
    later_stats_df = scored_df.groupBy(*join_keys).agg(
        expr("count(*) AS n"), expr("sum(distance * distance) AS sse")
    )
    joined_df = (
        model.report("label_train_flows")
        .join(later_stats_df, join_keys, "left")
        .fillna(0, ["n", "sse"])
    )
    return joined_df.selectExpr(
        *join_keys,
        "centre",
        "flow_count AS train_flows",
        "n AS later_flows",
        "cost AS train_cost",
        "sse AS later_cost",
        "label_train_flows",
        f"sum(n) OVER (PARTITION BY {', '.join(model.keys)}) AS label_later_flows",
    )
