"""Jobs that recommend mitigation actions per profile from rule-based priors and historical ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowprofile.functions.text import profile_key, split_profile_key
from flowprofile.operators import impact, priors, ratings, recommender, reports
from flowprofile.operators.labels import exclude_benign
from flowprofile.plans.inputs import flows_and_signatures, load_rating_history
from flowprofile.runtime import materialize
from flowprofile.sources.ledgers import LatestRatings
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_actions, read_raw_table, read_table


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mean rating per profile and action. Invalid ratings are quarantined with a rejection reason."""
    raw_ratings = ratings.to_ratings(read_raw_table(spark, data_dir, "ratings"))
    actions = read_actions(spark, data_dir)
    Store.at(spark, output_dir, "rating_quarantine").replace(
        {"ratings": ratings.find_invalid_ratings(raw_ratings, actions)}
    )
    mean_ratings = ratings.average_ratings_by_pair(
        ratings.filter_valid_ratings(raw_ratings, actions)
    )
    return mean_ratings.select(
        "profile_key", "action", *split_profile_key(), "rating_count", "effectiveness"
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating history and return the stored table of the latest rating per profile and action.

    The last week is loaded first so that it is available soonest. Older ratings and those with no
    timestamp are then backfilled.
    """
    history = read_table(spark, data_dir, "ratings")
    actions = read_actions(spark, data_dir)
    week_start = history.selectExpr("date_sub(date(max(rated_at)), 6)").first()[0]
    is_recent = (col("rated_at").cast("date") >= week_start).eqNullSafe(True)
    latest_ratings = LatestRatings(Store.at(spark, output_dir, "latest_ratings"))
    for batch in (history.where(is_recent), history.where(~is_recent)):
        latest_ratings.load(batch, actions)
    return latest_ratings.read()


def index_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid ratings with profile and action indices. Both index mappings are stored as tables."""
    history = materialize(load_rating_history(spark, data_dir)[0].drop("rated_at"))
    index = ratings.RatingIndex.fit(history)
    Store.at(spark, output_dir, "rating_index").replace(index.to_tables())
    indexed_ratings = index.decode(index.encode(history))
    return indexed_ratings.select(
        "rating_id",
        "profile_idx",
        "action_idx",
        "profile_key",
        "action",
        "effectiveness",
    )


def effectiveness_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's prior effectiveness for every attack profile that has a rating or a signature."""
    profile_keys = (
        read_table(spark, data_dir, "ratings")
        .select("profile_key")
        .union(_read_signature_keys(spark, data_dir))
    )
    return priors.effectiveness_priors(profile_keys, read_actions(spark, data_dir))


def priors_against_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often observed effectiveness falls within each rule's prior range."""
    history, _ = load_rating_history(spark, data_dir)
    return priors.check_priors(history)


def ratings_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ratings by joining each response to the profile assigned to its flow."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    return ratings.ratings_from_responses(
        responses, flows, signatures, read_actions(spark, data_dir)
    )


def recommend_mitigations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three actions per attack signature using a model trained only on the priors."""
    return recommender.recommend_from_priors(
        _read_signature_keys(spark, data_dir), read_actions(spark, data_dir)
    )


def fit_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the recommender on the full history and return the latent factors of each attack profile and action."""
    return recommender.fit_recommender(*_load_attack_ratings(spark, data_dir)).factors()


def recommend_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three actions per rated attack profile, including actions not yet rated for it."""
    return recommender.fit_recommender(
        *_load_attack_ratings(spark, data_dir)
    ).top_actions()


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's ratings with predictions from a model trained on earlier ratings."""
    history, actions = _load_attack_ratings(spark, data_dir)
    predictions = recommender.backtest(*recommender.split_by_time(history), actions)
    return predictions.select(
        "rating_id", "profile_key", "action", "effectiveness", "predicted"
    )


def recommender_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the factor model with rule-based and mean baselines on the last week's ratings."""
    history, actions = _load_attack_ratings(spark, data_dir)
    return recommender.compare_with_baselines(
        *recommender.split_by_time(history), actions
    )


def recommendation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report table of each attack profile's top three actions by observed effectiveness."""
    history, _ = _load_attack_ratings(spark, data_dir)
    attack_profile_keys = exclude_benign(
        _read_signature_keys(spark, data_dir), "profile_key"
    )
    return reports.build_recommendation_table(
        ratings.rank_top_actions(ratings.average_ratings_by_pair(history)),
        attack_profile_keys,
    )


def target_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attacked host's most frequent attack profile and that profile's best-rated action."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    best_actions = ratings.build_best_action_lookup(
        signatures,
        read_table(spark, data_dir, "ratings"),
        read_actions(spark, data_dir),
    )
    return ratings.build_target_action_plan(flows, signatures, best_actions)


def mitigation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile and action, count the profile's flows to the same target in the hour before and after a response."""
    flows, signatures = flows_and_signatures(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    return impact.compute_mitigation_impact(
        responses, flows, signatures, read_actions(spark, data_dir)
    )


def _read_signature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signatures").select(profile_key())


def _load_attack_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    history, actions = load_rating_history(spark, data_dir)
    return exclude_benign(history, "profile_key"), actions
