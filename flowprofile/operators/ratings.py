"""Validate, aggregate and rank the recorded outcomes of mitigation actions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnan, isnotnull, isnull, when

from flowprofile.functions.text import NO_ACTION, profile_key
from flowprofile.operators.columns import require_columns
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.relational import (
    LookupTable,
    build_string_index,
    top_n_per_group,
)
from flowprofile.runtime import run_concurrently

TOP_ACTIONS = 3

# Round means before ranking so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 9


def is_valid_outcome(actions: Sequence[str]) -> Column:
    """Check that a rating or response has a known action and an effectiveness in [0, 1]."""
    return col("action").isin(list(actions)) & col("effectiveness").between(0, 1)


def is_valid_rating(actions: Sequence[str]) -> Column:
    return isnotnull("profile_key") & is_valid_outcome(actions)


def to_ratings(df: DataFrame) -> DataFrame:
    """Validate that the required rating columns exist and cast ``effectiveness`` to double."""
    require_columns(
        df, ["rating_id", "profile_key", "action", "effectiveness"], "ratings"
    )
    return df.withColumn("effectiveness", col("effectiveness").try_cast("double"))


def filter_valid_ratings(ratings: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return the valid ratings with exact duplicates removed."""
    return ratings.where(is_valid_rating(actions)).distinct()


def find_invalid_ratings(ratings: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return the distinct invalid ratings, with the first failed check as ``reason``."""
    reason = (
        when(isnull("profile_key"), "no_profile")
        .when(isnull("action"), "no_action")
        .when(~col("action").isin(list(actions)), "unknown_action")
        .when(isnull("effectiveness") | isnan("effectiveness"), "no_effectiveness")
        .otherwise("effectiveness_out_of_range")
    )
    return (
        ratings.where(~is_valid_rating(actions).eqNullSafe(True))
        .distinct()
        .withColumn("reason", reason)
    )


def average_ratings_by_pair(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean effectiveness for each (profile, action) pair."""
    return ratings.groupBy("profile_key", "action").agg(
        count("*").alias("rating_count"), avg("effectiveness").alias("effectiveness")
    )


def rank_top_actions(pair_means: DataFrame, n: int = TOP_ACTIONS) -> DataFrame:
    """Return each profile's ``n`` top-rated actions with their ``rank``, breaking ties by action name."""
    order = [F.round("effectiveness", RANKING_DECIMALS).desc(), "action"]
    return top_n_per_group(pair_means, ["profile_key"], order, n)


def build_best_action_lookup(
    profiles: Profiles, ratings: DataFrame, actions: Sequence[str]
) -> LookupTable:
    """Build a lookup of the top ``action`` and its ``effectiveness`` for each rated profile in ``profiles``."""
    profile_keys = profiles.groups.narrowed(profiles.table.select(profile_key())).by(
        "profile_key"
    )
    matched_ratings = profile_keys.join(ratings, "left_semi")
    best_actions = rank_top_actions(
        average_ratings_by_pair(filter_valid_ratings(matched_ratings, actions)), n=1
    )
    return LookupTable.of(
        best_actions.select("profile_key", "action", "effectiveness"), "profile_key"
    )


def build_target_action_plan(
    flows: DataFrame, profiles: Profiles, best_actions: LookupTable
) -> DataFrame:
    """Return each attacked host's most frequent attack profile and that profile's top-rated action."""
    attacks = profiles.score(
        exclude_benign(flows).where("dst_ip IS NOT NULL"), "dst_ip"
    )
    counts = (
        attacks.groupBy("dst_ip", "label", "profile_id")
        .count()
        .select("dst_ip", profile_key(), "count")
    )
    targets = counts.groupBy("dst_ip").agg(
        expr("sum(count) AS attack_flows"),
        expr("min(struct(-count, profile_key, count)) AS main"),
    )
    plan = targets.selectExpr(
        "dst_ip", "attack_flows", "main.profile_key", "main.count AS profile_flows"
    )
    return (
        best_actions.join(plan, "left")
        .fillna({"action": NO_ACTION})
        .select(*plan.columns, "action", "effectiveness")
    )


def ratings_from_responses(
    responses: DataFrame, flows: DataFrame, profiles: Profiles, actions: Sequence[str]
) -> DataFrame:
    """Aggregate valid responses to attack flows into one rating per profile and action.

    Before the join, flows are deduplicated and responses are pre-aggregated by flow and action, so that
    neither duplicate rows nor a flow with many responses can cause skew.
    """
    outcomes = (
        responses.where(is_valid_outcome(actions) & isnotnull("flow_id"))
        .select("response_id", "flow_id", "action", "effectiveness")
        .distinct()
        .groupBy("flow_id", "action")
        .agg(expr("count(*) AS responses"), expr("sum(effectiveness) AS achieved"))
    )
    flow_profiles = (
        profiles.score(exclude_benign(flows), "flow_id")
        .select("flow_id", profile_key())
        .distinct()
    )
    return (
        outcomes.join(flow_profiles, "flow_id")
        .groupBy("profile_key", "action")
        .agg(
            expr("sum(responses) AS response_count"),
            expr("count(*) AS flow_count"),
            expr("sum(achieved) / sum(responses) AS effectiveness"),
        )
    )


@dataclass(frozen=True)
class RatingIndex:
    """Mappings from profiles and actions to zero-based indices, ordered by descending rating count."""

    profiles: LookupTable
    actions: LookupTable

    @classmethod
    def fit(cls, ratings: DataFrame) -> RatingIndex:
        profiles, actions = run_concurrently(
            ratings.sparkSession,
            lambda: LookupTable.of(
                build_string_index(ratings, "profile_key", "profile_idx"), "profile_key"
            ),
            lambda: LookupTable.of(
                build_string_index(ratings, "action", "action_idx"), "action"
            ),
        )
        return cls(profiles, actions)

    def to_tables(self) -> dict[str, DataFrame]:
        return {"profiles": self.profiles.table, "actions": self.actions.table}

    def encode(self, ratings: DataFrame) -> DataFrame:
        """Replace ``profile_key`` and ``action`` with ``profile_idx`` and ``action_idx``."""
        return self.actions.join(self.profiles.join(ratings)).drop(
            "profile_key", "action"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``profile_key`` and ``action`` by looking up ``profile_idx`` and ``action_idx``."""
        return self.actions.by("action_idx").join(
            self.profiles.by("profile_idx").join(encoded)
        )
