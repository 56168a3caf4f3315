"""Streaming transformations of flows, responses and ratings.

Late data is never dropped, so each final result matches a batch run over the same rows,
regardless of arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from flowprofile.functions.sql import (
    truncate_to_hour,
    quoted,
    text_literal,
    zero_filled,
)
from flowprofile.functions.text import NO_ACTION, profile_key
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.ratings import (
    RANKING_DECIMALS,
    TOP_ACTIONS,
    is_valid_outcome,
    is_valid_rating,
)
from flowprofile.operators.relational import LookupTable
from flowprofile.streaming.core import deduplicate_stream

RESPONSE_SALT_BUCKETS = 256


def hourly_label_counts(flows: DataFrame) -> DataFrame:
    """Count distinct flows per start hour and label, and how many arrived more than an hour after they started."""
    hourly_flows = flows.where("started_at IS NOT NULL").selectExpr(
        "flow_id",
        f"{truncate_to_hour('started_at')} AS hour_start",
        "label",
        "received_at > started_at + INTERVAL 1 HOUR AS late",
    )
    grouped = deduplicate_stream(hourly_flows, "flow_id").groupBy("hour_start", "label")
    return grouped.agg(
        count("*").alias("flow_count"), count_if("late").alias("late_flows")
    )


def score_flows(flows: DataFrame, profiles: Profiles) -> DataFrame:
    """Return each distinct flow with its profile and distance, both null if its label has no profiles."""
    scored = profiles.score(flows, "flow_id", "received_at", keep_unmatched=True)
    return deduplicate_stream(
        scored.select("flow_id", "received_at", "label", "profile_id", "distance"),
        "flow_id",
    )


def compute_sensor_fingerprints(
    flows: DataFrame, profiles: Profiles, features: Sequence[str]
) -> DataFrame:
    """Compute the row count, feature means and latest start time per sensor and profile."""
    dtypes = dict(flows.dtypes)
    mean_exprs = [
        expr(f"avg({zero_filled(quoted(name), dtypes[name])})").alias(name)
        for name in features
    ]
    return (
        profiles.score(flows, "sensor_id", "started_at", *map(quoted, features))
        .groupBy("sensor_id", "label", "profile_id")
        .agg(
            count("*").alias("flow_count"),
            *mean_exprs,
            F.max("started_at").alias("last_seen"),
        )
    )


def build_mitigation_alerts(
    flows: DataFrame, profiles: Profiles, proven_actions: LookupTable
) -> DataFrame:
    """Build one alert per attacked host, profile and hour, with its distinct flow count and proven action."""
    attacks = exclude_benign(flows).where(
        "dst_ip IS NOT NULL AND started_at IS NOT NULL"
    )
    scored = profiles.score(
        attacks, "flow_id", "dst_ip", f"{truncate_to_hour('started_at')} AS hour_start"
    )
    alerts = (
        deduplicate_stream(
            scored.select("flow_id", "dst_ip", profile_key(), "hour_start"), "flow_id"
        )
        .groupBy("dst_ip", "profile_key", "hour_start")
        .agg(count("*").alias("flow_count"))
    )
    return (
        proven_actions.join(alerts, "left")
        .select(*alerts.columns, "action")
        .fillna({"action": NO_ACTION})
    )


def join_responses_within_window(
    flows: DataFrame,
    responses: DataFrame,
    actions: Sequence[str],
    window_minutes: int = 60,
) -> DataFrame:
    """Return valid responses within ``window_minutes`` after their attack flow started, with ``delay`` in seconds.

    Joining on ``flow_id`` alone would send all of a flow's responses to one task, so the join key is salted to avoid
    skew. The first join replicates each flow to only the salt buckets in use; the second joins on the salted key.
    """
    attacks = exclude_benign(flows).select("flow_id", "label", "started_at").dropna()
    valid_responses = responses.where(is_valid_outcome(actions)).dropna(
        subset=["flow_id", "applied_at"]
    )
    valid_responses = valid_responses.selectExpr(
        "*", f"pmod(hash(response_id), {RESPONSE_SALT_BUCKETS}) AS lane"
    )
    salted_keys = deduplicate_stream(
        valid_responses.select("flow_id", "lane"), "flow_id", "lane"
    )
    salted_attacks = salted_keys.join(deduplicate_stream(attacks, "flow_id"), "flow_id")
    matched = deduplicate_stream(valid_responses, "response_id").join(
        salted_attacks, ["flow_id", "lane"]
    )
    delay_expr = "double(CAST(applied_at - started_at AS decimal(20, 6))) AS delay"
    with_delay = matched.selectExpr(
        "response_id", "flow_id", "label", "action", "effectiveness", delay_expr
    )
    return with_delay.where(col("delay").between(0, 60 * window_minutes))


def rank_actions_per_profile(
    ratings: DataFrame, actions: Sequence[str], n: int = TOP_ACTIONS
) -> DataFrame:
    """Return one row per attack profile with its top ``n`` actions in a ``ranking`` array.

    The ranking is a single value, so an upsert leaves no stale rows for actions that drop out of the top ``n``.
    """
    valid_ratings = exclude_benign(
        ratings.where(is_valid_rating(actions)), "profile_key"
    )
    entry_exprs = []
    for action in map(text_literal, actions):
        mean_expr = f"avg(effectiveness) FILTER (WHERE action = {action})"
        entry_exprs.append(
            f"struct(-round({mean_expr}, {RANKING_DECIMALS}), {action}, {mean_expr}, count_if(action = {action}))"
        )
    entry_type = "struct<place: double, action: string, effectiveness: double, rating_count: bigint>"
    action_stats = (
        deduplicate_stream(
            valid_ratings.select("rating_id", "profile_key", "action", "effectiveness"),
            "rating_id",
        )
        .groupBy("profile_key")
        .agg(
            expr(
                f"CAST(array({', '.join(entry_exprs)}) AS array<{entry_type}>) AS entries"
            )
        )
    )
    ranking_expr = (
        f"slice(sort_array(filter(entries, entry -> entry.rating_count > 0)), 1, {n})"
    )
    return action_stats.selectExpr("profile_key", f"{ranking_expr} AS ranking")
