"""Measure attack traffic before and after mitigation actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from flowprofile.functions.text import profile_key
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.relational import add_running_totals
from flowprofile.runtime import stage

_TRAFFIC_KEYS = ["profile_key", "dst_ip"]


def compute_mitigation_impact(
    responses: DataFrame,
    flows: DataFrame,
    profiles: Profiles,
    actions: Sequence[str],
    minutes: int = 60,
) -> DataFrame:
    """Count related flows in the ``minutes`` before and after each response, by attack profile and action.

    Related flows share the profile and destination IP of the flow that triggered the response. ``recurred``
    counts the responses followed by at least one related flow. Flows and responses are deduplicated.

    Joining responses to all related flows would be quadratic for a high-traffic destination. Instead, each
    response looks up the cumulative flow count at three timestamps and takes the differences.
    """
    attacks = profiles.score(
        exclude_benign(flows).where("dst_ip IS NOT NULL"),
        "flow_id",
        "dst_ip",
        "started_at",
    )
    attacks = stage(
        attacks.select("flow_id", profile_key(), "dst_ip", "started_at").distinct(),
        "attacks",
    )
    valid_responses = responses.select(
        "response_id", "flow_id", "action", "applied_at"
    ).dropna()
    time_sql = f"applied_at + step * INTERVAL {int(minutes)} MINUTES"
    probes = (
        valid_responses.where(col("action").isin(list(actions)))
        .distinct()
        .join(attacks, "flow_id")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS step")
        .selectExpr(
            *_TRAFFIC_KEYS,
            f"{time_sql} AS moment",
            "0L AS flows",
            "response_id",
            "action",
            "step",
            "started_at",
        )
    )
    flow_counts = (
        attacks.dropna()
        .groupBy(*_TRAFFIC_KEYS, col("started_at").alias("moment"))
        .agg(count("*").alias("flows"))
    )
    timeline = stage(
        probes.unionByName(flow_counts, allowMissingColumns=True), "timeline"
    )

    # Probe rows sort before flows with the same timestamp, so they count only strictly earlier flows.
    order_cols = ["moment", "flows", "response_id", "step"]
    cumulative = add_running_totals(
        timeline, _TRAFFIC_KEYS, order_cols, {"earlier": col("flows")}, timeline.count()
    )
    other_flows_sql = "(earlier - IF(started_at < moment, 1, 0))"
    per_response = (
        cumulative.where("flows = 0")
        .groupBy("profile_key", "action", "response_id")
        .agg(
            expr(f"sum({other_flows_sql} * decode(step, -1, -1, 0, 1, 0)) AS before"),
            expr(f"sum({other_flows_sql} * decode(step, 0, -1, 1, 1, 0)) AS after"),
        )
    )
    return per_response.groupBy("profile_key", "action").agg(
        expr("count(*) AS response_count"),
        expr("sum(before) AS flows_before"),
        expr("sum(after) AS flows_after"),
        expr("count_if(after > 0) AS recurred"),
    )
