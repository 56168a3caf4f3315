"""Summary statistics for the flows assigned to each profile.

A profile's fingerprint is the mean of its flows' zero-filled features, in original units. All functions
pre-aggregate before shuffling, so they tolerate any skew in profile sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, unix_date

from flowprofile.functions.sql import quoted
from flowprofile.functions.text import contains_benign
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.relational import top_n_per_group
from flowprofile.operators.statistics import summarize

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def compute_mean_vectors(
    flows: DataFrame, profiles: Profiles, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``flow_count`` and ``mean`` vector per non-empty profile, further grouped by ``group_cols``."""
    grouped = profiles.score(flows, *group_cols).groupBy(
        *profiles.keys, "profile_id", *group_cols
    )
    return grouped.agg(
        expr("count(*) AS flow_count"),
        expr(f"{profiles.space.aggregate('avg')} AS mean"),
    )


def compute_fingerprints(flows: DataFrame, profiles: Profiles) -> DataFrame:
    """Compute each profile's flow count, share of its label and feature means, ordered by label and profile."""
    keys = profiles.keys
    share_expr = f"flow_count / sum(flow_count) OVER (PARTITION BY {', '.join(keys)}) AS label_share"
    fingerprints_df = compute_mean_vectors(flows, profiles).selectExpr(
        *keys, "profile_id", "flow_count", share_expr, *profiles.space.named("mean")
    )
    return fingerprints_df.orderBy(*keys, "profile_id")


def compute_daily_drift(
    flows: DataFrame, profiles: Profiles, timestamp_col: str = "started_at"
) -> DataFrame:
    """Compute each profile's daily and previous-day label share, and its daily mean's distance from the centroid."""
    keys = [*profiles.keys]
    dated_df = flows.where(isnotnull(timestamp_col)).withColumn(
        "flow_day", col(timestamp_col).cast("date")
    )
    centroids_df = profiles.table.select(*keys, "profile_id", "centre")
    daily_df = compute_mean_vectors(dated_df, profiles, ["flow_day"]).join(
        centroids_df, [*keys, "profile_id"]
    )

    def count_daily_flows(day_offset: int, *partition_cols: str):
        day_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(unix_date("flow_day"))
            .rangeBetween(day_offset, day_offset)
        )
        return F.sum("flow_count").over(day_window)

    return daily_df.select(
        *keys,
        "profile_id",
        "flow_day",
        "flow_count",
        (col("flow_count") / count_daily_flows(0, *keys)).alias("label_share"),
        (
            coalesce(count_daily_flows(-1, *keys, "profile_id"), lit(0))
            / count_daily_flows(-1, *keys)
        ).alias("previous_share"),
        expr(f"sqrt({profiles.space.squared_distance('mean', 'centre')}) AS drift"),
    )


def compare_with_benign(
    flows: DataFrame, profiles: Profiles, columns: Sequence[str], n: int = 3
) -> DataFrame:
    """Return each attack profile's top ``n`` columns by absolute standardized mean difference from benign traffic."""
    stat_exprs = {
        "benign_mean": "avg({filled}) FILTER (WHERE _benign)",
        "deviation": "stddev_samp({filled})",
        "varies": "min({filled}) < max({filled})",
    }
    baseline_df = summarize(
        flows.withColumn("_benign", contains_benign("label")), columns, stat_exprs
    )
    profile_keys = [*profiles.keys, "profile_id"]
    attacks_df = profiles.score(exclude_benign(flows), *map(quoted, columns))
    contrasts_df = (
        summarize(attacks_df, columns, {"profile_mean": "avg({filled})"}, profile_keys)
        .join(baseline_df.where("varies AND benign_mean IS NOT NULL"), "feature")
        .withColumn(
            "contrast", expr("try_divide(profile_mean - benign_mean, deviation)")
        )
    )
    ranked_df = top_n_per_group(
        contrasts_df, profile_keys, [F.round(F.abs("contrast"), 9).desc(), "feature"], n
    )
    return ranked_df.select(
        *profile_keys, "rank", "feature", "profile_mean", "benign_mean", "contrast"
    )


def estimate_distinct_counts(
    flows: DataFrame, profiles: Profiles, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct non-null counts per profile. ``columns_by_alias`` maps output names to input columns."""
    estimate_exprs = [
        f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_DISTINCT_SKETCH_BITS}))"
        f" AS {alias}"
        for alias, column in columns_by_alias.items()
    ]
    grouped = profiles.score(flows, *columns_by_alias.values()).groupBy(
        *profiles.keys, "profile_id"
    )
    return grouped.agg(expr("count(*) AS flow_count"), *map(expr, estimate_exprs))
