"""Format analysis results as report tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from flowprofile.functions.sql import text_literal, typed_array
from flowprofile.functions.text import (
    NO_ACTION,
    format_feature_name,
    format_report_number,
    profile_key,
    profile_name,
)
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.kmeans import PROFILES_PER_GROUP
from flowprofile.operators.ratings import TOP_ACTIONS

NUM_KEY_FEATURES = 3

_EMPTY_PROFILE_FLOWS_EXPR = "CAST(array() AS array<bigint>) AS profile_flows"


def format_key_features(ranked_features: Sequence[str]) -> str:
    """Format the top-ranked features as a comma-separated list for the summary."""
    return ", ".join(ranked_features[:NUM_KEY_FEATURES])


def unpivot_fingerprints(
    profiles: DataFrame, space: FeatureSpace, features: Sequence[str]
) -> DataFrame:
    """Unpivot ``mean`` vectors to one row per profile and feature. Features not in ``space`` get a null mean."""
    feature_structs = [
        f"struct({text_literal(name)}, {text_literal(format_feature_name(name))}, {mean})"
        for name, mean in zip(features, space.pick("mean", features))
    ]
    array_sql = typed_array(
        feature_structs, "struct<feature: string, display_name: string, mean: double>"
    )
    return profiles.selectExpr("label", "profile_id", f"inline({array_sql})")


def build_fingerprint_table(
    fingerprints: DataFrame, k: int = PROFILES_PER_GROUP
) -> DataFrame:
    """Pivot ``unpivot_fingerprints`` output to one row per label and feature, with raw and formatted profile means."""
    mean_cols = [
        expr(f"max(mean) FILTER (WHERE profile_id = {i}) AS mean_{i}") for i in range(k)
    ]
    text_cols = [format_report_number(f"mean_{i}").alias(f"text_{i}") for i in range(k)]
    return (
        fingerprints.groupBy("label", "feature", "display_name")
        .agg(*mean_cols)
        .select("*", *text_cols)
    )


def build_recommendation_table(
    ranked: DataFrame, profiles: DataFrame | None = None, n: int = TOP_ACTIONS
) -> DataFrame:
    """Pivot the top ``n`` actions to one row per profile key in ``ranked`` or ``profiles``, padded with 'N/A'."""
    actions = ranked.select("profile_key", "rank", "action")
    if profiles is not None:
        actions = actions.unionByName(
            profiles.select("profile_key"), allowMissingColumns=True
        )
    action_cols = [
        expr(f"max(action) FILTER (WHERE rank = {rank}) AS action_{rank}")
        for rank in range(1, n + 1)
    ]
    return actions.groupBy("profile_key").agg(*action_cols).fillna(NO_ACTION)


def build_stability_table(stability: DataFrame) -> DataFrame:
    """Return the stability scores with each profile's display name and formatted score."""
    return stability.select(
        "label",
        "profile_id",
        profile_name().alias("profile_name"),
        "trials",
        "hits",
        "stability_pct",
        format_report_number("stability_pct", grouping=False).alias("score_text"),
    )


def format_skipped_labels(skipped: DataFrame) -> DataFrame:
    """Format the labels skipped for having too few flows, using the ``build_report_lines`` schema."""
    return _build_section(
        skipped, "skipped", "1", "array(label, string(flow_count))"
    ).selectExpr("*", _EMPTY_PROFILE_FLOWS_EXPR)


def build_report_lines(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build the printable lines of a stored report, loading its tables by name with ``read_table``.

    Each row has a ``section``, a ``label``, a ``line_no`` within that section and label, the text ``cells``,
    and the flow counts of the label's profiles.
    """
    profiles = read_table("centres").select(
        "label", "profile_id", "flow_count", profile_key(), profile_name().alias("name")
    )
    sorted_profiles = expr(
        "sort_array(collect_list(struct(profile_id, flow_count, name))) AS profiles"
    )
    labels = profiles.groupBy("label").agg(sorted_profiles)
    actions_sql = ", ".join(f"action_{rank}" for rank in range(1, TOP_ACTIONS + 1))
    means_sql = f"slice(array({', '.join(f'text_{i}' for i in range(PROFILES_PER_GROUP))}), 1, size(profiles))"
    key_features = read_table("top_features").where(col("rank") <= NUM_KEY_FEATURES)
    key_features = key_features.selectExpr(
        "sort_array(collect_list(struct(rank, feature))).feature"
    )
    sections = [
        _build_section(
            read_table("summary").withColumns(
                {"label": lit(None).cast("string"), "best": key_features.scalar()}
            ),
            "summary",
            "1",
            "array(mode, string(records_processed)) || best",
        ),
        _build_section(
            read_table("recommendation_table").join(profiles, "profile_key"),
            "recommendations",
            "profile_id + 1",
            f"array(profile_key, {actions_sql})",
        ),
        _build_section(
            read_table("stability"),
            "stability",
            "profile_id + 1",
            "array(label, profile_name, score_text)",
        ),
        _build_section(
            labels, "fingerprints", "1", "array('Feature') || profiles.name"
        ),
        _build_section(
            read_table("fingerprint_table")
            .join(read_table("top_features"), "feature")
            .join(labels, "label"),
            "fingerprints",
            "1 + row_number() OVER (PARTITION BY label ORDER BY rank)",
            f"array(display_name) || {means_sql}",
        ),
    ]
    lines = reduce(DataFrame.union, sections)
    lines_with_counts = lines.join(labels, "label", "left").selectExpr(
        *lines.columns, "coalesce(profiles.flow_count, array())"
    )
    return format_skipped_labels(read_table("skipped_labels")).union(lines_with_counts)


def _build_section(
    df: DataFrame, name: str, line_no_sql: str, cells_sql: str
) -> DataFrame:
    return df.selectExpr(
        f"{text_literal(name)} AS section",
        "label",
        f"{line_no_sql} AS line_no",
        f"{cells_sql} AS cells",
    )
