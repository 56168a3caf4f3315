"""Input loaders shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprofile.operators.cohort import Cohort
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.ratings import filter_valid_ratings
from flowprofile.sources.tables import (
    SIGNATURE_FEATURES,
    read_actions,
    read_flows,
    read_table,
)

FLOW_KEY = ("flow_id",)


def flows_and_signatures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Profiles]:
    """Load the flows, and the analysts' signatures as profiles with feature scaling fitted on those flows."""
    flows_df = read_table(spark, data_dir, "flows")
    return flows_df, Profiles.from_signatures(
        read_table(spark, data_dir, "signatures"), flows_df, SIGNATURE_FEATURES
    )


def load_top_attack_cohort(
    spark: SparkSession, data_dir: str, *key_cols: str, staged: bool = False
) -> Cohort:
    """Load the flows of the top attack labels as a cohort."""
    return Cohort.of(read_flows(spark, data_dir), key_cols, staged=staged)


def load_rating_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Load the valid, deduplicated ratings and the action catalogue."""
    actions = read_actions(spark, data_dir)
    return (
        filter_valid_ratings(read_table(spark, data_dir, "ratings"), actions),
        actions,
    )
