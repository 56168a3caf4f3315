"""Structured Streaming jobs.

Each job processes the available input, updates its output table and returns that table or a summary of it.
When rerun with the same ``output_dir``, it resumes without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, expr

from flowprofile.operators.profiles import Profiles
from flowprofile.operators.ratings import build_best_action_lookup
from flowprofile.operators.relational import LookupTable
from flowprofile.plans.inputs import flows_and_signatures
from flowprofile.sources.captures import PRESET_FEATURES, Captures
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_actions, read_table
from flowprofile.streaming import monitors
from flowprofile.streaming.core import append_to, read_stream, upsert_to
from flowprofile.streaming.learning import DailyLearner


def stream_capture_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming capture lines to a typed flow table, and summarise that table by label."""
    captures = Captures(
        read_table(spark, data_dir, "capture_files"),
        read_stream(spark, data_dir, "capture_lines"),
    )
    stored_flows = append_to(
        captures.flows(), Store.at(spark, output_dir, "captured_flows")
    )
    return stored_flows.groupBy("label").agg(
        count("*").alias("flow_count"),
        count_distinct("file_id").alias("files"),
        *[expr(f"avg(coalesce({name}, 0D)) AS {name}") for name in PRESET_FEATURES],
    )


def stream_label_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count flows per hour and label. Redeliveries are deduplicated, and late flows update their event-time hour."""
    counts = monitors.hourly_label_counts(read_stream(spark, data_dir, "flows"))
    return upsert_to(
        counts, Store.at(spark, output_dir, "label_counts"), ["hour_start", "label"]
    )


def stream_assign_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign profiles to incoming flows and write each flow exactly once."""
    store = Store.at(spark, output_dir, "scored_flows")
    scored = monitors.score_flows(
        read_stream(spark, data_dir, "flows"), _load_signature_snapshot(store, data_dir)
    )
    return append_to(scored, store)


def stream_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each sensor's profile fingerprints as flows arrive."""
    store = Store.at(spark, output_dir, "sensor_fingerprints")
    flows = read_stream(spark, data_dir, "flows")
    signatures = _load_signature_snapshot(store, data_dir)
    fingerprints = monitors.compute_sensor_fingerprints(
        flows, signatures, PRESET_FEATURES
    )
    return upsert_to(fingerprints, store, ["sensor_id", "label", "profile_id"])


def stream_mitigation_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one alert per attacked host, profile and hour. Subsequent flows update the existing alert.

    Each alert recommends the action that was rated best when the stream first started.
    """
    store = Store.at(spark, output_dir, "alerts")
    signatures = _load_signature_snapshot(store, data_dir)

    def compute_best_actions() -> dict[str, DataFrame]:
        ratings = read_table(spark, data_dir, "ratings")
        actions = read_actions(spark, data_dir)
        return {"actions": build_best_action_lookup(signatures, ratings, actions).table}

    best_actions = LookupTable.of(
        _get_snapshot_reader(store, "proven_actions", compute_best_actions)("actions"),
        "profile_key",
    )
    alerts = monitors.build_mitigation_alerts(
        read_stream(spark, data_dir, "flows"), signatures, best_actions
    )
    return upsert_to(alerts, store, ["dst_ip", "profile_key", "hour_start"])


def stream_response_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise effectiveness per label and action for responses applied within an hour of an attack flow's start."""
    flows = read_stream(spark, data_dir, "flows")
    responses = read_stream(spark, data_dir, "responses")
    matches = monitors.join_responses_within_window(
        flows, responses, read_actions(spark, data_dir)
    )
    stored_matches = append_to(matches, Store.at(spark, output_dir, "quick_responses"))
    return stored_matches.groupBy("label", "action").agg(
        count("*").alias("response_count"),
        avg("effectiveness").alias("effectiveness"),
        avg("delay").alias("mean_delay"),
    )


def stream_top_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each attack profile's top three actions as ratings arrive."""
    rankings = monitors.rank_actions_per_profile(
        read_stream(spark, data_dir, "ratings"), read_actions(spark, data_dir)
    )
    stored_rankings = upsert_to(
        rankings, Store.at(spark, output_dir, "top_actions"), ["profile_key"]
    )
    return stored_rankings.selectExpr(
        "profile_key", "posexplode(ranking) AS (i, entry)"
    ).selectExpr(
        "profile_key",
        "i + 1 AS rank",
        "entry.action",
        "entry.effectiveness",
        "entry.rating_count",
    )


def stream_profile_learning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and store the signature centroids, once per ingestion day."""
    store = Store.at(spark, output_dir, "learned_centres")
    return DailyLearner(_load_signature_snapshot(store, data_dir), store).follow(
        read_stream(spark, data_dir, "flows")
    )


def _load_signature_snapshot(stream_store: Store, data_dir: str) -> Profiles:
    read_snapshot = _get_snapshot_reader(
        stream_store,
        "model",
        lambda: flows_and_signatures(stream_store.spark, data_dir)[1].to_tables(),
    )
    return Profiles.from_tables(read_snapshot("scales"), read_snapshot("centres"))


def _get_snapshot_reader(
    stream_store: Store,
    name: str,
    compute_tables: Callable[[], Mapping[str, DataFrame]],
) -> Callable[[str], DataFrame]:
    """Return a reader for tables snapshotted on the stream's first run, so results stay consistent across restarts."""
    snapshot_store = Store(stream_store.spark, f"{stream_store.path}/{name}")
    return (
        snapshot_store.latest()
        if snapshot_store.versions()
        else snapshot_store.replace(compute_tables())
    ).read
