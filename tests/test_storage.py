"""Test result storage: overwrites, upserts, interrupted writes and reads by label."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error, rand

from flowprofile.operators.columns import numeric_columns
from flowprofile.plans import mitigation_sql, preparation_sql, scoring, scoring_sql
from flowprofile.runtime import create_local_df
from flowprofile.sources.ledgers import LatestRatings, ScalerStatsStore
from flowprofile.sources.store import Store, UpsertTable
from flowprofile.sources.tables import read_actions, read_flows, read_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def pairs(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def inject_failure(df):
    """Return a version of ``df`` that raises when evaluated, simulating an interrupted job."""
    return df.repartition(2).where(raise_error("stopped").isNull() | (rand() > 2))


def test_failed_write_preserves_previous_version(spark, store):
    store.replace({"a": pairs(spark, ("old", 1)), "b": pairs(spark, ("old", 2))})
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            {
                "a": pairs(spark, ("new", 1)),
                "b": inject_failure(pairs(spark, ("new", 2))),
            }
        )
    assert collect_rows(store.latest().read("a")) == [("old", 1)]

    store.replace({"a": pairs(spark, ("new", 1))})
    assert collect_rows(store.latest().read("a")) == [("new", 1)]
    assert store.superseded() == [f"{store.path}/v000001", f"{store.path}/v000002"]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_results_can_be_stored_in_other_formats(spark, tmp_path, file_format):
    version = Store(spark, str(tmp_path), file_format).replace(
        {"a": pairs(spark, ("x, y", 1))}
    )
    assert collect_rows(version.read("a")) == [("x, y", 1)]
    assert list(tmp_path.glob(f"v000001/a/*.{file_format}"))


def test_reading_empty_store_raises(store):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        store.read_history("rows")


def test_compaction_preserves_upserts(spark, store):
    table = UpsertTable(store, ("key",), compact_after=3)
    for value in range(7):
        table.merge(pairs(spark, (None, value), (f"only in {value}", value)))
        assert len(store.versions()) <= 3
        assert_same_rows(
            collect_rows(table.read()),
            [(None, value), *[(f"only in {v}", v) for v in range(value + 1)]],
        )


def test_write_results_is_idempotent(spark, tiny, tmp_path):
    for _ in range(2):
        assert_matches_sql(
            scoring.write_results(spark, tiny, str(tmp_path)),
            scoring_sql.WRITE_RESULTS,
            tiny,
        )


def test_latest_ratings_handle_failed_reordered_and_replayed_batches(
    spark, awkward, store
):
    history_df = read_table(spark, awkward, "ratings")
    actions = read_actions(spark, awkward)
    batches = [
        history_df.where(f"pmod(hash(rating_id), 3) = {batch_id}")
        for batch_id in range(3)
    ]
    latest_ratings = LatestRatings(store)
    latest_ratings.load(batches[2], actions)
    rows_before_failure = collect_rows(latest_ratings.read())
    with pytest.raises(Exception, match="stopped"):
        latest_ratings.load(inject_failure(batches[0]), actions)
    assert_same_rows(collect_rows(latest_ratings.read()), rows_before_failure)

    for batch_id in (0, 1, 2, 0):
        latest_ratings.load(batches[batch_id], actions)
    assert_matches_sql(latest_ratings.read(), mitigation_sql.UPSERT_RATINGS, awkward)


def test_scaler_stats_handle_reordered_and_replayed_batches(spark, awkward, store):
    flows_df = read_flows(spark, awkward)
    early_df = flows_df.where("received_at < '2025-03-10'")
    late_df = flows_df.where("received_at >= '2025-03-10'")
    batches = [
        (late_df, "whole day"),
        (early_df.where("sensor_id < 9"), "west"),
        (early_df.where("sensor_id >= 9"), "east"),
    ]
    stats_store = ScalerStatsStore(store)
    for batch_df, batch_name in batches + batches[:1]:
        stats_store.load(batch_df, numeric_columns(flows_df), batch_name)
    assert_matches_sql(
        stats_store.scales(), preparation_sql.MERGE_SCALER_STATISTICS, awkward
    )
