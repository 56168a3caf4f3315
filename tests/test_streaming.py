"""Test that streaming jobs match the batch result regardless of arrival order, batching and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowprofile.plans import streams, streams_sql
from flowprofile.plans.inputs import flows_and_signatures
from flowprofile.sources.store import Store, UpsertTable
from flowprofile.sources.tables import SIGNATURE_FEATURES
from flowprofile.streaming import core
from tests import brute
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import TABLES, append_table_file, load, save

STREAMED_TABLES = {
    streams.stream_capture_ingest: ["capture_lines"],
    streams.stream_label_counts: ["flows"],
    streams.stream_assign_profiles: ["flows"],
    streams.stream_fingerprints: ["flows"],
    streams.stream_mitigation_alerts: ["flows"],
    streams.stream_response_outcomes: ["flows", "responses"],
    streams.stream_top_actions: ["ratings"],
}


@pytest.fixture(autouse=True)
def scales_of_all_flows(awkward, monkeypatch):
    """Make jobs fit feature scales once on the full table, and fail if a restart refits them."""
    remaining_dirs = [awkward]
    monkeypatch.setattr(
        streams,
        "flows_and_signatures",
        lambda spark, _: flows_and_signatures(spark, remaining_dirs.pop()),
    )


def create_inbox_without(
    source_dir: str, streamed_tables: list[str], base_dir: Path
) -> Path:
    (base_dir / "inbox").mkdir()
    save(
        base_dir / "inbox",
        {
            name: load(source_dir, name)
            for name in TABLES
            if name not in streamed_tables
        },
    )
    return base_dir / "inbox"


def run_with_crash_and_restart(job, spark, input_dir: Path, monkeypatch):
    """Crash the job after its first upsert, if any, before Spark commits the micro-batch; then restart it."""
    original_merge = UpsertTable.merge

    def merge_then_fail(table, df):
        original_merge(table, df)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        try:
            job(spark, str(input_dir), str(input_dir.parent / "out"))
        except Exception as error:
            assert "stopped" in str(error)
    return job(spark, str(input_dir), str(input_dir.parent / "out"))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, awkward, tmp_path, monkeypatch, job
):
    input_dir = create_inbox_without(awkward, STREAMED_TABLES[job], tmp_path)
    for batch_id in range(3):
        for name in STREAMED_TABLES[job]:
            table = load(awkward, name)
            append_table_file(
                input_dir,
                name,
                table.take(
                    np.random.default_rng(0).permutation(table.num_rows)[batch_id::3]
                ),
            )
        if batch_id == 1:
            run_with_crash_and_restart(job, spark, input_dir, monkeypatch)
        else:
            result_df = job(spark, str(input_dir), str(tmp_path / "out"))
    assert_matches_sql(result_df, getattr(streams_sql, job.__name__.upper()), awkward)


def reference_daily_centres(data_dir: str) -> list[tuple]:
    flows, expected = brute.flows_in(data_dir), []
    days = np.array([ts.date() for ts in flows.columns["received_at"]])
    points = flows.filled(SIGNATURE_FEATURES)
    for label, signatures in flows.signatures.items():
        centres, clusters = list(signatures.values()), [[] for _ in signatures]
        for day in sorted(set(days)):
            batch = points[(flows.labels == label) & (days == day)]
            for point, cluster_idx in zip(
                batch,
                brute.squared_distances(batch, centres, flows.signature_scale).argmin(
                    axis=1
                ),
            ):
                clusters[cluster_idx].append(point)
            centres = [
                np.mean(cluster, axis=0) if cluster else centre
                for centre, cluster in zip(centres, clusters)
            ]
        expected += [
            (label, i, centre.tolist(), len(cluster))
            for i, centre, cluster in zip(signatures, centres, clusters)
        ]
    return expected


def test_daily_learning_is_independent_of_batch_boundaries_and_order(
    spark, awkward, tmp_path
):
    input_dir = create_inbox_without(awkward, ["flows"], tmp_path)
    flows = load(awkward, "flows").sort_by("received_at")
    first, second, third = np.array_split(np.arange(flows.num_rows), 3)
    for row_indices in (first, third, second):
        append_table_file(input_dir, "flows", flows.take(row_indices[::-1]))
        result_df = streams.stream_profile_learning(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_same_rows(collect_rows(result_df), reference_daily_centres(awkward))


def test_daily_learning_on_unsorted_backlog_resumes_after_last_committed_day(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(core, "BATCH_BYTES_PER_CORE", 1)
    original_replace = Store.replace
    committed_days = []

    def replace_then_fail_on_seventh_day(store, tables):
        version = original_replace(store, tables)
        if "/days/" in store.path:
            committed_days.append(store.path.rsplit("/", 1)[1])
            if len(committed_days) == 7:
                raise InterruptedError
        return version

    monkeypatch.setattr(Store, "replace", replace_then_fail_on_seventh_day)
    with pytest.raises(InterruptedError):
        streams.stream_profile_learning(spark, awkward, str(tmp_path))
    result_df = streams.stream_profile_learning(spark, awkward, str(tmp_path))
    assert committed_days == sorted(
        {str(ts.date()) for ts in brute.flows_in(awkward).columns["received_at"]}
    )
    assert_same_rows(collect_rows(result_df), reference_daily_centres(awkward))


def test_alert_actions_are_unchanged_by_ratings_added_between_runs(
    spark, awkward, tmp_path
):
    input_dir = create_inbox_without(awkward, ["flows", "ratings"], tmp_path)
    flows = load(awkward, "flows")
    ratings = load(awkward, "ratings")
    overrides = {"action": "Block-Port-80", "effectiveness": 1.0}
    added_rows = [
        {**row, **overrides, "rating_id": -1 - i}
        for i, row in enumerate(ratings.to_pylist())
    ]
    for batch_id, new_ratings in enumerate(
        [ratings, ratings.from_pylist(added_rows, ratings.schema)]
    ):
        append_table_file(input_dir, "ratings", new_ratings)
        append_table_file(
            input_dir, "flows", flows.take(np.arange(batch_id, flows.num_rows, 2))
        )
        result_df = streams.stream_mitigation_alerts(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_matches_sql(result_df, streams_sql.STREAM_MITIGATION_ALERTS, awkward)


@pytest.mark.usefixtures("no_broadcast")
def test_large_file_is_ingested_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        {"file_id": 1, "line_no": n, "line_text": "ATTACK"} for n in range(2, 5002)
    ]
    files = [{"file_id": 1, "file_name": "huge.csv", "header_line": "Label"}]
    save(
        tmp_path,
        {
            "capture_files": pa.Table.from_pylist(files),
            "capture_lines": pa.Table.from_pylist(lines),
        },
    )
    assert (
        streams.stream_capture_ingest(session, str(tmp_path), str(tmp_path))
        .first()
        .flow_count
        == 5000
    )
    assert (
        max(
            pq.read_metadata(part).num_rows
            for part in tmp_path.glob("captured_flows/rows/*.parquet")
        )
        < 2000
    )
