"""Test models that are trained on one set of flows and applied to another."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from flowprofile.plans import ingestion_sql, transfer
from flowprofile.sources.store import Store
from tests import brute
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import load, save


def test_holdout_flows_are_scored_with_model_trained_on_earlier_flows(
    spark, data_dir, tmp_path
):
    all_flows = brute.flows_in(data_dir)
    received_at = np.array(all_flows.columns["received_at"])
    is_holdout = received_at > received_at.max() - timedelta(days=7)
    tables = {
        "flows": load(data_dir, "flows").filter(~is_holdout),
        "signatures": load(data_dir, "signatures"),
    }
    training = brute.flows_in(save(tmp_path, tables))
    scaled = all_flows.filled(training.features) / brute.sample_stddevs(
        training.filled(training.features)
    )

    result_df = transfer.score_with_saved_model(spark, data_dir, str(tmp_path)).orderBy(
        "profile_id"
    )
    rows = result_df.selectExpr(
        "*", "train_flows AS flow_count", "train_cost AS cost"
    ).collect()
    assert {row.label for row in rows} == set(training.main_labels())
    for label in training.main_labels():
        profiles = [row for row in rows if row.label == label]
        brute.assert_valid_clustering(training.of(label), profiles)
        distances = brute.squared_distances(
            scaled[is_holdout & (all_flows.labels == label)],
            [row.centre for row in profiles],
        )
        for row in profiles:
            costs = distances[
                distances.argmin(axis=1) == row.profile_id, row.profile_id
            ]
            assert (row.later_flows, row.later_cost) == (
                len(costs),
                pytest.approx(costs.sum()),
            )
            assert (row.label_train_flows, row.label_later_flows) == (
                len(training.of(label)),
                len(distances),
            )

    stored_rows = (
        Store.at(spark, str(tmp_path), "later_flows").latest().read("flows").collect()
    )
    assert len(stored_rows) == is_holdout.sum()
    assert all(
        (row.distance is not None) == (row.label in training.main_labels())
        for row in set(stored_rows[::20])
    )


def test_every_attack_line_gets_a_specific_label(spark, data_dir, awkward):
    """One file in the ``awkward`` dataset has only a label column, leaving no shared features to classify attacks."""
    rows = transfer.relabel_captures(spark, data_dir).collect()
    lines = run_sql(
        f"SELECT file_id, line_no FROM ({ingestion_sql.READ_FLOWS_CSV}) WHERE label = 'ATTACK'",
        data_dir,
    )
    assert_same_rows([row[:2] for row in rows], collect_rows(lines))
    predicted_labels = {row.specific_label for row in rows}
    assert (
        len(predicted_labels) == 1 if data_dir == awkward else len(predicted_labels) > 3
    )
    assert predicted_labels <= set(brute.flows_in(data_dir).labels)
    assert all(
        label.strip() and "benign" not in label.lower() for label in predicted_labels
    )


@pytest.mark.parametrize(
    "specific, expected",
    [
        ({"Scan": 22.0, "Flood": 80.0}, ["Scan", "Flood", "Scan"]),
        ({"Scan": 22.0}, ["Scan"] * 3),
        ({}, [None] * 3),
    ],
)
def test_relabelling_uses_only_specific_attacks_and_shared_features(
    spark, tmp_path, specific, expected
):
    examples = [
        *specific.items(),
        *[(label, 80.0) for label in ("ATTACK", "benign-x", " ", None)] * 9,
    ] * 5
    flows = [
        {"flow_id": i, "label": label, "port": port, "size": -port}
        for i, (label, port) in enumerate(examples)
    ]
    headers = ["Port,Size,Label", " label,PORT", "unusable"]
    lines = [
        (0, 2, "22,-80,ATTACK"),
        (0, 3, "80,1,attack"),
        (1, 2, "ATTACK,8e1,surplus"),
        (1, 3, "ATTACK,Infinity"),
    ]
    tables = {
        "flows": flows,
        "capture_files": [
            {"file_id": i, "file_name": "", "header_line": text}
            for i, text in enumerate(headers)
        ],
        "capture_lines": [
            dict(zip(("file_id", "line_no", "line_text"), line)) for line in lines
        ],
    }
    save(tmp_path, {name: pa.Table.from_pylist(rows) for name, rows in tables.items()})

    relabelled_df = transfer.relabel_captures(spark, str(tmp_path), str(tmp_path))
    assert sorted(collect_rows(relabelled_df)) == list(
        zip([0, 1, 1], [2, 2, 3], expected)
    )
    version = Store.at(spark, str(tmp_path), "relabelled_captures").latest()
    assert collect_rows(version.read("features")) == [("port",)]
    assert version.read("flows").columns == [
        "file_id",
        "line_no",
        "label",
        "port",
        "specific_label",
    ]
