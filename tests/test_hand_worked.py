"""Test jobs on a small synthetic dataset against hand-calculated results.

``flow_duration`` is the only feature that varies, so each distance is the difference in duration divided by its
sample standard deviation, ``SD``.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from flowprofile.operators import priors
from flowprofile.operators.statistics import find_missing_rate_outliers
from flowprofile.plans import mitigation, scoring
from flowprofile.runtime import create_local_df
from flowprofile.sources.tables import SIGNATURE_FEATURES
from tests.compare import assert_same_rows, collect_rows
from tests.tables import load, save

NOON = datetime(2025, 3, 3, 12)
DAY, NEXT_DAY = date(2025, 3, 3), date(2025, 3, 4)

# Flow ID -> (label, duration, target, start time in minutes after noon).
FLOWS = {
    1: ("Flood", 10, "web", -60),
    2: ("Flood", 12, "web", -1),
    3: ("Flood", 14, "web", 0),
    4: ("Flood", 30, "web", 1440),
    5: ("Flood", 10, "mail", 1440),
    6: ("Scan", 30, "mail", None),
    7: ("Benign", 36, "web", 0),
    8: (None, 26, "web", 0),
    9: ("Flood", 12, "web", 60),
}
SD = math.sqrt(856 / 8)
SIGNATURES = [
    ("Flood", 0, 10.0),
    ("Flood", 1, 29.0),
    ("Scan", 0, 50.0),
    ("Benign", 0, 36.0),
]
RATINGS = [
    (1, "Isolate-Host", 0.2),
    (2, "Isolate-Host", 1),
    *[(3, "Blacklist-IP", 0.9)] * 3,
    (4, "Blacklist-IP", 0.1),
]

EXPECTED = {
    scoring.profile_contrast: [
        ("Flood", 0, 1, "flow_duration", 11.6, 36.0, -24.4 / SD),
        ("Flood", 1, 1, "flow_duration", 30.0, 36.0, -6 / SD),
        ("Scan", 0, 1, "flow_duration", 30.0, 36.0, -6 / SD),
    ],
    scoring.daily_profile_drift: [
        ("Benign", 0, DAY, 1, 1.0, None, 0.0),
        ("Flood", 0, DAY, 4, 1.0, None, 2 / SD),
        ("Flood", 0, NEXT_DAY, 1, 0.5, 1.0, 0.0),
        ("Flood", 1, NEXT_DAY, 1, 0.5, 0.0, 1 / SD),
    ],
    scoring.similar_profiles: [
        ("Flood", 0, 1, "Scan", 0, 18.4 / SD),
        ("Flood", 1, 1, "Scan", 0, 0.0),
        ("Scan", 0, 1, "Flood", 1, 0.0),
        ("Scan", 0, 2, "Flood", 0, 18.4 / SD),
    ],
    scoring.triage_unknown_flows: [(8, None, "Flood", 1, 3 / SD, "Benign", 10 / SD)],
    scoring.suspect_labels: [(6, "Scan", 0, 20 / SD, "Flood", 1, 1 / SD)],
    mitigation.target_action_plan: [
        ("web", 5, "Flood_P0", 4, "Isolate-Host", 0.6),
        ("mail", 2, "Flood_P0", 1, "Isolate-Host", 0.6),
    ],
    mitigation.mitigation_impact: [
        ("Flood_P0", "Isolate-Host", 2, 3, 1, 1),
        ("Scan_P0", "Isolate-Host", 1, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def by_hand(tiny, tmp_path_factory) -> str:
    rows_by_table = {
        "flows": [
            {"flow_id": i, "label": label, "flow_duration": duration, "dst_ip": target}
            | (
                {}
                if minutes is None
                else {"started_at": NOON + timedelta(minutes=minutes)}
            )
            for i, (label, duration, target, minutes) in FLOWS.items()
        ],
        "signatures": [
            dict.fromkeys(SIGNATURE_FEATURES, 0.0)
            | {"label": label, "profile_id": i, "flow_duration": duration}
            for label, i, duration in SIGNATURES
        ],
        "ratings": [
            {
                "rating_id": i,
                "profile_key": "Flood_P0",
                "action": action,
                "effectiveness": effectiveness,
            }
            for i, action, effectiveness in RATINGS
        ],
        "responses": [
            {
                "response_id": i,
                "flow_id": i,
                "action": "Isolate-Host",
                "applied_at": NOON,
            }
            for i in (2, 2, 3, 6, 7)
        ],
        "mitigations": [{"action": "Isolate-Host"}, {"action": "Blacklist-IP"}],
    }
    tables = {
        name: pa.Table.from_pylist(rows, load(tiny, name).schema)
        for name, rows in rows_by_table.items()
    }
    return save(tmp_path_factory.mktemp("by-hand"), tables)


@pytest.mark.parametrize("tables", ["by_hand"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_result(result, job):
    assert_same_rows(collect_rows(result), EXPECTED[job])


def test_missing_rate_outliers_are_relative_to_other_sensors(spark):
    rows = [
        (1, None, None),
        (1, float("nan"), None),
        (2, 1.0, None),
        (2, 2.0, None),
        (3, 3.0, None),
        (3, None, None),
    ]
    df = create_local_df(
        spark, rows, "sensor_id long, idle double, never_filled double"
    )
    assert collect_rows(
        find_missing_rate_outliers(df, ["idle", "never_filled"], "sensor_id")
    ) == [(1, "idle", 2, 1.0, 0.25)]


def test_variable_syntax_in_action_names_is_not_substituted(spark):
    keys_df = create_local_df(spark, [("Worm_P0",)], "profile_key string")
    actions = ["Run-${env:HOME}", "$5 \\$ 'each'"]
    assert [
        row.action for row in priors.effectiveness_priors(keys_df, actions).collect()
    ] == actions
