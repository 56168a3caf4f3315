"""Test that samples and approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from flowprofile.operators import sampling
from flowprofile.plans import preparation, scoring, selection
from flowprofile.plans.inputs_sql import ASSIGNMENTS_CTE, NUMBERED_FLOWS_CTE
from flowprofile.sources.store import Store
from flowprofile.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, collect_rows, run_sql


def matches_sample_fraction(
    sample_size: int, population_size: int, fraction: float
) -> bool:
    return (
        abs(sample_size - fraction * population_size)
        <= 5 * math.sqrt(fraction * population_size) + 3
    )


def assert_stratified_sample(rows, flows, fraction):
    """Assert that about ``fraction`` of each label's distinct flows are sampled, along with all their duplicates."""
    sample_counts = Counter(row.flow_id for row in rows)
    source_counts = Counter(flows.ids)
    assert all(n == source_counts[flow_id] for flow_id, n in sample_counts.items())
    assert matches_sample_fraction(len(sample_counts), len(source_counts), fraction)
    for label in set(flows.labels):
        ids = set(flows.ids[flows.labels == label])
        assert matches_sample_fraction(
            len(ids & set(sample_counts)), len(ids), fraction
        )


def test_demo_and_training_samples_are_stratified_and_independent(
    spark, data_dir, tmp_path
):
    flows = brute.flows_in(data_dir)
    demo = selection.stratified_sample(spark, data_dir, str(tmp_path)).collect()
    training = selection.sample_rows(spark, data_dir).collect()
    assert_stratified_sample(demo, flows, 0.05)
    assert_stratified_sample(training, flows, 0.1)
    assert_stratified_sample(
        [row for row in training if row.in_demo_sample], flows, 0.005
    )
    demo_ids = {row.flow_id for row in demo}
    assert all(row.in_demo_sample == (row.flow_id in demo_ids) for row in training)
    strata_df = Store.at(spark, str(tmp_path), "sample").latest().read("strata")
    assert dict(strata_df.collect()) == dict.fromkeys(flows.labels, 0.05)


def test_keyed_sample_depends_on_seed_not_partitioning(spark, small):
    flows_df = read_table(spark, small, "flows").select("flow_id", "label")
    sampled_rows = collect_rows(sampling.stratified_sample(flows_df, ["flow_id"]))
    assert_same_rows(
        collect_rows(sampling.stratified_sample(flows_df.repartition(7), ["flow_id"])),
        sampled_rows,
    )
    assert set(
        collect_rows(sampling.stratified_sample(flows_df, ["flow_id"], seed=7))
    ) != set(sampled_rows)


def test_chained_unkeyed_samples_are_independent(spark):
    flows_df = spark.range(200_000).selectExpr("'a' AS label")
    assert matches_sample_fraction(
        sampling.sample_rows(sampling.stratified_sample(flows_df)).count(),
        200_000,
        0.005,
    )


def test_sample_fraction_can_be_overridden_per_label(spark):
    flows_df = spark.range(3000).selectExpr(
        "id", "elt(id % 3 + 1, 'rare', 'common', NULL) AS label"
    )
    sample_df = sampling.stratified_sample(
        flows_df, ["id"], overrides={"rare": 1, None: 0}
    )
    counts = dict(sample_df.groupBy("label").count().collect())
    assert (
        counts["rare"] == 1000
        and None not in counts
        and matches_sample_fraction(counts["common"], 1000, 0.05)
    )


def test_demo_sampling_error_is_consistent_with_standard_error(spark, data_dir):
    flows = brute.flows_in(data_dir)
    rows = selection.demo_fingerprint_error(spark, data_dir).collect()
    assert (
        len(rows)
        == 3 * len({(row.label, row.sample_flows) for row in rows})
        == 3 * len(set(flows.labels) - {None})
    )
    for row in rows:
        values = flows.filled([row.feature])[flows.labels == row.label]
        assert (row.flow_count, row.full_mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert row.standard_error == pytest.approx(
            values.std() / math.sqrt(0.05 * len(values)), rel=1e-12, abs=1e-9
        )
        assert matches_sample_fraction(row.sample_flows, len(values), 0.05)
        assert (row.sample_mean is None) == (row.sample_flows == 0)
    in_bounds = [
        abs(row.sample_mean - row.full_mean) <= 4 * row.standard_error
        for row in rows
        if row.flow_count >= 1000
    ]
    assert sum(in_bounds) >= 0.75 * len(in_bounds)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    flows = brute.flows_in(data_dir)
    columns = dict(zip(flows.candidates, flows.filled(flows.candidates).T))
    rows = preparation.feature_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == len(columns) * len(set(flows.labels) - {None})
    for row in rows:
        values = columns[row.feature][flows.labels == row.label]
        assert row.flow_count == len(values) and row.p05 <= row.p50 <= row.p95
        for q, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert (values < estimate).sum() <= (q + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.01) * len(values) - 1


def test_profile_reach_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}
        SELECT a.label, profile_id, count(*), count(DISTINCT n.src_ip), count(DISTINCT n.dst_ip),
               count(DISTINCT n.destination_port)
        FROM assigned a JOIN numbered n USING (row_id) GROUP BY ALL"""
    exact_rows = sorted(collect_rows(run_sql(query, data_dir)))
    for approx, exact in zip(
        sorted(collect_rows(scoring.profile_reach_approx(spark, data_dir))),
        exact_rows,
        strict=True,
    ):
        assert approx[:3] == exact[:3]
        assert all(abs(a - b) <= 0.05 * b + 2 for a, b in zip(approx[3:], exact[3:]))
