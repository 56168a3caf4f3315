"""Test job scalability: scan pruning, data skew handling and use of shared storage."""

from __future__ import annotations

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from flowprofile import runtime
from flowprofile.operators import relational
from flowprofile.operators.relational import LookupTable
from flowprofile.plans import (
    clustering,
    mitigation,
    preparation,
    scoring,
    selection,
    validation,
)
from tests.compare import assert_same_rows, collect_rows


def get_query_plan(df, mode="simple"):
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    return plan.split("== Initial Plan ==")[0] if mode == "simple" else plan


@pytest.mark.parametrize(
    "job",
    [
        clustering.project_profiles,
        clustering.vector_profiles,
        preparation.column_spread,
        scoring.suspect_labels,
        validation.flow_noise_stability,
        validation.profile_silhouette,
    ],
)
def test_wide_expressions_stay_below_jit_method_size_limit(spark, tiny, job):
    sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(-?[0-9]+)", get_query_plan(job(spark, tiny), "codegen")
        )
    ]
    assert 0 < min(sizes) and max(sizes) < 8000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    preset_plan = get_query_plan(
        selection.select_preset_flows(spark, tiny), "formatted"
    )
    assert (
        "In(label, [ATTACK,BENIGN])" in preset_plan
        and "payload_hint" not in preset_plan
    )
    priors_plan = get_query_plan(
        mitigation.priors_against_ratings(spark, tiny), "formatted"
    )
    assert "LessThanOrEqual(effectiveness,1.0)" in priors_plan


def test_exemplars_apply_window_group_limit_before_first_shuffle(spark, tiny):
    pre_shuffle_plan = get_query_plan(scoring.profile_exemplars(spark, tiny)).rsplit(
        " Exchange ", 1
    )[1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_distributes_skewed_keys_across_partitions(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 6000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = LookupTable.of(lookup_df, "key").join(skewed_df, how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1000
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("id", "IF(id % 10 = 0, 'few', NULL) AS side")
    totals_df = relational.add_running_totals(
        df, ["side"], [desc("id")], {"total": col("id")}, largest_group=900
    )
    expected = []
    for side in ("few", None):
        ids = [i for i in reversed(range(1000)) if (i % 10 == 0) == (side == "few")]
        expected += [(i, side, total) for i, total in zip(ids, accumulate(ids))]
    assert_same_rows(collect_rows(totals_df), expected)


def make_fake_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_cluster_requires_shared_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared/checkpoints")
    assert runtime.new_work_dir(session, "sample").startswith(
        "hdfs:///shared/checkpoints/"
    )
    assert recorded_dirs == ["hdfs:///shared/checkpoints"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session("yarn")[0])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "actions")) == 5
    with pytest.raises(ValueError, match="at most 5 actions"):
        runtime.collect_bounded(spark.range(6), 5, "actions")


@pytest.mark.parametrize(
    "job", [validation.profile_stability, validation.stability_noise_sweep]
)
def test_noise_trials_are_repartitioned_and_avoid_python_udfs(spark, tiny, job):
    plan = get_query_plan(job(spark, tiny))
    assert "REPARTITION_BY_NUM" in plan and not re.search("Python|Arrow", plan)
