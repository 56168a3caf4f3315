"""Test the matrix factorisation recommender against a reference optimiser and MLlib ALS."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from flowprofile.operators import priors, ratings, recommender
from flowprofile.plans import mitigation
from flowprofile.plans.inputs import load_rating_history
from flowprofile.plans.inputs_sql import VALID_RATINGS_CTE
from flowprofile.plans.mitigation_sql import EFFECTIVENESS_PRIORS
from flowprofile.runtime import create_local_df
from flowprofile.sources.store import Store
from tests import brute
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import load

ATTACK_FILTER = "profile_key NOT ILIKE '%benign%'"


@pytest.fixture(params=["summed by the caller", "summed by a shuffle"])
def either_sum(request):
    if request.param == "summed by a shuffle":
        request.getfixturevalue("as_if_large")


def mean_ratings(data_dir, condition=ATTACK_FILTER):
    query = f"""WITH {VALID_RATINGS_CTE}
        SELECT profile_key, action, avg(effectiveness) FROM valid WHERE {condition} GROUP BY ALL"""
    return {
        (key, action): mean
        for key, action, mean in collect_rows(run_sql(query, data_dir))
    }


def score_errors(rows, column, observed):
    profile_factors, action_factors = brute.fit_reference_factors(observed)
    return np.array(
        [
            row[column] - profile_factors[row.profile_key] @ action_factors[row.action]
            for row in rows
        ]
    )


def assert_three_ranked_actions_each(rows, keys):
    assert sorted((row.profile_key, row.rank) for row in rows) == sorted(
        (key, n) for key in keys for n in (1, 2, 3)
    )
    assert len({(row.profile_key, row.action) for row in rows}) == len(rows)
    scores = {(row.profile_key, row.rank): row.score for row in rows}
    assert all(scores[key, 1] >= scores[key, 2] >= scores[key, 3] >= 0 for key in keys)


@pytest.mark.usefixtures("either_sum")
def test_factors_converge_to_reference_loss(spark, data_dir):
    observed = mean_ratings(data_dir)
    rows = mitigation.fit_recommender(spark, data_dir).collect()
    factors = [
        {row.name: row.factors for row in rows if row.side == side}
        for side in ("profile", "action")
    ]
    reference_loss = brute.factor_loss(observed, *brute.fit_reference_factors(observed))
    assert brute.factor_loss(observed, *factors) <= 1.02 * reference_loss
    for row in rows:
        assert len(row.factors) == 5 and min(row.factors) >= 0
        assert (
            row.rated_pairs
            == sum(pair[row.side == "action"] == row.name for pair in observed)
            > 0
        )


def test_fit_on_thousands_of_profiles_converges_or_warns(spark, monkeypatch, caplog):
    rng = np.random.default_rng(0)
    actions = list("abcdefg")
    matrix = (rng.random((2500, 3)) ** 3 @ rng.random((3, 7))).clip(0, 1)
    observed = {
        (f"k{i}", actions[j]): float(matrix[i, j])
        for i, j in np.argwhere(rng.random(matrix.shape) < 0.6)
    }
    rows = [(*pair, rating) for pair, rating in observed.items()]
    history_df = create_local_df(
        spark, rows, "profile_key string, action string, effectiveness double"
    )
    factor_rows = recommender.fit_recommender(history_df, actions).factors().collect()
    factors = [
        {row.name: row.factors for row in factor_rows if row.side == side}
        for side in ("profile", "action")
    ]
    reference_loss = brute.factor_loss(observed, *brute.fit_reference_factors(observed))
    assert brute.factor_loss(observed, *factors) <= 1.005 * reference_loss
    assert "not converged" not in caplog.text

    monkeypatch.setattr(recommender, "MAX_PASSES", 1)
    recommender.fit_recommender(history_df, actions)
    assert "not converged" in caplog.text


def test_loss_is_no_worse_than_mllib_als(spark, small):
    observed = mean_ratings(small)
    keys, actions = (sorted(set(names)) for names in zip(*observed))
    indexed_ratings = [
        (keys.index(key), actions.index(action), rating)
        for (key, action), rating in observed.items()
    ]
    als = ALS(
        rank=5,
        regParam=0.1,
        nonnegative=True,
        seed=42,
        numUserBlocks=2,
        numItemBlocks=2,
    )
    model = als.fit(
        create_local_df(spark, indexed_ratings, "user int, item int, rating double")
    )
    names_and_factors = ((keys, model.userFactors), (actions, model.itemFactors))
    mllib_factors = [
        {names[i]: factors for i, factors in df.collect()}
        for names, df in names_and_factors
    ]
    rows = mitigation.fit_recommender(spark, small).collect()
    actual_factors = [
        {row.name: row.factors for row in rows if row.side == side}
        for side in ("profile", "action")
    ]
    assert brute.factor_loss(observed, *actual_factors) <= brute.factor_loss(
        observed, *mllib_factors
    )


@pytest.mark.usefixtures("either_sum")
def test_recommendations_from_history(spark, data_dir):
    observed = mean_ratings(data_dir)
    rows = mitigation.recommend_from_history(spark, data_dir).collect()
    assert_three_ranked_actions_each(rows, {key for key, _ in observed})
    assert all(
        row.observed == pytest.approx(observed.get((row.profile_key, row.action)))
        for row in rows
    )
    assert np.sqrt(np.mean(score_errors(rows, "score", observed) ** 2)) <= 0.05


def test_recommendations_from_priors(spark, data_dir):
    query = f"""SELECT profile_key, action, prior FROM ({EFFECTIVENESS_PRIORS})
        WHERE profile_key IN (SELECT label || '_P' || profile_id FROM signatures)"""
    prior_by_pair = {
        (key, action): prior
        for key, action, prior in collect_rows(run_sql(query, data_dir))
    }
    rows = mitigation.recommend_mitigations(spark, data_dir).collect()
    assert_three_ranked_actions_each(rows, {key for key, _ in prior_by_pair})
    assert all(row.prior == prior_by_pair[row.profile_key, row.action] for row in rows)
    assert np.abs(score_errors(rows, "score", prior_by_pair)).max() <= 0.03


def test_backtest_predicts_last_week_from_earlier_ratings(spark, data_dir):
    history = run_sql(
        f"WITH {VALID_RATINGS_CTE} FROM valid WHERE {ATTACK_FILTER} AND rated_at IS NOT NULL",
        data_dir,
    ).to_pylist()
    cutoff = max(rating["rated_at"] for rating in history) - timedelta(days=7)
    training = mean_ratings(data_dir, f"{ATTACK_FILTER} AND rated_at <= '{cutoff}'")
    keys, actions = map(set, zip(*training))
    holdout = [
        r
        for r in history
        if r["rated_at"] > cutoff
        and r["profile_key"] in keys
        and r["action"] in actions
    ]

    rows = mitigation.recommender_backtest(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], [tuple(rating.values())[:4] for rating in holdout]
    )
    assert np.sqrt(np.mean(score_errors(rows, "predicted", training) ** 2)) <= 0.05

    prior_by_pair = {
        row[:2]: row[-1]
        for row in collect_rows(run_sql(EFFECTIVENESS_PRIORS, data_dir))
    }
    action_means = {
        name: np.mean([r for (_, action), r in training.items() if action == name])
        for name in actions
    }
    predictions = {
        "factor_model": [row.predicted for row in rows],
        "rule_prior": [prior_by_pair[row[1:3]] for row in rows],
        "action_mean": [action_means[row.action] for row in rows],
        "pair_mean": [training.get(row[1:3], action_means[row.action]) for row in rows],
    }
    errors = {
        method: np.array(values) - [row.effectiveness for row in rows]
        for method, values in predictions.items()
    }
    expected = [
        (method, len(e), float(np.sqrt(np.mean(e**2))), float(e.mean()))
        for method, e in errors.items()
    ]
    assert_same_rows(
        collect_rows(mitigation.recommender_baselines(spark, data_dir)), expected
    )


def test_only_rated_actions_are_recommended(spark):
    rows = [
        ("a_P0", "one", 0.9),
        ("b_P0", "one", 0.8),
        ("b_P0", "two", 0.2),
        ("c_P0", "two", 0.0),
    ]
    history_df = create_local_df(
        spark, rows, "profile_key string, action string, effectiveness double"
    )
    top_df = (
        recommender.fit_recommender(history_df, ["never", "one", "two"])
        .top_actions()
        .where("profile_key = 'a_P0'")
    )
    assert sorted(collect_rows(top_df.select("rank", "action", "observed"))) == [
        (1, "one", 0.9),
        (2, "two", None),
    ]


def test_botnet_prior_applies_to_all_actions_unless_rules_are_overridden(spark):
    keys_df = create_local_df(
        spark, [("Botnet_P0",), ("benign Botnet_P0",), (None,)], "profile_key string"
    )
    actions = ["Isolate-Host", "Block-Port-80"]
    assert [
        row.rule_no for row in priors.effectiveness_priors(keys_df, actions).collect()
    ] == [2, 2]
    custom_rules = [
        priors.PriorRule("Botnet", ("Isolate-Host",), 0.7, 0.9),
        priors.PriorRule("", (), 0.0, 0.2),
    ]
    assert [
        row.prior
        for row in priors.effectiveness_priors(keys_df, actions, custom_rules).collect()
    ] == [0.8, 0.1]


def test_every_rating_is_counted_or_quarantined(spark, awkward, tmp_path):
    valid_count = (
        mitigation.load_ratings(spark, awkward, str(tmp_path))
        .agg(F.sum("rating_count"))
        .first()[0]
    )
    quarantine = (
        Store.at(spark, str(tmp_path), "rating_quarantine")
        .latest()
        .read("ratings")
        .collect()
    )
    assert valid_count + len(quarantine) == len(
        set(load(awkward, "ratings")["rating_id"].to_pylist())
    )
    reasons = {row.rating_id: row.reason for row in quarantine}
    expected = {
        900_002: "effectiveness_out_of_range",
        900_004: "no_effectiveness",
        900_013: "no_profile",
    }
    assert expected.items() <= reasons.items()


def test_source_with_missing_rating_columns_raises(spark):
    with pytest.raises(ValueError, match="profile_key.*effectiveness"):
        ratings.to_ratings(create_local_df(spark, [], "rating_id long, action string"))


def test_rating_index_encode_decode_round_trip(spark, awkward):
    history_df, _ = load_rating_history(spark, awkward)
    index = ratings.RatingIndex.fit(history_df)
    decoded_df = index.decode(index.encode(history_df))
    assert_same_rows(
        collect_rows(decoded_df.select(*history_df.columns)), collect_rows(history_df)
    )
