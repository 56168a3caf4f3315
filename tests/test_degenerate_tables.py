"""Test that training and estimation jobs handle empty tables and tables with only constant columns."""

from __future__ import annotations

import pytest

from flowprofile.plans import (
    analyses,
    clustering,
    mitigation,
    preparation,
    ranking,
    scoring,
    streams,
    transfer,
    validation,
)
from tests.tables import TABLES, load, save

# Expected output row counts per job: (empty tables, tables of four identical flows and ratings).
ROW_COUNTS = {
    analyses.auto_analysis_full: (0, 1),
    analyses.preset_analysis_full: (0, 0),
    analyses.outcome_driven_analysis: (0, 3),
    analyses.analysis_report: (0, 4),
    analyses.run_summary: (2, 2),
    clustering.fit_profiles: (0, 1),
    clustering.fit_all_labels_resumable: (0, 1),
    clustering.refine_signatures: (0, 35),
    clustering.sensor_profiles: (0, 1),
    clustering.vector_profiles: (0, 0),
    clustering.principal_components: (0, 0),
    clustering.project_profiles: (0, 4),
    clustering.projection_density: (0, 1),
    mitigation.fit_recommender: (0, 2),
    mitigation.recommend_from_history: (0, 1),
    mitigation.recommend_mitigations: (0, 81),
    mitigation.recommender_backtest: (0, 0),
    preparation.clean_flows: (0, 4),
    preparation.feature_correlation: (0, 0),
    preparation.feature_quantiles_approx: (0, 26),
    ranking.attack_feature_importance: (0, 26),
    ranking.best_single_splits: (26, 26),
    ranking.label_tree_confusion: (0, 1),
    ranking.label_tree_rules: (1, 1),
    scoring.profile_reach_approx: (0, 1),
    streams.stream_profile_learning: (0, 35),
    transfer.relabel_captures: (0, 0),
    transfer.score_with_saved_model: (0, 0),
    validation.choose_profile_count: (0, 0),
    validation.flow_noise_stability: (0, 1),
    validation.label_granularity_study: (0, 2),
    validation.profile_silhouette: (0, 1),
    validation.profile_stability: (0, 35),
    validation.refit_agreement: (0, 1),
}


@pytest.fixture(scope="module")
def identical(tiny, tmp_path_factory):
    """Write a dataset of identical flows and ratings. Their columns are all constant, so none qualifies as a feature."""
    tables = {
        name: load(tiny, name).slice(
            0, None if name in ("signatures", "mitigations") else 0
        )
        for name in TABLES
    }
    flows = load(tiny, "flows")
    ratings = load(tiny, "ratings")
    tables["flows"] = flows.take([flows["label"].to_pylist().index("DDoS")] * 4)
    rating = {
        "rating_id": 1,
        "profile_key": "DDoS_P0",
        "action": "Isolate-Host",
        "effectiveness": 0.0,
    }
    tables["ratings"] = ratings.from_pylist([rating] * 4, ratings.schema)
    return save(tmp_path_factory.mktemp("identical"), tables)


@pytest.mark.parametrize("tables", ["empty", "identical"])
@pytest.mark.parametrize("job", ROW_COUNTS)
def test_empty_and_featureless_tables(finished_jobs, result, job, tables):
    assert result.num_rows == ROW_COUNTS[job][tables == "identical"]
    assert all(
        result.schema == future.result().schema
        for (finished_job, _), future in finished_jobs.items()
        if finished_job is job
    )
