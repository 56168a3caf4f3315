"""End-to-end analysis of a labelled flow table, from cleaning to writing the report.

1. In demo mode, take a 5% sample stratified by label.
2. Filter, impute and scale the features.
3. Rank the features with a decision tree and select the main attack labels, unless they are provided.
4. Cluster each label on all features; fingerprint its profiles on the top features.
5. Project each label's flows onto its first two principal components.
6. Rank mitigation actions for each attack profile.
7. Score each profile's stability under noise.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowprofile.functions.sql import column, double_array, string_array
from flowprofile.functions.text import profile_key
from flowprofile.operators import reports
from flowprofile.operators.cohort import Cohort
from flowprofile.operators.columns import (
    normalize_columns,
    numeric_columns,
    require_columns,
    resolve_label,
)
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.operators.ratings import ratings_from_responses
from flowprofile.operators.recommender import (
    recommend_from_outcomes,
    recommend_from_priors,
)
from flowprofile.operators.sampling import stratified_sample
from flowprofile.operators.stability import compute_centre_stability
from flowprofile.operators.trees import TOP_FEATURES, fit_label_tree
from flowprofile.runtime import run_concurrently, create_local_df, materialize, stage
from flowprofile.sources.captures import LINE_KEY, PRESET_FEATURES, Captures
from flowprofile.sources.store import Store

MODES = ("demo", "full")

# Labels profiled by the preset analysis.
DEFAULT_LABELS = ("ATTACK", "BENIGN")

# Candidate mitigation actions used when no catalogue is provided.
DEFAULT_ACTIONS = (
    "Rate-Limit-IPs",
    "Block-Port-80",
    "Isolate-Host",
    "Analyze-Payload",
    "Reset-Connection",
    "Blacklist-IP",
    "Apply-WAF-Rule",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResult:
    """Fitted profiles and report tables from an analysis run.

    ``tables`` contains ``summary``, ``top_features``, ``scales``, ``centres``, ``fingerprints``,
    ``projection``, ``recommendations``, ``stability`` and ``skipped_labels``, plus the display tables
    ``fingerprint_table`` and ``recommendation_table``. Only ``projection`` has one row per flow.
    """

    profiles: Profiles
    top_features: tuple[str, ...]
    has_profiles: bool
    tables: Mapping[str, DataFrame]

    def write(self, store: Store) -> None:
        """Overwrite the report in ``store``. If there are no profiles, log a warning and skip the write."""
        if self.has_profiles:
            store.replace(self.tables, by_label=["projection"])
        else:
            log.warning(
                "No label could be profiled, so no report was written to %s.",
                store.path,
            )

    def overview(self) -> DataFrame:
        """Return one row per profile with its scaled centre, size, fingerprint, stability and ranked actions."""
        space = self.profiles.space
        join_keys = ["label", "profile_id"]
        ranked_actions = expr(
            "sort_array(collect_list(struct(rank, action))).action AS actions"
        )
        actions = (
            self.tables["recommendations"].groupBy("profile_key").agg(ranked_actions)
        )
        return (
            self.profiles.sized("label_flows")
            .select("*", profile_key())
            .join(self.tables["stability"], join_keys)
            .join(actions, "profile_key", "left")
            .selectExpr(
                *join_keys,
                f"{space.scaled('centre')} AS centre",
                "flow_count",
                "label_flows",
                f"{string_array(self.top_features)} AS top_features",
                f"{double_array(space.pick('mean', self.top_features))} AS means",
                "stability_pct",
                "coalesce(actions, array()) AS actions",
            )
        )


def sample_for_mode(flows: DataFrame, mode: str, key: Sequence[str] = ()) -> DataFrame:
    """Return all rows in full mode, or a 5% sample stratified by label in demo mode."""
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
    return stratified_sample(flows, key) if mode == "demo" else flows


def prepare_flows(flows: DataFrame, mode: str, key: Sequence[str] = ()) -> DataFrame:
    """Prepare flows for ``analyze``: normalize column names, resolve the label and sample according to ``mode``.

    The demo sample is staged so that downstream scans read only 5% of the data.
    """
    sampled = sample_for_mode(
        _select_required_columns(resolve_label(normalize_columns(flows)), key), mode
    )
    return stage(sampled, "demo-sample") if mode == "demo" else sampled


def prepare_captures(captures: Captures, mode: str) -> DataFrame:
    """Prepare CSV captures for ``analyze``: sample according to ``mode``, infer types and stage to avoid reparsing."""
    sampled = captures.with_lines(sample_for_mode(captures.lines, mode, LINE_KEY))
    return stage(sampled.inferred_flows(("int", "double")), "captured-flows")


def analyze(
    flows: DataFrame,
    mode: str = "full",
    actions: Sequence[str] = DEFAULT_ACTIONS,
    key: Sequence[str] = (),
    features: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
    responses: DataFrame | None = None,
) -> AnalysisResult:
    """Analyse flows from ``prepare_flows`` or ``prepare_captures``; ``mode`` is only recorded in the summary.

    ``key`` lists the columns that identify a flow; they are excluded from the features and kept in the projection.
    ``features`` overrides the decision tree's top ten features for fingerprinting, and ``labels`` overrides
    the main attack labels for profiling. If ``responses`` is provided, recommendations are learned from it.
    """
    spark = flows.sparkSession
    cohort = Cohort.of(flows, key, labels, staged=True)
    space = cohort.space
    label_selection = cohort.labels
    for label, flow_count in label_selection.skipped.items():
        log.warning(
            "The label %r is skipped: %d flow(s) are too few to profile.",
            label,
            flow_count,
        )

    def rank_features() -> list[tuple[str, float | None]]:
        if features is not None:
            return [(name, None) for name in features]
        return fit_label_tree(flows, space.names, key).importances()[:TOP_FEATURES]

    def recommend(profiles: Profiles) -> DataFrame:
        profile_keys = profiles.table.select(profile_key())
        if responses is None:
            return recommend_from_priors(profile_keys, actions)
        return recommend_from_outcomes(
            profile_keys,
            ratings_from_responses(responses, flows, profiles, actions),
            actions,
        )

    def fit_and_score_profiles() -> list:
        profiles = cohort.fit_profiles()
        return [profiles] + run_concurrently(
            spark,
            lambda: materialize(recommend(profiles)),
            lambda: materialize(
                reports.build_stability_table(compute_centre_stability(profiles))
            ),
        )

    ranking, (profiles, recommendations, stability), pca_model = run_concurrently(
        spark, rank_features, fit_and_score_profiles, cohort.fit_projection
    )
    top_features = tuple(name for name, _ in ranking)
    projected = pca_model.project(profiles.assign(cohort.points))
    fingerprints = reports.unpivot_fingerprints(profiles.table, space, top_features)
    attack_keys = exclude_benign(profiles.table).select(profile_key())
    tables = {
        "projection": projected.select(
            *map(column, key), "label", "profile_id", "pc1", "pc2"
        ),
        "summary": create_local_df(
            spark,
            [
                (
                    mode.capitalize(),
                    label_selection.records,
                    reports.format_key_features(top_features),
                )
            ],
            "mode string, records_processed bigint, key_features string",
        ),
        "top_features": create_local_df(
            spark,
            [(rank, *entry) for rank, entry in enumerate(ranking, 1)],
            "rank int, feature string, importance double",
        ),
        **profiles.to_tables(),
        "fingerprints": fingerprints,
        "fingerprint_table": reports.build_fingerprint_table(
            fingerprints.where("mean IS NOT NULL")
        ),
        "recommendations": recommendations,
        "recommendation_table": reports.build_recommendation_table(
            recommendations, attack_keys
        ),
        "stability": stability,
        "skipped_labels": create_local_df(
            spark, label_selection.skipped.items(), "label string, flow_count bigint"
        ),
    }
    return AnalysisResult(
        profiles, top_features, bool(label_selection.profiled), tables
    )


def analyze_parquet(
    spark: SparkSession,
    path: str,
    mode: str = "full",
    output_dir: str | None = None,
    actions: Sequence[str] = DEFAULT_ACTIONS,
    key: Sequence[str] = (),
    **choices,
) -> AnalysisResult:
    """Analyse a Parquet flow table and write the report to ``<output_dir>/report``.

    ``choices`` is forwarded to ``analyze``, which selects ``features`` and ``labels`` automatically if omitted.
    """
    analysis = analyze(
        prepare_flows(spark.read.parquet(path), mode, key),
        mode,
        actions,
        key,
        **choices,
    )
    analysis.write(Store.at(spark, output_dir, "report"))
    return analysis


def analyze_captures(
    captures: Captures,
    mode: str = "full",
    output_dir: str | None = None,
    actions: Sequence[str] = DEFAULT_ACTIONS,
    features: Sequence[str] | None = PRESET_FEATURES,
    labels: Sequence[str] | None = DEFAULT_LABELS,
) -> AnalysisResult:
    """Analyse CSV captures, by default with the preset features and labels, and write the report.

    Rejected files are listed with their rejection reasons in ``<output_dir>/refused_files``.
    """
    spark = captures.files.sparkSession
    flows, _ = run_concurrently(
        spark,
        lambda: prepare_captures(captures, mode),
        lambda: _report_rejected_files(
            captures, Store.at(spark, output_dir, "refused_files")
        ),
    )
    analysis = analyze(flows, mode, actions, LINE_KEY, features, labels)
    analysis.write(Store.at(spark, output_dir, "report"))
    return analysis


def _select_required_columns(flows: DataFrame, key: Sequence[str]) -> DataFrame:
    require_columns(flows, key, "flow")
    return flows.select(
        *map(column, [*key, "label", *numeric_columns(flows, exclude=key)])
    )


def _report_rejected_files(captures: Captures, store: Store) -> None:
    version = store.replace({"files": captures.refused_files()})
    for status, file_count in sorted(
        version.read("files").groupBy("status").count().collect()
    ):
        log.warning(
            "Refused %d capture file(s) as %s; they are listed in %s/files.",
            file_count,
            status,
            version.path,
        )
