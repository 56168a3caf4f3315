"""Non-negative factorisation of the profile-action rating matrix using alternating least squares (ALS).

The loss matches MLlib's ALS (Zhou et al., 2008): the squared error plus ``penalty`` times the squared
L2 norms of both factor vectors, summed over the rated pairs. MLlib processes all ratings of an item in
one task, which scales poorly when a handful of actions each hold a large share of the ratings. This
implementation stores one row of ratings per profile. Each iteration solves the profile factors within
their partition and aggregates the actions' normal equations, so each task emits only a few hundred values.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from flowprofile.functions.arrow import to_matrix, to_vectors
from flowprofile.functions.draws import SEED
from flowprofile.functions.sql import (
    double_array,
    string_array,
    text_literal,
    typed_array,
)
from flowprofile.operators.priors import (
    PRIOR_RULES,
    PriorRule,
    effectiveness_priors,
    with_prior,
)
from flowprofile.operators.ratings import TOP_ACTIONS, average_ratings_by_pair
from flowprofile.operators.relational import LookupTable
from flowprofile.runtime import create_local_df, materialize

RANK = 5
PENALTY = 0.1
BACKTEST_DAYS = 7

# ALS has converged when an iteration's relative loss reduction falls below this tolerance.
LOSS_TOLERANCE = 1e-5
MAX_PASSES = 100
# Collect partial sums directly for up to this many partitions. Above that, aggregate them with a shuffle first.
DIRECT_TASKS = 64

# Fraction of the latest factor update that is extrapolated into the next iteration.
_MOMENTUM = 0.5
_SOLVER_SWEEPS = 40

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recommender:
    """A fitted ALS model. ``profiles`` holds each profile's ``factors`` and per-action ``ratings`` and ``scores``."""

    actions: tuple[str, ...]
    action_factors: np.ndarray
    action_pairs: np.ndarray
    profiles: DataFrame

    def factors(self) -> DataFrame:
        """Return the latent factors and rated pair count of every rated profile and action."""
        action_rows = zip(self.actions, self.action_factors, self.action_pairs)
        actions_df = create_local_df(
            self.profiles.sparkSession,
            [("action", *row) for row in action_rows if row[2]],
            "side string, name string, factors array<double>, rated_pairs bigint",
        )
        profiles_df = self.profiles.selectExpr(
            "'profile'", "profile_key", "factors", "size(array_compact(ratings))"
        )
        return actions_df.union(profiles_df)

    def top_actions(self, n: int = TOP_ACTIONS) -> DataFrame:
        """Return each profile's top ``n`` actions by score, tried or not, with the ``observed`` rating if any."""
        candidate_exprs = [
            f"struct(-scores[{i}], {text_literal(action)}, ratings[{i}])"
            for action, i in self._rated_actions().items()
        ]
        array_expr = typed_array(
            candidate_exprs, "struct<cost: double, action: string, observed: double>"
        )
        ranked_df = self.profiles.selectExpr(
            "profile_key", f"posexplode(slice(sort_array({array_expr}), 1, {n}))"
        )
        return ranked_df.selectExpr(
            "profile_key",
            "pos + 1 AS rank",
            "col.action",
            "-col.cost AS score",
            "col.observed",
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` score column, dropping rows whose profile or action was not seen in training."""
        known_actions_df = pairs.where(col("action").isin(list(self._rated_actions())))
        scored_df = LookupTable.of(
            self.profiles.select("profile_key", "scores"), "profile_key"
        ).join(known_actions_df)
        index_expr = f"int(array_position({string_array(self.actions)}, action)) - 1"
        return scored_df.selectExpr(
            *pairs.columns, f"get(scores, {index_expr}) AS predicted"
        )

    def _rated_actions(self) -> dict[str, int]:
        return {
            action: i for i, action in enumerate(self.actions) if self.action_pairs[i]
        }


def fit_recommender(
    ratings: DataFrame,
    actions: Sequence[str],
    rank: int = RANK,
    penalty: float = PENALTY,
    seed: int = SEED,
) -> Recommender:
    """Fit the model to the mean ``effectiveness`` per profile-action pair. Unrated pairs are missing, not zero."""
    means_expr = double_array(
        f"avg(effectiveness) FILTER (WHERE action = {text_literal(a)})" for a in actions
    )
    known_actions_df = ratings.where(col("action").isin(list(actions)))
    profile_ratings_df = materialize(
        known_actions_df.groupBy("profile_key").agg(expr(f"{means_expr} AS ratings"))
    )

    initial_factors = np.random.default_rng(seed).uniform(
        0.1, 0.6, (len(actions), rank)
    )
    action_factors, pair_counts = _run_als(
        profile_ratings_df,
        _init_action_factors(profile_ratings_df, initial_factors, penalty),
        penalty,
    )

    def add_factors_and_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profile_factors = _solve_profile_factors(
                *_to_rating_matrices(batch, len(action_factors)),
                action_factors,
                penalty,
            )
            batch = batch.append_column("factors", to_vectors(profile_factors))
            yield batch.append_column(
                "scores", to_vectors(profile_factors @ action_factors.T)
            )

    schema = "profile_key string, ratings array<double>, factors array<double>, scores array<double>"
    return Recommender(
        tuple(actions),
        action_factors,
        pair_counts,
        profile_ratings_df.mapInArrow(add_factors_and_scores, schema),
    )


def recommend_from_priors(
    profiles: DataFrame,
    actions: Sequence[str],
    n: int = TOP_ACTIONS,
    rules: Sequence[PriorRule] = PRIOR_RULES,
) -> DataFrame:
    """Rank actions for every attack ``profile_key`` from priors when no outcomes are available (cold start)."""
    priors_df = effectiveness_priors(profiles, actions, rules).withColumnRenamed(
        "prior", "effectiveness"
    )
    return (
        fit_recommender(priors_df, actions)
        .top_actions(n)
        .withColumnRenamed("observed", "prior")
    )


def recommend_from_outcomes(
    profiles: DataFrame,
    outcomes: DataFrame,
    actions: Sequence[str],
    n: int = TOP_ACTIONS,
) -> DataFrame:
    """Rank actions for every attack ``profile_key`` using the output of ``ratings_from_responses``.

    Profiles with no responses fall back to their priors. The ``basis`` column records which source was used.
    """
    outcomes = materialize(outcomes)
    fallback_priors_df = effectiveness_priors(
        profiles.join(outcomes, "profile_key", "left_anti"), actions
    )
    key_cols = ["profile_key", "action"]
    ratings_df = outcomes.select(*key_cols, "effectiveness").union(
        fallback_priors_df.select(*key_cols, "prior")
    )
    basis_df = outcomes.selectExpr("profile_key", "'outcomes' AS basis").distinct()
    ranked_df = fit_recommender(ratings_df, actions).top_actions(n)
    return (
        ranked_df.join(outcomes, key_cols, "left")
        .join(basis_df, "profile_key", "left")
        .selectExpr(
            "profile_key",
            "rank",
            "action",
            "score",
            "effectiveness AS observed",
            "coalesce(response_count, 0L) AS response_count",
            "coalesce(basis, 'priors') AS basis",
        )
    )


def split_by_time(
    ratings: DataFrame, days: int = BACKTEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train and test sets at ``days`` before the latest ``rated_at``. Undated rows are dropped."""
    dated_df = materialize(ratings.where("rated_at IS NOT NULL"))
    cutoff = dated_df.selectExpr(
        f"string(max(rated_at) - INTERVAL {int(days)} DAYS)"
    ).first()[0]
    is_after_cutoff = col("rated_at") > lit(cutoff).cast(
        dated_df.schema["rated_at"].dataType
    )
    return dated_df.where(~is_after_cutoff), dated_df.where(is_after_cutoff)


def backtest(earlier: DataFrame, later: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Train on ``earlier`` and add ``predicted`` scores to ``later``, dropping unseen profiles and actions."""
    return fit_recommender(earlier, actions).predict(later)


def compare_with_baselines(
    earlier: DataFrame, later: DataFrame, actions: Sequence[str]
) -> DataFrame:
    """Compute backtest RMSE and bias for the model and for baseline predictors on the same ratings.

    The baselines are the rule-based prior, the action mean, and the pair mean (falling back to the action mean).
    """
    pair_means = LookupTable.of(
        average_ratings_by_pair(earlier).withColumnRenamed(
            "effectiveness", "pair_mean"
        ),
        "profile_key",
        "action",
    )
    action_means = LookupTable.of(
        pair_means.table.groupBy("action").agg(avg("pair_mean").alias("action_mean")),
        "action",
    )
    predictions_df = with_prior(
        action_means.join(pair_means.join(backtest(earlier, later, actions), "left"))
    )
    unpivot_expr = """stack(4, 'factor_model', predicted, 'rule_prior', prior, 'action_mean', action_mean,
        'pair_mean', coalesce(pair_mean, action_mean)) AS (method, guess)"""
    return (
        predictions_df.selectExpr("effectiveness", unpivot_expr)
        .groupBy("method")
        .agg(
            expr("count(*) AS rating_count"),
            expr("sqrt(avg(pow(guess - effectiveness, 2))) AS rmse"),
            expr("avg(guess - effectiveness) AS bias"),
        )
    )


def _init_action_factors(
    rows: DataFrame, initial_factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Initialise the action factors from the second-moment matrix of the action ratings over all profiles.

    If every pair is rated and no profile factor is clipped to 0, the loss depends on the ratings only through
    these moments, so the result is already the solution. Sparser ratings get weaker regularisation.
    """
    num_actions, rank = initial_factors.shape
    cross_products, co_rating_counts = _sum_over_profiles(
        rows, num_actions, lambda ratings, mask: (ratings.T @ ratings, mask.T @ mask)
    )
    if not co_rating_counts.any():
        return initial_factors
    eigenvalues, eigenvectors = np.linalg.eigh(
        cross_products / np.maximum(co_rating_counts, 1)
    )
    moments = eigenvectors * eigenvalues.clip(0) @ eigenvectors.T
    ridge = (
        penalty
        * co_rating_counts.sum()
        / (num_actions * co_rating_counts.trace())
        * np.eye(rank)
    )
    factors = initial_factors
    for _ in range(100):
        projection = (
            np.linalg.pinv(factors.T @ factors + num_actions * ridge) @ factors.T
        )
        factors = _solve_nnls(
            np.broadcast_to(
                projection @ moments @ projection.T + ridge, (num_actions, rank, rank)
            ),
            moments @ projection.T,
            factors,
            1,
        )
    return factors


def _run_als(
    rows: DataFrame, factors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run ALS for up to ``MAX_PASSES`` iterations and return each action's factors and rated pair count."""
    solution, loss = factors, -np.inf
    for _ in range(MAX_PASSES):
        gram, rhs, pair_counts, constant_term = _action_normal_equations(
            rows, factors, penalty
        )
        prev_solution = solution
        solution = _solve_nnls(gram, rhs, factors, _SOLVER_SWEEPS)
        prev_loss = loss
        loss = constant_term + _quadratic_loss(gram, rhs, factors)
        if (
            loss - (constant_term + _quadratic_loss(gram, rhs, solution))
            <= LOSS_TOLERANCE * loss
        ):
            break
        factors = (
            np.maximum(solution + _MOMENTUM * (solution - prev_solution), 0)
            if loss < prev_loss
            else solution
        )
    else:
        log.warning(
            "The recommender has not converged after %d passes; its scores may be off.",
            MAX_PASSES,
        )
    return solution, pair_counts.astype(int)


def _action_normal_equations(
    rows: DataFrame, action_factors: np.ndarray, penalty: float
) -> list[np.ndarray]:
    """Compute the actions' normal equations, rated pair counts and the constant loss term in a single pass."""

    def compute_batch_stats(
        ratings: np.ndarray, mask: np.ndarray
    ) -> Sequence[np.ndarray]:
        profile_factors = _solve_profile_factors(ratings, mask, action_factors, penalty)
        constant_term = (ratings**2).sum() + penalty * mask.sum(axis=1) @ (
            profile_factors**2
        ).sum(axis=1)
        return (
            *_build_normal_equations(ratings.T, mask.T, profile_factors, penalty),
            mask.sum(axis=0),
            constant_term,
        )

    return _sum_over_profiles(rows, len(action_factors), compute_batch_stats)


def _sum_over_profiles(
    rows: DataFrame,
    actions: int,
    stats_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
) -> list[np.ndarray]:
    """Apply ``stats_fn`` to each batch of profiles and sum the resulting arrays element-wise across batches."""
    templates = [np.array(zeros) for zeros in stats_fn(*np.zeros((2, 0, actions)))]
    end_offsets = np.cumsum([template.size for template in templates])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(end_offsets[-1])
        for batch in batches:
            sums += np.concatenate(
                [
                    stat.ravel()
                    for stat in stats_fn(*_to_rating_matrices(batch, actions))
                ]
            )
        yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    partial_sums_df = rows.select("ratings").mapInArrow(
        sum_partition, "position bigint, value double"
    )
    if rows.rdd.getNumPartitions() > DIRECT_TASKS:
        partial_sums_df = partial_sums_df.groupBy("position").sum("value")
    sums = np.zeros(end_offsets[-1])
    for position, value in partial_sums_df.collect():
        sums[position] += value
    return [
        stat.reshape(template.shape)
        for stat, template in zip(np.split(sums, end_offsets[:-1]), templates)
    ]


def _build_normal_equations(
    ratings: np.ndarray, mask: np.ndarray, fixed_factors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build the regularised normal equations for each row of ``ratings``, holding the column factors fixed."""
    rank = fixed_factors.shape[1]
    gram_terms = fixed_factors[:, :, None] * fixed_factors[
        :, None, :
    ] + penalty * np.eye(rank)
    return (mask @ gram_terms.reshape(len(fixed_factors), rank * rank)).reshape(
        -1, rank, rank
    ), ratings @ fixed_factors


def _solve_nnls(
    gram: np.ndarray, rhs: np.ndarray, initial_solution: np.ndarray, num_sweeps: int
) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems by coordinate descent."""
    solution = initial_solution.copy()
    gram_diagonal = np.maximum(np.einsum("ijj->ij", gram), np.finfo(float).tiny)
    for j in list(range(initial_solution.shape[1])) * num_sweeps:
        residual = rhs[:, j] - np.einsum("ik,ik->i", gram[:, j], solution)
        solution[:, j] = np.maximum(
            solution[:, j] + residual / gram_diagonal[:, j], 0.0
        )
    return solution


def _solve_profile_factors(
    ratings: np.ndarray, mask: np.ndarray, action_factors: np.ndarray, penalty: float
) -> np.ndarray:
    initial_factors = np.zeros((len(ratings), action_factors.shape[1]))
    return _solve_nnls(
        *_build_normal_equations(ratings, mask, action_factors, penalty),
        initial_factors,
        _SOLVER_SWEEPS,
    )


def _quadratic_loss(gram: np.ndarray, rhs: np.ndarray, factors: np.ndarray) -> float:
    return np.einsum("ij,ijk,ik->", factors, gram, factors) - 2 * (rhs * factors).sum()


def _to_rating_matrices(
    batch: pa.RecordBatch, actions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch to a rating matrix (0 for unrated pairs) and a mask (1 for rated pairs)."""
    ratings = to_matrix(batch["ratings"], actions)
    return np.nan_to_num(ratings), 1.0 - np.isnan(ratings)
