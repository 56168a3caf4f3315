"""Select the flows to profile and vectorize them in a feature space fitted on the full table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowprofile.functions.sql import column, quoted
from flowprofile.operators.columns import numeric_columns
from flowprofile.operators.covariance import PcaProjection
from flowprofile.operators.features import FeatureSpace, fit_features
from flowprofile.operators.kmeans import fit_profiles
from flowprofile.operators.labels import LabelSelection, select_labels, filter_labels
from flowprofile.operators.profiles import Profiles
from flowprofile.runtime import run_concurrently, stage


@dataclass(frozen=True)
class Cohort:
    """Flows with the ``labels`` selected for profiling. ``points`` holds each flow's key, ``label`` and ``point``."""

    points: DataFrame
    space: FeatureSpace
    labels: LabelSelection

    @classmethod
    def of(
        cls,
        flows: DataFrame,
        key_cols: Sequence[str] = (),
        labels: Sequence[str] | None = None,
        staged: bool = False,
    ) -> Cohort:
        """Build a cohort for ``labels`` (default: the main attacks), counting labels and fitting features concurrently.

        Set ``staged`` to materialize a cohort that several steps will read, so they avoid rescanning all flows.
        """
        candidate_cols = numeric_columns(flows, exclude=key_cols)

        def select_cohort() -> tuple[LabelSelection, DataFrame]:
            selection = select_labels(flows, labels)
            cohort_df = filter_labels(flows, list(selection.profiled)).select(
                *map(column, [*key_cols, "label", *candidate_cols])
            )
            return selection, stage(cohort_df, "cohort") if staged else cohort_df

        space, (selection, cohort_df) = run_concurrently(
            flows.sparkSession,
            lambda: fit_features(flows, candidate_cols),
            select_cohort,
        )
        return cls(
            space.locate(cohort_df, *map(quoted, key_cols), "label"), space, selection
        )

    def fit_profiles(self) -> Profiles:
        return fit_profiles(
            self.points,
            self.space,
            largest_group=max(self.labels.profiled.values(), default=0),
        )

    def fit_projection(self) -> PcaProjection:
        return PcaProjection.fit(self.points, self.space)
