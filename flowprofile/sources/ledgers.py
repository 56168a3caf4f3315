"""Tables that are updated incrementally, without rescanning the input of earlier loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowprofile.operators.ratings import is_valid_rating
from flowprofile.operators.statistics import (
    compute_cumulative_scaler_stats,
    compute_moments,
)
from flowprofile.sources.store import Store, UpsertTable


@dataclass(frozen=True)
class ScalerStatsStore:
    """Mergeable feature statistics per arrival date."""

    store: Store

    def load(
        self, flows: DataFrame, features: Sequence[str], part: str = "whole day"
    ) -> None:
        """Upsert feature statistics for the flows, keyed by arrival date, ``part`` and feature.

        Loads are idempotent. If a day arrives in multiple batches, each needs a distinct ``part`` name.
        """
        dated_flows = flows.withColumn(
            "received_day", flows["received_at"].cast("date")
        )
        self._table.merge(
            compute_moments(dated_flows, features, ["received_day"]).withColumn(
                "part", lit(part)
            )
        )

    def scales(self) -> DataFrame:
        """Return each feature's cumulative count, mean and scale as of the end of each day."""
        return compute_cumulative_scaler_stats(
            self._table.read(), "received_day", "part"
        )

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.store, ("received_day", "part", "feature"))


@dataclass(frozen=True)
class LatestRatings:
    """The latest valid rating for each profile and action.

    Null timestamps sort earliest, and ties are broken by the highest rating ID. The result is therefore
    independent of batch boundaries, load order and repeated loads.
    """

    store: Store

    def load(self, ratings: DataFrame, actions: Sequence[str]) -> None:
        valid_ratings = ratings.where(is_valid_rating(actions))
        self._table.merge(
            valid_ratings.select(
                "profile_key", "action", "rating_id", "effectiveness", "rated_at"
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.store, ("profile_key", "action"), order=("rated_at", "rating_id")
        )
