"""Incremental k-means that updates profile centres once per arrival date.

Each flow is assigned to the nearest centre as of the start of its day. After each day, a centre is the mean of
all flows assigned to it so far. Points are written in bounded micro-batches to a table partitioned by day, so
files may arrive in any order. Days are then processed chronologically with one scan each, and the centres and
their counts are committed as each day completes.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flowprofile.functions.sql import double_array
from flowprofile.operators.profiles import Profiles, nest_profiles
from flowprofile.sources.store import Store
from flowprofile.streaming.core import append_to

_PROFILE_KEY_COLUMNS = ("label", "profile_id")


@dataclass(frozen=True)
class DailyLearner:
    """Updates profile centres from a stream of flows, using ``start`` as the initial model.

    A committed day is reprocessed only if late flows arrive for that day or an earlier one.
    """

    start: Profiles
    store: Store

    def follow(self, flows: DataFrame) -> DataFrame:
        """Update the model with all unprocessed flows, and return each ``centre`` with its ``flow_count``."""
        points = self.start.space.locate(
            flows, "label", "date(received_at) AS day"
        ).where("day IS NOT NULL")
        staged_points = append_to(
            self.start.groups.join(points, "left_semi"),
            self.store,
            partition_by=["day"],
        )
        daily_counts = dict(sorted(staged_points.groupBy("day").count().collect()))
        centres, completed_days = self._progress(daily_counts)
        for day in list(daily_counts)[completed_days:]:
            updated_centres = self._moved(
                centres, staged_points.where(col("day") == day)
            )
            centres = (
                self._day_store(day)
                .replace({"centres": updated_centres})
                .read("centres")
            )
        return centres

    def centres_after(self, day: datetime.date) -> DataFrame | None:
        """Return the centres and counts committed for ``day``, or ``None`` if it has no commit."""
        versions = self._day_store(day).versions()
        return versions[-1].read("centres") if versions else None

    def _day_store(self, day: datetime.date) -> Store:
        return Store(self.store.spark, f"{self.store.path}/days/{day.isoformat()}")

    def _progress(
        self, daily_counts: dict[datetime.date, int]
    ) -> tuple[DataFrame, int]:
        """Return the latest committed centres that include all flows up to their day, and the number of days covered."""
        for completed_days, (day, cumulative_count) in reversed(
            list(enumerate(zip(daily_counts, accumulate(daily_counts.values())), 1))
        ):
            centres = self.centres_after(day)
            if (
                centres is not None
                and centres.agg(F.sum("flow_count")).first()[0] == cumulative_count
            ):
                return centres, completed_days
        initial_centres = self.start.table.selectExpr(
            *_PROFILE_KEY_COLUMNS, "centre", "0L AS flow_count"
        )
        return (
            Store(self.store.spark, f"{self.store.path}/start")
            .replace({"centres": initial_centres})
            .read("centres"),
            0,
        )

    def _moved(self, centres: DataFrame, points: DataFrame) -> DataFrame:
        """Update the centres in one scan with partial aggregation, weighting each previous centre by its flow count."""
        assigned = self.start.revised(
            nest_profiles(centres.drop("flow_count"), ["label"])
        ).assign(points)
        new_points = assigned.selectExpr(*_PROFILE_KEY_COLUMNS, "point", "1L AS weight")
        previous_centres = centres.selectExpr(
            *_PROFILE_KEY_COLUMNS, "centre AS point", "flow_count AS weight"
        )
        mean_exprs = (
            f"coalesce(try_divide(sum({x} * weight), sum(weight)), max({x}))"
            for x in self.start.space.elements()
        )
        agg_exprs = expr(f"{double_array(mean_exprs)} AS centre"), F.sum(
            "weight"
        ).alias("flow_count")
        return (
            new_points.union(previous_centres)
            .groupBy(*_PROFILE_KEY_COLUMNS)
            .agg(*agg_exprs)
        )
