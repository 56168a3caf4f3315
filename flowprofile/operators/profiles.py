"""DataFrame-backed profile centres and nearest-centre assignment of flows.

A profile is a cluster of similar flows within a group, usually a label. The same model supports
analyst-defined centres and centres fitted by k-means, and scales from a few groups to millions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, size, sort_array, struct

from flowprofile.functions.sql import compiled_total, quoted
from flowprofile.operators.features import FeatureSpace, fit_scales
from flowprofile.operators.relational import LookupTable
from flowprofile.runtime import run_concurrently

# Schema of a profile with its flow statistics. ``cost`` is the sum of squared distances to the centre.
MEASURED_PROFILE = "struct<profile_id: int, centre: array<double>, flow_count: bigint, cost: double, mean: array<double>>"

# Distance expressions are unrolled to enable code generation. Above this many terms, they fall back
# to an interpreted loop over the centres.
MAX_COMPILED_TERMS = 512


@dataclass(frozen=True)
class Profiles:
    """Profile centres in a feature space, stored in unscaled units.

    ``groups`` has one row per group, with its ``profiles`` sorted by ``profile_id``. ``slots`` is an upper
    bound on the number of profiles per group.
    """

    space: FeatureSpace
    groups: LookupTable
    slots: int

    @classmethod
    def from_centres(
        cls, centres: DataFrame, space: FeatureSpace, keys: Sequence[str] = ("label",)
    ) -> Profiles:
        """Build profiles from a DataFrame of the keys, ``profile_id``, ``centre`` and any pass-through columns."""
        groups = LookupTable.of(nest_profiles(centres, keys), *keys)
        return cls(
            space, groups, groups.table.agg(F.max(size("profiles"))).first()[0] or 1
        )

    @classmethod
    def from_signatures(
        cls, signatures: DataFrame, flows: DataFrame, features: Sequence[str]
    ) -> Profiles:
        """Build profiles from analyst-defined centres, with feature scales fitted on all ``flows``."""
        unscaled = FeatureSpace(tuple(features), (1.0,) * len(features))
        centres = unscaled.locate(signatures, "label", "profile_id").withColumnRenamed(
            "point", "centre"
        )
        space, profiles = run_concurrently(
            flows.sparkSession,
            lambda: fit_scales(flows, features),
            lambda: cls.from_centres(centres, unscaled),
        )
        return replace(profiles, space=space)

    @classmethod
    def from_tables(cls, scales: DataFrame, centres: DataFrame) -> Profiles:
        """Load profiles from the tables produced by ``to_tables``."""
        keys = centres.columns[: centres.columns.index("profile_id")]
        return cls.from_centres(centres, FeatureSpace.from_table(scales), keys)

    def to_tables(self) -> dict[str, DataFrame]:
        """Export the scales and centres needed to score flows in a later run."""
        return {
            "scales": self.space.to_table(self.table.sparkSession),
            "centres": self.table,
        }

    @property
    def keys(self) -> tuple[str, ...]:
        return self.groups.keys

    @property
    def table(self) -> DataFrame:
        """A flattened DataFrame with one row per profile."""
        return self.groups.table.selectExpr(*self.keys, "inline(profiles)")

    def where(self, condition: str) -> Profiles:
        """Filter groups by a SQL condition on their keys and ``profiles``."""
        return self.revised(self.groups.table.where(condition))

    def revised(self, groups: DataFrame) -> Profiles:
        """Return a copy holding updated values for the same groups or a subset, without recomputing the lookup size."""
        return replace(self, groups=self.groups.narrowed(groups))

    def with_groups(self, groups: DataFrame) -> Profiles:
        """Return a copy with new ``groups``, which are eagerly computed and checkpointed."""
        return replace(self, groups=LookupTable.of(groups, *self.keys))

    def assign(
        self, points: DataFrame, keep_unmatched: bool = False, also: Sequence[str] = ()
    ) -> DataFrame:
        """Assign each point to the nearest profile in its group, breaking ties by lowest ``profile_id``.

        Adds ``profile_id``, ``squared_distance``, ``distance``, the ``profile`` struct and its index (``slot``)
        in the group's ``profiles``. Points with no matching group are dropped, or get nulls if
        ``keep_unmatched`` is set. ``also`` lists additional profile vectors to compute squared distances to;
        for example, ``mean`` adds ``mean_distances``. Supports streaming DataFrames.
        """
        vector_exprs = [
            f"profiles.{field} AS _{field}s"
            for field in ("profile_id", "centre", *also)
        ]
        for field in ("centre", *also):
            vector_exprs += [
                f"get(profiles, {slot}).{field} AS _{field}{slot}"
                for slot in range(self.slots)
            ]
        lookup = self.groups.narrowed(
            self.groups.table.selectExpr(*self.keys, "profiles", *vector_exprs),
            copies=3,
        )
        argmin_sql = "int(array_position(_distances, array_min(_distances))) - 1"
        return (
            lookup.join(points, "left" if keep_unmatched else "inner")
            .selectExpr("*", f"{self._distances()} AS _computed")
            # The generator blocks predicate pushdown, so downstream filters do not recompute the distances.
            .selectExpr("*", "explode(array(_computed)) AS _distances")
            .selectExpr("*", f"nvl2(_profile_ids, {argmin_sql}, NULL) AS slot")
            .selectExpr(
                *map(quoted, points.columns),
                "get(_profile_ids, slot) AS profile_id",
                "get(_distances, slot) AS squared_distance",
                "sqrt(get(_distances, slot)) AS distance",
                "get(profiles, slot) AS profile",
                "slot",
                "profiles",
                *[f"{self._distances(field)} AS {field}_distances" for field in also],
            )
        )

    def score(
        self, flows: DataFrame, *keep: str, keep_unmatched: bool = False
    ) -> DataFrame:
        """Convert raw flows to feature vectors and ``assign`` them, passing through the ``keep`` columns."""
        return self.assign(self.space.locate(flows, *self.keys, *keep), keep_unmatched)

    def measured(self, points: DataFrame) -> Profiles:
        """Return the same centres with the ``flow_count``, ``cost`` and ``mean`` of their assigned points.

        Uses a single scan with partial aggregation, so only a few values per task and profile are shuffled.
        The mean is set to the centre when the cost is zero, including for empty profiles.
        """
        agg_exprs = [
            "count(*) AS n",
            "sum(squared_distance) AS sse",
            f"{self.space.aggregate('avg')} AS average",
        ]
        stats = (
            self.assign(points)
            .groupBy(*self.keys, "profile_id")
            .agg(*map(expr, agg_exprs))
        )
        centres = self.table.select(*self.keys, "profile_id", "centre")
        centres_with_stats = centres.join(
            stats, [*self.keys, "profile_id"], "left"
        ).selectExpr(
            *centres.columns,
            "coalesce(n, 0L) AS flow_count",
            "coalesce(sse, 0D) AS cost",
            "IF(sse > 0, average, centre) AS mean",
        )
        return self.with_groups(nest_profiles(centres_with_stats, self.keys))

    def sized(self, total: str) -> DataFrame:
        """Return one row per profile, with its group's flow count in the ``total`` column. Requires profile statistics."""
        total_sql = (
            f"aggregate(profiles.flow_count, 0L, (sum, n) -> sum + n) AS {total}"
        )
        return self.groups.table.selectExpr(*self.keys, total_sql, "inline(profiles)")

    def report(self, total: str = "label_flows") -> DataFrame:
        """Return the profiles from ``sized`` with their centres in scaled units."""
        centre_sql = f"{self.space.scaled('centre')} AS centre"
        return self.sized(total).selectExpr(
            *self.keys, "profile_id", centre_sql, "flow_count", "cost", total
        )

    def _distances(self, field: str = "centre") -> str:
        """Build SQL for a joined point's squared distance to each profile's ``field`` vector. Unused slots are null."""
        if self.slots * self.space.width > MAX_COMPILED_TERMS:
            return f"transform(_{field}s, vector -> {self.space.squared_distance('point', 'vector')})"
        squared_diffs = [
            self.space.squared_gaps("point", f"_{field}{slot}")
            for slot in range(self.slots)
        ]
        return f"array({', '.join(map(compiled_total, squared_diffs))})"


def nest_profiles(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's profiles into one row with a sorted ``profiles`` array. Assumes few profiles per group."""
    fields = [
        "profile_id",
        *[name for name in table.columns if name not in (*keys, "profile_id")],
    ]
    return table.groupBy(*keys).agg(
        sort_array(collect_list(struct(*fields))).alias("profiles")
    )
