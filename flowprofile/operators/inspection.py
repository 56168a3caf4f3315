"""Select exemplar and outlier flows for analyst review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dense_rank, stddev_samp, when

from flowprofile.operators.profiles import Profiles
from flowprofile.operators.relational import LookupTable, top_n_per_group


def find_exemplars(
    flows: DataFrame,
    profiles: Profiles,
    details: Sequence[str] = (),
    key: str = "flow_id",
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` distinct flows nearest to each centre.

    Distances are compared to six decimal places, with ties broken by ``key``. Each input partition is first
    reduced to its top ``n`` flows per profile, so only those candidates are deduplicated and ranked.
    """
    profile_cols = [*profiles.keys, "profile_id"]
    scored = profiles.score(flows, key, *details).selectExpr(
        *profile_cols,
        key,
        "distance",
        *details,
        "rint(distance * 1e6) AS _closeness",
        "spark_partition_id() AS _task",
    )
    order_cols = ["_closeness", key]
    partition_rank = dense_rank().over(
        Window.partitionBy(*profile_cols, "_task").orderBy(*order_cols)
    )
    candidates = (
        scored.withColumn("_place", partition_rank)
        .where(col("_place") <= n)
        .drop("_place", "_task")
    )
    ranked = top_n_per_group(candidates.distinct(), profile_cols, order_cols, n)
    return ranked.select(*profile_cols, "rank", key, "distance", *details)


def find_outliers(
    flows: DataFrame, profiles: Profiles, key: str = "flow_id", num_stddevs: float = 3.0
) -> DataFrame:
    """Return distinct flows more than ``num_stddevs`` standard deviations above their profile's mean distance."""
    profile_cols = [*profiles.keys, "profile_id"]
    scored = profiles.score(flows, key).select(key, *profile_cols, "distance")
    cutoff = avg("distance") + num_stddevs * stddev_samp("distance")
    cutoffs = scored.groupBy(*profile_cols).agg(
        when(F.min("distance") < F.max("distance"), cutoff).alias("cutoff")
    )
    outliers = (
        LookupTable.of(cutoffs, *profile_cols).join(scored).where("distance > cutoff")
    )
    return outliers.select(*scored.columns, "cutoff").distinct()
