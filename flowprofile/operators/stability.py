"""Monte Carlo tests of profile stability under noise.

Noise is Gaussian and independent per feature, with a standard deviation given in units of the feature's
scale. Results are deterministic for a given seed, regardless of input order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, lit, xxhash64

from flowprofile.functions.draws import SEED, standard_normals, random_long
from flowprofile.functions.sql import column, double_array, double_literal, quoted
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.profiles import Profiles

NOISE = 0.2
TRIALS = 500

# Generate trials in chunks of this size to bound both memory use and the work per row.
TRIALS_PER_CHUNK = 10_000


def count_noisy_assignments(
    profiles: Profiles,
    noise_levels: Sequence[float] = (NOISE,),
    trials: int = TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Count the perturbed copies of each centre assigned to each profile in its group, including zero counts.

    Returns one row per ``noise``, profile and ``assigned_id``, with the count in ``picks``.
    """
    group_cols = ["noise", *profiles.keys, "origin"]
    slot_counts = [count_if(col("slot") == slot) for slot in range(profiles.slots)]
    counts = (
        _run_noise_trials(profiles, noise_levels, trials, seed)
        .groupBy(*group_cols)
        .agg(array(*slot_counts).alias("counts"))
    )
    exploded = profiles.groups.join(counts).selectExpr(
        "*", "posexplode(profiles.profile_id) AS (slot, assigned_id)"
    )
    return exploded.selectExpr(
        *group_cols, "assigned_id", "counts[slot] AS picks"
    ).withColumnRenamed("origin", "profile_id")


def compute_centre_stability(
    profiles: Profiles, noise: float = NOISE, trials: int = TRIALS, seed: int = SEED
) -> DataFrame:
    """Measure cluster separation as the percentage of each centre's perturbed copies that remain assigned to it."""
    return (
        _run_noise_trials(profiles, [noise], trials, seed)
        .groupBy(*profiles.keys, "origin")
        .agg(
            expr("int(count(*)) AS trials"),
            expr("int(count_if(profile_id = origin)) AS hits"),
        )
        .selectExpr("*", "100D * hits / trials AS stability_pct")
        .withColumnRenamed("origin", "profile_id")
    )


def perturb(
    points: DataFrame,
    space: FeatureSpace,
    key: str,
    noise: float | Column = NOISE,
    seed: int = SEED,
    spread_all: bool = False,
) -> DataFrame:
    """Explode each point into the number of perturbed copies in its ``trials`` column. ``key`` must be unique.

    Points with more than ``TRIALS_PER_CHUNK`` trials are chunked and repartitioned across the cluster.
    ``spread_all`` does this for every point, which is useful for a few points in a single partition.
    """
    points = points.withColumn("_noise", lit(noise))
    needs_repartition = lit(spread_all) | (col("trials") > TRIALS_PER_CHUNK)
    unchunked = points.where(~needs_repartition).selectExpr("*", "0L AS _first")
    chunked = points.where(needs_repartition).selectExpr(
        "*", f"explode(sequence(0L, trials - 1, {TRIALS_PER_CHUNK}L)) AS _first"
    )
    all_chunks = unchunked.union(
        chunked.repartition(
            points.sparkSession.sparkContext.defaultParallelism, key, "_first"
        )
    )
    components = zip(
        space.elements(), space.scales, standard_normals("_bits", space.width)
    )
    perturbed_sql = double_array(
        f"{value} + _noise * {double_literal(scale)} * {z}"
        for value, scale, z in components
    )
    return (
        all_chunks.selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {TRIALS_PER_CHUNK}, trials) - 1)) AS _trial",
        )
        .selectExpr(
            "*", f"{random_long(seed, 'noise', quoted(key), '_trial')} AS _bits"
        )
        .withColumn("point", expr(perturbed_sql))
        .drop("trials", "_noise", "_first", "_trial", "_bits")
    )


def compute_flow_stability(
    flows: DataFrame,
    profiles: Profiles,
    key: str = "flow_id",
    trials: int = 5,
    noise: float = NOISE,
    seed: int = SEED,
) -> DataFrame:
    """Compute the percentage of each profile's perturbed flows that remain assigned to it, at ``trials`` per row.

    Duplicate rows would get identical noise, so they are collapsed into one row whose trial count is
    multiplied by the number of occurrences.
    """
    space, group_keys = profiles.space, profiles.keys
    deduplicated = (
        profiles.groups.join(flows, "left_semi")
        .groupBy(*group_keys, key, *map(column, space.names))
        .count()
    )
    points = profiles.score(deduplicated, key, "count").selectExpr(
        *group_keys, key, "point", "profile_id AS origin", f"count * {trials} AS trials"
    )
    return (
        profiles.assign(perturb(points, space, key, noise, seed))
        .groupBy(*group_keys, "origin")
        .agg(
            expr(f"count(*) div {trials} AS flow_count"),
            expr("count(*) AS trials"),
            expr("100D * count_if(profile_id = origin) / count(*) AS stability_pct"),
        )
        .withColumnRenamed("origin", "profile_id")
    )


def _run_noise_trials(
    profiles: Profiles, noise_levels: Sequence[float], trials: int, seed: int
) -> DataFrame:
    """Perturb and reassign each centre ``trials`` times per noise level, keeping its original profile as ``origin``."""
    centres = profiles.table.selectExpr(
        *profiles.keys,
        "profile_id AS origin",
        "centre AS point",
        f"{int(trials)}L AS trials",
        f"explode({double_array(map(double_literal, noise_levels))}) AS noise",
    )
    keyed_centres = centres.withColumn(
        "_test", xxhash64(*profiles.keys, "origin", "noise")
    )
    return profiles.assign(
        perturb(
            keyed_centres, profiles.space, "_test", col("noise"), seed, spread_all=True
        )
    )
