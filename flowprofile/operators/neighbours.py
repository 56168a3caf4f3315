"""Nearest-neighbour search across labels, for flow triage, label mismatch detection and profile similarity.

Each task compares its rows against the full catalogue of profile centres and emits only the nearest
matches, which avoids a cross join. A catalogue too large for a single broadcast is paginated, and each
page's matches are merged with the best matches from earlier pages.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, expr

from flowprofile.functions.arrow import build_result_schema, to_matrix
from flowprofile.functions.geometry import squared_distances
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.fingerprints import compute_mean_vectors
from flowprofile.operators.labels import exclude_benign
from flowprofile.operators.profiles import Profiles
from flowprofile.runtime import materialize

CATALOGUE_PAGE = 2_000

_MATCHES = "array<struct<distance: double, label: string, profile_id: int>>"


def triage_unprofiled_flows(
    flows: DataFrame, profiles: Profiles, key: str = "flow_id"
) -> DataFrame:
    """Find the nearest profile and the runner-up label for each distinct flow whose label has no profiles."""
    space = profiles.space
    unprofiled = profiles.groups.join(space.locate(flows, key, "label"), "left_anti")
    matched = _with_nearest_centres(
        unprofiled, profiles.table, space, n=2, one_per_label=True
    )
    return matched.selectExpr(
        key,
        "label",
        "get(matches, 0).label AS suggested_label",
        "get(matches, 0).profile_id AS profile_id",
        "get(matches, 0).distance AS distance",
        "get(matches, 1).label AS runner_up_label",
        "get(matches, 1).distance AS runner_up_distance",
    ).distinct()


def find_label_mismatches(
    flows: DataFrame, profiles: Profiles, key: str = "flow_id", ratio: float = 5.0
) -> DataFrame:
    """Return distinct flows more than ``ratio`` times closer to another label's profile than to their own.

    Flows within one scaled unit of their own profile are never flagged, however close another profile is,
    so they are filtered out before the nearest-neighbour search.
    """
    scored = (
        profiles.score(flows, key)
        .where("distance > 1")
        .select(key, "label", "profile_id", "distance", "point")
    )
    matched = _with_nearest_centres(
        scored, profiles.table, profiles.space, n=1, one_per_label=False
    )
    candidates = matched.selectExpr(
        key,
        "label",
        "profile_id",
        "distance",
        "get(matches, 0).label AS likely_label",
        "get(matches, 0).profile_id AS likely_profile_id",
        "get(matches, 0).distance AS likely_distance",
    )
    return candidates.where(col("distance") > ratio * col("likely_distance")).distinct()


def find_similar_profiles(
    flows: DataFrame, profiles: Profiles, n: int = 3
) -> DataFrame:
    """For each non-empty attack profile, find the ``n`` nearest profiles of other labels by mean feature vector."""
    space = profiles.space
    means = compute_mean_vectors(exclude_benign(flows), profiles).selectExpr(
        "label", "profile_id", "mean AS centre"
    )
    means = materialize(means)
    matched = _with_nearest_centres(
        means.withColumnRenamed("centre", "point"), means, space, n, one_per_label=False
    )
    return matched.selectExpr(
        "label", "profile_id", "posexplode(matches) AS (i, match)"
    ).selectExpr(
        "label",
        "profile_id",
        "i + 1 AS rank",
        "match.label AS similar_label",
        "match.profile_id AS similar_profile_id",
        "match.distance",
    )


def _with_nearest_centres(
    points: DataFrame,
    centres: DataFrame,
    space: FeatureSpace,
    n: int,
    one_per_label: bool,
) -> DataFrame:
    """Add each point's ``n`` nearest centres from other labels as ``matches``, breaking ties by label and profile ID."""
    centres = centres.select("label", "profile_id", "centre")
    first_page = centres.limit(CATALOGUE_PAGE + 1).collect()
    if len(first_page) <= CATALOGUE_PAGE:
        return _nearest_in_page(points, first_page, space, n, one_per_label)

    merge_sql = "sort_array(concat(earlier, matches))"
    if one_per_label:
        merge_sql = f"filter({merge_sql}, (match, i) -> array_position({merge_sql}.label, match.label) = i + 1)"
    matched = points.withColumn("matches", array().cast(_MATCHES))
    centre_iter = centres.toLocalIterator()
    while page := list(itertools.islice(centre_iter, CATALOGUE_PAGE)):
        candidates = _nearest_in_page(
            matched.withColumnRenamed("matches", "earlier"),
            page,
            space,
            n,
            one_per_label,
        )
        matched = materialize(
            candidates.withColumn("matches", expr(f"slice({merge_sql}, 1, {n})")).drop(
                "earlier"
            )
        )
    return matched


def _nearest_in_page(
    points: DataFrame, page: list[Row], space: FeatureSpace, n: int, one_per_label: bool
) -> DataFrame:
    if not page:
        return points.withColumn("matches", array().cast(_MATCHES))
    broadcast_page = points.sparkSession.sparkContext.broadcast(
        sorted(map(tuple, page))
    )
    schema, arrow_schema = build_result_schema(
        points, points.columns, f"matches {_MATCHES}"
    )
    weights = space.weights

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, ids, centres = zip(*broadcast_page.value)
        label_codes = {label: code for code, label in enumerate(labels)}
        centre_codes = np.array([label_codes[label] for label in labels])
        for batch in batches:
            distances = squared_distances(
                to_matrix(batch["point"], len(weights)), np.array(centres), weights
            )
            point_codes = np.array(
                [label_codes.get(label, -1) for label in batch["label"].to_pylist()]
            )
            distances[point_codes[:, None] == centre_codes] = np.inf
            rows = np.arange(batch.num_rows)
            top_indices = np.empty((len(rows), n), int)
            top_distances = np.empty((len(rows), n))
            for rank in range(n):
                nearest = top_indices[:, rank] = distances.argmin(axis=1)
                top_distances[:, rank] = distances[rows, nearest]
                distances[
                    (
                        centre_codes[nearest][:, None] == centre_codes
                        if one_per_label
                        else (rows, nearest)
                    )
                ] = np.inf
            valid = np.isfinite(top_distances)
            matches = pa.StructArray.from_arrays(
                [
                    np.sqrt(top_distances[valid]),
                    pa.array(labels).take(top_indices[valid]),
                    np.int32(ids)[top_indices[valid]],
                ],
                ["distance", "label", "profile_id"],
            )
            match_lists = pa.ListArray.from_arrays(
                np.append(0, valid.sum(axis=1).cumsum()), matches
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, match_lists], schema=arrow_schema
            )

    return points.mapInArrow(find_matches, schema)
