"""Grouped k-means that fits all groups of a DataFrame at once, regardless of group size.

MLlib fits one model per call, and running one group per task fails on skewed data, such as a label with a
third of all flows. All groups use the same initialization, tolerance and iteration limit; group size
determines only the execution strategy:

* A group with at most ``TASK_VALUES`` values is clustered in a single task, which computes its statistics in chunks.
* A larger group is never collected into one task. Its points are packed into blocks and cached in their input
  partitions. Each iteration joins the centres to the blocks and shuffles one row of partial statistics per task
  and group. All large groups share these passes, and their centres are checkpointed between iterations.

The number of Spark jobs therefore does not depend on the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, xxhash64

from flowprofile.functions.arrow import (
    merge_partials,
    build_result_schema,
    split_groups,
    to_matrix,
    configure_batch_size,
)
from flowprofile.functions.draws import SEED
from flowprofile.functions.lloyd import (
    NUM_CANDIDATES,
    LloydOptimizer,
    LloydState,
    ClusterStats,
    build_profiles_with_stats,
)
from flowprofile.operators.features import FeatureSpace
from flowprofile.operators.labels import MIN_SUPPORT
from flowprofile.operators.profiles import MEASURED_PROFILE, Profiles, nest_profiles
from flowprofile.operators.relational import LookupTable, top_n_per_group
from flowprofile.runtime import cached, create_local_df, materialize_with_metric
from flowprofile.sources.store import Store

PROFILES_PER_GROUP = 3
ITERATIONS = 20

# Maximum number of values clustered in a single task: 64 MB of doubles.
TASK_VALUES = 8_000_000

# A group has converged when updating its centres would reduce its cost by less than this fraction.
# TOLERANCE is used for fitting, and _EXACT_TOLERANCE where only floating-point error may be ignored.
TOLERANCE = 1e-4
_EXACT_TOLERANCE = 1e-24

_PACKING_BYTES = 32 * 2**20
BLOCK_ROWS = 8192

_STATE = "ids array<int>, wanted int, centres array<array<double>>, candidates array<array<double>>, moves int"


def fit_profiles(
    points: DataFrame,
    space: FeatureSpace,
    keys: Sequence[str] = ("label",),
    k: int | Sequence[int] = PROFILES_PER_GROUP,
    seed: int = SEED,
    iterations: int = ITERATIONS,
    min_rows: int = MIN_SUPPORT,
    largest_group: int | None = None,
) -> Profiles:
    """Fit ``k`` profiles for each group with at least ``min_rows`` points.

    A group gets fewer profiles only if it has fewer than ``k`` distinct points. Profiles are non-empty and
    numbered in the sort order of their centres. If ``k`` is a sequence, each value is fitted and ``k`` is added
    as a key column. The result depends on the seed and a group's points, but not on row order or partitioning.
    ``largest_group`` is an optional upper bound on rows per group, which can avoid the scan that counts them.
    """
    points = points.select(*keys, "point").dropna(subset=list(keys))
    is_multi_k = not isinstance(k, int)
    k_values, model_keys = (list(k), (*keys, "k")) if is_multi_k else ([k], tuple(keys))
    width = space.width
    lloyd = LloydOptimizer(
        space.weights, iterations, TOLERANCE, keep_identity=False, seed=seed
    )
    all_small = largest_group is not None and largest_group <= _max_rows_per_task(
        space, keys
    )
    large_groups = None if all_small else _find_oversized_groups(points, space, keys)

    def explode_k(df: DataFrame) -> DataFrame:
        return df.withColumn("k", explode(lit(k_values)))

    small_group_points = explode_k(
        large_groups.join(points, "left_anti") if large_groups else points
    )
    schema, arrow_schema = build_result_schema(
        small_group_points, model_keys, f"profiles array<{MEASURED_PROFILE}>"
    )

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        [group] = first_batch.slice(0, 1).to_pylist()
        # Sum in content-hash order so that floating-point rounding is deterministic.
        matrix = _collect_sorted_points(chain([first_batch], batches), width)
        if len(matrix) >= min_rows:
            profiles = build_profiles_with_stats(
                *lloyd.run(matrix, LloydState.from_row({"wanted": group["k"]}, width))
            )
            yield pa.RecordBatch.from_pylist(
                [{**group, "profiles": profiles}], arrow_schema
            )

    fitted = (
        small_group_points.withColumn("_order", xxhash64("point"))
        .groupBy(*model_keys)
        .applyInArrow(fit_group, schema)
    )
    if large_groups:
        unseeded = explode_k(large_groups.table.where(col("count") >= min_rows))
        states = _build_initial_states(
            unseeded, model_keys, ids="NULL", wanted="k", centres="array()"
        )
        # Size estimate: each lookup entry takes at least ten bytes, and its states hold at most this many values.
        max_values = sum(
            (num_clusters + NUM_CANDIDATES) * width + 1 for num_clusters in k_values
        )
        fitted = fitted.unionByName(
            _run_distributed_lloyd(
                points, large_groups.narrowed(states, max_values), model_keys, lloyd
            )
        )
    return Profiles(space, LookupTable.of(fitted, *model_keys), max(k_values))


def refine_profiles(
    points: DataFrame, initial: Profiles, iterations: int = ITERATIONS
) -> Profiles:
    """Refine the given centres with Lloyd's algorithm. IDs are preserved, and empty clusters keep their centres."""
    [refined] = _refine(points, initial, [iterations])
    return refined


@dataclass(frozen=True)
class ResumableFit:
    """A variant of ``refine_profiles`` that checkpoints the centres every ``stride`` iterations.

    ``source`` identifies the input. Checkpoints from a different input are ignored.
    """

    store: Store
    source: str
    stride: int = 5

    def progress(self) -> tuple[Profiles, int] | None:
        """Return the latest checkpoint's profiles and completed iteration count, or None if there is nothing to resume."""
        if not self.store.versions():
            return None
        checkpoint = self.store.latest()
        progress = checkpoint.read("progress").first().asDict()
        if progress.get("source") != self.source:
            return None
        return (
            Profiles.from_tables(checkpoint.read("scales"), checkpoint.read("centres")),
            progress["iterations_done"],
        )

    def finish(
        self,
        points: DataFrame,
        initial: Profiles,
        completed: int = 0,
        iterations: int = ITERATIONS,
    ) -> Profiles:
        """Resume refinement from ``initial``, the result of the first ``completed`` iterations."""
        strides = [
            min(self.stride, iterations - offset)
            for offset in range(completed, iterations, self.stride)
        ]
        profiles = initial
        for stride, profiles in zip(strides, _refine(points, initial, strides)):
            completed += stride
            progress = create_local_df(
                self.store.spark,
                [(completed, self.source)],
                "iterations_done int, source string",
            )
            self.store.replace({**profiles.to_tables(), "progress": progress})
        return profiles


def first_distinct_points(
    points: DataFrame,
    space: FeatureSpace,
    order: str,
    keys: Sequence[str] = ("label",),
    k: int = PROFILES_PER_GROUP,
    min_rows: int = MIN_SUPPORT,
) -> Profiles:
    """Initialize centres deterministically from each group's first ``k`` distinct points, sorted by ``order``."""
    points = points.select(*keys, order, "point").dropna(subset=list(keys))
    schema, arrow_schema = build_result_schema(
        points, [*keys, order], "centre array<double>"
    )
    width = space.width

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(order)
            matrix = to_matrix(batch["point"], width)
            records = []
            for key, indices in split_groups(batch, keys):
                for _ in range(k):
                    if len(indices):
                        centre = matrix[indices[0]]
                        records.append(
                            {
                                **dict(zip(keys, key)),
                                order: batch[order][indices[0]].as_py(),
                                "centre": centre,
                            }
                        )
                        indices = indices[(matrix[indices] != centre).any(axis=1)]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    candidates = (
        points.mapInArrow(select_candidates, schema)
        .groupBy(*keys, "centre")
        .agg(F.min(order).alias(order))
    )
    eligible_groups = points.groupBy(*keys).count().where(col("count") >= min_rows)
    selected = top_n_per_group(candidates, keys, [order], k).join(
        eligible_groups, list(keys), "left_semi"
    )
    centres = selected.selectExpr(*keys, "rank - 1 AS profile_id", "centre")
    return Profiles(space, LookupTable.of(nest_profiles(centres, keys), *keys), k)


def _max_rows_per_task(space: FeatureSpace, keys: Sequence[str]) -> int:
    return TASK_VALUES // (space.width + len(keys))


def _find_oversized_groups(
    points: DataFrame, space: FeatureSpace, keys: Sequence[str]
) -> LookupTable | None:
    """Return the groups too large for a single task with their row ``count``, or None if there are none."""
    large_groups = LookupTable.of(
        points.groupBy(*keys)
        .count()
        .where(col("count") > _max_rows_per_task(space, keys)),
        *keys,
    )
    return None if large_groups.is_empty else large_groups


def _collect_sorted_points(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    """Collect a group's points into a matrix sorted by ascending ``_order``.

    To keep only one copy in memory, batches are not retained and the matrix is reordered in place.
    """
    point_buffer = bytearray()
    order_buffer = bytearray()
    for batch in batches:
        point_buffer += (
            to_matrix(batch["point"], width).astype(float, copy=False).tobytes()
        )
        order_buffer += batch["_order"].to_numpy().tobytes()
    sort_indices = np.argsort(np.frombuffer(order_buffer, np.int64))
    matrix = np.frombuffer(point_buffer).reshape(len(sort_indices), width)
    for feature in matrix.T:
        feature[:] = feature[sort_indices]
    return matrix


def _refine(
    points: DataFrame, profiles: Profiles, strides: Sequence[int]
) -> Iterator[Profiles]:
    """Run each iteration count in ``strides`` in turn, yielding the profiles and their statistics after each."""
    keys = profiles.keys
    points = points.select(*profiles.keys, "point")
    matched_points = profiles.groups.join(points, "left_semi")
    has_large_groups = (
        _find_oversized_groups(matched_points, profiles.space, keys) is not None
    )
    for iterations in strides:
        lloyd = LloydOptimizer(
            profiles.space.weights, iterations, _EXACT_TOLERANCE, keep_identity=True
        )
        if has_large_groups:
            states = _build_initial_states(
                profiles.groups.table,
                keys,
                "profiles.profile_id",
                "size(profiles)",
                "profiles.centre",
            )
            refined = _run_distributed_lloyd(
                points, profiles.groups.narrowed(states), keys, lloyd
            )
            profiles = profiles.with_groups(refined)
        else:
            profiles = _refine_in_tasks(matched_points, profiles, lloyd)
        yield profiles


def _refine_in_tasks(
    points: DataFrame, initial: Profiles, lloyd: LloydOptimizer
) -> Profiles:
    keys, width = initial.keys, initial.space.width
    schema, arrow_schema = build_result_schema(
        points, keys, f"profiles array<{MEASURED_PROFILE}>"
    )

    def refine_group(rows: pa.Table, model: pa.Table) -> pa.Table:
        [group] = model.to_pylist()
        result = lloyd.run(
            to_matrix(rows["point"], width), LloydState.from_row(group, width)
        )
        return pa.Table.from_pylist(
            [{**group, "profiles": build_profiles_with_stats(*result, group["ids"])}],
            arrow_schema,
        )

    # The points were filtered by this same table, so re-alias the keys to avoid ambiguous columns in the cogroup.
    aliases = [f"{key} AS {key}" for key in keys]
    models = _build_initial_states(
        initial.groups.table,
        aliases,
        "profiles.profile_id",
        "size(profiles)",
        "profiles.centre",
    )
    return initial.with_groups(
        points.groupBy(*keys)
        .cogroup(models.groupBy(*keys))
        .applyInArrow(refine_group, schema)
    )


def _build_initial_states(
    groups: DataFrame, keys: Sequence[str], ids: str, wanted: str, centres: str
) -> DataFrame:
    """Build each group's initial ``LloydState`` row from SQL expressions for its fields."""
    state_sql = (
        f"CAST(struct({ids}, {wanted}, {centres}, array(), 0) AS struct<{_STATE}>)"
    )
    return groups.selectExpr(*keys, f"inline(array({state_sql}))")


def _run_distributed_lloyd(
    points: DataFrame, initial: LookupTable, keys: Sequence[str], lloyd: LloydOptimizer
) -> DataFrame:
    """Run distributed Lloyd iterations from the ``initial`` states and return the final ``profiles`` with statistics.

    Finished groups are excluded from later passes. If the states have an additional ``k`` key, all values
    of ``k`` share their group's blocks.
    """
    configure_batch_size(points.sparkSession)
    active = initial.table
    finished = []
    width = len(lloyd.weights)
    # Cache the blocks on disk: multi-megabyte arrays can use far more heap than Spark estimates.
    with cached(
        _pack_point_blocks(initial.join(points, "left_semi"), initial.keys, width),
        StorageLevel.DISK_ONLY,
    ) as packed:
        # Add an empty block per state so that groups without points are still processed.
        blocks = packed.union(initial.table.select(*initial.keys, lit(0), lit(b"")))
        while True:
            updated = _update_states(
                _measure_blocks(initial.narrowed(active).join(blocks), keys, lloyd),
                keys,
                lloyd,
            )
            states, active_count = materialize_with_metric(
                reduce(DataFrame.union, finished, updated), count("centres")
            )
            if not active_count:
                return states.select(*keys, "profiles")
            active, finished = states.where("centres IS NOT NULL").drop("profiles"), [
                states.where("centres IS NULL")
            ]


def _pack_point_blocks(points: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Pack each partition's points into single-group binary blocks that Python can read without conversion."""
    schema, arrow_schema = build_result_schema(points, keys, "rows int, block binary")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _fill_blocks(batches, keys, width):
            yield pa.RecordBatch.from_pylist([block], arrow_schema)

    return points.mapInArrow(pack_partition, schema)


def _fill_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], width: int
) -> Iterator[dict]:
    """Yield each block once it has ``BLOCK_ROWS`` rows, flushing all partial blocks when they total ``_PACKING_BYTES``."""
    pending_blocks = {}
    for batch in batches:
        matrix = to_matrix(batch["point"], width)
        for key, indices in split_groups(batch, keys):
            while len(indices):
                block = pending_blocks.setdefault(
                    key, {**dict(zip(keys, key)), "rows": 0, "block": bytearray()}
                )
                chunk, indices = np.split(indices, [BLOCK_ROWS - block["rows"]])
                block["rows"] += len(chunk)
                block["block"] += matrix[chunk].tobytes()
                if block["rows"] == BLOCK_ROWS:
                    yield pending_blocks.pop(key)
        if (
            sum(len(block["block"]) for block in pending_blocks.values())
            >= _PACKING_BYTES
        ):
            yield from pending_blocks.values()
            pending_blocks = {}
    yield from pending_blocks.values()


def _measure_blocks(
    blocks: DataFrame, keys: Sequence[str], lloyd: LloydOptimizer
) -> DataFrame:
    """Aggregate blocks joined with their group's state into one row of state and ``ClusterStats`` per task and group."""
    fields_ddl = ", ".join(
        [_STATE, *(f"{name} array<double>" for name in ClusterStats._fields)]
    )
    (schema, arrow_schema), width = build_result_schema(blocks, keys, fields_ddl), len(
        lloyd.weights
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states, group_stats = {}, {}
        for batch in batches:
            for state, block in zip(
                batch.drop_columns("block").to_pylist(), batch["block"]
            ):
                key = tuple(state[name] for name in keys)
                points = np.frombuffer(block.as_buffer()).reshape(state["rows"], width)
                stats = lloyd.totals(points, LloydState.from_row(state, width))
                states[key], group_stats[key] = state, (
                    group_stats[key].plus(stats) if key in group_stats else stats
                )
        yield pa.RecordBatch.from_pylist(
            [states[key] | stats.to_row() for key, stats in group_stats.items()],
            arrow_schema,
        )

    return blocks.mapInArrow(aggregate_partition, schema)


def _update_states(
    partials: DataFrame, keys: Sequence[str], lloyd: LloydOptimizer
) -> DataFrame:
    """Merge each group's partial statistics and return its next state or its final ``profiles`` with statistics."""
    width = len(lloyd.weights)

    def merge_stats(left: dict, right: dict) -> dict:
        return (
            left
            | ClusterStats.from_row(left, width)
            .plus(ClusterStats.from_row(right, width))
            .to_row()
        )

    def advance_state(group: dict) -> list[dict]:
        state = LloydState.from_row(group, width)
        stats = ClusterStats.from_row(group, width)
        if next_state := lloyd.advance(state, stats):
            centres = next_state.centres.tolist()
            candidates = next_state.candidates.tolist()
            return [
                group
                | {
                    "centres": centres,
                    "candidates": candidates,
                    "moves": next_state.moves,
                }
            ]
        return [
            group
            | {
                "centres": None,
                "profiles": build_profiles_with_stats(
                    state.centres, stats, group["ids"]
                ),
            }
        ]

    schema, _ = build_result_schema(
        partials, keys, f"{_STATE}, profiles array<{MEASURED_PROFILE}>"
    )
    return merge_partials(partials, keys, merge_stats, advance_state, schema)
