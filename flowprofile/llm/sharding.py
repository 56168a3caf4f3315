"""Split a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a hash of their text, which randomizes the order and keeps identical texts adjacent. The
*splitters* (shard boundaries) are computed from a narrow table of keys and sizes: each pass counts the exact bytes
between candidate boundaries, and refines the histogram wherever a splitter is not yet within tolerance. The full
documents are then shuffled only once. Everything is implemented with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from flowprofile.llm.joins import get_shuffle_partitions
from flowprofile.operators.relational import add_running_totals
from flowprofile.runtime import stage, stage_compact

KEY_BITS = 56
# Each pass divides the key range containing an unresolved splitter into 2 ** PROBE_BITS buckets.
PROBE_BITS = 8
# Tasks sort by cell (a key range with at most about this much text), so none has to sort an entire large shard.
CELL_BYTES = 128 * 2**20

_ADDED_COLUMNS = ("size", "shard", "slot")


def shard_documents(
    docs: DataFrame, num_shards: int = 8, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1) and the contiguous, zero-based indices ``shard`` and ``slot``.

    A shard's byte size differs from the mean by at most the fraction ``tolerance``, or by the largest document if
    that is greater. Identical texts share a shard: a duplicate group that exceeds the tolerance is pinned to one,
    and is split across shards only if it fits in none. The result is independent of the input partitioning.

    A null text has size 1. Ids may be null. Duplicate rows each get a slot and are distributed like other duplicate
    texts. Small inputs may leave a shard empty. Existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive.")
    size = coalesce(octet_length("text").cast("long"), lit(0)) + 1
    packed_df = docs.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("doc"), "doc_id", "text"
    )
    hashed_df = packed_df.withColumns(
        {"group": xxhash64(lit(seed), "text"), "size": size}
    ).drop("text")
    sizes_df = stage_compact(hashed_df.drop("doc"), "shard-keys")
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    mean_bytes = total_bytes / num_shards

    skewed_groups, pinned_bytes = _assign_skewed_groups(
        sizes_df, num_shards, mean_bytes, tolerance
    )
    hashed_df, sizes_df = _salt_duplicate_rows(
        hashed_df, sizes_df, list(skewed_groups), tolerance * mean_bytes
    )
    targets = list(accumulate(mean_bytes - used_bytes for used_bytes in pinned_bytes))[
        :-1
    ]
    splitters = find_splitters(
        _with_sort_key(sizes_df, skewed_groups).where("pinned IS NULL"),
        targets,
        slack=tolerance * mean_bytes / 2,
    )

    num_cells = max(total_bytes // CELL_BYTES, get_shuffle_partitions(docs))
    partition_cols = {
        "shard": coalesce("pinned", _range_partition_index(col("key"), splitters)),
        "cell": expr(f"int(key div {-(-(2**KEY_BITS) // num_cells)})"),
    }
    counts_df = (
        _with_sort_key(sizes_df, skewed_groups)
        .withColumns(partition_cols)
        .groupBy(*partition_cols)
        .count()
    )
    # Prepend a sentinel row to each cell to offset its slots by the row count of the shard's preceding cells.
    offsets_df = add_running_totals(
        counts_df, ["shard"], ["cell"], {"through": col("count")}
    )
    offsets_df = offsets_df.selectExpr(
        *partition_cols, "-1L AS key", "through - count - 1 AS step"
    )
    increments_df = (
        _with_sort_key(hashed_df, skewed_groups)
        .withColumns({**partition_cols, "step": lit(1)})
        .unionByName(offsets_df, allowMissingColumns=True)
    )
    slot_window = (
        Window.partitionBy("cell", "shard")
        .orderBy("key", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = increments_df.repartitionById(num_cells, "cell").withColumn(
        "slot", F.sum("step").over(slot_window)
    )
    return numbered_df.where("key >= 0").select("doc.*", "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``shard_documents`` as Parquet partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys_df: DataFrame, targets: Sequence[float], slack: float
) -> list[int]:
    """Find a boundary per target such that the total ``size`` of rows with a lower ``key`` is within ``slack`` of it.

    If a single key is too large to allow that, the boundary falls on the nearer side of that key. Each pass
    collects at most ``2 ** PROBE_BITS`` sums per target to the driver.
    """
    splitters = []
    pending = [(target, 0, 0) for target in targets]
    for shift in range(KEY_BITS - PROBE_BITS, -1, -PROBE_BITS):
        if not pending:
            break
        candidates_df = keys_df.where(
            shiftright("key", shift + PROBE_BITS).isin(
                {prefix for _, prefix, _ in pending}
            )
        )
        histogram_df = candidates_df.groupBy(shiftright("key", shift)).agg(
            F.sum("size"), F.min("key") < F.max("key")
        )
        histogram = {
            bucket: (size, is_splittable)
            for bucket, size, is_splittable in histogram_df.collect()
        }
        next_pending = []
        for target, prefix, bytes_below in pending:
            for bucket in range(prefix << PROBE_BITS, (prefix + 1) << PROBE_BITS):
                size, is_splittable = histogram.get(bucket, (0, False))
                if bytes_below + size > target:
                    break
                bytes_below += size
            else:
                bucket, size, is_splittable = bucket + 1, 0, False
            error, boundary = min(
                (abs(target - bytes_below), bucket),
                (abs(bytes_below + size - target), bucket + 1),
            )
            if error > slack and is_splittable:
                next_pending.append((target, bucket, bytes_below))
            else:
                splitters.append(boundary << shift)
        pending = next_pending
    return sorted(splitters)


def _assign_skewed_groups(
    sizes_df: DataFrame, num_shards: int, mean_bytes: float, tolerance: float
) -> tuple[dict[int, int | None], list[int]]:
    """Pin duplicate groups that exceed the tolerance to shards; return the assignments and pinned bytes per shard.

    A group that fits in no shard maps to None. There are fewer than ``num_shards / tolerance`` skewed groups.
    """
    assignments, pinned_bytes = {}, [0] * num_shards
    for size, group in _find_skewed_keys(
        sizes_df, col("group"), tolerance * mean_bytes
    ):
        least_loaded = pinned_bytes.index(min(pinned_bytes))
        fits = pinned_bytes[least_loaded] + size <= mean_bytes
        assignments[group] = least_loaded if fits else None
        pinned_bytes[least_loaded] += size if fits else 0
    return assignments, pinned_bytes


def _find_skewed_keys(
    sizes_df: DataFrame, key: Column, max_bytes: float
) -> list[tuple[int, int]]:
    """Return ``(bytes, key)`` for each duplicated key whose rows total more than ``max_bytes``, largest first."""
    key_stats_df = sizes_df.groupBy(key.alias("key")).agg(
        F.sum("size").alias("bytes"), count("*").alias("copies")
    )
    skewed_df = key_stats_df.where(
        (col("copies") > 1) & (col("bytes") > max_bytes)
    ).select("bytes", "key")
    return sorted(skewed_df.collect(), reverse=True)


def _salt_duplicate_rows(
    hashed_df: DataFrame,
    sizes_df: DataFrame,
    skewed_groups: list[int],
    max_bytes: float,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``repeat`` salt to both DataFrames for rows that share an id and text and total over ``max_bytes``.

    These rows are materialized with their generated ids, so later passes and task retries see the same salts.
    """
    row_hash = xxhash64("group", "doc_id")
    null_salt = {"repeat": lit(None).cast("long")}
    skewed_keys = skewed_groups and _find_skewed_keys(
        sizes_df.where(col("group").isin(skewed_groups)), row_hash, max_bytes
    )
    if not skewed_keys:
        return hashed_df.withColumns(null_salt), sizes_df.withColumns(null_salt)
    needs_salt = row_hash.isin([key for _, key in skewed_keys])
    duplicates_df = stage(
        hashed_df.where(needs_salt).withColumn("serial", monotonically_increasing_id()),
        "shard-repeats",
    )
    salted_df = add_running_totals(
        duplicates_df, ["group", "doc_id"], ["serial"], {"repeat": lit(1)}
    )
    return tuple(
        df.where(~needs_salt)
        .withColumns(null_salt)
        .union(salted_df.select(*df.columns, "repeat"))
        for df in (hashed_df, sizes_df)
    )


def _with_sort_key(df: DataFrame, skewed_groups: dict[int, int | None]) -> DataFrame:
    """Add the sort ``key`` and the ``pinned`` shard, if any. Rows in skewed groups get salted keys."""
    is_skewed = col("group").isin(list(skewed_groups))
    shard_by_group = map_from_arrays(
        lit(list(skewed_groups)).cast("array<long>"),
        lit(list(skewed_groups.values())).cast("array<int>"),
    )
    key = when(is_skewed, xxhash64("group", "doc_id", "repeat")).otherwise(col("group"))
    pinned_shard = when(is_skewed, try_element_at(shard_by_group, "group"))
    return df.withColumns(
        {"key": shiftrightunsigned(key, 64 - KEY_BITS), "pinned": pinned_shard}
    )


def _range_partition_index(key: Column, splitters: Sequence[int]) -> Column:
    """Count the sorted splitters less than or equal to ``key`` using binary search."""
    splitter_array = lit(list(splitters)).cast("array<long>")
    steps = lit(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(splitter_array, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
