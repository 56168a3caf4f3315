"""Skew-resistant joins and window operations."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from flowprofile.functions.sql import column
from flowprofile.runtime import materialize, materialize_with_metric

BROADCAST_BYTES = 128 * 2**20
HOT_KEYS = 10_000
STREAM_LANES = 32
WINDOW_ROWS = 2_000_000


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with one row per key and a measured size, for joining to large DataFrames."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> LookupTable:
        row_json = to_json(struct(*map(column, table.columns)))
        materialized, size_bytes = materialize_with_metric(
            table, F.sum(octet_length(row_json))
        )
        return cls(materialized, keys, size_bytes or 0)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def narrowed(self, table: DataFrame, copies: int = 1) -> LookupTable:
        """Wrap a derived ``table``, bounding its size by assuming each value appears at most ``copies`` times."""
        return replace(self, table=table, size_bytes=copies * self.size_bytes)

    def by(self, *keys: str) -> LookupTable:
        """Return the same lookup with different join keys, which must also uniquely identify its rows."""
        return replace(self, keys=keys)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup to ``rows``, using a broadcast join if it is small enough and a shuffle join otherwise.

        The ``HOT_KEYS`` most frequent keys bypass the shuffle through a separate broadcast join, so no
        shuffled key accounts for more than 0.01% of the rows. Key frequencies are unknown for a stream, so
        its rows are salted into ``STREAM_LANES`` buckets and the lookup is replicated for each salt value.
        """
        keys = list(self.keys)
        if self.size_bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self.table), keys, how)
        if rows.isStreaming:
            salted_rows = rows.withColumn("_lane", pmod(F.hash("*"), lit(STREAM_LANES)))
            salted_lookup = self.table.withColumn(
                "_lane", explode(lit(list(range(STREAM_LANES))))
            )
            return salted_rows.join(salted_lookup, [*keys, "_lane"], how).drop("_lane")
        key_counts = rows.groupBy(struct(*keys).alias("_hot")).count()
        hot_keys = broadcast(
            materialize(
                key_counts.orderBy(desc("count")).limit(HOT_KEYS).select("_hot")
            )
        )
        # Struct equality treats null fields as equal, so a frequent null key also bypasses the shuffle.
        is_hot = struct(*keys) == col("_hot")
        hot_lookup = broadcast(self.table.join(hot_keys, is_hot, "left_semi"))
        hot_joined = rows.join(hot_keys, is_hot, "left_semi").join(
            hot_lookup, keys, how
        )
        return hot_joined.unionByName(
            rows.join(hot_keys, is_hot, "left_anti").join(self.table, keys, how)
        )


def top_n_per_group(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a one-based ``rank``. Spark applies the limit per task first."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return table.withColumn("rank", rank).where(col("rank") <= n)


def add_running_totals(
    table: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add the named running totals, including the current row. ``order`` must be unique within each group.

    ``largest_group`` is an upper bound on rows per group. Up to ``WINDOW_ROWS``, a plain window is used.
    Above that, or without a bound, the table is range-partitioned and the partitions are summed in parallel,
    each offset by the total of the preceding partitions.
    """

    def running_window(*partition_cols: Column | str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if largest_group is not None and largest_group <= WINDOW_ROWS:
        return table.withColumns(
            {
                name: F.sum(value).over(running_window(*by))
                for name, value in totals.items()
            }
        )

    partitioned = materialize(
        table.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range", *by).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in totals
        ]
    )
    offsets = subtotals.select(
        struct("_range", *by).alias("_of"), offset_struct.alias("_start")
    )
    partition_window = running_window("_range", *by)
    return (
        partitioned.join(offsets, struct("_range", *by) == col("_of"))
        .withColumns(
            {
                name: col("_start")[name] + F.sum(v).over(partition_window)
                for name, v in totals.items()
            }
        )
        .drop("_range", "_of", "_start")
    )


def add_row_numbers(
    table: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers in the given order, without moving a large table to a single partition."""
    table, row_count = materialize_with_metric(table, count("*"))
    numbered = add_running_totals(
        table, (), order, {output_col: lit(1)}, largest_group=row_count
    )
    return numbered.withColumn(output_col, (col(output_col) - 1).cast("int"))


def build_string_index(table: DataFrame, input_col: str, index_col: str) -> DataFrame:
    """Map a column's non-null values to zero-based indices by descending frequency, breaking ties by value."""
    counts = table.where(col(input_col).isNotNull()).groupBy(input_col).count()
    return add_row_numbers(counts, [desc("count"), input_col], index_col).select(
        input_col, index_col
    )


def compute_content_hash(table: DataFrame) -> str:
    """Hash the table's schema and rows, independently of row order, partitioning and storage location."""
    row_hash = xxhash64(
        "*", array(*(column(name).isNull() for name in table.columns))
    ).cast("decimal(38, 0)")
    row_count, hash_sum = table.agg(count("*"), F.sum(row_hash)).first()
    return hashlib.sha256(
        f"{table.schema.simpleString()} {row_count} {hash_sum}".encode()
    ).hexdigest()
