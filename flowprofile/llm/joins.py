"""Join helpers that avoid shuffling document text or mitigate skew from hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, struct

from flowprofile.runtime import materialize_with_metric, new_work_dir

# Maximum number of IDs to broadcast: 8 MB raw, about 80 MB as a hash table.
BROADCAST_IDS = 1_000_000


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key so that the result can be joined back onto skewed input.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    Grouping by a struct prevents the join from reusing the aggregate's partitioning, which would
    pin each key to one task.
    """
    aggregated = rows.groupBy(struct(*keys).alias("_key")).agg(*aggregates)
    return aggregated.select("_key.*", *aggregated.columns[1:])


def materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize the non-null ``doc_id`` values, adding a broadcast hint if there are at most ``BROADCAST_IDS``.

    Otherwise the join shuffles by document ID, which is not prone to skew.
    """
    materialized, n_ids = materialize_with_metric(
        ids.select(col("doc_id").alias("doc_id")).dropna(), count("*")
    )
    return broadcast(materialized) if n_ids <= BROADCAST_IDS else materialized


def only(docs: DataFrame, ids: DataFrame, key: Column | None = None) -> DataFrame:
    """Return the documents whose join ``key`` (default: ``doc_id``) is in ``ids``."""
    lookup = materialize_ids(ids)
    return docs.join(
        lookup,
        (docs["doc_id"] if key is None else key) == lookup["doc_id"],
        "left_semi",
    )


def exclude_ids(
    docs: DataFrame, ids: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the documents whose join ``key`` (default: ``doc_id``) is null or not in ``ids``."""
    lookup = materialize_ids(ids)
    return docs.join(
        lookup,
        (docs["doc_id"] if key is None else key) == lookup["doc_id"],
        "left_anti",
    )


def get_shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage_bucketed(table: DataFrame, key: str, purpose: str) -> DataFrame:
    """Write a table to shared storage, bucketed by ``key`` so that joins shuffle only the other side.

    The catalog entry is only needed for the bucketing metadata and is dropped before returning.
    """
    spark = table.sparkSession
    table_name = f"flowprofile_{uuid.uuid4().hex}"
    table.write.bucketBy(get_shuffle_partitions(table), key).saveAsTable(
        table_name, "parquet", path=new_work_dir(spark, purpose)
    )
    bucketed = spark.table(table_name).select(*table.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def in_sample(sample_hash: Column, size: int, population: Column | int) -> Column:
    """Test whether a uniform 64-bit hash is among roughly the lowest ``size`` of a population, oversampling slightly.

    Apply this filter before ``orderBy().limit()``, which would otherwise take ``size`` rows from every task.
    """
    return (sample_hash / 2.0**64 + 0.5) * population <= 1.25 * size
