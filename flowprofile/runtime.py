"""Spark session utilities: shared working storage, checkpointing, bounded collects and concurrent jobs."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="flowprofile-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path in shared storage."""
    return f"{get_shared_dir(spark)}/flowprofile/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def materialize_with_metric(table: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame with ``materialize`` and compute an aggregate metric in the same job.

    This uses a named metric, because an ``Observation`` leaves the session unserialisable, which breaks
    MLlib models that refer to it.
    """
    metric_name = f"measure_{uuid.uuid4().hex}"
    observed = table.observe(metric_name, metric)
    checkpointed = materialize(observed)
    return checkpointed, observed._jdf.queryExecution().observedMetrics().apply(
        metric_name
    ).get(0)


def stage(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use for large tables that benefit from column pruning."""
    spark = table.sparkSession
    path = new_work_dir(spark, prefix)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def stage_compact(table: DataFrame, prefix: str) -> DataFrame:
    """Rebalance and ``stage`` a narrow or filtered DataFrame to avoid small or unevenly sized files."""
    return stage(table.hint("rebalance"), prefix)


def estimate_file_count(source: DataFrame, target_file_bytes: int = 128 * 2**20) -> int:
    """Estimate how many files of the target size a copy of a scanned table needs, with at least one per core."""
    spark = source.sparkSession
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    estimated_bytes = source.rdd.getNumPartitions() * to_bytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return max(
        estimated_bytes // target_file_bytes, spark.sparkContext.defaultParallelism
    )


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    pending_condition: str,
    prefix: str,
) -> DataFrame:
    """Apply ``step`` until no row matches the SQL predicate ``pending_condition``, checkpointing each iteration.

    A checkpoint retains its plan's size estimate, and each self-join squares it until the number becomes too large
    to compute with. Staging to Parquet every few iterations resets the estimate.
    """
    for iteration in itertools.count(1):
        state, pending_count = materialize_with_metric(
            state, count_if(expr(pending_condition))
        )
        if not pending_count:
            return state
        state = step(state if iteration % 4 else stage(state, prefix))


@contextmanager
def cached(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions are recomputed after executor loss."""
    try:
        yield table.persist(level)
    finally:
        table.unpersist()


def collect_bounded(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a manually maintained lookup table, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
