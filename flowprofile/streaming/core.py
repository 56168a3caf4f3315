"""Shared streaming utilities: the file source, deduplication and fault-tolerant sinks.

Each query processes all available data and then stops. When rerun with the same output directory, it resumes
from its checkpoint and processes only new files.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flowprofile.runtime import is_local
from flowprofile.sources.store import Store, UpsertTable
from flowprofile.sources.tables import SCHEMAS, table_path

BATCH_BYTES_PER_CORE = 128 * 2**20

# Use RocksDB because deduplication keeps every ID in state, which can outgrow the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents queries that start concurrently from unsetting each other's session config.
_STARTING = threading.Lock()


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's Parquet files using its declared schema, with a size limit per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    # The file source requires a directory or glob; this glob matches the table whether it is a directory or a file.
    return reader.parquet(
        re.sub(r"\.parquet$", ".{parquet}", table_path(data_dir, name))
    )


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. There is no watermark, so state never expires and late rows are accepted."""
    return stream.dropDuplicates(list(key))


def append_to(
    stream: DataFrame, store: Store, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream to a Parquet table with exactly-once semantics, and return the table."""
    path = f"{store.path}/rows"
    _run_to_completion(
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        store,
    )
    return store.spark.read.schema(stream.schema).parquet(path)


def upsert_to(aggregate: DataFrame, store: Store, keys: Sequence[str]) -> DataFrame:
    """Upsert a streaming aggregate into a stored table, and return the table.

    Each micro-batch writes only the updated groups. The values are totals rather than increments, so
    replaying a batch after a restart is idempotent.
    """
    table = UpsertTable(store, tuple(keys))
    for_each_batch(
        aggregate, store, lambda batch_df, _: table.merge(batch_df), "update"
    )
    return (
        table.read()
        if table.exists()
        else store.spark.createDataFrame([], aggregate.schema)
    )


def for_each_batch(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _run_to_completion(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch), store
    )


def _run_to_completion(writer: DataStreamWriter, store: Store) -> None:
    with _STARTING, _default_state_config(store.spark):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{store.path}/checkpoint"
        )
    query.awaitTermination()


@contextmanager
def _default_state_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings while a query starts and copies the session config.

    State partitions are not coalesced at run time, so local mode defaults to one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
