"""Executor-side helpers for processing Arrow batches and converting them to and from NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Number of buckets per group used to pre-aggregate partial results before the final merge.
MERGE_BUCKETS = 256
# Large rows, such as documents or blocks of points, reach Spark's default 64 MB Arrow batch limit. The executor
# and each worker hold several off-heap copies of a batch, so use a lower limit.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def build_result_schema(
    source: DataFrame, keys: Sequence[str], columns_ddl: str
) -> tuple[StructType, pa.Schema]:
    """Build Spark and Arrow output schemas with the source's ``keys`` followed by the fields in ``columns_ddl``."""
    key_fields = [StructField(key, source.schema[key].dataType) for key in keys]
    schema = StructType(key_fields + StructType.fromDDL(columns_ddl).fields)
    return schema, to_arrow_schema(schema)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of approximately ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct grouping key in the batch with its row indices."""
    row_indices = np.arange(batch.num_rows)
    if not keys:
        yield from [((), row_indices)] if batch.num_rows else []
        return
    indexed = pa.table(batch.select(keys)).append_column("_row", pa.array(row_indices))
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for key, group_indices in zip(
        zip(*(groups[name].to_pylist() for name in keys)), groups["_row_list"]
    ):
        yield key, group_indices.values.to_numpy()


def merge_partials(
    partials: DataFrame,
    keys: Sequence[str],
    merge: Callable[[dict, dict], dict],
    finalize: Callable[[dict], list[dict]],
    schema: StructType,
) -> DataFrame:
    """Combine each group's partial aggregates with ``merge``, then ``finalize`` the result into rows of ``schema``.

    Uses two-level tree aggregation so that no single task receives a row from every upstream task.
    """

    def aggregate(
        df: DataFrame,
        by: list[str],
        to_rows: Callable[[dict], list[dict]],
        output_schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(output_schema)

        def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merged = reduce(
                merge, (row for batch in batches for row in batch.to_pylist())
            )
            yield pa.RecordBatch.from_pylist(to_rows(merged), arrow_schema)

        return df.groupBy(*by).applyInArrow(reduce_group, output_schema)

    salted = partials.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS)
    return aggregate(
        aggregate(salted, [*keys, "_lane"], lambda row: [row], partials.schema),
        list(keys),
        finalize,
        schema,
    )
