"""Run NumPy code over a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct

from flowprofile.functions.arrow import build_result_schema, configure_batch_size
from flowprofile.functions.sql import column
from flowprofile.llm.arrays import chunk_by_size, run_offsets

# Target bytes of text per batch, small enough for the derived arrays to fit in a core's cache.
SLICE_BYTES = 2**19
# Per-row overhead added to the text size, which also caps the number of rows in a batch.
ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols``, to avoid name collisions in operators."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_utf8(), *extra_cols
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    size_bytes: int = SLICE_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Batches:
    """Split batches to hold about ``size_bytes`` of ``text`` each. An oversized text gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in chunk_by_size(sizes + row_bytes, size_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns: those in ``keep``, then ``output_ddl``."""
    schema, arrow_schema = build_result_schema(df, keep, output_ddl)
    configure_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    size_bytes: int = SLICE_BYTES,
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and return each row's ``keep`` columns followed by the results."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, size_bytes, row_bytes):
            yield [*(batch[name] for name in keep), *func(batch["text"])]

    return map_batches(
        df.select(*dict.fromkeys([*keep, "text"])), process_partition, output_ddl, keep
    )


def map_documents(
    docs: DataFrame, func: Callable[[pa.Array], Columns], output_ddl: str
) -> DataFrame:
    """Like ``map_texts``, but ``func`` returns the updated texts followed by the columns in ``output_ddl``.

    The full input row, with its updated text, is nested in the struct ``doc`` to avoid name collisions.
    """
    aliases = {
        name: f"_{index}" for index, name in enumerate(docs.columns) if name != "text"
    }
    aliased_df = docs.select(
        sanitize_utf8(), *(column(name).alias(alias) for name, alias in aliases.items())
    )
    mapped_df = map_texts(
        aliased_df, func, f"text string, {output_ddl}", keep=list(aliases.values())
    )
    doc = struct(*(col(aliases.get(name, name)).alias(name) for name in docs.columns))
    return mapped_df.select(doc.alias("doc"), *mapped_df.columns[len(aliases) + 1 :])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Repartition by integer keys and call ``func`` on batches of complete groups, sorted by key.

    Unlike ``applyInArrow``, one call handles thousands of small groups. The caller must bound the group size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffered = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*buffered, batch])
            last_group_start = run_offsets(*(rows[key].to_numpy() for key in keys))[-2]
            buffered = [rows[last_group_start:]]
            if last_group_start:
                yield from func(rows[:last_group_start])
        for rows in buffered:
            yield from func(rows)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, output_ddl
    )


def sum_counts(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], np.ndarray],
    num_counters: int,
    row_bytes: int = ROW_BYTES,
) -> np.ndarray:
    """Sum the arrays of ``num_counters`` counts that ``count_func`` returns for each batch.

    Counts are pre-aggregated within each partition, then shuffled by counter index and summed.
    """

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(num_counters)
        for batch in rebatch_by_text_size(batches, row_bytes=row_bytes):
            totals += count_func(batch)
        nonzero_indices = np.flatnonzero(totals)
        yield [nonzero_indices, totals[nonzero_indices]]

    counter_sums = (
        map_batches(df, aggregate_partition, "counter int, n double")
        .groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(num_counters)
    totals[counter_sums["counter"].to_numpy()] = counter_sums["n"].to_numpy()
    return totals


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    """Convert to an Arrow array, reinterpreting uint64 hashes as int64 because Spark has no unsigned integers."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
