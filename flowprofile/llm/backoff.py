"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), implemented as a join and a sum.

The model is a table of counts per n-gram length, partitioned by the hash of the n-gram. It is never
broadcast or pruned. Scoring explodes the documents into n-grams, joins them with the matching partition
of the count table, and sums the resulting log scores per document.

One Spark row per n-gram would shuffle many times the size of the corpus, so documents are processed in
*blocks*, and each row is a *run*: the distinct n-grams of one block in one partition, sorted and
compressed. A frequent n-gram is therefore sent to its partition once per block and cannot cause skew. For
each run, the join returns only the counts, in key order.

With millions of partitions a run would shrink to a single n-gram. Above ``FAN_OUT`` partitions, runs therefore
cover coarser key ranges and go to *relays*: intermediate combiners that merge the runs of many blocks and
look up the counts for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from flowprofile.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from flowprofile.llm.joins import get_shuffle_partitions, stage_bucketed
from flowprofile.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_text_size,
)
from flowprofile.llm.texts import TokenizedTexts, ngrams
from flowprofile.runtime import stage

# Number of hash bits used as the n-gram key.
KEY_BITS = 56
# Words per block and per count table partition. A task needs about 120 bytes of memory per word.
TASK_WORDS = 1_000_000
# Maximum number of runs a block or relay emits per n-gram length. Two levels cover 6e13 words.
FAN_OUT = 8192

# A run is a lookup request from a block or relay or, if ``source`` is negative, a set of stored counts.
_RUNS = "n int, partition int, source long, keys binary, counts binary"
_ANSWERS = "n int, partition int, source long, counts binary"


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus of ``n_words`` words. ``table`` has one row per n-gram length and partition."""

    table: DataFrame
    order: int
    n_words: int


def count_ngrams(
    corpus: DataFrame, order: int = 3, task_words: int = TASK_WORDS
) -> NgramCounts:
    """Count all n-grams of 1 to ``order`` words and stage the table for scoring other documents."""
    blocks, n_words = _stage_word_blocks(corpus, task_words)
    partitioner = _RangePartitioner.of(blocks, n_words / task_words)
    runs = partitioner.relayed(_emit_ngram_runs(blocks, order, partitioner, weight=1))
    table = partitioner.by_partition(runs).applyInArrow(
        lambda group: _sum_runs(group, partitioner), _RUNS
    )
    return NgramCounts(stage(table, "ngram-counts"), order, n_words)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = 0.4,
    task_words: int = TASK_WORDS,
) -> DataFrame:
    """Score every document against the counts of another corpus.

    Words are split on whitespace and compared exactly. A word's score is the count of the longest known
    n-gram ending in it, divided by the count of that n-gram's context, and multiplied by ``backoff`` for
    each available context word that had to be dropped. Unknown words get a pseudo-count of 0.5.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unknown``, ``log_score`` (the
    sum of the log10 word scores) and ``perplexity``. Text that is null or has no words gets a log score of 0
    and a null perplexity. IDs may be null or duplicated.
    """
    blocks, n_words = _stage_word_blocks(docs, task_words)
    partitioner = _RangePartitioner.of(blocks, (n_words + counts.n_words) / task_words)

    def repartition_counts(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield _partition_by_key_range(
                row["n"],
                row["source"],
                _decode_delta_keys(row["keys"]),
                _decompress_ints(row["counts"]),
                partitioner.coarse_width,
            )

    runs = _emit_ngram_runs(blocks, counts.order, partitioner, weight=0).union(
        counts.table.mapInArrow(repartition_counts, _RUNS)
    )
    return _BackoffScorer(
        counts.order, counts.n_words, backoff, leave_out=False
    ).scores(blocks, partitioner.answers(runs))


def score_corpus(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, task_words: int = TASK_WORDS
) -> DataFrame:
    """Score every document against all the others (leave-one-out), as ``score_documents`` would.

    A document's own n-grams are subtracted from the counts; otherwise all would be known and it would never
    back off. Copies and duplicate rows count as separate documents. Counting and joining share one shuffle.
    """
    blocks, n_words = _stage_word_blocks(docs, task_words)
    partitioner = _RangePartitioner.of(blocks, n_words / task_words)
    lookup_results = partitioner.answers(
        _emit_ngram_runs(blocks, order, partitioner, weight=1)
    )
    return _BackoffScorer(order, n_words, backoff, leave_out=True).scores(
        blocks, lookup_results
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Splits the key space into ``coarse`` ranges, each with ``fine`` partitions and ``fine`` relays."""

    coarse: int
    fine: int

    @classmethod
    def of(cls, blocks: DataFrame, partitions: float) -> _RangePartitioner:
        partitions = max(partitions, get_shuffle_partitions(blocks))
        fine = math.ceil(partitions / FAN_OUT)
        return cls(math.ceil(partitions / fine), fine)

    @property
    def width(self) -> int:
        return -(-(2**KEY_BITS) // (self.coarse * self.fine))

    @property
    def coarse_width(self) -> int:
        return self.width * self.fine

    def relayed(self, runs: DataFrame) -> DataFrame:
        """Merge coarse runs per relay and split them by fine partition. This is a no-op if there are no relays."""

        def merge_runs(group: pa.Table) -> pa.Table:
            keys, totals, _ = _build_count_table(group)
            return pa.table(
                _partition_by_key_range(
                    group["n"][0].as_py(),
                    group["relay"][0].as_py(),
                    keys,
                    totals,
                    self.width,
                )
            )

        return (
            runs
            if self.fine == 1
            else self._by_relay(runs).applyInArrow(merge_runs, _RUNS)
        )

    def by_partition(self, runs: DataFrame) -> GroupedData:
        """Group runs with one task per partition. Hash partitioning would give some tasks several and others none."""
        return runs.repartitionById(self.coarse * self.fine, "partition").groupBy(
            "partition", "n"
        )

    def answers(self, runs: DataFrame) -> DataFrame:
        """Look up the total count of each key in every run emitted by a block."""
        joined = self.by_partition(self.relayed(runs)).applyInArrow(
            lambda group: _lookup_counts(group), _ANSWERS
        )
        if self.fine == 1:
            return joined
        results_by_relay = joined.selectExpr(
            "*", f"int(partition div {self.fine}) AS coarse"
        ).groupBy("n", "coarse", "source")
        return (
            self._by_relay(runs)
            .cogroup(results_by_relay)
            .applyInArrow(
                lambda group, results: _lookup_counts(group, results), _ANSWERS
            )
        )

    def _by_relay(self, runs: DataFrame) -> GroupedData:
        relay = pmod(xxhash64("source"), lit(self.fine))
        return runs.withColumn("relay", relay).groupBy("n", "partition", "relay")


def _stage_word_blocks(docs: DataFrame, task_words: int) -> tuple[DataFrame, int]:
    """Return the documents as blocks of dictionary-encoded words, along with the total word count.

    The blocks are staged so that every task sees the same contents for a given block.
    """
    schema = "doc_ids array<long>, sizes array<long>, n_words long, vocabulary binary, words binary"
    blocks = map_batches(
        select_id_and_text(docs), partial(_build_word_blocks, task_words), schema
    )
    blocks = stage_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()),
        "block",
        "word-blocks",
    )
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


def _emit_ngram_runs(
    blocks: DataFrame, order: int, partitioner: _RangePartitioner, weight: int
) -> DataFrame:
    """Emit each block's n-grams as coarse runs, with their counts multiplied by ``weight``."""
    if order < 1:
        raise ValueError("order must be at least 1.")

    def explode_ngrams(batches: Batches) -> Batches:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            words = _words(block)
            for n in range(1, order + 1):
                keys, counts = np.unique(
                    _ngram_keys(words, n).values, return_counts=True
                )
                yield _partition_by_key_range(
                    n,
                    block["block"][0].as_py(),
                    keys,
                    weight * counts,
                    partitioner.coarse_width,
                )

    return blocks.drop("doc_ids").mapInArrow(explode_ngrams, _RUNS)


def _partition_by_key_range(
    n: int, source: int, keys: np.ndarray, counts: np.ndarray, width: int
) -> pa.RecordBatch:
    """Split sorted keys and their counts into one run per key range of size ``width``."""
    offsets = run_offsets(keys // width)
    runs = [slice(*bounds) for bounds in pairwise(offsets)]
    return pa.record_batch(
        {
            "n": np.full(len(runs), n, np.int32),
            "partition": (keys[offsets[:-1]] // width).astype(np.int32),
            "source": np.full(len(runs), source, np.int64),
            "keys": pa.array(
                [_compress_ints(np.diff(keys[run], prepend=0)) for run in runs],
                pa.binary(),
            ),
            "counts": pa.array(
                [_compress_ints(counts[run]) for run in runs], pa.binary()
            ),
        }
    )


def _build_word_blocks(task_words: int, batches: Batches) -> Iterator[Columns]:
    def encode_block(parts: list[tuple[list, RaggedArray]]) -> Columns:
        encoded = pa.array(
            np.concatenate([words.values for _, words in parts])
        ).dictionary_encode()
        # Give frequent words the smallest indices, which compress best.
        by_frequency = np.argsort(-np.bincount(encoded.indices))
        packed = _compress_ints(
            encoded.dictionary.to_numpy()[by_frequency]
        ), _compress_ints(np.argsort(by_frequency)[encoded.indices])
        sizes = np.concatenate([words.sizes for _, words in parts])
        return [
            [value]
            for value in (
                [doc_id for ids, _ in parts for doc_id in ids],
                sizes,
                len(encoded),
                *packed,
            )
        ]

    buffer, buffer_size = [], 0
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.split(batch["text"]).hashes
        buffer.append((batch["doc_id"].to_pylist(), words))
        buffer_size += len(words.values) + len(words)
        if buffer_size >= task_words:
            yield encode_block(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield encode_block(buffer)


def _words(block: pa.RecordBatch | pa.Table) -> RaggedArray:
    vocabulary, indices = (
        _decompress_ints(block[name][0].as_py()) for name in ("vocabulary", "words")
    )
    return RaggedArray(
        vocabulary.view(np.uint64)[indices],
        sizes_to_offsets(block["sizes"][0].values.to_numpy()),
    )


def _ngram_keys(words: RaggedArray, n: int) -> RaggedArray:
    hashes = ngrams(words, n)
    return RaggedArray(
        (hashes.values >> np.uint64(64 - KEY_BITS)).view(np.int64), hashes.offsets
    )


def _build_count_table(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return a partition's sorted distinct keys, their total counts, and each run's indices into those keys."""
    keys = [_decode_delta_keys(packed) for packed in runs["keys"].to_pylist()]
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    key_indices = RaggedArray(inverse, sizes_to_offsets([len(run) for run in keys]))
    totals = np.zeros(len(distinct_keys), np.int64)
    for run, packed in enumerate(runs["counts"].to_pylist()):
        totals[key_indices.row(run)] += _decompress_ints(packed)
    return distinct_keys, totals, key_indices


def _sum_runs(runs: pa.Table, partitioner: _RangePartitioner) -> pa.Table:
    keys, totals, _ = _build_count_table(runs)
    return pa.table(
        _partition_by_key_range(
            runs["n"][0].as_py(),
            -1 - runs["partition"][0].as_py(),
            keys,
            totals,
            partitioner.width,
        )
    )


def _lookup_counts(runs: pa.Table, lookup_results: pa.Table | None = None) -> pa.Table:
    """Return the totals for each request, summed from ``runs`` or, at a relay, read from ``lookup_results``."""
    _, totals, key_indices = _build_count_table(runs)
    totals = totals if lookup_results is None else _concat_in_key_order(lookup_results)
    request_rows = np.flatnonzero(runs["source"].to_numpy() >= 0)
    packed_counts = pa.array(
        [_compress_ints(totals[key_indices.row(run)]) for run in request_rows],
        pa.binary(),
    )
    return (
        runs.select(["n", "partition", "source"])
        .take(request_rows)
        .append_column("counts", packed_counts)
    )


def _concat_in_key_order(lookup_results: pa.Table) -> np.ndarray:
    """Concatenate the counts in partition order. Partitions are key ranges, so this matches the sorted request keys."""
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *map(
                _decompress_ints,
                lookup_results.sort_by("partition")["counts"].to_pylist(),
            ),
        ]
    )


@dataclass(frozen=True)
class _BackoffScorer:
    order: int
    corpus_words: int
    backoff: float
    leave_out: bool

    def scores(self, blocks: DataFrame, lookup_results: DataFrame) -> DataFrame:
        schema = "doc_id long, n_words long, n_backoffs long, n_unknown long, log_score double"
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("source"))
        doc_scores = cogrouped.applyInArrow(
            lambda block, results: self._sum(block, results), schema
        )
        return doc_scores.withColumn(
            "perplexity", F.pow(10.0, -try_divide("log_score", "n_words"))
        )

    def _sum(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        words = _words(block)
        doc_indices = words.owners
        positions = concat_ranges(0, words.sizes)
        counts = self._counts(words, lookup_results, 1)
        is_unknown = counts == 0
        corpus_sizes = np.maximum(self.corpus_words - self.leave_out * words.sizes, 1)
        relative_freqs = np.maximum(counts, 0.5) / corpus_sizes[doc_indices]
        backoffs = np.minimum(positions, self.order - 1)
        for n in range(2, self.order + 1):
            context_counts = counts
            counts = np.zeros_like(counts)
            counts[positions >= n - 1] = self._counts(words, lookup_results, n)
            known = np.flatnonzero(counts)
            relative_freqs[known] = counts[known] / np.maximum(
                context_counts[known - 1], counts[known]
            )
            backoffs[known] -= 1
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": words.sizes,
                "n_backoffs": words.sums(backoffs),
                "n_unknown": words.sums(is_unknown),
                "log_score": words.sums(
                    np.log10(relative_freqs) + backoffs * math.log10(self.backoff),
                    np.float64,
                ),
            }
        )

    def _counts(
        self, words: RaggedArray, lookup_results: pa.Table, n: int
    ) -> np.ndarray:
        """Return the corpus count of each n-gram in the block, excluding its own document if ``leave_out`` is set."""
        totals = _concat_in_key_order(
            lookup_results.filter(lookup_results["n"].to_numpy() == n)
        )
        keys = _ngram_keys(words, n)
        key_indices = np.unique(keys.values, return_inverse=True)[1]
        counts = totals[key_indices]
        if self.leave_out:
            sorted_pairs = np.sort(key_indices << 32 | np.arange(len(key_indices)))
            positions = sorted_pairs & 0xFFFFFFFF
            in_doc_counts = np.diff(
                run_offsets(sorted_pairs >> 32, keys.owners[positions])
            )
            counts[positions] -= np.repeat(in_doc_counts, in_doc_counts)
        return counts


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since the high planes of small values compress to almost nothing."""
    planes = values.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    packed = []
    for plane in np.ascontiguousarray(planes):
        packed += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*packed, compressor.flush()])


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(list(planes), axis=1).view(np.int64).ravel()


def _decode_delta_keys(packed: bytes) -> np.ndarray:
    """Decode sorted keys from their compressed delta encoding."""
    return np.cumsum(_decompress_ints(packed))
