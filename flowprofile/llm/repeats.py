"""Remove passages that occur more than once in a corpus using seed-and-extend matching.

1. **Winnow.** Each window of ``min_words`` words selects its minimum n-gram hash as its *anchor*. Identical
   windows select the same n-gram at the same offset, so no repeat is missed. Adjacent windows usually share
   an anchor, giving about one anchor per 14 words.
2. **Seed.** Documents are joined on their anchors. Each occurrence of a non-unique anchor becomes a *seed*.
   The words on either side, the *flanks*, are shuffled only for seeds.
3. **Extend.** The seeds of an anchor are extended left and right into their flanks. They are extended together
   and grouped by content, so the cost is linear in the number of seeds, with no pairwise comparisons.
4. **Chain.** Extensions that reach ``min_words`` are merged, per document, into maximal repeats.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    xxhash64,
)

from flowprofile.functions.hashing import mix64
from flowprofile.llm.arrays import (
    RaggedArray,
    span_mask,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from flowprofile.llm.joins import aggregate_for_skew_join
from flowprofile.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    rebatch_by_text_size,
)
from flowprofile.llm.texts import TokenizedTexts, sliding_hashes, window_starts

# Composite key that distinguishes rows even when their ids are null or duplicated.
_ROW = ["doc", "version"]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 9,
    cell_seeds: int = 500,
    single_spaces: bool = False,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first, both within and across documents. Words are split on
    whitespace and compared exactly. An anchor with more than ``cell_seeds`` seeds is salted into buckets (cells)
    of about that size, and unresolved windows are then compared across cells. Salting does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (word positions, end
    exclusive) and the remaining ``text``, which keeps its spacing unless ``single_spaces`` is set. Null text has no
    words and stays null. Duplicate rows count as repeats of each other. ``doc_id`` may be null or duplicated.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words.")
    shape = _WindowConfig(min_words, anchor_words)
    rows = select_id_and_text(docs).withColumns(
        {"doc": coalesce("doc_id", xxhash64("text")), "version": F.hash("text")}
    )
    spans = _matches(_find_seeds(rows, shape, cell_seeds), shape)
    spans_by_doc = aggregate_for_skew_join(
        spans, _ROW, flatten(collect_set(array("start", "end"))).alias("spans")
    )
    return map_batches(
        rows.join(spans_by_doc, _ROW, "left"),
        partial(_remove_spans, single_spaces),
        "n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text string",
        keep=["doc_id"],
    )


@dataclass(frozen=True)
class _WindowConfig:
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Total number of words, left and right, needed to extend a seed to a full window."""
        return self.window - self.anchor


@dataclass(frozen=True)
class _Anchors:
    """Anchor occurrences: row, hash, position, and the starts of the first and last windows that select each one."""

    row: np.ndarray
    hash: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def winnow(cls, words: RaggedArray, shape: _WindowConfig) -> _Anchors:
        ngram_hashes = sliding_hashes(words.values, shape.anchor)
        # Pack the position into the low 32 bits so the minimum gives both the smallest hash and its leftmost position.
        minima = (ngram_hashes << np.uint64(32)) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width <= shape.reach:
            step = min(width, shape.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        starts = window_starts(words, shape.window).values
        min_positions = minima[starts].astype(np.uint32)
        runs = run_offsets(min_positions)
        position = min_positions[runs[:-1]].astype(np.int64)
        row = np.searchsorted(words.offsets, position, "right") - 1
        return cls(
            row,
            ngram_hashes[position],
            position,
            starts[runs[:-1]],
            starts[runs[1:] - 1],
        )

    def take(self, selection: np.ndarray) -> _Anchors:
        return _Anchors(*(column[selection] for column in vars(self).values()))

    def flanks(self, words: RaggedArray, shape: _WindowConfig) -> RaggedArray:
        """Return the words in the windows that select each anchor, excluding the anchor itself."""
        sizes = self.last - self.first + shape.reach
        word_idx = concat_ranges(self.first, sizes)
        word_idx += shape.anchor * (word_idx >= np.repeat(self.position, sizes))
        return RaggedArray(words.values[word_idx], sizes_to_offsets(sizes))


def _find_seeds(rows: DataFrame, shape: _WindowConfig, cell_seeds: int) -> DataFrame:
    """Return the occurrences of non-unique anchors, each with its flanks and cell."""
    anchors = map_batches(
        rows, partial(_count_anchors, shape), "anchor long, n int", keep=_ROW
    )
    shared = aggregate_for_skew_join(
        anchors, ["anchor"], F.sum("n").alias("total")
    ).where("total > 1")
    entry = array("anchor", ceil(col("total") / cell_seeds))
    anchors_by_doc = aggregate_for_skew_join(
        anchors.join(shared, "anchor"),
        _ROW,
        flatten(collect_set(entry)).alias("shared"),
    )
    schema = "anchor long, cell int, is_split boolean, starts array<int>, n_left int, flanks binary"
    return map_batches(
        rows.join(anchors_by_doc, _ROW),
        partial(_extract_seeds, shape),
        schema,
        keep=_ROW,
    )


def _matches(seeds: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Return the repeated word spans. Windows are deduplicated within each cell before being counted across cells."""
    schema = (
        "doc long, version int, start int, end int, window long, is_settled boolean"
    )
    extended = map_groups(
        seeds, ["anchor", "cell"], partial(_extend_seeds, shape), schema
    )
    with_cell_counts = extended.withColumn(
        "cells", count("*").over(Window.partitionBy("window"))
    )
    return with_cell_counts.where(col("is_settled") | (col("cells") > 1))


def _count_anchors(shape: _WindowConfig, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches):
        anchors = _Anchors.winnow(TokenizedTexts.split(batch["text"]).hashes, shape)
        _, first_idx, counts = np.unique(
            mix64(anchors.hash, anchors.row), return_index=True, return_counts=True
        )
        yield [
            *_row_keys(batch, anchors.row[first_idx]),
            anchors.hash[first_idx],
            counts,
        ]


def _cap_duplicate_rows(batches: Batches) -> Batches:
    """Keep at most two copies of each row per task. Duplicates share their spans, and two suffice for a full match."""
    seen = Counter()
    for batch in batches:
        keep_mask = np.empty(len(batch), bool)
        for i, key in enumerate(zip(*(batch[name].to_pylist() for name in _ROW))):
            seen[key] += 1
            keep_mask[i] = seen[key] <= 2
        yield batch.filter(keep_mask)


def _extract_seeds(shape: _WindowConfig, batches: Batches) -> Iterator[Columns]:
    """Yield seeds, combining those with the same document, anchor and flanks into one row with multiple starts."""
    for batch in rebatch_by_text_size(_cap_duplicate_rows(batches)):
        shared, n_cells = (
            RaggedArray.from_lists(batch["shared"])
            .values.view(np.uint64)
            .reshape(-1, 2)
            .T
        )
        shared, first_idx = np.unique(shared, return_index=True)
        words = TokenizedTexts.split(batch["text"]).hashes
        anchors = _Anchors.winnow(words, shape)
        is_seed, shared_idx = find_sorted(shared, anchors.hash)
        seeds = anchors.take(is_seed)
        n_cells = n_cells[first_idx[shared_idx[is_seed]]]

        flanks = seeds.flanks(words, shape)
        n_left = seeds.position - seeds.first
        content_hash = seeds.hash + flanks.sums(
            _hash_flanks_by_offset(flanks, n_left), np.uint64
        )
        order = np.lexsort((content_hash, seeds.row))
        runs = run_offsets(seeds.row[order], content_hash[order])
        starts = RaggedArray((seeds.first - words.offsets[seeds.row])[order], runs)
        cell = mix64(content_hash, batch["doc"].to_numpy()[seeds.row]) % n_cells
        unique_idx = order[runs[:-1]]
        seed_columns = [
            seeds.hash[unique_idx],
            cell[unique_idx],
            n_cells[unique_idx] > 1,
            starts.to_lists(),
            n_left[unique_idx],
        ]
        yield [
            *_row_keys(batch, seeds.row[unique_idx]),
            *seed_columns,
            flanks.take(unique_idx).to_binary(),
        ]


def _extend_seeds(shape: _WindowConfig, seeds: pa.RecordBatch) -> Iterator[Columns]:
    """Extend each seed to every full window within its flanks, from leftmost to rightmost.

    A window shared with another seed in the same cell is a match, and a seed's matches together form its
    extension. Cells of a salted anchor also emit each distinct window for comparison across cells.
    """
    flanks = RaggedArray.from_binary(seeds["flanks"], np.uint64)
    starts = RaggedArray.from_lists(seeds["starts"])
    anchor = seeds["anchor"].to_numpy().view(np.uint64)
    cell = seeds["cell"].to_numpy()
    prefix_sums = np.insert(
        np.cumsum(_hash_flanks_by_offset(flanks, seeds["n_left"].to_numpy())), 0, 0
    )
    windows = window_starts(flanks, shape.reach)
    seed = windows.owners
    shift = concat_ranges(0, windows.sizes)
    window_hashes = (
        anchor[seed]
        + prefix_sums[windows.values + shape.reach]
        - prefix_sums[windows.values]
    )

    _, first_idx, inverse = np.unique(
        mix64(window_hashes, cell[seed]), return_index=True, return_inverse=True
    )
    is_match = np.bincount(inverse, starts.sizes[seed])[inverse] > 1
    matches = RaggedArray(shift, windows.offsets).where(is_match)
    matched_seeds = np.flatnonzero(matches.sizes)
    leftmost = matches.values[matches.offsets[matched_seeds]]
    rightmost = matches.values[matches.offsets[matched_seeds + 1] - 1]
    positions = starts.take(matched_seeds)
    owners = positions.owners
    row, start, end = _merge_spans(
        matched_seeds[owners],
        positions.values + leftmost[owners],
        positions.values + rightmost[owners] + shape.window,
    )
    partition_keys = mix64(mix64(seeds["doc"].to_numpy()[row]), start)
    yield [*_row_keys(seeds, row), start, end, partition_keys, np.ones(len(row), bool)]

    first_idx = first_idx[
        seeds["is_split"].to_numpy(zero_copy_only=False)[seed[first_idx]]
    ]
    row = seed[first_idx]
    start = starts.values[starts.offsets[row]] + shift[first_idx]
    yield [
        *_row_keys(seeds, row),
        start,
        start + shape.window,
        window_hashes[first_idx],
        np.zeros(len(row), bool),
    ]


def _remove_spans(single_spaces: bool, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.split(batch["text"])
        spans = RaggedArray.from_lists(batch["spans"])
        row, start, end = _merge_spans(
            spans.owners[0::2], spans.values[0::2], spans.values[1::2]
        )
        first_word = words.hashes.offsets[row]
        removed = span_mask(len(words.starts), first_word + start, first_word + end)
        remaining = (
            _join_remaining_words(words, removed)
            if single_spaces
            else _remove_words(words, removed)
        )
        repeats = pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(batch) + 1)),
            pa.StructArray.from_arrays([start, end], ["start", "end"]),
        )
        text = pc.if_else(batch["text"].is_null(), None, remaining.to_binary())
        yield [
            batch["doc_id"],
            words.hashes.sizes,
            words.hashes.sums(removed),
            repeats,
            text,
        ]


def _remove_words(words: TokenizedTexts, removed: np.ndarray) -> RaggedArray:
    """Remove the flagged words and their trailing whitespace from each text."""
    text_ends = words.text.offsets[1:] - 1
    next_starts = np.minimum(
        np.append(words.starts, text_ends[-1])[1:], text_ends[words.hashes.owners]
    )
    keep_mask = ~span_mask(
        len(words.text.values), words.starts[removed], next_starts[removed]
    )
    keep_mask[text_ends] = False
    return words.text.where(keep_mask)


def _join_remaining_words(words: TokenizedTexts, removed: np.ndarray) -> RaggedArray:
    """Join the remaining words of each text with single spaces."""
    ends = RaggedArray(words.ends, words.hashes.offsets).where(~removed)
    data = words.text.values.copy()
    data[ends.values] = ord(" ")
    keep_mask = span_mask(len(data), words.starts[~removed], ends.values + 1)
    keep_mask[ends.values[ends.offsets[1:][ends.sizes > 0] - 1]] = False
    return RaggedArray(data, words.text.offsets).where(keep_mask)


def _hash_flanks_by_offset(flanks: RaggedArray, n_left: np.ndarray) -> np.ndarray:
    """Hash each flank word with its offset from the anchor, so that a sum of hashes identifies a word sequence."""
    return mix64(flanks.values, concat_ranges(-n_left, flanks.sizes))


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row."""
    base = row.astype(np.int64) << 32
    order = np.argsort(base + start)
    base, start = base[order], start[order]
    max_end = np.maximum.accumulate(base + end[order])
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (base + start)[1:] > max_end[:-1]
    return (
        base[is_boundary[:-1]] >> 32,
        start[is_boundary[:-1]],
        (max_end - base)[is_boundary[1:]],
    )


def _row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [batch[name].take(rows) for name in _ROW]
