"""Benchmark contamination detection, based on Zhu et al., "LSH Ensemble", 2016.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it.
Items are therefore partitioned by size, in powers of two, and for each partition documents are split into
windows of that many shingles. If a document contains a fraction ``t`` of an item, anywhere and in any order,
then under one permutation the item's MinHash equals that of one of the windows with probability at least
``t / 2``. This determines the number of permutations for a given miss rate, regardless of size. Candidates
are then verified by exact containment in the whole document.

The index is shipped to every task, so documents are not shuffled. A large benchmark is searched page by page.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from flowprofile.functions.hashing import mix64
from flowprofile.llm.arrays import (
    RaggedArray,
    chunk_by_size,
    find_sorted,
    sizes_to_offsets,
    iter_permuted_hashes,
    concat_ranges,
    run_offsets,
)
from flowprofile.llm.joins import exclude_ids
from flowprofile.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
    rebatch_by_text_size,
    sanitize_utf8,
)
from flowprofile.llm.texts import TokenizedTexts, is_alphanumeric, shingles, text_bytes
from flowprofile.operators.relational import add_running_totals
from flowprofile.runtime import stage, stage_compact

# Maximum shingles per index page, excluding those of its first item. Takes 32 MB of memory in every task.
PAGE_SHINGLES = 4_000_000


@dataclass(frozen=True)
class ContainmentConfig:
    """A document matches an item if it contains at least the fraction ``threshold`` of the item's distinct shingles.

    ``miss_rate`` is an upper bound on the false negative probability for such a pair.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")

    @property
    def permutations(self) -> int:
        return math.ceil(math.log(self.miss_rate) / math.log(1 - self.threshold / 2))

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Build shingles from lowercased alphanumeric words, so punctuation and layout do not affect matching."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        text = text_bytes(normalized)
        return shingles(
            TokenizedTexts.runs(text, is_alphanumeric(text.values)).hashes,
            self.shingle_words,
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The columns are ``doc_id``, ``item_id``, ``n_shingles`` (in the item), ``n_shared`` (with the document) and
    their ratio, ``containment``. A text shorter than a shingle is treated as a single shingle, so such an item
    only matches documents with exactly the same words. Texts that are null or have no words never match.
    Duplicate rows on either side produce duplicate matches, and IDs may be null.
    """
    texts = select_id_and_text(docs)
    schema = "item_id long, n_shingles long, n_shared long, containment double"
    page_matches = (
        map_batches(
            texts, _ContainmentIndex.of(page, config).search, schema, ["doc_id"]
        )
        for page in _paginate_items(items, config)
    )
    return reduce(
        DataFrame.union, [stage_compact(matches, "leaks") for matches in page_matches]
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, match count and maximum ``containment``.

    Matching is the same as in ``find_contamination``. Both numbers are 0 for a clean document.
    """
    texts = select_id_and_text(docs, xxhash64("doc_id", "text").alias("row"))
    count_fns = (
        _ContainmentIndex.of(page, config).tally
        for page in _paginate_items(items, config)
    )
    schema = "n_items long, containment double"
    stats, *remaining_stats = (
        map_texts(texts, count_fn, schema, ["doc_id", "row"]) for count_fn in count_fns
    )
    merge_exprs = (
        "n_items + coalesce(more, 0) AS n_items",
        "greatest(containment, best) AS containment",
    )
    for page_stats in remaining_stats:
        matches = stage(
            page_stats.where("n_items > 0")
            .drop("doc_id")
            .distinct()
            .toDF("row", "more", "best"),
            "leaks",
        )
        stats = stats.join(matches, "row", "left").selectExpr(
            "doc_id", "row", *merge_exprs
        )
    return stats.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    # Unlike ``doc_id``, this key distinguishes rows whose IDs are null or duplicated.
    row_key = xxhash64(docs["doc_id"], docs["text"])
    return exclude_ids(
        docs,
        find_contamination(docs.select(row_key.alias("doc_id"), "text"), items, config),
        key=row_key,
    )


def _paginate_items(items: DataFrame, config: ContainmentConfig) -> Iterator[pa.Table]:
    """Yield the items and their shingle sets in pages of bounded size. Always yields at least one page."""
    texts = items.select(col("item_id").cast("long").alias("item_id"), sanitize_utf8())
    shingle_sets = map_texts(
        texts,
        lambda batch: [config.shingles(batch).distinct().to_binary()],
        "shingles binary",
        ["item_id"],
    )
    shingle_sets = stage(
        shingle_sets.where(length("shingles") > 0).withColumn(
            "place", monotonically_increasing_id()
        ),
        "items",
    )
    item_size = length("shingles") / 8 + 2 * config.permutations
    with_totals = add_running_totals(
        shingle_sets,
        (),
        ["place"],
        {"total": item_size},
        largest_group=shingle_sets.count(),
    )
    paged = with_totals.withColumn("page", floor(col("total") / PAGE_SHINGLES))
    for page in [row.page for row in paged.select("page").distinct().collect()] or [0]:
        yield paged.where(col("page") == page).select("item_id", "shingles").toArrow()


@dataclass(frozen=True)
class _ContainmentIndex:
    """Inverted index over one page of items, keyed by (permutation, size partition, MinHash)."""

    rule: ContainmentConfig
    item_ids: pa.Array
    sets: RaggedArray
    levels: list[int]
    keys: np.ndarray
    holders: RaggedArray
    sieve: np.ndarray

    @classmethod
    def of(cls, page: pa.Table, config: ContainmentConfig) -> _ContainmentIndex:
        shingle_sets = RaggedArray.from_binary(
            page["shingles"].combine_chunks(), np.uint64
        )
        levels = np.log2(shingle_sets.sizes).astype(np.int64)
        signature_rows = (
            np.minimum.reduceat(hashes, shingle_sets.offsets[:-1])
            for hashes in iter_permuted_hashes(shingle_sets.values, config.permutations)
        )
        keys = np.concatenate(
            [
                _key(permutation, levels, minhashes)
                for permutation, minhashes in enumerate(signature_rows)
            ]
        )
        order = np.argsort(keys)
        key_offsets = run_offsets(keys[order])
        # Bitmap prefilter on the low bits of the keys, which rejects most windows with a single lookup.
        prefilter = np.zeros(1 << min((64 * len(keys)).bit_length(), 24), bool)
        prefilter[keys & (len(prefilter) - 1)] = True
        postings = RaggedArray(order % max(len(shingle_sets), 1), key_offsets)
        item_ids = page["item_id"].combine_chunks()
        return cls(
            config,
            item_ids,
            shingle_sets,
            np.unique(levels).tolist(),
            keys[order][key_offsets[:-1]],
            postings,
            prefilter,
        )

    def search(self, batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            for doc, item, n_shingles, n_shared in self._leaks(batch["text"]):
                yield [
                    batch["doc_id"].take(doc),
                    self.item_ids.take(item),
                    n_shingles,
                    n_shared,
                    n_shared / n_shingles,
                ]

    def tally(self, texts: pa.Array) -> Columns:
        """Return the match count and maximum containment for each text."""
        counts = np.zeros(len(texts), np.int64)
        max_containment = np.zeros(len(texts))
        for doc, _, n_shingles, n_shared in self._leaks(texts):
            np.add.at(counts, doc, 1)
            np.maximum.at(max_containment, doc, n_shared / n_shingles)
        return [counts, max_containment]

    def _leaks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield verified matches as arrays of text index, item index, item shingle count and shared shingle count."""
        doc_shingles = self.rule.shingles(texts)
        for doc, item in self._candidates(doc_shingles):
            n_shared = self._shared(doc_shingles, doc, item)
            n_shingles = self.sets.sizes_of(item)
            is_match = n_shared / n_shingles >= self.rule.threshold
            yield doc[is_match], item[is_match], n_shingles[is_match], n_shared[
                is_match
            ]

    def _candidates(
        self, doc_shingles: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct (document, item) pairs that share a key, one chunk of documents at a time."""
        windows = list(_iter_shingle_windows(doc_shingles, self.levels))
        hits = [np.zeros(0, np.int64)]
        for permutation, minhashes in enumerate(
            iter_permuted_hashes(doc_shingles.values, self.rule.permutations)
        ):
            for level, (starts, doc_indices) in zip(self.levels, windows):
                minhashes = np.minimum.reduceat(minhashes, starts)
                candidate_windows = np.flatnonzero(
                    self.sieve[minhashes & (len(self.sieve) - 1)]
                )
                in_index, key_indices = find_sorted(
                    self.keys, _key(permutation, level, minhashes[candidate_windows])
                )
                hits.append(
                    doc_indices[candidate_windows[in_index]] << 32
                    | key_indices[in_index]
                )
        doc, key_indices = np.divmod(np.unique(np.concatenate(hits)), 2**32)
        hits_by_doc = RaggedArray(
            key_indices, np.searchsorted(doc, np.arange(len(doc_shingles) + 1))
        )
        for chunk in chunk_by_size(
            hits_by_doc.sums(self.holders.sizes_of(key_indices)), PAGE_SHINGLES // 4
        ):
            chunk_hits = hits_by_doc.take(chunk)
            postings = self.holders.take(chunk_hits.values)
            yield np.divmod(
                np.unique(
                    (chunk.start + chunk_hits.owners[postings.owners]) << 32
                    | postings.values
                ),
                2**32,
            )

    def _shared(
        self, doc_shingles: RaggedArray, doc: np.ndarray, item: np.ndarray
    ) -> np.ndarray:
        """Count the shingles shared by each (document, item) pair."""
        candidate_docs = np.unique(doc)
        candidate_shingles = doc_shingles.take(candidate_docs)
        doc_shingle_keys = np.sort(
            mix64(candidate_shingles.values, candidate_docs[candidate_shingles.owners])
        )
        n_shared = np.zeros(len(doc), np.int64)
        for chunk in chunk_by_size(self.sets.sizes_of(item), PAGE_SHINGLES // 4):
            item_shingles = self.sets.take(item[chunk])
            n_shared[chunk] = item_shingles.sums(
                find_sorted(
                    doc_shingle_keys,
                    mix64(item_shingles.values, doc[chunk][item_shingles.owners]),
                )[0]
            )
        return n_shared


def _key(
    permutation: int, level: np.ndarray | int, minhashes: np.ndarray
) -> np.ndarray:
    return (permutation << 40) | (level << 32) | minhashes.astype(np.int64)


def _iter_shingle_windows(
    doc_shingles: RaggedArray, levels: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and document indices of the windows of ``2 ** level`` shingles, for each level.

    Offsets index into the previous level's windows, or into the shingles for the first level.
    """
    counts, prev_level = doc_shingles.sizes, 0
    for level in levels:
        step = 1 << (level - prev_level)
        doc_starts = sizes_to_offsets(counts)[:-1]
        counts = -(-counts // step)
        prev_level = level
        doc_indices = np.repeat(np.arange(len(doc_shingles)), counts)
        yield doc_starts[doc_indices] + step * concat_ranges(0, counts), doc_indices
