"""Cluster near-duplicate documents by min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

1. **Sketch.** Each permutation of a document's shingles yields two signature values, its minimum and its
   maximum. Each matches between two documents with probability equal to their Jaccard similarity, so a
   signature needs half the permutations of MinHash. Documents with identical sets are deduplicated to one node.
2. **Band.** Documents that match on a band share an LSH bucket. Its *leader* is its most central member, the
   one with the most collisions overall. Buckets with the same leader form a *candidate group*, so every
   candidate pair falls within a group and pairs are never enumerated.
3. **Verify.** Groups are partitioned into small blocks, with the leader replicated to each. A task compares a
   block's full shingle sets and emits just enough edges to connect the similar documents.
4. **Resolve.** If a partitioned group still has several components, members outside the largest are compared
   with all others, block by block. If there are many, those that share too few shingles with other
   components are pruned first, and the rest are compared with the smallest sets. This resolves documents
   that share a template.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    every,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flowprofile.functions.hashing import mix64
from flowprofile.llm.arrays import (
    RaggedArray,
    chunk_by_size,
    sizes_to_offsets,
    iter_permuted_hashes,
    run_offsets,
)
from flowprofile.llm.components import connected_components
from flowprofile.llm.joins import only, aggregate_for_skew_join, exclude_ids
from flowprofile.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    map_texts,
)
from flowprofile.llm.texts import TokenizedTexts, shingles
from flowprofile.operators.relational import top_n_per_group
from flowprofile.runtime import materialize, materialize_with_metric, stage

# Fixed weight added to each document's shingle count, so the number of documents per block is also bounded.
_MEMBER_WEIGHT = 200
# Relative size of first-pass blocks. They mostly compare against the leader, which parallelizes best in small blocks.
_FIRST_BLOCK_SHARE = 1 / 16
# Number of smallest sets in a large group that unresolved members are checked against before the all-pairs pass.
_SMALLEST = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The number of bands is derived from ``miss_rate``, the probability that a pair exactly at the ``threshold``
    shares no bucket. The false negative rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")

    @property
    def permutations(self) -> int:
        """Number of permutations needed to build half the bands from minima and half from maxima."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return self.band_rows * math.ceil(
            math.log(self.miss_rate) / math.log(band_miss_rate) / 2
        )

    def is_reached(
        self, overlap: np.ndarray | Column, size_sum: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold in integer arithmetic, given two sets' intersection size and summed sizes."""
        return 10**6 * overlap >= round(10**6 * self.threshold) * (size_sum - overlap)

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingles(
            TokenizedTexts.split(pc.ascii_lower(texts)).hashes, self.shingle_words
        ).distinct()


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Label each document with the minimum ID in its connected component of the similarity graph.

    Documents are compared by their distinct word shingles, with A-Z lowercased and each shingle stored as a
    64-bit hash. A text shorter than a shingle forms a single shingle. Every edge is verified on the full sets.
    ``block_shingles`` limits how much a task compares at once, without affecting recall.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, and ``kept`` (true if the two
    IDs are equal). Null texts and texts without words match nothing. Rows with a null ID also match nothing;
    they get a null component and are kept. Rows that share an ID count as one document.
    """
    texts = select_id_and_text(docs)
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = stage(
        map_texts(texts, partial(_compute_lsh_sketches, similarity), schema), "sketches"
    )
    unique_sketches = stage(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), any_value("buckets").alias("buckets")),
        "classes",
    )
    members = materialize(
        _find_candidate_groups(unique_sketches, block_shingles * _FIRST_BLOCK_SHARE)
    )
    sets = _stage_shingle_sets(only(texts, _distinct_doc_ids(members)), similarity)

    components = _find_duplicate_components(members, sets, similarity, block_shingles)
    labels = unique_sketches.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("label")
    )
    component = when(col("doc_id").isNotNull(), coalesce("label", "doc_id"))
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicates`` marks as kept, with all their columns.

    Rows that share an ID are deduplicated to the one whose text sorts first. Rows with a null ID are all kept.
    """
    grouped = (
        near_duplicates(docs, similarity).where("doc_id IS NOT NULL").groupBy("doc_id")
    )
    doc_stats = grouped.agg(every("kept").alias("kept"), F.count("*").alias("n_rows"))
    affected_ids, n_duplicate_ids = materialize_with_metric(
        doc_stats.where("NOT kept OR n_rows > 1"), count_if("kept")
    )
    unaffected_docs = exclude_ids(docs, affected_ids)
    duplicate_ids = affected_ids.where("kept")
    if not n_duplicate_ids:
        return unaffected_docs
    first_row = min_by(struct("*"), struct(isnull("text"), "text"))
    return unaffected_docs.union(
        only(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def min_max_signatures(sets: RaggedArray, permutations: int) -> np.ndarray:
    """Return one signature row per non-empty set: its minimum under each permutation, followed by the maxima."""
    starts = sets.offsets[:-1][sets.sizes > 0]
    extrema = np.empty((2, permutations, len(starts)), np.uint32)
    for index, values in enumerate(iter_permuted_hashes(sets.values, permutations)):
        np.minimum.reduceat(values, starts, out=extrema[0, index])
        np.maximum.reduceat(values, starts, out=extrema[1, index])
    return extrema.reshape(2 * permutations, len(starts)).T


def _compute_lsh_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    """Compute each text's shingle count, set digest and LSH buckets.

    No band contains both the minimum and maximum of one permutation, so values within a band are independent.
    """
    sets = similarity.sets(texts)
    signatures = min_max_signatures(sets, similarity.permutations)
    salted_hashes = mix64(signatures, np.arange(signatures.shape[1]))
    buckets = salted_hashes.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    band_counts = (sets.sizes > 0) * (signatures.shape[1] // similarity.band_rows)
    digest_parts = np.stack(
        [sets.sums(values, np.uint64) for values in (sets.values, mix64(sets.values))],
        axis=1,
    )
    digests = RaggedArray(digest_parts.ravel(), 2 * np.arange(len(sets) + 1))
    return [
        sets.sizes,
        digests.to_binary(),
        RaggedArray(buckets, sizes_to_offsets(band_counts)).to_lists(),
    ]


def _find_candidate_groups(
    unique_sketches: DataFrame, block_shingles: float
) -> DataFrame:
    """Return one row per ``leader`` and ``node`` that share a bucket, with the group's number of ``blocks``."""
    node_buckets = unique_sketches.select("node", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_for_skew_join(
        node_buckets, ["bucket"], F.count("*").alias("n")
    ).where("n > 1")
    collisions = materialize(node_buckets.join(shared_buckets, "bucket"))
    scored = collisions.withColumn(
        "centrality", F.sum("n").over(Window.partitionBy("node"))
    )
    leaders = aggregate_for_skew_join(
        scored,
        ["bucket"],
        F.min(struct(-col("centrality"), "node"))["node"].alias("leader"),
    )
    members = collisions.join(leaders, "bucket").select("leader", "node").distinct()
    members = members.join(unique_sketches.select("node", "n_shingles"), "node")
    n_blocks = greatest(
        least(ceil(_total_member_weight() / block_shingles), F.count("*") - 1), lit(1)
    )
    return members.join(
        aggregate_for_skew_join(members, ["leader"], n_blocks.alias("blocks")), "leader"
    )


def _stage_shingle_sets(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Stage the ``shingles`` of each ``node``, deduplicated so that repeated rows do not inflate its blocks."""
    sets = map_texts(
        candidates,
        lambda batch: [similarity.sets(batch).to_binary()],
        "shingles binary",
    )
    sets = stage(sets.withColumnRenamed("doc_id", "node"), "sets")
    return (
        sets
        if sets.groupBy("node").count().where("count > 1").isEmpty()
        else stage(sets.distinct(), "sets")
    )


def _find_duplicate_components(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find the connected components of all matches within candidate groups. Only the last step can be superlinear."""
    components = connected_components(
        _confirm(_assign_blocks(members), sets, similarity)
    )
    unresolved, outer_blocks = _find_unresolved_members(
        members.where("blocks > 1"), components, block_shingles
    )
    if not outer_blocks:
        return components
    sets = only(sets, _distinct_doc_ids(unresolved), sets["node"])

    def merge_components(tiles: DataFrame) -> DataFrame:
        edges = _confirm(tiles, sets, similarity)
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    def prune_candidates(remaining: DataFrame, n_blocks: int) -> tuple[DataFrame, int]:
        if n_blocks <= 1:
            return remaining, n_blocks
        return _find_unresolved_members(
            _prune_unmatchable_members(remaining, sets, similarity),
            components,
            block_shingles,
        )

    unresolved, outer_blocks = prune_candidates(unresolved, outer_blocks)
    if outer_blocks > 1:
        components = merge_components(_add_smallest_sets(unresolved.where("outer > 1")))
        unresolved, outer_blocks = prune_candidates(
            *_find_unresolved_members(unresolved, components, block_shingles)
        )
    return merge_components(_block_pairs(unresolved)) if outer_blocks else components


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks, replicating the leader to every block."""
    is_leader = col("node") == col("leader")
    block_ids = when(is_leader, _numbers(col("blocks"))).otherwise(
        array(_node_hash_bucket(col("blocks")))
    )
    return members.select(
        "leader", explode(block_ids).alias("tile"), "node", col("node").alias("label")
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> tuple[DataFrame, int]:
    """Return the members of groups that span several components, and the maximum outer block count of any group.

    A member's ``label`` is its component. ``in_core`` members belong to the group's largest component and fill
    ``inner`` blocks; the others fill ``outer`` blocks.
    """
    labelled = members.join(components, "node", "left")
    members = labelled.selectExpr(
        "leader", "node", "n_shingles", "coalesce(component, node) AS label"
    )
    weights = members.groupBy("leader", "label").agg(
        _total_member_weight().alias("weight"), F.count("*").alias("n")
    )
    core = F.max(struct("weight", "label", "n"))
    layout = aggregate_for_skew_join(
        weights,
        ["leader"],
        core["label"].alias("core"),
        least(ceil(core["weight"] / block_shingles), core["n"]).alias("inner"),
        least(
            ceil((F.sum("weight") - core["weight"]) / block_shingles),
            F.sum("n") - core["n"],
        ).alias("outer"),
    )
    unresolved = members.join(layout.where("outer > 0"), "leader")
    return materialize_with_metric(
        unresolved.selectExpr("*", "label = core AS in_core"),
        expr("coalesce(max(outer), 0)"),
    )


def _prune_unmatchable_members(
    unsettled: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """In groups with several outer blocks, drop members that provably cannot match another component.

    A member's overlap with another component is bounded by how many of its shingles occur in multiple components.
    It is pruned if that bound misses the threshold even against the group's smallest set. A core member is pruned
    if it is too large to match any remaining outer member.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = RaggedArray.from_binary(batch["shingles"], np.uint64)
            for chunk in chunk_by_size(shingle_sets.sizes, SLICE_BYTES):
                rows = (
                    batch[chunk]
                    .drop_columns("shingles")
                    .take(shingle_sets.take(chunk).owners)
                )
                yield [*rows.columns, shingle_sets.take(chunk).values]

    large_groups = unsettled.where("outer > 1")
    passthrough_cols = ["node", "label", "is_outer"]
    nodes = (
        large_groups.groupBy("node", "label")
        .agg((~every("in_core")).alias("is_outer"))
        .join(sets, "node")
    )
    all_shingles, outer_shingles = (
        map_batches(df, explode_shingles, "shingle long", passthrough_cols)
        for df in (nodes, nodes.where("is_outer"))
    )
    shared_shingles = aggregate_for_skew_join(
        all_shingles, ["shingle"], (F.min("label") < F.max("label")).alias("is_bridge")
    ).where("is_bridge")
    max_overlap = (
        outer_shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("at_most"))
    )
    min_sizes = aggregate_for_skew_join(
        large_groups, ["leader"], F.min("n_shingles").alias("smallest")
    )
    outer_bounds = (
        large_groups.where("NOT in_core")
        .join(min_sizes, "leader")
        .join(max_overlap, "node")
    )
    can_match = similarity.is_reached(
        col("at_most"), col("n_shingles") + greatest("smallest", "at_most")
    )
    outer_candidates = materialize(outer_bounds.where(can_match))
    max_match_size = col("at_most") * (1 + 1 / similarity.threshold) - col("n_shingles")
    size_limits = aggregate_for_skew_join(
        outer_candidates, ["leader"], ceil(F.max(max_match_size)).alias("largest")
    )
    core_candidates = (
        large_groups.where("in_core")
        .join(size_limits, "leader")
        .where("n_shingles <= largest")
    )
    parts = (unsettled.where("outer = 1"), outer_candidates, core_candidates)
    return reduce(
        DataFrame.union, (part.select("leader", "node", "n_shingles") for part in parts)
    )


def _add_smallest_sets(unsettled: DataFrame) -> DataFrame:
    """Replicate each group's smallest sets to every outer block, since they have the fewest shingles that can differ."""
    smallest = top_n_per_group(
        unsettled, ["leader"], ["n_shingles", xxhash64("node")], _SMALLEST
    )
    outer_tiles = unsettled.where("NOT in_core").select(
        "leader", _node_hash_bucket(col("outer")).alias("tile"), "node", "label"
    )
    return outer_tiles.union(
        smallest.select("leader", explode(_numbers(col("outer"))), "node", "label")
    )


def _block_pairs(unsettled: DataFrame) -> DataFrame:
    """Pair each outer block with itself and every later block, so tiles cover all pairs except those within the core."""
    outer, inner = col("outer"), col("inner")
    block = when(col("in_core"), outer + _node_hash_bucket(inner)).otherwise(
        _node_hash_bucket(outer)
    )
    paired_blocks = _numbers(when(col("in_core"), outer).otherwise(outer + inner))
    tile = least(block, "partner") * (outer + inner) + greatest(block, "partner")
    return unsettled.withColumn("partner", explode(paired_blocks)).select(
        "leader", tile.alias("tile"), "node", "label"
    )


def _distinct_doc_ids(members: DataFrame) -> DataFrame:
    return members.select(col("node").alias("doc_id")).distinct()


def _total_member_weight() -> Column:
    return F.sum(col("n_shingles") + _MEMBER_WEIGHT)


def _numbers(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _node_hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("node"), n_buckets)


def _confirm(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates and return enough edges ``(a, b)`` between labels to connect each tile's similar members."""

    def find_tile_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingle_sets = RaggedArray.from_binary(batch["shingles"], np.uint64)
        labels = batch["label"].to_numpy()
        leaders, edges = batch["leader"].to_numpy(), []
        for start, stop in pairwise(run_offsets(leaders, batch["tile"].to_numpy())):
            old_labels = labels[start:stop]
            new_labels = _union_similar_sets(
                shingle_sets.take(slice(start, stop)), old_labels, similarity
            )
            # Linking to the leader forms one star graph across its blocks, saving a connected components iteration.
            new_labels[
                np.isin(new_labels, new_labels[old_labels == leaders[start]])
            ] = leaders[start]
            edges += {
                (a, b)
                for a, b in zip(old_labels.tolist(), new_labels.tolist())
                if a != b
            }
        yield [[a for a, _ in edges], [b for _, b in edges]]

    edges = map_groups(
        tiles.join(sets, "node").drop("node"),
        ["leader", "tile"],
        find_tile_edges,
        "a long, b long",
    )
    return materialize(edges)


def _union_similar_sets(
    sets: RaggedArray, labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the labels of similar sets, keeping the minimum label.

    Two sets are intersected only if their labels still differ and they could reach the threshold, using the
    number of shingles each shares with any other input set as an upper bound on their overlap.
    """
    _, shingle_ids, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = RaggedArray(shingle_ids, sets.offsets).where(
        doc_frequencies[shingle_ids] > 1
    )
    sizes = sets.sizes
    max_overlap = shared.sizes
    labels = labels.copy()
    candidates = np.flatnonzero(similarity.is_reached(max_overlap, sizes + max_overlap))
    in_probe = np.zeros(len(doc_frequencies), bool)
    for offset, probe in enumerate(candidates[:-1], 1):
        others = candidates[offset:][labels[candidates[offset:]] != labels[probe]]
        others = others[
            similarity.is_reached(
                np.minimum(max_overlap[others], max_overlap[probe]),
                sizes[others] + sizes[probe],
            )
        ]
        if not len(others):
            continue
        other_sets = shared.take(others)
        in_probe[shared.row(probe)] = True
        matches = others[
            similarity.is_reached(
                other_sets.sums(in_probe[other_sets.values]),
                sizes[others] + sizes[probe],
            )
        ]
        in_probe[shared.row(probe)] = False
        if len(matches):
            merged_labels = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels
