"""Segment text into vocabulary pieces using a suffix array.

The text is an array of symbols in which 0 matches nothing. Its suffixes are sorted, a binary search finds
the range of suffixes that begin with each piece, and every occurrence becomes a lattice *edge* from its start
to its end. Edges are relaxed in position order, leaving a backpointer at each position to the last piece of
the best segmentation so far. Positions that no edge crosses split the text into independent segments, which
are processed together in vectorized steps. The last few very long segments, such as a run of one character,
are finished in a scalar loop.

The best segmentation depends on the model. A unigram model maximizes the sum of scores. A BPE model has no such
objective, but a sequence of pieces is the BPE encoding if and only if every adjacent pair encodes to the same
two pieces in isolation. A BPE edge is therefore accepted if it is compatible with the piece ending at its start.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from flowprofile.llm.arrays import find_sorted, concat_ranges, run_offsets

# Sentinel rank for when no merge is possible.
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Size of a task's cache of piece-pair compatibility results; a prime.
_CACHE_SLOTS = 1_048_573
# Past offset _LONG_SEGMENT, vectorizing only pays off while more than _ABREAST segments are still active.
_LONG_SEGMENT = 256
_ABREAST = 16


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of 16-bit symbols by prefix doubling, sorted on the first ``depth`` symbols."""

    def shift_left(values: np.ndarray, offset: int) -> np.ndarray:
        return np.concatenate([values, np.zeros(offset, values.dtype)])[offset:]

    keys, prefix_length = symbols.astype(np.uint64), 4
    keys = keys << np.uint64(16) | shift_left(keys, 1)
    keys = keys << np.uint64(32) | shift_left(keys, 2)
    order = np.argsort(keys)
    while prefix_length < depth:
        keys[order] = np.cumsum(np.diff(keys[order], prepend=np.uint64(0)) > 0)
        keys = keys << np.uint64(32) | shift_left(keys, prefix_length)
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return order


@dataclass(frozen=True)
class PieceIndex:
    """Vocabulary pieces as sorted byte strings. ``lengths`` is indexed by ID; ``unknown`` covers one symbol."""

    ids: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    lengths: np.ndarray
    unknown: int

    @classmethod
    def of(cls, piece_symbols: Sequence[Sequence[int]], unknown: int) -> PieceIndex:
        """Build the index from each piece ID's symbols, which are empty for pieces that cannot match text."""
        lengths = np.array([max(len(symbols), 1) for symbols in piece_symbols])
        width = 2 * lengths.max()
        packed = sorted(
            (np.array(symbols, ">u2").tobytes(), i)
            for i, symbols in enumerate(piece_symbols)
            if symbols
        )
        bounds = (
            np.array([piece.ljust(width, pad) for piece, _ in packed], f"S{width}")
            for pad in (b"\0", b"\xff")
        )
        return cls(
            np.array([i for _, i in packed], np.int32), *bounds, lengths, unknown
        )

    def edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and ID of every piece match, plus an ``unknown`` edge per out-of-vocabulary symbol."""
        depth = self.lowest.itemsize // 2
        suffixes = suffix_array(symbols, depth)
        padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)]).astype(">u2")
        prefixes = np.ndarray(len(symbols), self.lowest.dtype, padded, strides=(2,))[
            suffixes
        ]
        first_match = np.searchsorted(prefixes, self.lowest)
        counts = np.searchsorted(prefixes, self.highest, "right") - first_match
        starts = suffixes[concat_ranges(first_match, counts)]
        ids = np.repeat(self.ids, counts)
        is_unknown = np.ones(len(symbols), bool)
        is_unknown[starts[self.lengths[ids] == 1]] = False
        unk_starts = np.flatnonzero(is_unknown)
        return np.concatenate([starts, unk_starts]), np.concatenate(
            [ids, np.full(len(unk_starts), self.unknown, np.int32)]
        )


@dataclass(frozen=True)
class BpeMerges:
    """The BPE merge sequence that builds each piece from its characters.

    Column ``i`` describes a piece after ``i`` merges: the rank of its next merge and its first and last part.
    ``pairs`` encodes each ID pair that forms a piece as ``left * size + right``; ``pair_ranks`` has that piece's rank.
    """

    next_rank: np.ndarray
    first_part: np.ndarray
    last_part: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str], scores: np.ndarray) -> BpeMerges:
        """Build the tables from each ID's text (empty if unmatchable). Higher scores merge first, leftmost on ties."""
        ids = {piece: i for i, piece in enumerate(pieces) if piece}
        ranks = dict(zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist()))
        next_rank = np.full(
            (len(pieces), max(map(len, pieces))), _NO_MERGE_RANK, np.int32
        )
        first_part = np.indices(next_rank.shape, np.int32)[0]
        last_part = first_part.copy()
        pairs = {}
        for piece, i in ids.items():
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in ids and right in ids:
                    pairs[ids[left] * len(pieces) + ids[right]] = ranks[piece]
            parts = list(piece)
            for step in range(len(piece)):
                first_part[i, step:], last_part[i, step:] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                merge_ranks = [
                    ranks.get(left + right, _NO_MERGE_RANK)
                    for left, right in pairwise(parts)
                ]
                if (
                    best_rank := min(merge_ranks, default=_NO_MERGE_RANK)
                ) == _NO_MERGE_RANK:
                    break
                next_rank[i, step], pos = best_rank, merge_ranks.index(best_rank)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        sorted_pairs = np.array(
            sorted(pairs.items()) or [(-1, _NO_MERGE_RANK)], np.int64
        )
        return cls(
            next_rank, first_part, last_part, *np.ascontiguousarray(sorted_pairs.T)
        )

    @property
    def is_reachable(self) -> np.ndarray:
        """Whether applying BPE to each piece's characters produces that piece."""
        return self.first_part[:, -1] == np.arange(len(self.first_part))

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether adjacent pieces are compatible: no merge crosses their boundary when applied in rank order."""
        compatible = np.ones(len(left), bool)
        pair_idx, (i, j) = np.arange(len(left)), np.zeros((2, len(left)), np.int64)
        while len(pair_idx):
            left_rank = self.next_rank[left[pair_idx], i]
            right_rank = self.next_rank[right[pair_idx], j]
            boundary_keys = (
                self.last_part[left[pair_idx], i] * np.int64(len(self.next_rank))
                + self.first_part[right[pair_idx], j]
            )
            is_piece, entry = find_sorted(self.pairs, boundary_keys)
            crosses = (
                is_piece
                & (self.pair_ranks[entry] < left_rank)
                & (self.pair_ranks[entry] <= right_rank)
            )
            compatible[pair_idx[crosses]] = False
            active = ~crosses & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            pair_idx = pair_idx[active]
            i = (i + (left_rank <= right_rank))[active]
            j = (j + (left_rank > right_rank))[active]
        return compatible


@dataclass(frozen=True)
class Segmenter:
    """Segments text with a unigram model, or with a BPE model if ``merges`` is set."""

    patterns: PieceIndex
    scores: np.ndarray
    merges: BpeMerges | None

    def segment(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and ID of each piece of the text, in order."""
        starts, ids = self.patterns.edges(symbols)
        if self.merges:
            reachable = self.merges.is_reachable[ids]
            starts, ids = starts[reachable], ids[reachable]
        ends = starts + self.patterns.lengths[ids]
        max_ends = np.zeros(len(symbols) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)

        position = concat_ranges(0, np.diff(boundaries))
        position = position.astype(np.min_scalar_type(position.max(initial=0)))[starts]
        order = np.argsort(position, kind="stable")
        starts, ends, ids = starts[order], ends[order], ids[order]
        backpointers = np.zeros(len(max_ends), np.int32)
        relaxer = (
            _BpeRelaxer(self.merges, backpointers)
            if self.merges
            else _UnigramRelaxer(self.scores, len(max_ends))
        )
        max_vectorized_steps = np.sort(np.diff(boundaries))[:-_ABREAST].max(
            initial=_LONG_SEGMENT
        )
        batch_offsets = run_offsets(position[order])[
            : max_vectorized_steps + 1
        ].tolist()
        for batch_start, batch_stop in pairwise(batch_offsets):
            batch = slice(batch_start, batch_stop)
            improved = relaxer.improve(
                starts[batch], ends[batch], ids[batch], batch_start == 0
            )
            backpointers[ends[batch][improved]] = ids[batch][improved]
        for start, end, piece in zip(
            *(column[batch_offsets[-1] :].data for column in (starts, ends, ids))
        ):
            if relaxer.improves(start, end, piece):
                backpointers[end] = piece

        is_end = np.zeros(len(max_ends), bool)
        cursors = boundaries[1:]
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self.patterns.lengths[backpointers[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        best_path = backpointers[is_end]
        return np.flatnonzero(is_end) - self.patterns.lengths[best_path], best_path


class _UnigramRelaxer:
    """Viterbi relaxation: accept an edge if it improves the best total score at its end position."""

    def __init__(self, scores: np.ndarray, n_positions: int) -> None:
        self.scores = scores
        self.best = np.full(n_positions, -np.inf)

    def improve(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        ids: np.ndarray,
        is_segment_start: bool,
    ) -> np.ndarray:
        totals = self.scores[ids] + (0 if is_segment_start else self.best[starts])
        improved = totals > self.best[ends]
        self.best[ends[improved]] = totals[improved]
        return improved

    def improves(self, start: int, end: int, piece: int) -> bool:
        total = self.scores.item(piece) + self.best.item(start)
        if improved := total > self.best.item(end):
            self.best[end] = total
        return improved


class _BpeRelaxer:
    """BPE relaxation: accept an edge if it is compatible with the preceding piece, ``self.last[start]``."""

    def __init__(self, merges: BpeMerges, backpointers: np.ndarray) -> None:
        self.merges = merges
        self.last = backpointers
        self.size = len(merges.next_rank)
        self.memo = np.full(_CACHE_SLOTS, -1, np.int64)

    def improve(
        self, starts: np.ndarray, _: np.ndarray, ids: np.ndarray, is_segment_start: bool
    ) -> np.ndarray:
        return (
            np.ones(len(ids), bool)
            if is_segment_start
            else self._judge(self.last[starts] * np.int64(self.size) + ids)
        )

    def improves(self, start: int, _: int, piece: int) -> bool:
        pair_key = self.last.item(start) * self.size + piece
        entry = self.memo.item(pair_key % _CACHE_SLOTS)
        return (
            entry & 1 == 1
            if entry >> 1 == pair_key
            else self._judge(np.array([pair_key])).item()
        )

    def _judge(self, pair_keys: np.ndarray) -> np.ndarray:
        entries = self.memo[pair_keys % _CACHE_SLOTS]
        is_cache_miss = entries >> 1 != pair_keys
        if is_cache_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_cache_miss], return_inverse=True)
            self.memo[new_keys % _CACHE_SLOTS] = new_entries = (
                new_keys << 1 | self.merges.stay_apart(*np.divmod(new_keys, self.size))
            )
            entries[is_cache_miss] = new_entries[inverse]
        return (entries & 1).astype(bool)
