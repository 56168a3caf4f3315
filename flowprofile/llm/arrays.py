"""NumPy utilities for vectorized processing of document batches on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flowprofile.functions.hashing import mix64


def iter_permuted_hashes(hashes: np.ndarray, num_perm: int) -> Iterator[np.ndarray]:
    """Yield the hashes' low 32 bits under ``num_perm`` fixed permutations. Each result overwrites the same buffer."""
    values = hashes.astype(np.uint32)
    result = np.empty_like(values)
    for multiplier, increment in (
        mix64(np.arange(num_perm)).view(np.uint32).reshape(num_perm, 2)
    ):
        np.multiply(values, multiplier | np.uint32(1), out=result)
        result += increment
        yield result


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with total size at most ``limit``. An oversized item gets its own chunk."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for each key and return a match mask and indices. Indices are meaningful only for matches."""
    if not len(sorted_values):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return sorted_values[indices] == keys, indices


def span_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by the spans, which may be adjacent but must not overlap."""
    non_empty = starts < ends
    toggles = np.zeros(length + 1, bool)
    toggles[starts[non_empty]] = True
    toggles[ends[non_empty]] ^= True
    return np.logical_xor.accumulate(toggles[:-1])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Encode each row as a binary value, which Spark can transfer without per-element overhead."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sizes_of(self, rows: np.ndarray | slice) -> np.ndarray:
        return self.offsets[1:][rows] - self.offsets[:-1][rows]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return per-row sums of ``values``, which must be aligned with ``self.values``."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, rows: np.ndarray | slice) -> RaggedArray:
        sizes = self.sizes_of(rows)
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1][rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first[:-1])
