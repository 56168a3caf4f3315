"""Tokenize batches of text into 64-bit hashes of words, n-grams and shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowprofile.functions.hashing import GOLDEN_GAMMA, mix64
from flowprofile.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing newline, so that words never span two texts."""
    return RaggedArray.from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return each text's Unicode code points, treating null as empty."""
    joined = RaggedArray.from_binary(texts).values.tobytes().decode()
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy()
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), sizes_to_offsets(sizes)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, digits and all non-ASCII bytes."""
    lower = data | 0x20
    return (
        (data >= 0x80)
        | ((lower >= ord("a")) & (lower <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]`` in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    block_indices = concat_ranges(1, tail_counts)
    block_starts = np.repeat(starts[long_spans], tail_counts) + 8 * block_indices
    tail_blocks = (
        blocks[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_counts) - block_starts, 8)
        ]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks), block_indices), sizes_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes, sizes)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts: word offsets into ``text.values`` and one row of word hashes per text."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    @classmethod
    def at(
        cls, text: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> TokenizedTexts:
        hashes = RaggedArray(
            hash_spans(text.values, starts, ends), np.searchsorted(starts, text.offsets)
        )
        return cls(text, starts, ends, hashes)

    @classmethod
    def runs(cls, text: RaggedArray, word_mask: np.ndarray) -> TokenizedTexts:
        """Tokenize into contiguous runs of the bytes selected by ``word_mask``."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls.at(text, boundaries[0::2], boundaries[1::2])

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on whitespace. A null text has no tokens."""
        text = text_bytes(texts)
        return cls.runs(text, ~is_space(text.values))


def sliding_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` values."""
    num_windows = max(len(words) - n + 1, 0)
    hashes = words[:num_windows].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += words[offset : offset + num_windows]
    return mix64(hashes, n)


def window_starts(words: RaggedArray, n: int) -> RaggedArray:
    """Return the start index in ``words.values`` of each ``n``-word window, grouped by text."""
    counts = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray(
        concat_ranges(words.offsets[:-1], counts), sizes_to_offsets(counts)
    )


def ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each text's n-gram hashes in order."""
    starts = window_starts(words, n)
    return RaggedArray(sliding_hashes(words.values, n)[starts.values], starts.offsets)


def shingles(words: RaggedArray, n: int) -> RaggedArray:
    """Like ``ngrams``, but a text of 1 to ``n - 1`` words produces a single shingle of all its words."""
    ngram_hashes = ngrams(words, n)
    is_short = (words.sizes > 0) & (words.sizes < n)
    if not is_short.any():
        return ngram_hashes
    short_texts = words.take(is_short)
    text_hashes = mix64(
        short_texts.sums(
            mix64(short_texts.values, concat_ranges(0, short_texts.sizes)), np.uint64
        )
    )
    return RaggedArray(
        np.insert(
            ngram_hashes.values, ngram_hashes.offsets[:-1][is_short], text_hashes
        ),
        sizes_to_offsets(ngram_hashes.sizes + is_short),
    )
