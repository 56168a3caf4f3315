"""Encoding documents into the ids of a SentencePiece model, and decoding them.

The ``sentencepiece`` package only reads the model file and normalises text. A task concatenates the distinct
words of a batch of documents, segments them all through one suffix array (see ``lattice``), and copies each
word's ids to its occurrences. The ids are those that the package itself would give. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from flowprofile.llm.arrays import (
    RaggedArray,
    chunk_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from flowprofile.llm.lattice import BpeMerges, PieceIndex, Segmenter
from flowprofile.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
)
from flowprofile.llm.texts import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece writes a space as this, and scores an unknown character this much below its worst piece.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Text whose words are made distinct together, at most, and distinct words that share a suffix array.
DISTINCT_BYTES = 8 * 2**20
INDEX_BYTES = 2**18


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model in the form that tasks use.

    ``symbols`` numbers the code points that pieces are made of, ``surfaces`` has the bytes that each id
    decodes to, and ``byte_ids`` the pieces that spell an unknown character, if the model has them.
    """

    processor: SentencePieceProcessor
    segmenter: Segmenter
    symbols: np.ndarray
    surfaces: RaggedArray
    has_added_space: np.ndarray
    byte_ids: np.ndarray | None
    keeps_words_apart: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a model file, by default ``DEFAULT_MODEL`` in the folder that ``TOKENIZER_DIR`` names.

        A model whose scores are all whole numbers, that is merge ranks, is taken for BPE. User-defined
        symbols are treated as ordinary pieces. Executors do not need the file.
        """
        processor = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(processor.get_piece_size())
        unknown = processor.unk_id()
        special = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = [
            "" if any(test(i) for test in special) else processor.id_to_piece(i)
            for i in ids
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        merges = BpeMerges.of(pieces, scores) if (scores % 1 == 0).all() else None
        scores[unknown] = scores.min() - UNKNOWN_PENALTY

        numbers = {
            char: number for number, char in enumerate(sorted(set("".join(pieces))), 1)
        }
        symbols = np.zeros(ord(max(numbers)) + 2, np.uint16)
        symbols[[ord(char) for char in numbers]] = list(numbers.values())
        patterns = PieceIndex.of(
            [[numbers[char] for char in piece] for piece in pieces], unknown
        )

        byte_of = {
            i: int(processor.id_to_piece(i)[1:-1], 16)
            for i in ids
            if processor.is_byte(i)
        }
        surfaces = [
            (
                bytes([byte_of[i]])
                if i in byte_of
                else pieces[i].replace(SPACE_MARK, " ").encode()
            )
            for i in ids
        ]
        surfaces[unknown] = processor.decode([unknown]).encode()
        adds_space = processor.normalize("a").startswith(SPACE_MARK)
        return cls(
            processor,
            Segmenter(patterns, scores, merges),
            symbols,
            RaggedArray.from_binary(pa.array(surfaces)),
            has_added_space=np.array(
                [adds_space and piece.startswith(SPACE_MARK) for piece in pieces]
            ),
            byte_ids=(
                np.array(sorted(byte_of, key=byte_of.get), np.int32)
                if byte_of
                else None
            ),
            keeps_words_apart=not any(
                SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
            ),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        words, first_words = self._words(texts)
        distinct = words.dictionary
        parts = [
            self._segment(distinct[some])
            for some in chunk_by_size(
                pc.binary_length(distinct).to_numpy(), INDEX_BYTES
            )
        ]
        spelt = RaggedArray.from_lists(
            pa.chunked_array(parts, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return RaggedArray(spelt.values, spelt.offsets[first_words])

    def decode(self, ids: RaggedArray) -> pa.Array:
        return pa.concat_arrays(
            [
                self._spell(ids.take(some))
                for some in chunk_by_size(ids.sizes, SLICE_BYTES // 4)
            ]
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The normalised texts cut where no piece can cross, and where each text begins among those words."""
        text = RaggedArray.from_binary(
            pa.array([self.processor.normalize(one or "") for one in texts.to_pylist()])
        )
        is_cut = np.zeros(len(text.values) + 1, bool)
        if self.keeps_words_apart:
            first, second, third = SPACE_MARK.encode()
            is_mark = (
                (text.values[:-2] == first)
                & (text.values[1:-1] == second)
                & (text.values[2:] == third)
            )
            is_cut[3 : len(is_mark)] = is_mark[3:] & ~is_mark[:-3]
        is_cut[text.offsets] = True
        cuts = np.flatnonzero(is_cut)
        return RaggedArray(
            text.values, cuts
        ).to_binary().dictionary_encode(), np.searchsorted(cuts, text.offsets)

    def _segment(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        chars = code_points(words.cast(pa.string()))
        separators = chars.offsets[1:] + np.arange(len(chars))
        symbols = np.insert(
            self.symbols.take(chars.values, mode="clip"), chars.offsets[1:], 0
        )
        starts, ids = self.segmenter.segment(symbols)
        closing = np.searchsorted(starts, separators)
        counts = np.ones(len(ids), np.int64)
        counts[closing] = 0
        unknown = np.flatnonzero(
            (ids == self.segmenter.patterns.unknown) & (counts > 0)
        )
        if self.byte_ids is None:
            counts[unknown[1:][np.diff(unknown) == 1]] = 0
            return RaggedArray(
                ids.repeat(counts), sizes_to_offsets(counts)[np.insert(closing, 0, 0)]
            ).to_lists()
        missing = chars.values[
            starts[unknown] - np.searchsorted(separators, starts[unknown])
        ]
        counts[unknown] = np.searchsorted([0, 0x80, 0x800, 0x10000], missing, "right")
        places = sizes_to_offsets(counts)
        spelt = ids.repeat(counts)
        encoded = np.frombuffer(
            missing.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        spelt[concat_ranges(places[unknown], counts[unknown])] = self.byte_ids[encoded]
        return RaggedArray(spelt, places[np.insert(closing, 0, 0)]).to_lists()

    def _spell(self, ids: RaggedArray) -> pa.Array:
        is_known = (ids.values >= 0) & (ids.values < len(self.surfaces))
        pieces = np.where(is_known, ids.values, self.segmenter.patterns.unknown).astype(
            np.int64
        )
        starts = self.surfaces.offsets[pieces]
        sizes = self.surfaces.sizes[pieces]
        visible = RaggedArray(np.arange(len(pieces)), ids.offsets).where(sizes > 0)
        opening = visible.values[visible.offsets[:-1][visible.sizes > 0]]
        opening = opening[self.has_added_space[pieces[opening]]]
        starts[opening] += 1
        sizes[opening] -= 1
        texts = RaggedArray(
            self.surfaces.values[concat_ranges(starts, sizes)],
            sizes_to_offsets(ids.sums(sizes)),
        ).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Per input row: ``doc_id``, ``token_ids`` and ``n_tokens``, without begin or end marks.

    With ``verify`` the ids are decoded again, and ``round_trip`` says whether that gave the text back. It does
    not if normalising changed the text, or if the text holds U+2581, which decodes as a space. Characters
    outside the vocabulary become their bytes or, if the model has no byte pieces, one unknown piece per run.

    An empty text has no tokens. A null text has null ids and 0 tokens. Ids may be null or repeated.
    """

    def encode(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        checked = (
            [pc.equal(model.decode(ids), texts.cast(pa.string()).fill_null(""))]
            if verify
            else []
        )
        return [
            pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()),
            ids.sizes,
            *checked,
        ]

    columns = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return map_texts(
        select_id_and_text(docs), encode, columns, size_bytes=DISTINCT_BYTES
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``doc_id`` and ``token_ids``.

    Null ids give a null text. Control pieces give nothing, a null or out-of-range id gives the unknown
    piece's mark, and each byte piece that is not part of valid UTF-8 gives U+FFFD.
    """

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            texts = model.decode(RaggedArray.from_lists(batch["token_ids"]))
            yield [
                batch["doc_id"],
                pc.if_else(batch["token_ids"].is_null(), None, texts),
            ]

    rows = encoded.select(
        "doc_id", col("token_ids").cast("array<int>").alias("token_ids")
    )
    return map_batches(rows, decode, "text string", keep=["doc_id"])
