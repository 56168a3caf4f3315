from __future__ import annotations

import random
import struct
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowprofile.llm import jobs
from flowprofile.llm.lattice import BpeMerges, PieceIndex, Segmenter, suffix_array
from flowprofile.llm.pieces import (
    SPACE_MARK,
    PieceModel,
    decode_documents,
    encode_documents,
)
from flowprofile.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents_df, edge_case_documents, load_documents


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


def encode_with_sentencepiece(model: PieceModel, docs: list[tuple]) -> list[tuple]:
    encoded = [
        (doc_id, text or "", None if text is None else model.processor.encode(text))
        for doc_id, text in docs
    ]
    return [
        (doc_id, ids, len(ids or []), SPACE_MARK not in text)
        for doc_id, text, ids in encoded
    ]


def test_job_token_ids_match_sentencepiece(spark, small, model):
    assert_same_rows(
        collect_rows(jobs.piece_tokens(spark, small)),
        encode_with_sentencepiece(model, load_documents(small)),
    )


def test_edge_case_rows_round_trip(spark, model):
    docs = [
        *edge_case_documents(),
        *((n, "a" + " " * n + "the" + "=" * n) for n in range(40)),
    ]
    encoded_df = encode_documents(create_documents_df(spark, docs), model, verify=True)
    assert_same_rows(collect_rows(encoded_df), encode_with_sentencepiece(model, docs))
    expected_decoded = [
        (doc_id, text and text.replace(SPACE_MARK, " ")) for doc_id, text in docs
    ]
    assert_same_rows(
        collect_rows(decode_documents(encoded_df, model)), expected_decoded
    )


def test_encodes_concatenated_pieces(model):
    rng = random.Random(0)
    texts = [
        model.processor.decode([i, rng.randrange(259, 32_000), i])
        for i in range(259, 32_000)
    ]
    assert model.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == model.processor.encode(texts)


@pytest.mark.parametrize("lengths", [[255, 256, 257, 30_001], range(250, 700, 7)])
def test_encodes_long_runs_without_split_points(model, lengths):
    texts = [
        unit * length + "s" for unit in ("a", " ", "=", "er") for length in lengths
    ]
    texts.append("".join(random.Random(0).choices("aeinrst", k=max(lengths))))
    assert model.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == model.processor.encode(texts)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ein  \n▁ß"), min_size=1))
def test_encodes_arbitrary_text(model, texts):
    assert model.encode(
        pa.array(texts)
    ).to_lists().to_pylist() == model.processor.encode(texts)


def test_decodes_control_pieces_malformed_bytes_and_invalid_ids(spark, model):
    rng = random.Random(0)
    rows = [
        (i, rng.choices([0, 1, 2, 35, 131, 172, 198, 229, 259, 272, 28705], k=i % 7))
        for i in range(300)
    ]
    invalid_rows = [(-1, [272, None, -5, 32_000]), (-2, None)]
    encoded_df = create_local_df(
        spark, rows + invalid_rows, "doc_id long, token_ids array<int>"
    )
    expected = [
        (i, model.processor.decode(ids)) for i, ids in [*rows, (-1, [272, 0, 0, 0])]
    ] + [(-2, None)]
    assert_same_rows(collect_rows(decode_documents(encoded_df, model)), expected)


def test_synthetic_unigram_model_without_byte_fallback(tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        """Serialize a piece in the model file's protobuf format."""
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(0)
    multichar_pieces = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(SPACE_MARK + "abcd", *["abcd"] * size)
    ]
    pieces = [
        serialize_piece(piece, -rng.randint(64, 640) / 64, 1)
        for piece in [SPACE_MARK, *"abcd", *rng.sample(multichar_pieces, 90)]
    ]
    (tmp_path / "unigram.model").write_bytes(
        b"".join([serialize_piece("<unk>", 0, 2), *pieces])
    )
    unigram = PieceModel.load(str(tmp_path / "unigram.model"))

    texts = ["".join(rng.choices("abcdabcd ?", k=40)) for _ in range(300)]
    texts += [(left + right) * 400 for left, right in product("abcd", repeat=2)]
    ids = unigram.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == unigram.processor.encode(texts)
    assert unigram.decode(ids).to_pylist() == unigram.processor.decode(
        unigram.processor.encode(texts)
    )


def test_empty_table(spark, model):
    assert (
        decode_documents(
            encode_documents(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 20))
def test_suffix_array_is_sorted_up_to_depth(symbols, depth):
    order = suffix_array(np.array(symbols, np.uint16), depth)
    prefixes = [(symbols[start:] + [0] * depth)[:depth] for start in order]
    assert prefixes == sorted(prefixes)


def segment_text(
    pieces: list[str], scores: np.ndarray, is_bpe: bool, text: str
) -> list[str]:
    piece_index = PieceIndex.of(
        [[ord(char) for char in piece] for piece in pieces], unknown=0
    )
    segmenter = Segmenter(
        piece_index, scores, BpeMerges.of(pieces, scores) if is_bpe else None
    )
    return [
        pieces[i]
        for i in segmenter.segment(np.array([ord(char) for char in text], np.uint16))[1]
    ]


@pytest.mark.parametrize("seed", range(25))
def test_segmenter_matches_reference_bpe_and_unigram_on_random_vocabularies(seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab", repeat=size)
    ]
    pieces = ["", "a", "b", *rng.sample(multichar_pieces, 16)]
    text = "".join(rng.choices("ab", k=200))
    scores = np.array([-rng.randint(1, 6) for _ in pieces], float)
    score_by_piece = dict(zip(pieces[1:], scores[1:]))

    bpe_tokens = list(text)
    while merges := [
        (-score_by_piece[a + b], i)
        for i, (a, b) in enumerate(pairwise(bpe_tokens))
        if a + b in score_by_piece
    ]:
        index = min(merges)[1]
        bpe_tokens[index : index + 2] = [bpe_tokens[index] + bpe_tokens[index + 1]]
    assert segment_text(pieces, scores, True, text) == bpe_tokens

    @cache
    def best_score(suffix: str) -> float:
        return max(
            (
                score_by_piece[p] + best_score(suffix[len(p) :])
                for p in score_by_piece
                if suffix.startswith(p)
            ),
            default=0.0,
        )

    unigram_tokens = segment_text(pieces, scores, False, text)
    assert ("".join(unigram_tokens), sum(map(score_by_piece.get, unigram_tokens))) == (
        text,
        best_score(text),
    )
