"""Test that the array helpers match pure Python and produce results independent of batching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flowprofile.llm.arrays import RaggedArray, chunk_by_size
from flowprofile.llm.tasks import map_groups
from flowprofile.llm.texts import TokenizedTexts, shingles
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text() | st.text("aé\x00 \n"), max_size=8)


def rows(ragged: RaggedArray) -> list[list]:
    return ragged.to_lists().to_pylist()


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, n):
    pairs = set()
    for text, hashes in zip(
        texts,
        rows(shingles(TokenizedTexts.split(pa.array(texts, pa.string())).hashes, n)),
    ):
        words = split_words(text)
        word_shingles = [
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        ]
        pairs |= set(zip(word_shingles, hashes, strict=True))
        assert [hashes] == rows(
            shingles(TokenizedTexts.split(pa.array(["other", text])[1:]).hashes, n)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({shingle_hash for _, shingle_hash in pairs})
    )


@given(st.lists(st.lists(st.integers(0, 3))))
def test_ragged_array_sums_distinct_and_binary_round_trip(lists):
    ragged = RaggedArray.from_lists(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.sums(ragged.values).tolist() == [sum(row) for row in lists]
    assert rows(ragged.distinct()) == [sorted(set(row)) for row in lists]
    assert rows(RaggedArray.from_binary(ragged.to_binary(), np.int64)) == lists


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_chunks_cover_input_and_respect_size_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(len(chunk) == 1 or sum(chunk) <= limit for chunk in chunks)


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(900).selectExpr("bigint(sqrt(id)) AS key")
    group_sizes_df = map_groups(
        df,
        ["key"],
        lambda batch: [np.unique(batch["key"], return_counts=True)],
        "key long, n long",
    )
    assert sorted(group_sizes_df.collect()) == [(key, 2 * key + 1) for key in range(30)]
