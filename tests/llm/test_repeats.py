from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from flowprofile.llm import jobs, repeats
from flowprofile.llm.repeats import remove_repeated_passages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_documents_df,
    edge_case_documents,
    generate_text,
    load_documents,
    split_words,
)


def reference_remove_repeats(docs: list[Doc], width: int) -> list[tuple]:
    """Remove repeated passages by brute force, counting every sliding word window across all documents."""
    tokenized_docs = [split_words(text) for _, text in docs]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, text), words, doc_windows in zip(docs, tokenized_docs, windows):
        removed_indices = {
            i + offset
            for i, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(width)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                None if text is None else remaining_text,
            )
        )
    return result


def test_job_matches_brute_force_reference(spark, small):
    reference_rows = reference_remove_repeats(load_documents(small), 35)
    expected = [
        (*row[:3], hashlib.sha256((row[3] or "").encode()).hexdigest())
        for row in reference_rows
    ]
    assert_same_rows(collect_rows(jobs.repeated_passages(spark, small)), expected)


@pytest.mark.parametrize(
    "width, anchor_words, cell_seeds", [(9, 3, 500), (9, 3, 4), (8, 8, 3), (10, 1, 50)]
)
def test_matches_reference_with_three_word_vocabulary(
    spark, width, anchor_words, cell_seeds
):
    rng = random.Random(width)
    docs = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 70)))) for i in range(120)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, docs),
        width,
        anchor_words,
        cell_seeds,
        single_spaces=True,
    )
    assert_same_rows(
        collect_rows(result_df.drop("repeats")), reference_remove_repeats(docs, width)
    )


def test_handles_frequent_passage_and_edge_case_rows(spark):
    passage = generate_text(1, 50)
    docs = [
        (
            i,
            f"{generate_text(i, 20)} {passage if i % 3 == 0 else ''} {generate_text(-i - 500, 20)}",
        )
        for i in range(2, 300)
    ]
    docs += [*edge_case_documents(), (5, f"another text under a used id {passage}")]
    result_df = remove_repeated_passages(
        create_documents_df(spark, docs), cell_seeds=7, single_spaces=True
    )
    assert_same_rows(
        collect_rows(result_df.drop("repeats")), reference_remove_repeats(docs, 35)
    )


def test_duplicate_rows_produce_bounded_seed_count(spark, monkeypatch):
    text = generate_text(1, 300)
    seed_dfs = []
    original_matches = repeats._matches
    monkeypatch.setattr(
        repeats,
        "_matches",
        lambda df, shape: seed_dfs.append(df) or original_matches(df, shape),
    )
    docs = [(1, text), (None, generate_text(2, 300))] * 2_000 + [
        (2, f"{generate_text(3, 40)} {text[:600]}"),
        (3, generate_text(4, 90)),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, docs), single_spaces=True
    )
    assert_same_rows(
        collect_rows(result_df.drop("repeats")), reference_remove_repeats(docs, 35)
    )
    assert seed_dfs[0].count() < 1_000


def test_reports_maximal_spans_and_preserves_remaining_whitespace(spark):
    long_passage = generate_text(1, 90)
    short_passage = generate_text(2, 34)
    docs = [
        (1, f" A\tB\n{long_passage}\n\nC  {short_passage}\n"),
        (2, f"{short_passage} D {long_passage}"),
        (3, " as  is\n"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_documents_df(spark, [*docs, (4, None)])
        ).collect()
    }
    assert [[tuple(span) for span in rows_by_id[i].repeats] for i in (1, 2, 3, 4)] == [
        [(2, 92)],
        [(35, 125)],
        [],
        [],
    ]
    assert [rows_by_id[i].text for i in (1, 2, 3, 4)] == [
        f" A\tB\nC  {short_passage}\n",
        f"{short_passage} D ",
        " as  is\n",
        None,
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
