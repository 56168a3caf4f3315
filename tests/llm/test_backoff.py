from __future__ import annotations

import math
from collections import Counter

import pytest

from flowprofile.llm import backoff, jobs
from flowprofile.llm.backoff import count_ngrams, score_corpus, score_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_documents_df,
    edge_case_documents,
    generate_text,
    load_documents,
    split_words,
)


@pytest.fixture(params=["direct", "through relays"])
def either_route(request, monkeypatch):
    if request.param == "through relays":
        monkeypatch.setattr(backoff, "FAN_OUT", 5)


def reference_ngram_counts(docs: list[Doc], order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty tuple maps to the total word count."""
    tokenized_docs = [split_words(text) for _, text in docs]
    return Counter(
        tuple(w[i : i + n])
        for w in tokenized_docs
        for n in range(order + 1)
        for i in range(len(w) - max(n, 1) + 1)
    )


def reference_backoff_scores(
    docs: list[Doc], counts: Counter, order: int, leave_one_out: bool
) -> list[tuple]:
    result = []
    for doc in docs:
        words = split_words(doc[1])
        excluded = reference_ngram_counts([doc] if leave_one_out else [], order)
        log_score, n_backoffs, n_unknown = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            factor = 1.0
            while len(ngram) > 1 and counts[ngram] == excluded[ngram]:
                ngram = ngram[1:]
                factor = 0.4 * factor
                n_backoffs = n_backoffs + 1
            n_unknown += counts[ngram] == excluded[ngram]
            log_score += math.log10(
                factor
                * (counts[ngram] - excluded[ngram] or 0.5)
                / (counts[ngram[:-1]] - excluded[ngram[:-1]] or 1)
            )
        result.append(
            (
                doc[0],
                len(words),
                n_backoffs,
                n_unknown,
                log_score,
                10 ** (-log_score / len(words)) if words else None,
            )
        )
    return result


def test_job_matches_reference_scores(spark, tiny):
    docs = load_documents(tiny)
    assert_same_rows(
        collect_rows(jobs.backoff_scores(spark, tiny)),
        reference_backoff_scores(docs, reference_ngram_counts(docs, 3), 3, True),
    )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_rows_in_small_blocks(spark, order):
    docs = [
        (i, generate_text(i, 60, "a b c")) for i in range(80)
    ] + edge_case_documents()
    scores_df = score_corpus(
        create_documents_df(spark, docs, partitions=7), order, task_words=5_000
    )
    assert_same_rows(
        collect_rows(scores_df),
        reference_backoff_scores(
            docs, reference_ngram_counts(docs, order), order, True
        ),
    )


@pytest.mark.usefixtures("either_route")
def test_small_model_scores_larger_corpus(spark):
    training_docs = [(i, generate_text(i, 100)) for i in range(30)]
    docs = [(1, generate_text(1, 50)), *edge_case_documents()]
    scores_df = score_documents(
        create_documents_df(spark, docs),
        count_ngrams(create_documents_df(spark, training_docs)),
        task_words=5_000,
    )
    assert_same_rows(
        collect_rows(scores_df),
        reference_backoff_scores(
            docs, reference_ngram_counts(training_docs, 3), 3, False
        ),
    )


def test_score_matches_manual_calculation(spark):
    counts = count_ngrams(
        create_documents_df(spark, [(1, "a b c"), (2, "a b d"), (3, "c a")])
    )
    score = score_documents(
        create_documents_df(spark, [(7, "a b c a z")]), counts
    ).first()
    word_scores = [3 / 8, 2 / 3, 1 / 2, 0.4 * 1 / 2, 0.4 * 0.4 * 0.5 / 8]
    assert (score.n_backoffs, score.n_unknown) == (3, 1)
    assert score.log_score == pytest.approx(math.log10(math.prod(word_scores)))


def test_empty_tables_and_null_text(spark):
    assert score_corpus(create_documents_df(spark, [])).collect() == []
    assert collect_rows(score_corpus(create_documents_df(spark, [(1, None)]))) == [
        (1, 0, 0, 0, 0.0, None)
    ]
    assert (
        score_documents(
            create_documents_df(spark, [(1, "a")]),
            count_ngrams(create_documents_df(spark, [])),
        )
        .first()
        .n_unknown
        == 1
    )
