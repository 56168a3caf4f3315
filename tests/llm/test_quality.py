from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowprofile.llm import jobs, joins
from flowprofile.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
)
from flowprofile.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    load_documents,
    split_words,
)

ZERO_WEIGHTS = np.zeros(16)


def measured(doc: Doc) -> tuple:
    text, words = doc[1] or "", split_words(doc[1])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return doc[0], *metrics, len(words) < 50 or 100 * n_repeated_words > 50 * len(words)


@pytest.mark.parametrize("folder", ["tiny", "small"])
def test_job_matches_reference_metrics_and_labels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results = jobs.quality_verdicts(spark, data_dir).collect()
    assert_same_rows(
        [row[:7] for row in results], map(measured, load_documents(data_dir))
    )
    quality_labels = {
        doc_id: quality
        for doc_id, quality, _ in collect_rows(
            pq.read_table(f"{data_dir}/labels.parquet")
        )
    }
    eval_rows = [
        row
        for row in results
        if quality_labels.get(row.doc_id) is not None and not row.base_failed
    ]
    assert np.mean([row.kept == quality_labels[row.doc_id] for row in eval_rows]) > 0.98


def test_classifies_held_out_documents_correctly(spark, small):
    docs_df = jobs.read_documents(spark, small)
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    quality_df = evaluate_quality(
        docs_df,
        fit_log_ratios(docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")),
    )
    held_out = (
        quality_df.where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1").dropna(), "doc_id")
        .collect()
    )
    assert all(row.kept for row in held_out if row.quality)
    assert np.mean([row.kept for row in held_out if not row.quality]) < 0.1


def test_keeps_high_quality_text_when_duplicates_are_a_third_of_corpus(spark):
    rows = [(i, generate_text(min(i, 200), 200)) for i in range(300)] + [
        (300, generate_text(300, 200).replace(" ", " | "))
    ]
    docs_df = create_documents_df(spark, rows)
    quality_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id < 100"))
    )
    assert collect_rows(quality_df.where("NOT kept").select("doc_id")) == [(300,)]


@pytest.mark.parametrize(("n_words", "changes"), [(80, 1), (200, 4), (600, 12)])
def test_keeps_high_quality_text_when_near_duplicates_are_a_third_of_corpus(
    spark, n_words, changes
):
    rows = [(i, generate_text(i, 200)) for i in range(1_000)] + [
        (-1, generate_text(-1, 400).replace(" ", " | "))
    ]
    rows += [
        (i, replace_random_words(generate_text(1_000, n_words), i, changes))
        for i in range(1_000, 1_500)
    ]
    docs_df = create_documents_df(spark, rows)
    quality_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id BETWEEN 0 AND 499"))
    )
    assert collect_rows(quality_df.where("NOT kept").select("doc_id")) == [(-1,)]


def test_low_quality_documents_with_shared_header_are_not_treated_as_duplicates(
    spark, monkeypatch
):
    rows = [(i, generate_text(i, 200)) for i in range(200)]
    rows += [
        (i, generate_text(0, 12) + " " + generate_text(i, 200).replace(" ", " | "))
        for i in range(200, 300)
    ]
    docs_df = create_documents_df(spark, rows)
    log_ratios = fit_log_ratios(docs_df, docs_df.where("doc_id < 100"))
    assert all(
        row.kept == (row.doc_id < 200)
        for row in evaluate_quality(docs_df, log_ratios).collect()
    )
    monkeypatch.setattr("flowprofile.llm.quality.MAX_COPY_SHARE", 1)
    np.testing.assert_array_equal(
        log_ratios, fit_log_ratios(docs_df, docs_df.where("doc_id < 100"))
    )


def test_metrics_for_edge_case_rows_and_boundary_values(spark):
    def generate_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    docs = [
        (1, generate_distinct_words(49)),
        (2, generate_distinct_words(50)),
        (3, "a " * 30 + generate_distinct_words(30)),
        (4, "a " * 31 + generate_distinct_words(30)),
    ]
    docs += [
        (5, "x <#>\n\nx <#>\n \n \nx <#> \nx <#>\r\nx <#>"),
        *edge_case_documents(),
    ]
    results = evaluate_quality(create_documents_df(spark, docs), ZERO_WEIGHTS).collect()
    assert_same_rows([row[:7] for row in results], map(measured, docs))
    assert all(row.kept != row.base_failed for row in results)


def test_log_ratio_matches_manual_calculation(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 0)
    docs_df = create_documents_df(
        spark, [(1, "a " * 100), (2, "! " * 100), (None, None)]
    )
    n_buckets = 64
    log_ratios = fit_log_ratios(
        docs_df, create_local_df(spark, [(1,), (1,), (None,)], "doc_id long"), n_buckets
    )
    raw_total = 2 * 199 + n_buckets
    target_total = 199 + (n_buckets - 4) * 199 / raw_total + n_buckets / 2

    def mean_log_ratio(is_trusted: bool) -> float:
        target_probs = [
            (n, (n * is_trusted + n_buckets / 2 * (n + 1) / raw_total) / target_total)
            for n in (100, 99)
        ]
        return (
            sum(n * math.log(prob * raw_total / (n + 1)) for n, prob in target_probs)
            / 199
        )

    quality_df = evaluate_quality(
        docs_df, log_ratios, QualityRules(max_repeat_percent=100)
    )
    expected = [
        (1, True, mean_log_ratio(True)),
        (2, False, mean_log_ratio(False)),
        (None, False, 0.0),
    ]
    assert_same_rows(
        collect_rows(quality_df.select("doc_id", "kept", "log_ratio")), expected
    )


def test_filter_preserves_columns_and_handles_empty_trusted_set(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(1, 80)),
            (None, generate_text(2, 80)),
            (3, "short"),
            (4, None),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df, fit_log_ratios(docs_df, create_documents_df(spark, []))
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(docs_df.where("length(text) > 5"))
    )


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
    )
