from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowprofile.llm import jobs
from flowprofile.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from flowprofile.runtime import create_local_df
from tests.compare import collect_rows
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_text

# Synthetic languages. "bb" is written in two scripts.
SYLLABLES = [
    ("aa", "ka lo mi ren tu vas"),
    ("bb", "sz cz rzy wo dzi py"),
    ("bb", "ша чо ры во ди пю"),
]


def create_labelled_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string, lang string")


def training_rows() -> list[tuple]:
    rows = [
        (i, generate_text(i, 20 + i, SYLLABLES[i % 3][1]), SYLLABLES[i % 3][0])
        for i in range(180)
    ]
    return [
        *rows,
        rows[0],
        (200, None, "aa"),
        (201, "123", "digits"),
        (None, "unlabelled text", None),
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(
        create_labelled_df(spark, training_rows()), sample_size=40
    )


def test_job_is_accurate_on_held_out_documents(spark, small):
    rows = (
        jobs.language_predictions(spark, small)
        .join(jobs.read_documents(spark, small), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.lang and row.text]
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.05


def test_identifies_both_scripts_and_rejects_unknown_language(spark, model):
    texts = [
        generate_text(1000, 100, syllables)
        for syllables in [*(s for _, s in SYLLABLES), "ka qui eux th ng oo bel"]
    ]
    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("aa", "bb")
    assert [row.language for row in predictions] == ["aa", "bb", "bb", "und"]
    assert min(row.score for row in predictions[:3]) > 0.9
    assert predictions[3].nearest in model.languages


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, edge_case_documents()).withColumn("lang", lit("bb")),
        model,
    ).collect()
    assert len(predictions) == len(edge_case_documents())
    undetermined = [row for row in predictions if row.nearest == "und"]
    assert {row.doc_id for row in undetermined} == {9000, 9001, 9002, None, -(2**63)}
    assert {(row.score, row.rejected, row.language) for row in undetermined} == {
        (0.0, True, "und")
    }
    assert {row.nearest for row in predictions if row.doc_id in (9005, 9008)} == {"aa"}


def test_model_is_independent_of_row_order(spark, model):
    refitted_model = fit_language_model(
        create_labelled_df(spark, training_rows()[::-1]).repartition(5), sample_size=40
    )
    for name in ("idf", "centroids", "min_cosine"):
        np.testing.assert_allclose(
            getattr(refitted_model, name), getattr(model, name), atol=1e-6
        )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    assert (
        identify_languages(
            create_documents_df(spark, [(1, "Same, words!")]), tied_model
        )
        .first()
        .nearest
        == "yy"
    )


def test_empty_tables(spark, model):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0, True, "und")]
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
