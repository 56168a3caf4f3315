"""Corpus pipeline tests. The documents, benchmark item and credential are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from flowprofile.llm.pieces import PieceModel, decode_documents
from flowprofile.runtime import create_local_df, stage
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
)

BENCHMARK_TEXT = generate_text(-1, 25)


def write_tables(spark, data_dir: Path, docs: list[Doc]) -> str:
    tables = {
        "documents": create_documents_df(spark, docs).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_local_df(
            spark,
            [(i, 1, 0) for i, _ in docs[:60]],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_drops_or_redacts_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_docs = [(i, generate_text(i, 300)) for i in range(2, 100)]
    secret_template = (
        f"{generate_text(104, 80)} password: {{}} {generate_text(105, 80)}"
    )
    dirty_docs = [
        (100, generate_text(100, 300).replace(" ", " ### ")),
        (101, clean_docs[0][1]),
        (102, replace_random_words(clean_docs[1][1], 0, 2)),
        (103, f"{generate_text(103, 200)} {BENCHMARK_TEXT}"),
        (104, secret_template.format("hunter2hunter2")),
        (105, None),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, clean_docs + dirty_docs)
    )
    assert_same_rows(
        collect_rows(decode_documents(tokens_df, PieceModel.load())),
        [*clean_docs, (104, secret_template.format("[SECRET]"))],
    )


@pytest.mark.parametrize(
    "name, rows_out", list(zip(dict(corpus_pipeline.STAGES), [5, 13, 14, 14, 14]))
)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, name, rows_out):
    data_dir = write_tables(spark, tmp_path, edge_case_documents())
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir), name
    )
    assert result_df.count() == rows_out
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
