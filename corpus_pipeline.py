"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. Any fitting is done on the stage's input documents. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowprofile.llm.contamination import drop_contaminated
from flowprofile.llm.findings import build_weakly_labelled_findings
from flowprofile.llm.jobs import read_benchmark, read_documents, read_trusted_ids
from flowprofile.llm.near_duplicates import drop_near_duplicates
from flowprofile.llm.pieces import PieceModel, encode_documents
from flowprofile.llm.quality import drop_low_quality, fit_log_ratios
from flowprofile.llm.secret_scan import fit_secret_model, redact_secrets
from flowprofile.runtime import estimate_file_count, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to those labelled as high quality.

    Small input partitions are coalesced here so that this stage and downstream stages avoid writing small files.
    """
    return drop_low_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    ).coalesce(estimate_file_count(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity of 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified documents. No documents are dropped."""
    return redact_secrets(
        docs,
        fit_secret_model(build_weakly_labelled_findings(docs)),
        length_column="n_chars",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encode_documents(docs, PieceModel.load(), verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into cleaned SentencePiece tokens."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokens, as Parquet"
    )
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.input
    ).write.parquet(options.output)
