"""Jobs that run the corpus operators on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from flowprofile.llm.backoff import score_corpus
from flowprofile.llm.contamination import flag_contaminated
from flowprofile.llm.findings import (
    HIGH_CONFIDENCE_PATTERNS,
    build_weakly_labelled_findings,
)
from flowprofile.llm.language import fit_language_model, identify_languages
from flowprofile.llm.near_duplicates import SimilarityConfig, near_duplicates
from flowprofile.llm.pieces import PieceModel, encode_documents
from flowprofile.llm.quality import fit_log_ratios, evaluate_quality
from flowprofile.llm.quotes import format_conversations, link_replies
from flowprofile.llm.repeats import remove_repeated_passages
from flowprofile.llm.secret_scan import fit_secret_model, scan_secrets
from flowprofile.llm.sharding import shard_documents
from flowprofile.sources.tables import read_raw_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "benchmark")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of documents that are labelled high quality and not labelled toxic."""
    return (
        read_raw_table(spark, data_dir, "labels")
        .where("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def chat_records(messages: DataFrame) -> DataFrame:
    """Return one row per conversation, or per part of a long one.

    Messages are serialized as JSON in reply order, with quoted text removed.
    """
    n_replies = size(array_compact("messages.reply_to")).alias("n_replies")
    return format_conversations(link_replies(messages)).select(
        "conv_id",
        "part",
        size("messages").alias("n_messages"),
        n_replies,
        to_json("messages").alias("messages"),
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``chat_records`` for all conversations."""
    return chat_records(read_raw_table(spark, data_dir, "conversations"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language with a model trained on the 75% that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return score_corpus(read_documents(spark, data_dir), order=3)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on 5-word shingles."""
    return near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns the match count per high-confidence pattern, a digest of those spans, and all spans as ``kind:start:end``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_documents(spark, data_dir)
    high_confidence_kinds = [pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS]
    return scan_secrets(
        docs, fit_secret_model(build_weakly_labelled_findings(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and verdict, using the trusted documents as the target distribution."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they round-trip to the original text."""
    return encode_documents(
        read_documents(spark, data_dir), PieceModel.load(model_path), verify=True
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least 80% of the 5-word shingles of any benchmark item."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35, single_spaces=True
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a slot in byte-balanced shards, with a checksum of its text (0 if null or empty).

    ``grown_shard`` is null because a byte-balanced assignment does not determine the one for another shard count.
    """
    return shard_documents(
        read_documents(spark, data_dir).select("doc_id", "text"), n_shards
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
