"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted by spherical k-means, so that different scripts, spellings or genres are not averaged together.
The centroid with the highest cosine similarity determines the language. The prediction is rejected if the text is
much farther from the centroid than that language's training texts of similar length.

Document frequencies and rejection thresholds are computed from all labelled texts. Only the centroids are fitted
on a sample, of at most ``sample_size`` texts per language. Prediction is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    isnotnull,
    lit,
    percentile,
    xxhash64,
)

from flowprofile.llm.joins import in_sample
from flowprofile.llm.tasks import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_texts,
    sum_counts,
)
from flowprofile.llm.texts import code_points
from flowprofile.runtime import collect_bounded, create_local_df, stage

UNDETERMINED = "und"
# More distinct labels than there are written languages suggests that the column is not a language column.
MAX_LANGUAGES = 5_000
MAX_NGRAM_LENGTH = 3
# Reject a text whose cosine similarity is below REJECT_SHARE times the REJECT_QUANTILE of comparable texts.
REJECT_SHARE = 0.75
REJECT_QUANTILE = 0.02

_NUM_LENGTH_BUCKETS = 32
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. ``owners`` maps ``centroids`` rows to languages; ``min_cosine`` is per language and length."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    min_cosine: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index (-1 if none), cosine similarity and length bucket."""
        counts = _ngram_counts(texts, len(self.idf))
        totals = counts.sum(axis=1)
        length_bucket = np.minimum(
            np.log2(totals + 1).astype(np.int64), _NUM_LENGTH_BUCKETS - 1
        )
        if not len(self.centroids):
            return np.full(len(texts), -1), np.zeros(len(texts)), length_bucket
        cosines = _tfidf_vectors(counts, self.idf) @ self.centroids.T
        lang_idx = np.where(totals > 0, self.owners[cosines.argmax(axis=1)], -1)
        return (
            lang_idx,
            cosines.max(axis=1).astype(np.float64).clip(0, 1),
            length_bucket,
        )


def fit_language_model(
    labelled: DataFrame,
    n_centroids: int = 4,
    buckets: int = 2**13,
    sample_size: int = 1_000,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a letter in ``text``. If none qualify, the model is empty.

    Rows are not deduplicated. ``buckets`` must be a power of two.
    """
    if buckets.bit_count() != 1:
        raise ValueError("buckets must be a power of two.")
    train_df = select_id_and_text(labelled, "lang").where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    train_df = train_df.withColumn("draw", xxhash64("doc_id", "text"))
    stats_df = train_df.groupBy("lang").agg(count("*").alias("n"), F.min("draw"))
    language_stats = collect_bounded(stats_df, MAX_LANGUAGES, "languages")
    languages = tuple(sorted(row.lang for row in language_stats))
    row_bytes = _estimate_row_bytes(buckets)

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        return (_ngram_counts(batch["text"], buckets) > 0).sum(axis=0, dtype=np.int32)

    doc_frequencies = sum_counts(
        train_df.select("text"), count_doc_frequencies, buckets, row_bytes
    )
    idf = (
        np.log((1 + sum(row.n for row in language_stats)) / (1 + doc_frequencies)) + 1
    ).astype(np.float32)

    def vectorize(texts: pa.Array) -> Columns:
        return [
            [
                vector.tobytes()
                for vector in _tfidf_vectors(_ngram_counts(texts, buckets), idf)
            ]
        ]

    sampled_df = _sample_per_language(train_df, language_stats, sample_size)
    vectors_df = map_texts(
        sampled_df, vectorize, "vector binary", ["lang", "draw"], row_bytes=row_bytes
    )
    vectors_df = stage(
        vectors_df.repartition(len(languages) + 1), "language-sample"
    ).orderBy("draw")
    samples = (
        vectors_df.where(col("lang") == lang).limit(sample_size).toArrow()
        for lang in languages
    )
    lang_centroids = [_fit_spherical_kmeans(sample, n_centroids) for sample in samples]
    labels = np.repeat(
        np.arange(len(languages)), [len(centroids) for centroids in lang_centroids]
    )
    thresholds = np.zeros((len(languages) + 1, _NUM_LENGTH_BUCKETS))
    model = LanguageModel(
        languages,
        idf,
        np.vstack([np.zeros((0, buckets), np.float32), *lang_centroids]),
        labels,
        thresholds,
    )
    return replace(model, min_cosine=_fit_rejection_thresholds(train_df, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``nearest``, ``score``, ``rejected`` and ``language``.

    ``score`` is the cosine similarity to the ``nearest`` language. ``language`` equals ``nearest``, or ``und`` if
    the prediction was rejected. Ties go to the first language by name. Null texts, texts without letters and all
    texts under an empty model get ``und`` in both columns, score 0 and are rejected. Predictions depend only on
    ``text``; IDs may be null or duplicated.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Columns:
        lang_idx, cosine, length_bucket = model.nearest(texts)
        rejected = (cosine == 0) | (cosine < model.min_cosine[lang_idx, length_bucket])
        return [
            names[lang_idx],
            cosine,
            rejected,
            names[np.where(rejected, -1, lang_idx)],
        ]

    schema = "nearest string, score double, rejected boolean, language string"
    return map_texts(
        select_id_and_text(docs),
        predict,
        schema,
        row_bytes=_estimate_row_bytes(len(model.idf)),
    )


def _estimate_row_bytes(buckets: int) -> int:
    """Return a per-row size estimate that limits each slice to about a million vector entries."""
    return max(buckets * SLICE_BYTES // 2**20, 1)


def _sample_per_language(
    train_df: DataFrame, language_stats: list[Row], sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` rows per language, and at least one, taking the lowest ``draw`` hashes."""
    stats_df = create_local_df(
        train_df.sparkSession, language_stats, "lang string, n long, lowest long"
    )
    is_sampled = in_sample(col("draw"), sample_size, col("n")) | (
        col("draw") == col("lowest")
    )
    return train_df.join(broadcast(stats_df), "lang").where(is_sampled)


def _fit_rejection_thresholds(train_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit a threshold per language and length bucket. Empty buckets are forward-filled from shorter lengths."""
    schema = "owner int, cosine double, length_class int"
    scored_df = map_texts(
        train_df,
        model.nearest,
        schema,
        ["lang"],
        row_bytes=_estimate_row_bytes(len(model.idf)),
    )
    correct_df = scored_df.where(
        get(lit(list(model.languages)).cast("array<string>"), "owner") == col("lang")
    )
    # An exact percentile keeps a count per distinct value, so round to limit it to 101 values.
    quantiles_df = correct_df.groupBy("owner", "length_class").agg(
        percentile(F.round("cosine", 2), REJECT_QUANTILE)
    )
    thresholds = np.zeros_like(model.min_cosine)
    for lang_idx, length_bucket, cosine in sorted(quantiles_df.collect()):
        thresholds[lang_idx, length_bucket:] = REJECT_SHARE * cosine
    return thresholds


def _ngram_counts(texts: pa.Array, buckets: int) -> np.ndarray:
    """Count n-grams of 2 to ``MAX_NGRAM_LENGTH`` characters per hash bucket, returning one row per text.

    Letters are lowercased and every other character maps to the same blank symbol, which also pads both ends
    of the text. N-grams without a letter are not counted.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    chars = code_points(
        pc.binary_join_element_wise(
            padding, texts.cast(pa.string()).fill_null(""), padding, ""
        )
    )
    char_map = np.zeros(chars.values.max() + 1, np.uint32)
    char_map[chars.values] = 1
    distinct_chars = np.flatnonzero(char_map)
    char_map[distinct_chars] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_chars)
    ]
    symbols = char_map[chars.values]

    counts = np.zeros(len(chars) * buckets, np.float32)
    row_offsets = np.repeat(
        np.arange(len(chars), dtype=np.uint32) * np.uint32(buckets), chars.sizes
    )
    hashes = symbols * _FIBONACCI_HASH_MULTIPLIER
    has_letter = symbols > 0
    for step in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] + symbols[step:] + np.uint32(step)
        ) * _FIBONACCI_HASH_MULTIPLIER
        has_letter = has_letter[:-1] | (symbols[step:] > 0)
        bucket = hashes >> np.uint32(33 - buckets.bit_length())
        np.add.at(counts, row_offsets[:-step] + bucket, has_letter.astype(np.float32))
    return counts.reshape(len(chars), buckets)


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.log1p(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _fit_spherical_kmeans(sample: pa.Table, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids to one language's sample with k-means++ seeding; fewer if it has few distinct texts."""
    vectors = np.stack(
        [np.frombuffer(vector.as_buffer(), np.float32) for vector in sample["vector"]]
    )
    rng = np.random.default_rng(0)
    centroids = vectors[:1]
    while (
        len(centroids) < k
        and (
            distances := 1 - (vectors @ centroids.T).max(axis=1).astype(np.float64)
        ).max()
        > 1e-4
    ):
        centroids = np.vstack(
            [
                centroids,
                vectors[
                    rng.choice(
                        len(distances), p=distances.clip(0) / distances.clip(0).sum()
                    )
                ],
            ]
        )
    for _ in range(20):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        new_centroids = _l2_normalize(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids
