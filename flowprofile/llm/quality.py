"""Score document quality by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into buckets, and separate multinomials are fitted to the trusted documents
and the full corpus (as in Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
Each document's log-likelihood ratio per n-gram is compared with a fixed threshold, so there is no sampling.
Fitting takes two scans and scoring takes one. Text is shuffled only when the list of trusted ids is too
large for a broadcast join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowprofile.functions.hashing import mix64
from flowprofile.llm.arrays import RaggedArray, iter_permuted_hashes
from flowprofile.llm.joins import materialize_ids
from flowprofile.llm.tasks import (
    Columns,
    select_id_and_text,
    map_documents,
    map_texts,
    sum_counts,
)
from flowprofile.llm.texts import (
    TokenizedTexts,
    is_alphanumeric,
    is_space,
    ngrams,
    shingles,
    sliding_hashes,
    text_bytes,
    window_starts,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
# Trusted counts within this many standard errors of the raw corpus expectation are treated as noise.
# Otherwise a small trusted set would penalise every document it does not contain.
NOISE_STANDARD_ERRORS = 3
# Cap the total weight of a text's exact and near duplicates at roughly this fraction of the corpus. Otherwise a
# heavily duplicated high-quality text would dominate the raw distribution and be rejected as a result.
MAX_COPY_SHARE = 0.001

# A text's duplicate count is estimated as the frequency of the sixth most common of its sixteen MinHash values.
# Minor edits leave more than six values unchanged, while a shared header or footer rarely accounts for that many.
_MINIMA, _SHARED_MINIMA, _SHINGLE_WORDS = 16, 6, 5
# Counters per MinHash value. Collisions fill each to about 1/16 of ``MAX_COPY_SHARE``, regardless of corpus size.
_NUM_COUNTERS = 2**14

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. ``min_log_ratio`` is in nats per n-gram; trusted text scores 0 or slightly above."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 10_000
) -> np.ndarray:
    """Return each bucket's log probability ratio between the documents listed in ``trusted`` and the full corpus.

    Raw counts use add-one smoothing. Trusted counts get an average pseudocount of 0.5 per bucket, spread
    according to the raw distribution. If there are no trusted documents, all log ratios are 0.
    """
    trusted_ids = materialize_ids(trusted.select("doc_id").distinct()).withColumn(
        "listed", lit(True)
    )
    texts = select_id_and_text(docs)
    labelled = texts.join(trusted_ids, "doc_id", "left")
    get_weights = _fit_duplicate_weights(texts)

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        offset = buckets * batch["listed"].is_valid().to_numpy(zero_copy_only=False)
        weight = get_weights(batch["text"])
        features = _hash_features(text_bytes(batch["text"]), buckets)
        return sum(
            np.bincount(
                f.values + offset.repeat(f.sizes), weight.repeat(f.sizes), 2 * buckets
            )
            for f in features
        )

    non_target, target = sum_counts(labelled, count_features, 2 * buckets).reshape(
        2, buckets
    )
    raw_probs = (non_target + target + 1) / (non_target + target + 1).sum()
    expected = target.sum() * raw_probs
    smoothed = (
        np.where(
            (target - expected) ** 2 > NOISE_STANDARD_ERRORS**2 * expected,
            target,
            expected,
        )
        + buckets * raw_probs / 2
    )
    return np.log(smoothed / smoothed.sum() / raw_probs)


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and a pass/fail result for each input row. Words are split on whitespace.

    ``n_words``, ``word_chars``: counts of words and their code points. ``n_symbols``: characters in ``SYMBOLS``.
    ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``n_repeat_words``: words in a trigram that
    occurs more than once in the text. ``base_failed``: too few words or too many repeated words.
    ``kept``: the base checks passed and ``log_ratio`` is at or above the threshold.

    Null or blank text scores 0 on all metrics and is not kept. ``doc_id`` may be null or duplicated.
    """
    return map_texts(
        select_id_and_text(docs),
        lambda texts: _evaluate_texts(texts, log_ratios, rules),
        _QUALITY_SCHEMA,
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    evaluated = map_documents(
        docs,
        lambda texts: [texts, *_evaluate_texts(texts, log_ratios, rules)],
        _QUALITY_SCHEMA,
    )
    return evaluated.where("kept").select("doc.*")


def _fit_duplicate_weights(docs: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Count MinHash values across the corpus and return a function that assigns each text a weight of at most 1."""
    size = _MINIMA * _NUM_COUNTERS

    def count_minhashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            _minhash_counter_indices(batch["text"])[1].ravel(), minlength=size
        )

    counts = sum_counts(docs.select("text"), count_minhashes, size)
    max_copies = max(MAX_COPY_SHARE * counts.sum() / _MINIMA, 1)
    counter_weights = (max_copies / np.maximum(counts, max_copies)).astype(np.float16)

    def get_weights(texts: pa.Array) -> np.ndarray:
        has_words, counter_idx = _minhash_counter_indices(texts)
        weights = np.ones(len(texts))
        weights[has_words] = np.sort(counter_weights[counter_idx])[
            :, _SHARED_MINIMA - 1
        ]
        return weights

    return get_weights


def _minhash_counter_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the texts that contain words, and a row of MinHash counter indices for each such text."""
    sets = shingles(TokenizedTexts.split(texts).hashes, _SHINGLE_WORDS)
    starts = sets.offsets[:-1][sets.sizes > 0]
    signatures = np.stack(
        [
            np.minimum.reduceat(values, starts)
            for values in iter_permuted_hashes(sets.values, _MINIMA)
        ],
        axis=1,
    )
    return sets.sizes > 0, signatures % _NUM_COUNTERS + _NUM_COUNTERS * np.arange(
        _MINIMA
    )


def _hash_features(text: RaggedArray, buckets: int) -> list[RaggedArray]:
    """Hash unigrams and bigrams into buckets. A token is a run of either alphanumeric or punctuation characters."""
    char_classes = (~is_space(text.values)).view(np.int8) + is_alphanumeric(text.values)
    boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)) != 0)
    is_token_start = char_classes[boundaries[:-1]] > 0
    tokens = TokenizedTexts.at(
        text, boundaries[:-1][is_token_start], boundaries[1:][is_token_start]
    ).hashes
    return [
        RaggedArray((f.values % np.uint64(buckets)).view(np.int64), f.offsets)
        for f in (tokens, ngrams(tokens, 2))
    ]


def _evaluate_texts(
    texts: pa.Array, log_ratios: np.ndarray, rules: QualityRules
) -> Columns:
    words = TokenizedTexts.split(texts)
    text = words.text
    n_words = words.hashes.sizes
    n_repeated = _count_repeated_words(words)
    word_chars = text.sums(~is_space(text.values) & (text.values & 0xC0 != 0x80))
    n_symbols = text.sums(
        np.logical_or.reduce([text.values == symbol for symbol in SYMBOLS])
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )

    features = _hash_features(text, len(log_ratios))
    total = sum(f.sums(log_ratios[f.values], np.float64) for f in features)
    log_ratio = total / np.maximum(sum(f.sizes for f in features), 1)
    passed = ~base_failed & (log_ratio >= rules.min_log_ratio)
    return [
        n_words,
        word_chars,
        n_symbols,
        _count_duplicate_lines(words),
        n_repeated,
        base_failed,
        passed,
        log_ratio,
    ]


def _count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    ends = np.flatnonzero(words.text.values == ord("\n"))
    starts = np.insert(ends[:-1] + 1, 0, 0)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    lines = TokenizedTexts.at(words.text, starts[has_word], ends[has_word]).hashes
    return lines.sizes - lines.distinct().sizes


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = window_starts(words.hashes, REPEAT_WORDS)
    window_hashes = mix64(
        sliding_hashes(words.hashes.values, REPEAT_WORDS)[starts.values], starts.owners
    )
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts.values[counts[inverse] > 1, None] + np.arange(REPEAT_WORDS)] = (
        True
    )
    return words.hashes.sums(is_repeated)
