"""Detect and redact credentials with a character-level convolutional network.

Candidates are found by pattern matching (see ``findings``) and scored by the network with their surrounding
context. Long candidates are split into multiple windows and take the maximum score. Matches of high-confidence
rules (``is_certain``) are reported regardless of score; the network classifies all other candidates.

The network is trained on a bounded sample of labelled findings. Its scores are then calibrated, and its
thresholds selected, on the full holdout set. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from flowprofile.llm.arrays import RaggedArray, sizes_to_offsets
from flowprofile.llm.convnet import ConvNet, fit_platt_scaling, sigmoid
from flowprofile.llm.findings import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    PATTERN_KINDS,
    Candidate,
    find_candidates,
)
from flowprofile.llm.joins import in_sample
from flowprofile.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_documents,
    map_texts,
)
from flowprofile.runtime import stage

# Number of candidate characters per window.
TILE_SIZE = 40
WINDOW_SIZE = CONTEXT_BEFORE + TILE_SIZE + CONTEXT_AFTER
# One in this many distinct values is held out of training.
HOLDOUT_MODULUS = 4

_LOGIT_BIN_WIDTH = 0.05
_ASSIGNMENT = re.compile(r"""[:=]\x20*["']?$""")
_HIGH_BIT_TABLE = bytes(code | 0x80 for code in range(256))


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier. ``thresholds`` holds the minimum probabilities for standalone and assigned candidates.

    If ``net`` is None, only matches of high-confidence rules are reported.
    """

    net: ConvNet | None = None
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: tuple[float, float] = (0.5, 0.5)

    def find(self, texts: pa.Array) -> list[tuple[Candidate, float | None]]:
        """Return the detected secrets in order, each with its probability."""
        candidates = find_candidates(texts)
        if self.net is None:
            return [
                (candidate, None) for candidate in candidates if candidate.is_certain
            ]
        windows, counts = _encode_windows(
            (candidate.before, candidate.value, candidate.after)
            for candidate in candidates
        )
        logits = np.maximum.reduceat(
            self.net.logits(windows), sizes_to_offsets(counts)[:-1]
        )
        scored = zip(candidates, sigmoid(self.slope * logits + self.intercept).tolist())
        return [
            (candidate, p)
            for candidate, p in scored
            if candidate.is_certain
            or p >= self.thresholds[_is_assigned(candidate.before)]
        ]


def fit_secret_model(
    findings: DataFrame, recall: float = 0.98, max_examples: int = 10_000
) -> SecretModel:
    """Train a model on findings with a ``value``, its ``before`` and ``after`` context, and an ``is_secret`` label.

    The network is trained on at most ``max_examples`` windows per label. Each probability threshold is 0.5, or
    lower if needed to reach the target ``recall`` on the holdout set.

    Rows without a value or label are ignored, and null context is treated as empty. If the training set lacks
    either label, the model has no network.
    """
    examples = stage(_build_examples(findings), "secret-examples")
    training = examples.where("NOT held_out")
    negatives, positives = (
        _sample_windows(training.where(col("is_secret") == label), max_examples)
        for label in (False, True)
    )
    if not len(negatives) or not len(positives):
        return SecretModel()
    labels = np.repeat([False, True], [len(negatives), len(positives)])
    net = ConvNet.untrained(_symbol_classes()).trained(
        np.vstack([negatives, positives]), labels
    )

    is_secret, is_assigned, logits, counts = _score_histogram(
        examples.where("held_out"), net
    )
    slope, intercept = fit_platt_scaling(
        logits + _LOGIT_BIN_WIDTH / 2, is_secret, counts
    )
    probabilities = sigmoid(slope * logits + intercept)
    groups = (is_secret & (is_assigned == assigned) for assigned in (False, True))
    standalone_threshold, assigned_threshold = (
        find_recall_threshold(probabilities[group], counts[group], recall)
        for group in groups
    )
    return SecretModel(
        net, slope, intercept, (standalone_threshold, assigned_threshold)
    )


def find_recall_threshold(
    probabilities: np.ndarray, counts: np.ndarray, recall: float
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``recall`` on secrets weighted by ``counts``."""
    order = np.argsort(-probabilities)
    eligible_idx = order[np.cumsum(counts[order]) >= recall * counts.sum()]
    return float(probabilities[eligible_idx[:1]].min(initial=0.5))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array (``kind``, ``start``, ``end``, ``probability``) for each input row.

    Offsets are in code points, end exclusive. A span covers the rule's full match, so an assignment's span starts
    at the variable name. Spans are sorted by start and then in ``PATTERN_KINDS`` order, and spans of different
    kinds may overlap. Null text has no spans. ``doc_id`` may be null or duplicated.
    """

    def scan(texts: pa.Array) -> Columns:
        spans = [[] for _ in range(len(texts))]
        for secret, probability in sorted(
            model.find(texts),
            key=lambda finding: (finding[0].match_start, finding[0].kind),
        ):
            spans[secret.row].append(
                (
                    PATTERN_KINDS[secret.kind],
                    secret.match_start,
                    secret.end,
                    probability,
                )
            )
        return [spans]

    schema = (
        "spans array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return map_texts(select_id_and_text(docs), scan, schema)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows and columns. Overlapping secrets share a mask.

    Only the value of an assignment is redacted. If ``length_column`` exists, it is updated for redacted rows.
    Rows without secrets, including those with null text, are unchanged.
    """

    def redact(texts: pa.Array) -> Columns:
        strings = texts.to_pylist()
        counts = np.zeros(len(texts), np.int64)
        for row, secrets in groupby(
            (secret for secret, _ in model.find(texts)), lambda secret: secret.row
        ):
            segments, cursor = [], 0
            for secret in secrets:
                if secret.start >= cursor:
                    segments.append(strings[row][cursor : secret.start])
                cursor = max(cursor, secret.end)
            strings[row], counts[row] = mask.join(
                [*segments, strings[row][cursor:]]
            ), len(segments)
        return [strings, counts]

    masked = map_documents(docs, redact, "n_masks long")
    if length_column in docs.columns:
        length = F.length("doc.text").cast(docs.schema[length_column].dataType)
        updated_length = when(col("n_masks") > 0, length).otherwise(
            col("doc")[length_column]
        )
        masked = masked.withColumn(
            "doc", col("doc").withField(length_column, updated_length)
        )
    return masked.select("doc.*")


def _build_examples(findings: DataFrame) -> DataFrame:
    """Build one example per window. All occurrences of a value go to the same split, training or holdout."""

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            before, value, after = (
                batch[name].to_pylist() for name in ("before", "value", "after")
            )
            windows, counts = _encode_windows(zip(before, value, after))
            rows = np.repeat(np.arange(len(batch)), counts)
            packed = RaggedArray(
                windows.ravel(), WINDOW_SIZE * np.arange(len(windows) + 1)
            ).to_binary()
            is_assigned = np.array([_is_assigned(text) for text in before], bool)
            yield [
                batch["is_secret"].take(rows),
                batch["held_out"].take(rows),
                is_assigned[rows],
                packed,
            ]

    valid_df = findings.where("value != '' AND is_secret IS NOT NULL").select(
        "before", "value", "after", "is_secret"
    )
    split_df = valid_df.fillna("").withColumn(
        "held_out", pmod(xxhash64("value"), lit(HOLDOUT_MODULUS)) == 0
    )
    # Force a stage boundary: findings often come from a Python UDF, and two in one stage would double an executor's workers.
    return map_batches(
        split_df.hint("rebalance"),
        extract_windows,
        "is_assigned boolean, window binary",
        ["is_secret", "held_out"],
    )


def _sample_windows(examples: DataFrame, size: int) -> np.ndarray:
    """Return a deterministic sample of up to ``size`` distinct windows."""
    sample_key = xxhash64("window")
    sampled = (
        examples.where(in_sample(sample_key, size, examples.count()))
        .select("window")
        .distinct()
    )
    return _windows_to_matrix(
        sampled.orderBy(sample_key).limit(size).toArrow()["window"].combine_chunks()
    )


def _score_histogram(examples: DataFrame, net: ConvNet) -> tuple[np.ndarray, ...]:
    """Return the label, assignment flag, logit bin (lower edge) and window count for each combination."""

    def score(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bins = np.floor(
                net.logits(_windows_to_matrix(batch["window"])).clip(-100, 100)
                / _LOGIT_BIN_WIDTH
            )
            yield [batch["is_secret"], batch["is_assigned"], bins * _LOGIT_BIN_WIDTH]

    scored = map_batches(
        examples, score, "logit double", keep=["is_secret", "is_assigned"]
    )
    histogram = scored.groupBy(*scored.columns).count().toArrow()
    histogram = histogram.sort_by([(name, "ascending") for name in scored.columns])
    return tuple(column.to_numpy() for column in histogram.columns)


def _encode_windows(
    findings: Iterable[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol matrix with one row per window, and the number of windows per finding.

    Symbols are ASCII codes, with the high bit set within the value. A long value's last window is aligned to its end.
    """
    windows, counts = [], []
    for parts in findings:
        before, value, after = (part.encode("ascii", "replace") for part in parts)
        symbols = (
            before[-CONTEXT_BEFORE:].rjust(CONTEXT_BEFORE)
            + value.translate(_HIGH_BIT_TABLE)
            + after[:CONTEXT_AFTER].ljust(CONTEXT_AFTER)
        )
        starts = [
            *range(0, len(value) - TILE_SIZE, TILE_SIZE),
            max(len(value) - TILE_SIZE, 0),
        ]
        windows += [
            symbols[start : start + WINDOW_SIZE].ljust(WINDOW_SIZE, b"\0")
            for start in starts
        ]
        counts.append(len(starts))
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        -1, WINDOW_SIZE
    ), np.array(counts, np.int64)


def _windows_to_matrix(windows: pa.Array) -> np.ndarray:
    return RaggedArray.from_binary(windows).values.reshape(-1, WINDOW_SIZE)


def _is_assigned(before: str) -> bool:
    return bool(_ASSIGNMENT.search(before))


def _symbol_classes() -> np.ndarray:
    """Map each symbol to a class (other, lowercase, uppercase, digit, whitespace), for context and then value symbols."""
    chars = [chr(code) for code in range(0x80)]
    classes = np.array(
        [
            c.islower() + 2 * c.isupper() + 3 * c.isdigit() + 4 * (c <= " ")
            for c in chars
        ]
    )
    return np.concatenate([classes, classes + 5])
