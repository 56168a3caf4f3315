"""Detection of candidate secrets in text, and generation of labelled training examples."""

from __future__ import annotations

import random
import re
import string
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowprofile.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_text_size,
    sanitize_utf8,
)

# Number of context characters captured before and after a candidate.
CONTEXT_BEFORE = 24
CONTEXT_AFTER = 8

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"


class SecretPattern(NamedTuple):
    """A regex whose leftmost, non-overlapping matches count if ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Always treated as secrets: values assigned to credential-like names, cloud access key IDs and long hex strings.
HIGH_CONFIDENCE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Possible secrets: values assigned to any name, and long sequences of characters commonly used in keys.
HEURISTIC_PATTERNS = (
    SecretPattern(
        "value", r"""[:=]\x20*["']?([A-Za-z0-9][A-Za-z0-9+/_.!#$%&*?^~-]{7,}=*)""", 1
    ),
    SecretPattern("token", r"[A-Za-z0-9+/_-]{16,}=*"),
)
PATTERN_KINDS = tuple(
    pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS + HEURISTIC_PATTERNS
)

# Character sets commonly used for keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

_CHAR_CLASS_TRANSITION = re.compile(
    r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
)
_UUID = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class Candidate(NamedTuple):
    """A possible secret and its span in code points, end exclusive.

    Candidates sort by row, start and kind, which is an index into ``PATTERN_KINDS``. For high-confidence patterns,
    ``match_start`` is the start of the full match, including the name. For heuristic patterns it equals ``start``.
    """

    row: int
    start: int
    kind: int
    end: int
    match_start: int
    before: str
    value: str
    after: str

    @property
    def is_certain(self) -> bool:
        return self.kind < len(HIGH_CONFIDENCE_PATTERNS)


def find_candidates(texts: pa.Array) -> list[Candidate]:
    """Return the sorted pattern matches, skipping heuristic matches contained in a match of an earlier pattern."""
    candidates, strings = [], texts.to_pylist()
    for kind, pattern in enumerate(HIGH_CONFIDENCE_PATTERNS + HEURISTIC_PATTERNS):
        starts = [(candidate.row, candidate.start) for candidate in candidates]
        max_ends = [
            (-1, 0),
            *accumulate(
                ((candidate.row, candidate.end) for candidate in candidates), max
            ),
        ]
        regex = re.compile(pattern.regex, re.ASCII)
        is_high_confidence = kind < len(HIGH_CONFIDENCE_PATTERNS)
        # Prefilter with Arrow, which rejects non-matching texts much faster but does not return match positions.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern.regex).fill_null(False)
        ).tolist():
            text = strings[row]
            for match in regex.finditer(text):
                start, end = match.span(pattern.group)
                is_eligible = is_high_confidence or max_ends[
                    bisect_right(starts, (row, start))
                ] < (row, end)
                if is_eligible and end - start >= pattern.min_length:
                    parts = (
                        text[max(start - CONTEXT_BEFORE, 0) : start],
                        text[start:end],
                        text[end : end + CONTEXT_AFTER],
                    )
                    candidates.append(
                        Candidate(
                            row,
                            start,
                            kind,
                            end,
                            match.start() if is_high_confidence else start,
                            *parts,
                        )
                    )
        candidates.sort()
    return candidates


def is_likely_non_secret(value: str) -> bool:
    """Return whether the value has few character class transitions or is a UUID.

    Words, names, paths and numbers rarely switch between lowercase, uppercase and digits. UUIDs are treated as public.
    """
    return 5 * len(_CHAR_CLASS_TRANSITION.findall(value)) < len(value) or bool(
        _UUID.fullmatch(value)
    )


def build_weakly_labelled_findings(
    docs: DataFrame, augment_fraction: float = 0.5
) -> DataFrame:
    """Build training examples (``FINDINGS_SCHEMA``) for use when no hand-labelled findings are available.

    High-confidence matches are labelled positive, heuristic matches that are likely non-secrets are labelled
    negative, and the rest are left for the model to classify. These labels alone would only teach it the
    patterns, so ``augment_fraction`` of the findings are also emitted with the value replaced by a random key
    or a hard negative. The output is deterministic for the same documents.
    """

    def label_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            rows = []
            for candidate in find_candidates(batch["text"]):
                if candidate.is_certain or is_likely_non_secret(candidate.value):
                    rows.append(
                        (
                            candidate.before,
                            candidate.value,
                            candidate.after,
                            candidate.is_certain,
                        )
                    )
                    seed = zlib.crc32((candidate.before + candidate.value).encode())
                    if seed < augment_fraction * 2**32:
                        rows.append(_augment_finding(candidate, random.Random(seed)))
            if rows:
                yield [list(column) for column in zip(*rows)]

    return map_batches(docs.select(sanitize_utf8()), label_batches, FINDINGS_SCHEMA)


def _augment_finding(
    finding: Candidate, rng: random.Random
) -> tuple[str, str, str, bool]:
    is_secret = finding.is_certain or rng.random() < 0.5
    value = _random_key(rng) if is_secret else _generate_hard_negative(finding, rng)
    before = (
        finding.before
        if finding.is_certain
        else finding.before.rstrip() + rng.choice([" ", " ", "=", ': "'])
    )
    return before, value, finding.after, is_secret


def _random_key(rng: random.Random) -> str:
    while is_likely_non_secret(
        key := "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))
    ):
        pass
    return key


def _generate_hard_negative(finding: Candidate, rng: random.Random) -> str:
    """Generate a number, a UUID, or an identifier or path built from the words in and around the finding."""
    words = re.findall(
        "[A-Za-z]{2,}",
        f"{finding.before} {finding.value[:CONTEXT_BEFORE]} {finding.after}",
    ) or ["name"]
    generators = (
        lambda: str(rng.getrandbits(rng.randint(30, 90))),
        lambda: str(uuid.UUID(int=rng.getrandbits(128))),
        lambda: "".join(map(str.capitalize, words)),
        lambda: rng.choice(["", "_"]).join(words).upper(),
        lambda: rng.choice("_-/.").join([*words, str(rng.randint(1, 2030))]),
    )
    return rng.choice(generators)()
