"""Tests for secret scanning and redaction. All credentials in these tests are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from flowprofile.llm import jobs
from flowprofile.llm.convnet import ConvNet, fit_platt_scaling, sigmoid
from flowprofile.llm.findings import FINDINGS_SCHEMA, build_weakly_labelled_findings
from flowprofile.llm.secret_scan import (
    SecretModel,
    fit_secret_model,
    find_recall_threshold,
    redact_secrets,
    scan_secrets,
)
from flowprofile.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    load_documents,
)

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, (pattern, _) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[1]) >= HIGH_CONFIDENCE_PATTERNS[kind][1]
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark, small) -> SecretModel:
    return fit_secret_model(
        build_weakly_labelled_findings(jobs.read_documents(spark, small))
    )


def test_job_reports_high_confidence_spans_without_false_positives(spark, small):
    findings_by_id = {
        row.doc_id: row for row in jobs.secret_findings(spark, small).collect()
    }
    for doc_id, text in load_documents(small):
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        assert tuple(findings_by_id[doc_id]) == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_job_hashes_assignment_spans_covering_name_and_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("\U0001f600 db_Password' : 'abcdefgh'", (1, 0, 0), "assign:5:26"),
        (
            f"token={'0a' * 16} apikey=AKIA{'B' * 12}",
            (2, 1, 1),
            "assign:0:38,hex:6:38,assign:39:62,access:46:62",
        ),
        (f"AKIA{'B' * 7}TOKEN:abcdefgh", (1, 1, 0), "access:0:16,assign:11:25"),
        ("password=1234567", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (_, counts, serialized_spans) in enumerate(cases)
    ]
    assert_same_rows(collect_rows(jobs.secret_findings(spark, str(tmp_path))), expected)


def test_rules_handle_length_boundaries_and_edge_case_rows(spark, model):
    hex_digits = "0123456789abcdef"
    texts = [
        f"é\U0001f600 API_KEY\": '{hex_digits * 2}' {hex_digits * 2}"[:-1],
        "AKIA" + "A" * 11 + " AKIA" + "B" * 12,
        "token=token= abcdefghij passwd:1234567 Secret = 12345678 toKen=12345678",
    ]
    docs = [*enumerate(texts), *edge_case_documents()]
    rows = scan_secrets(create_documents_df(spark, docs), model).collect()
    rule_findings = [
        (
            row.doc_id,
            repr(
                [
                    span[:3]
                    for span in row.spans
                    if span.kind in HIGH_CONFIDENCE_PATTERNS
                ]
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        rule_findings,
        [(doc_id, repr(find_high_confidence_spans(text))) for doc_id, text in docs],
    )


def test_model_detects_keys_not_covered_by_rules(model):
    templates = ["Bearer {}", "pwd={}", "see {} for", "sk_test_{}"]
    texts = [
        f"{generate_text(i, 9)} {templates[i % 4].format(random_key(i, 24 + i % 60))} {generate_text(i, 5)}"
        for i in range(400)
    ]
    assert len(
        {candidate.row for candidate, _ in model.find(pa.array(texts))}
    ) >= 0.97 * len(texts)
    benign_text = "internationalization 4111111111111111 /usr/local/share/documents MAXIMUM_RETRY_COUNT date: 2024-01-15"
    assert model.find(pa.array([f"{generate_text(1, 9)} {benign_text}"])) == []


def test_model_detects_key_at_end_of_long_candidate(model):
    assert (
        len(model.find(pa.array(["plain/" * 200, "plain/" * 200 + random_key(1, 40)])))
        == 1
    )


def test_model_learns_context_from_hand_labelled_findings(spark):
    rows = [
        (["commit ", "signed with "][i % 2], random_key(i, 30), None, i % 2 == 1)
        for i in range(600)
    ]
    findings_df = create_local_df(
        spark, [*rows, (None, None, None, True), ("a", "b", "c", None)], FINDINGS_SCHEMA
    )
    texts = [f"commit {random_key(-1, 30)}", f"signed with {random_key(-2, 30)}"]
    assert [
        candidate.row
        for candidate, _ in fit_secret_model(findings_df, max_examples=200).find(
            pa.array(texts)
        )
    ] == [1]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    doc_with_secrets = (1, f'ü token = "{"0a" * 20}" and {random_key(1, 32)}')
    docs_df = create_documents_df(spark, [doc_with_secrets, *edge_case_documents()])
    expected_df = create_documents_df(
        spark, [(1, 'ü token = "[SECRET]" and [SECRET]'), *edge_case_documents()]
    )
    assert_same_rows(
        collect_rows(redact_secrets(docs_df, model)), collect_rows(expected_df)
    )
    with_length_df = redact_secrets(
        docs_df.selectExpr("*", "-1 AS n_chars"), model, length_column="n_chars"
    )
    assert collect_rows(
        with_length_df.where("n_chars != -1").select("doc_id", "n_chars")
    ) == [(1, 33)]


def test_falls_back_to_rules_without_training_data(spark):
    rules_only_model = fit_secret_model(
        build_weakly_labelled_findings(create_documents_df(spark, []))
    )
    spans = (
        scan_secrets(
            create_documents_df(spark, [(1, f"token=abcdefgh {random_key(1, 32)}")]),
            rules_only_model,
        )
        .first()
        .spans
    )
    assert [tuple(span) for span in spans] == [("assign", 0, 14, None)]
    assert (
        scan_secrets(create_documents_df(spark, []), rules_only_model).collect() == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = ConvNet(
        *(
            param.astype(np.float64)
            for param in ConvNet.untrained(np.arange(20) % 3, 4, 3, 5)
        )
    )
    windows = rng.integers(20, size=(6, 15))
    labels = rng.random(6) < 0.5

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = net._replace(**{name: getattr(net, name) + delta}).logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in net.gradient(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_platt_scaling_recovers_slope_and_intercept():
    logits = np.tile(np.linspace(-8, 8, 50), 2)
    labels = np.repeat([True, False], 50)
    counts = 1e5 * np.where(
        labels, sigmoid(0.5 * logits - 1), sigmoid(1 - 0.5 * logits)
    )
    assert fit_platt_scaling(logits, labels, counts) == pytest.approx(
        (0.5, -1), abs=1e-3
    )


@pytest.mark.parametrize(
    "recall, threshold", [(0.9, 0.5), (0.95, 0.3), (0.98, 0.3), (0.99, 0.1)]
)
def test_threshold_is_lowered_only_enough_to_meet_target_recall(recall, threshold):
    assert (
        find_recall_threshold(np.array([0.3, 0.9, 0.1]), np.array([8, 90, 2]), recall)
        == threshold
    )
