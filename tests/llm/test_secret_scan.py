"""Test secret detection patterns, the neural classifier and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
from base64 import b64encode
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.char_network import CharNetwork, Snippet, encode_windows
from ordermill.llm.secret_examples import build_seed_findings
from ordermill.llm.secret_scan import SecretScanner
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    make_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_rows, collect_column

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſwd",
    "to\u212aen",
    "AKIA",
    "01234567",
    "abc",
    *"=:\"' \nQ😀",
]
HEX = "0123456789abcdef" * 2


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_findings_match_brute_force(text):
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    (spans,) = SecretScanner()._scan(make_texts([text]))["spans"]
    assert [span[:3] for span in spans] == sorted(expected, key=lambda span: span[1])


def test_assignment_span_starts_at_name_and_secret_starts_at_value():
    (spans,) = SecretScanner()._scan(make_texts(["é Api_Key = 'Qx7-Qx7'"]))["spans"]
    assert [span[:4] for span in spans] == [("assign", 2, 20, 13)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = CharNetwork.untrained(rng).weights
    network = CharNetwork(
        {name: values.astype(float) for name, values in weights.items()}
    )
    windows, _ = encode_windows(
        [Snippet("key: ", "aB3dE9xQ" * 9, "é"), Snippet("", "1234567890", ".")]
    )
    labels = np.array([1.0, 1.0, 0.0])

    def compute_loss(name, delta):
        perturbed_network = CharNetwork(
            {**network.weights, name: network.weights[name] + delta}
        )
        logits = perturbed_network._forward(windows)[-1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(windows, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


@pytest.fixture(scope="module")
def scanner(spark):
    docs = documents(spark, [(n, prose(n, 200)) for n in range(50)])
    return SecretScanner.fit(build_seed_findings(docs))


def test_threshold_maintains_recall_on_unseen_findings(spark, scanner):
    unseen_docs = documents(
        spark, [(n, prose(n, 200, "aeiouknmpt")) for n in range(50)]
    )
    findings = collect_rows(build_seed_findings(unseen_docs, generated=4000))
    logits = scanner.network.logits([Snippet(*finding[:3]) for finding in findings])
    is_flagged = scanner.calibration.probabilities(logits) >= scanner.threshold
    is_secret = np.array([finding[3] == 1 for finding in findings])
    assert is_flagged[is_secret].mean() > 0.96 and is_flagged[~is_secret].mean() < 0.02


def test_network_detects_secrets_missed_by_patterns_without_false_positives(
    spark, scanner
):
    token = b64encode(Random(0).randbytes(30)).decode()
    clean_text = "Call 555-0100-2030 about invoice 4000123412341234, see reports/2031/final_v2 today."
    texts = [
        f"{prose(0, 50_000)} Bearer {token} end",
        f"{'x' * 500}{token}",
        clean_text,
    ]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))), "spans")
    kinds = collect_rows(scanner.scan(docs).select("spans.kind"))
    assert kinds == [(("model",),), (("model",),), ((),)]
    expected = [texts[0].replace(token, "[SECRET]"), "[SECRET]", clean_text]
    assert collect_column(scanner.redact(docs), "text") == expected


def test_redaction_merges_overlapping_findings_and_preserves_nulls(spark):
    docs = documents(
        spark, [(1, f'😀 token = "x{HEX}y" and {HEX}'), (2, None), (3, "")]
    )
    redacted_df = SecretScanner().redact(docs, "#")
    assert collect_column(redacted_df, "text") == ['😀 token = "#" and #', None, ""]


def test_fit_skips_network_training_for_single_class_labels(spark):
    rows = [(None, f"value{n}", None, label) for n in range(20) for label in (1, None)]
    findings_df = create_df(
        spark, "before string, value string, after string, label int", rows
    )
    assert SecretScanner.fit(findings_df).network is None


def test_report_handles_edge_case_documents(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        (99, f"😀Secret: {HEX} {'AKIA' * 5} passwd=short"),
    ]
    report = queries.secret_findings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    spans = "assign:1:41,hex:9:41,access:42:62"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    empty_digest = hashlib.sha256().hexdigest()
    assert len(report) == len(rows)
    assert {row[1:] for row in report} == {
        (1, 1, 1, digest, spans, 0),
        (0, 0, 0, empty_digest, "", 0),
    }


def test_short_and_punctuated_secrets_are_fully_redacted(spark, scanner):
    # These credentials are fake.
    secrets_by_template = {
        "pwd: {}": "Xk9fQ2mZ",
        "password = {} end": "aB3$kL9!mQ2#",
        "password={}, then": "aB3kL9x!mQ2#7",
        '"key":"ab","pwd":"{}","n":1': "T7&qZ0p%",
        "see postgres://app:{}@db.test/shop": "r8W!zK2q",
    }
    clean_texts = ["The key features are listed.", "pwd: ********", "key = ${SHOP_KEY}"]
    texts = [
        *(template.format(secret) for template, secret in secrets_by_template.items()),
        *clean_texts,
    ]
    redacted_texts = collect_column(
        scanner.redact(documents(spark, list(enumerate(texts)))), "text"
    )
    assert redacted_texts == [
        *(template.format("[SECRET]") for template in secrets_by_template),
        *clean_texts,
    ]


def test_recall_on_injected_secrets(spark, scanner):
    # Randomly generated fake credentials.
    rng, alphabet = Random(3), ascii_letters + digits + "!#$%&*"
    templates = [
        "pwd: {}",
        "password = {}",
        "the key is {}",
        "https://bob:{}@shop.test/",
    ]
    secrets = [
        "".join(rng.choices(alphabet, k=rng.randint(6, 16))) for _ in range(1000)
    ]
    texts = [
        f"{prose(n, 9)} {rng.choice(templates).format(secret)} end"
        for n, secret in enumerate(secrets)
    ]
    detected_count = 0
    for row in scanner.scan(documents(spark, list(enumerate(texts)))).collect():
        detected_count += any(
            secrets[row.doc_id] in row.text[span.start : span.end] for span in row.spans
        )
    assert detected_count > 900
