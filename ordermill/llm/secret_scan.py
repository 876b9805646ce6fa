"""Detect and redact credentials in full document text.

Matches of three regex patterns are always reported: ``assign`` (a value assigned to a name such as
``password``), ``access`` (an access key id) and ``hex`` (a long hexadecimal string). Additional
candidates are long tokens that may be machine-generated, and values of six or more arbitrary
characters after a credential keyword or in URL userinfo. A character-level network scores each
candidate in context. Accepted candidates are reported as kind ``model``, unless another finding
already covers them.

A span covers the full match. The secret starts at ``value_start``, and only that part is redacted.
Offsets are zero-based, end-exclusive and measured in code points. Null or empty text has no
findings. Rows are scanned independently, so duplicate rows get the same result and empty input
produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import Texts, apply_text_udf
from ordermill.llm.char_network import AFTER, BEFORE, CharNetwork, Snippet
from ordermill.llm.columns import assign_fold, null_to_empty, with_struct_fields
from ordermill.llm.training import Calibration

MODEL_KIND = "model"

# Each pattern's capture group matches the secret value.
_PATTERNS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)"
    r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
_MIN_SECRET_LENGTH = 6
PATTERN_KINDS = tuple(_PATTERNS)

# A long token is a candidate if it is unlikely to be a word: it contains a digit, has an uppercase
# letter after a lowercase one, or is unusually long.
_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{10,}"
_NON_WORD_PATTERN = r"[0-9]|[a-z][A-Z]|[A-Za-z+/_-]{32}"

# Values assigned to a credential keyword are also candidates, as are non-prose values after one.
_KEY_PATTERN = (
    r"(?i:pass(?:word|wd|phrase|code)?|pwd?|pin|secret|token|key|auth(?:orization)?|credential"
    r"""|bearer)(?:[sS]|[0-9]+|[_-][A-Za-z0-9]+)?["']?(?:(\s*(?:=>|:=|[:=])\s*)|\s+(?:is:?\s+)?)"""
)
_VALUE_PATTERN = re.compile(r""""([^\s"]*)|'([^\s']*)|(\S*)""")
_PROSE_PATTERN = r"[(\[]?(?:[^\W\d_][^\W\d_A-Z]*(?:['’-][^\W\d_A-Z]+)*|[A-Z]+)[)\]:!?]?"
_TRAILING_PUNCTUATION = "\"',.;"
_URL_CREDENTIAL_PATTERN = r"://(?:[^\s/:@]*:)?([^\s/]{6,})@"

# Linear-time prefilter to skip texts that cannot contain a finding.
_PREFILTER_PATTERN = "|".join(
    [*_PATTERNS.values(), _NON_WORD_PATTERN, _KEY_PATTERN, _URL_CREDENTIAL_PATTERN]
)

_SPAN_FIELDS = (
    "kind: string, start: long, end: long, value_start: long, probability: double"
)
_SPANS_SCHEMA = f"spans array<struct<{_SPAN_FIELDS}>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    probability: float = 1.0


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, skipping too-short values."""
    return [
        Span(kind, *match.span(), match.start(1))
        for kind, pattern in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= _MIN_SECRET_LENGTH
    ]


def _find_keyed_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of values after credential keywords, without quotes or trailing punctuation."""
    cursor = 0
    for key_match in re.finditer(_KEY_PATTERN, text, re.ASCII):
        if key_match.end() < cursor:
            continue
        value_match = _VALUE_PATTERN.match(text, key_match.end())
        start, cursor = value_match.span(value_match.lastindex)
        value = text[start:cursor]
        stripped = value.rstrip(_TRAILING_PUNCTUATION) if value_match[3] else value
        if len(value) >= _MIN_SECRET_LENGTH and (
            key_match[1] or not re.fullmatch(_PROSE_PATTERN, stripped)
        ):
            yield start, start + max(len(stripped), _MIN_SECRET_LENGTH)


def find_candidates(
    text: str, known_spans: list[Span]
) -> Iterator[tuple[int, Snippet, bool]]:
    """Yield each candidate's start offset, snippet and whether known secrets fully cover it.

    Candidates are ordered by start offset, then by descending length.
    """
    covered = bytearray(len(text))
    for span in known_spans:
        covered[span.value_start : span.end] = b"\1" * (span.end - span.value_start)
    offsets = {
        match.span()
        for match in re.finditer(_TOKEN_PATTERN, text)
        if re.search(_NON_WORD_PATTERN, match[0])
    }
    offsets.update(
        _find_keyed_value_spans(text),
        (match.span(1) for match in re.finditer(_URL_CREDENTIAL_PATTERN, text)),
    )
    for start, end in sorted(offsets, key=lambda bounds: (bounds[0], -bounds[1])):
        before = text[max(start - BEFORE, 0) : start]
        after = text[end : end + AFTER]
        yield start, Snippet(before, text[start:end], after), covered.find(
            0, start, end
        ) < 0


def _redact_spans(text: str, spans: list[Span], replacement: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class SecretScanner:
    """Reports pattern matches and candidates with a probability of at least ``threshold``.

    Without a network, only pattern matches are reported.
    """

    network: CharNetwork | None = None
    calibration: Calibration = Calibration()
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        recall: float = 0.98,
        max_rows: int = 20_000,
        max_chars: int = 240,
    ) -> SecretScanner:
        """Fit on a sample of at most ``max_rows`` findings, truncating values to ``max_chars``.

        Each finding has a ``value``, its ``before`` and ``after`` context, and a ``label`` (1 for
        a secret, otherwise 0). A quarter of the values are held out to calibrate the network and
        select the highest threshold that meets the target ``recall``. If either split is missing
        a class, the scanner falls back to patterns only.
        """
        labelled = findings.filter("label IN (0, 1)").select(
            F.right(null_to_empty("before"), F.lit(BEFORE)).alias("before"),
            F.left(null_to_empty("value"), F.lit(max_chars)).alias("value"),
            F.left(null_to_empty("after"), F.lit(AFTER)).alias("after"),
            F.col("label").cast("int"),
        )
        sample = (
            labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_rows)
        )
        rows = sorted(
            sample.withColumn("held_out", assign_fold("value", 4) == 0).collect()
        )
        if len({(row.label, row.held_out) for row in rows}) < 4:
            return cls()

        def get_split(held_out: bool) -> tuple[list[Snippet], np.ndarray]:
            split = [row for row in rows if row.held_out == held_out]
            return [Snippet(*row[:3]) for row in split], np.array(
                [row.label for row in split]
            )

        network = CharNetwork.fit(*get_split(held_out=False))
        snippets, labels = get_split(held_out=True)
        logits = network.logits(snippets)
        calibration = Calibration.fit(logits, labels)
        secret_probs = calibration.probabilities(logits[labels == 1])
        return cls(
            network,
            calibration,
            float(np.quantile(secret_probs, 1 - recall, method="lower")),
        )

    def _scan(self, texts: Texts) -> dict[str, list[list[Span]]]:
        row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
        candidates = []
        for row in np.flatnonzero(
            pc.match_substring_regex(texts.strings, _PREFILTER_PATTERN)
        ):
            text = texts.strings[row].as_py()
            row_spans[row] = find_pattern_spans(text)
            candidates += (
                (row, *candidate) for candidate in find_candidates(text, row_spans[row])
            )

        if self.network:
            logits = self.network.logits([snippet for _, _, snippet, _ in candidates])
            probs = self.calibration.probabilities(logits).tolist()
            last_end = [0] * len(texts)
            for (row, start, snippet, is_covered), prob in zip(
                candidates, probs, strict=True
            ):
                end = start + len(snippet.value)
                if prob >= self.threshold and not is_covered and end > last_end[row]:
                    row_spans[row].append(Span(MODEL_KIND, start, end, start, prob))
                    last_end[row] = end
        return {
            "spans": [sorted(spans, key=lambda span: span.start) for spans in row_spans]
        }

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans`` with all findings, sorted by start offset, then kind order."""
        return with_struct_fields(
            docs, apply_text_udf("text", self._scan, _SPANS_SCHEMA)
        )

    def redact(self, docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
        """Replace each secret in ``text`` with ``replacement``, merging overlapping secrets."""

        def redact_batch(texts: Texts) -> dict[str, list[str | None]]:
            scanned = zip(texts.strings, self._scan(texts)["spans"], strict=True)
            return {
                "text": [
                    _redact_spans(t.as_py(), s, replacement) if s else None
                    for t, s in scanned
                ]
            }

        redacted = apply_text_udf("text", redact_batch, "text string")["text"]
        return docs.withColumn("text", F.coalesce(redacted, "text"))
