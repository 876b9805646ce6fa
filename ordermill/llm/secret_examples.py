"""Seed training data for a secret scanner, for corpora that have no reviewed findings yet.

Candidates confirmed by the regex patterns are labelled as secrets. Synthetic examples are added for
both classes: random strings in common credential formats, and benign look-alikes such as numbers,
paths and identifiers. These are embedded in corpus passages so the network trains on realistic
contexts. All generated credentials are random; none are real.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import Texts, apply_text_udf
from ordermill.llm.char_network import AFTER, BEFORE
from ordermill.llm.secret_scan import find_candidates, find_pattern_spans
from ordermill.llm.training import sample_texts
from ordermill.scratch import materialize

_ALPHANUMERIC = ascii_letters + digits
_KEY_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    "ABCDEF" + digits,
)
_PASSWORD_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "!#$%&*+-.?@^_~",
    ascii_lowercase + digits,
)

# Publicly documented access token prefixes.
_KEY_PREFIXES = (
    "AIza",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Keywords that typically precede credentials and benign look-alikes, respectively.
_SECRET_NAMES = (
    "auth",
    "Bearer",
    "credential",
    "key",
    "passphrase",
    "password",
    "pwd",
    "secret",
)
_BENIGN_NAMES = (
    "build",
    "call",
    "file",
    "id",
    "invoice",
    "name",
    "order",
    "see",
    "version",
)
_KEY_VALUE_SEPARATORS = (" ", " is ", ": ", "=", ' = "', '": "')

_FINDINGS_SCHEMA = (
    "findings array<struct<before: string, value: string, after: string, label: int>>"
)


def _generate_random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_pseudoword(rng: Random) -> str:
    """Generate a pronounceable word so the model treats words in unseen languages as benign."""
    alphabets = ["bcdfghjklmnpqrstvwxyz", "aeiou", ascii_lowercase] * 3
    return "".join(map(rng.choice, alphabets[rng.randint(0, 1) : rng.randint(3, 9)]))


def _generate_secret_example(rng: Random) -> tuple[str, str]:
    """Return (left context, credential). Short values need the context to count as secrets."""
    context = rng.choice(_SECRET_NAMES) + rng.choice(_KEY_VALUE_SEPARATORS)
    if rng.random() < 0.2:
        return context, _generate_random_string(rng, _ALPHANUMERIC, 12, 19)
    prefix = rng.choice(_KEY_PREFIXES) if rng.random() < 0.4 else ""
    return rng.choice([context, ""]), prefix + _generate_random_string(
        rng, rng.choice(_KEY_ALPHABETS), 20, 64
    )


def _generate_benign_example(rng: Random, vocabulary: list[str]) -> tuple[str, str]:
    words = rng.choices(vocabulary, k=rng.randint(2, 6))
    number = _generate_random_string(rng, digits, 1, 4)
    timestamp = datetime.fromtimestamp(rng.getrandbits(31), UTC)
    benign_values = (
        _generate_random_string(rng, digits, 10, 23),
        "-".join(
            _generate_random_string(rng, digits, 2, 4) for _ in range(rng.randint(3, 4))
        ),
        timestamp.strftime(rng.choice(["%Y-%m-%d", "%Y-%m-%dT%H", "%d/%m/%Y"])),
        str(UUID(int=rng.getrandbits(128), version=4)),
        words[0] + "".join(map(str.capitalize, words[1:])) + rng.choice(["", number]),
        rng.choice("/_-").join([*words, number]),
        rng.choice("/_-").join([words[0], f"v{number[0]}", *words[1:]]),
        f"{words[0][:3].upper()}-{_generate_random_string(rng, digits, 6, 10)}",
        "".join(words[:2]) + number,
        rng.choice([str.lower, str.upper])("".join(rng.choices(vocabulary, k=8))),
        rng.choice(ascii_letters + "-_") * rng.randint(32, 48),
    )
    context = rng.choice(_BENIGN_NAMES) + rng.choice(_KEY_VALUE_SEPARATORS)
    return rng.choice([context, "", ""]), rng.choice(benign_values)


def _generate_key_value_example(
    rng: Random, vocabulary: list[str], label: int
) -> tuple[str, str]:
    """Return a credential keyword or URL user prefix, and a password (label 1) or placeholder."""
    first, second = rng.choices(vocabulary, k=2)
    name = rng.choice(_SECRET_NAMES)
    scheme = rng.choice(["ftp", "https", "postgres"])
    context = rng.choices(
        [name + rng.choice(_KEY_VALUE_SEPARATORS), f"{scheme}://{first}:"], [4, 1]
    )[0]
    if label:
        return context, _generate_random_string(
            rng, rng.choice(_PASSWORD_ALPHABETS), 6, 19
        )
    placeholders = (
        first + second,
        first.capitalize(),
        f"${{{first.upper()}_{name.upper()}}}",
        f"<{first}-{name}>",
        f"{first}.{name}",
        f"{first}_{second}()",
        rng.choice("*x") * rng.randint(6, 12),
    )
    return context, rng.choice(placeholders)


def _generate_findings(text: str, count: int) -> Iterator[tuple[str, str, str, int]]:
    """Yield up to ``count`` confirmed candidates, then ``count`` synthetic findings per label."""
    candidates = find_candidates(text, find_pattern_spans(text))
    yield from islice(
        ((*snippet, 1) for _, snippet, confirmed in candidates if confirmed), count
    )
    rng = Random(text)
    base_vocabulary = [*re.findall("[A-Za-z]{2,16}", text), *_BENIGN_NAMES]
    for label in [0, 1] * count:
        vocabulary = rng.choice(
            [base_vocabulary, [_generate_pseudoword(rng) for _ in range(8)]]
        )
        if rng.random() < 0.35:
            context, value = _generate_key_value_example(rng, vocabulary, label)
        else:
            context, value = (
                _generate_secret_example(rng)
                if label
                else _generate_benign_example(rng, vocabulary)
            )
        pos = rng.randint(0, len(text))
        before = (
            rng.choices([f"{text[max(pos - BEFORE, 0) : pos]} ", ""], [9, 1])[0]
            + context
        )
        suffix = '"' if context.endswith('"') else rng.choice(["", "", ",", "."])
        if "://" in context:
            suffix = f"@{rng.choice(vocabulary)}.test"
        after = suffix + rng.choices([f" {text[pos : pos + AFTER]}", ""], [9, 1])[0]
        yield before, value, after, label


def build_seed_findings(
    docs: DataFrame, max_documents: int = 1000, generated: int = 8000
) -> DataFrame:
    """Build labelled findings for ``SecretScanner.fit``.

    Samples at most ``max_documents`` documents with a non-null id.
    """
    sample = sample_texts(docs, docs.select("doc_id").distinct(), max_documents)
    passages = materialize(sample.select("text").distinct(), "passages")
    count = -(-generated // (2 * max(passages.count(), 1)))

    def generate_batch(texts: Texts) -> dict[str, list]:
        return {
            "findings": [
                list(_generate_findings(text, count))
                for text in texts.strings.to_pylist()
            ]
        }

    findings = passages.select(
        apply_text_udf("text", generate_batch, _FINDINGS_SCHEMA)["findings"].alias(
            "findings"
        )
    )
    return findings.select(F.inline("findings"))
