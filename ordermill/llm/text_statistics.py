"""Exact per-document text statistics, used as quality signals.

Words are split on ASCII whitespace, lines are split on ``\\n``, and null is treated as empty text.

==================== ===============================================================
``n_words``          words
``n_distinct_words`` distinct words
``n_repeat_words``   words covered by a word trigram that occurs more than once
``n_lines``          non-blank lines
``n_dup_lines``      non-blank lines that duplicate an earlier line
``word_chars``       code points in words
``n_symbols``        characters in ``#*$%&|<>``
``n_upper``          uppercase letters A to Z
``n_digits``         digits 0 to 9
``n_punctuation``    ASCII punctuation, including the symbols above
==================== ===============================================================
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
from pyspark.sql import Column

from ordermill.llm.batches import (
    Texts,
    factorize,
    apply_text_udf,
    offsets_to_segment_ids,
    sum_segments,
)

_SPACE_OR_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_BYTE_CLASSES = {
    "word_chars": bytes(range(256)).translate(None, _SPACE_OR_CONTINUATION),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_WORD_AND_LINE_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def _count_byte_classes(texts: Texts) -> dict[str, np.ndarray]:
    spans = pairwise(texts.offsets.tolist())
    byte_counts = np.array(
        [np.bincount(texts.data[start:end], minlength=256) for start, end in spans]
    )
    return {
        name: byte_counts[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }


def _compute_line_counts(texts: Texts) -> dict[str, list[int]]:
    counts = {"n_lines": [], "n_dup_lines": []}
    for start, end in pairwise(texts.offsets.tolist()):
        lines = list(filter(bytes.strip, texts.data[start:end].tobytes().split(b"\n")))
        counts["n_lines"].append(len(lines))
        counts["n_dup_lines"].append(len(lines) - len(set(lines)))
    return counts


def _compute_word_counts(
    word_ids: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count total, distinct and repeated words per text by factorizing its n-grams into ids."""
    text_ids = offsets_to_segment_ids(offsets)
    radix = len(word_ids) + 1
    unigram_ids, unique_keys = factorize(text_ids * radix + word_ids)
    bigram_ids, _ = factorize(unigram_ids[:-1] * radix + word_ids[1:])
    trigram_ids, _ = factorize(bigram_ids[:-1] * radix + word_ids[2:])

    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    repeat_starts = starts[np.bincount(trigram_ids[starts])[trigram_ids[starts]] > 1]
    repeat_mask = np.zeros(len(word_ids), bool)
    repeat_mask[repeat_starts] = repeat_mask[repeat_starts + 1] = repeat_mask[
        repeat_starts + 2
    ] = True
    return {
        "n_words": np.diff(offsets),
        "n_distinct_words": np.bincount(
            unique_keys.to_numpy() // radix, minlength=len(offsets) - 1
        ),
        "n_repeat_words": sum_segments(repeat_mask, offsets),
    }


def count(
    texts: Texts, word_ids: np.ndarray, word_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute all statistics for a batch of texts whose words are already mapped to ids."""
    return {
        **_compute_word_counts(word_ids, word_offsets),
        **_compute_line_counts(texts),
        **_count_byte_classes(texts),
    }


def _statistics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    return count(texts, factorize(words.values())[0], words.text_offsets)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with all statistics for ``text``."""
    field_names = (*_WORD_AND_LINE_COUNTS, *_BYTE_CLASSES)
    return apply_text_udf(
        text, _statistics, ", ".join(f"{name} long" for name in field_names)
    )
