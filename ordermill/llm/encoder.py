"""Tokenization with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from ordermill.llm.batches import (
    SPACE,
    Texts,
    binary_view,
    factorize,
    is_whitespace,
    lengths_to_offsets,
    ranges,
)

SLICE_BYTES = 2**21

# Per-worker cache limits, about 70 MB in total.
_MOST_WORDS, _MOST_IDS = 2**20, 2**23

# Normalizer and pre-tokenizer configurations known to be compatible with ``_find_split_offsets``.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    _WORD_SPLIT,
    {**_BYTE_LEVEL, "use_regex": False},
]


def _supports_splitting(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = [*steps, *pre_tokenizer.get("pretokenizers", [pre_tokenizer])]
    for step in steps:
        step.pop("trim_offsets", None)
    only_special = all(token["special"] for token in config["added_tokens"])
    return only_special and steps in ([_BYTE_LEVEL], _WORD_LEVEL)


def _find_split_offsets(texts: Texts) -> np.ndarray:
    """Return byte offsets that neither a token nor a pre-tokenizer pattern's lookahead crosses.

    Splits fall before the last whitespace character preceding a word, also after it unless it is a
    space (which attaches to the word), and between an ASCII letter and a following ASCII non-letter.
    """
    data = texts.data
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_non_whitespace = (data > SPACE) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    precedes_word = is_whitespace(data[:-1]) & is_non_whitespace[1:]
    precedes_word[
        texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))] - 1
    ] = False

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = precedes_word & (data[:-1] != SPACE) | is_letter[:-1] & ~is_letter[
        1:
    ] & (data[1:] < 0x80)
    is_split[:-2] |= precedes_word
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


class _WordHashTable:
    """Maps words to insertion-order slots, using flat arrays that are far smaller than a dict.

    Lookups match on the hash and then compare the word, so a hash collision can only cause a miss.
    """

    def __init__(self) -> None:
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(1, np.int64)
        self._hashes = np.zeros(0, np.uint64)
        self._by_hash = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._hashes)

    def find(self, words: pa.LargeBinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's slot, or -1 if it is not found."""
        slots = np.full(len(words), -1)
        if len(self):
            order = np.argsort(hashes)
            positions = np.searchsorted(self._hashes, hashes[order])
            slots[order] = self._by_hash.take(positions, mode="clip")
            stored_words = binary_view(self._data, self._offsets).take(slots)
            slots[pc.not_equal(stored_words, words).to_numpy(zero_copy_only=False)] = -1
        return slots

    def extend(self, words: np.ndarray, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._by_hash = np.insert(self._by_hash, positions, len(self) + order)
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        ends = len(self._data) + lengths_to_offsets(list(map(len, words)))[1:]
        self._offsets = np.append(self._offsets, ends)
        self._data = np.append(
            self._data, np.frombuffer(b"".join(words.tolist()), np.uint8)
        )

    def keep_first(self, count: int) -> None:
        keep_mask = self._by_hash < count
        self._hashes, self._by_hash = self._hashes[keep_mask], self._by_hash[keep_mask]
        self._data, self._offsets = (
            self._data[: self._offsets[count]],
            self._offsets[: count + 1],
        )


class Encoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    Special token strings in the input are treated as ordinary text. Broadcast the encoder so that
    each worker reuses its word cache across tasks. With an unrecognized normalizer or pre-tokenizer,
    it falls back to encoding unsplit texts, with the same result at a fifth of the speed.
    """

    def __init__(self, path: str | Path, end_id: int = 0):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _supports_splitting(json.loads(self._definition))
        self.end_id = end_id
        self._slots = _WordHashTable()
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        """Evict the newest entries when the cache is full, since frequent words are seen first."""
        if len(self._slots) > _MOST_WORDS or len(self._ids) > _MOST_IDS:
            num_retained = len(self._slots) * 3 // 4
            num_retained = min(
                num_retained, np.searchsorted(self._offsets, _MOST_IDS * 3 // 4) - 1
            )
            self._slots.keep_first(num_retained)
            self._offsets, self._ids = (
                self._offsets[: num_retained + 1],
                self._ids[: self._offsets[num_retained]],
            )

    def _learn(self, words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode and cache new words, and return their slots."""
        slots = np.arange(len(words)) + len(self._slots)
        id_arrays, lengths = [self._ids], []
        for batch in batched(map(bytes.decode, words), 2048):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths += map(len, batch_ids)
        self._offsets = np.append(
            self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]
        )
        self._ids = np.concatenate(id_arrays)
        self._slots.extend(words, hashes)
        return slots

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as little-endian 32-bit integers, and each text's offsets."""
        self._forget()
        split_offsets = (
            _find_split_offsets(texts) if self._by_words else np.unique(texts.offsets)
        )
        word_indices, distinct_words = factorize(binary_view(texts.data, split_offsets))
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        slots = self._slots.find(distinct_words, hashes)
        is_miss = slots < 0
        slots[is_miss] = self._learn(words[is_miss], hashes[is_miss])

        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[word_indices]
        token_ids = self._ids[ranges(starts[word_indices], lengths)]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_offsets, texts.offsets)
        ]
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
