"""Directly addressable codes: compressed integers with random access.

Follows Brisaboa, Ladra and Navarro (2013). A value is split into chunks, least significant first.
Level 0 holds the first chunk of every value, and level n the next chunk of values that have one.
A continuation bitmap marks those values, and a set bit's rank (the number of set bits before it) is
the value's index in the next level. A rank directory stores that count for every 256 bits, so
decoding a value takes a few reads per level.

A level is stored as its chunks, packed from the lowest bit up and followed by 8 padding bytes, then
(except for the last level) its bitmap in whole blocks and one 32-bit count per block. All numbers
are little-endian, and each section is padded to a multiple of 8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITS_PER_FLAG = 1 + 32 / _BLOCK_BITS
_VALUES_PER_BATCH = 2**18


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[i : i + _VALUES_PER_BATCH]
        for i in range(0, len(values), _VALUES_PER_BATCH)
    )


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the per-level chunk widths that minimize the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(low: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts[low] * (max_bits - low), (max_bits - low,))]
        for high in range(low + 1, max_bits):
            cost_bits, remaining_widths = find_best_split(high)
            cost_bits += counts[low] * (high - low + _BITS_PER_FLAG)
            candidates.append((cost_bits, (high - low, *remaining_widths)))
        return min(candidates)

    return find_best_split(0)[1]


def _pad_to_multiple(content: bytes, alignment: int = 8) -> bytes:
    return content + bytes(-len(content) % alignment)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def encode(values: np.ndarray, widths: Sequence[int]) -> tuple[list[int], bytes]:
    """Encode uint32 values, returning the chunk count per level and the serialized levels."""
    counts, parts = [], []
    values = np.ascontiguousarray(values, "<u4")
    for level, width in enumerate(widths, 1):
        counts.append(len(values))
        chunks = b"".join(_pack_bits(batch, width) for batch in _iter_batches(values))
        parts.append(_pad_to_multiple(chunks) + bytes(8))
        has_next = values >= 2**width
        values = values[has_next] >> width
        if level < len(widths):
            bitmap = _pad_to_multiple(
                np.packbits(has_next, bitorder="little").tobytes(), 8 * _BLOCK_WORDS
            )
            popcounts = (
                np.bitwise_count(np.frombuffer(bitmap, "<u8"))
                .reshape(-1, _BLOCK_WORDS)
                .sum(1)
            )
            parts += [
                bitmap,
                _pad_to_multiple(
                    (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
                ),
            ]
    if len(values):
        raise ValueError(f"Some values need more than {sum(widths)} bits")
    return counts, b"".join(parts)


class _Level:
    """Zero-copy views of one level, stored in the buffer from ``start`` to ``self.end``."""

    def __init__(
        self, buffer: memoryview, start: int, width: int, count: int, is_last: bool
    ):
        self.width, self.is_last = width, is_last
        chunk_bytes = -(-count * width // 64) * 8
        num_blocks = 0 if is_last else -(-count // _BLOCK_BITS)
        # Overlapping 64-bit windows, one per byte, so a single read covers a chunk at any offset.
        self._windows = np.ndarray(chunk_bytes, "<u8", buffer, start, strides=(1,))
        start += chunk_bytes + 8
        self._bitmap = np.frombuffer(buffer, "<u8", num_blocks * _BLOCK_WORDS, start)
        self._directory = np.frombuffer(
            buffer, "<u4", num_blocks, start + self._bitmap.nbytes
        )
        self.end = start + self._bitmap.nbytes + -(-num_blocks // 2) * 8

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        shifted = self._windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        return shifted.astype("<u4") & np.uint32(2**self.width - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._bitmap[indices >> 6] >> (indices & 63).view(np.uint64) & 1
        ).astype(bool)

    def continues_between(self, start: int, end: int) -> np.ndarray:
        packed = self._bitmap.view(np.uint8)[start // 8 : end // 8 + 1]
        return np.unpackbits(packed, bitorder="little")[start % 8 :][
            : end - start
        ].view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the values before each index that continue into the next level."""
        word = indices >> 6
        low_bits = (
            self._bitmap[word] & (np.uint64(1) << (indices & 63).view(np.uint64)) - 1
        )
        ranks = self._directory[word // _BLOCK_WORDS].astype(
            np.int64
        ) + np.bitwise_count(low_bits)
        for offset in range(1, _BLOCK_WORDS):
            ranks += np.bitwise_count(self._bitmap[word - offset]) * (
                word % _BLOCK_WORDS >= offset
            )
        return ranks


class AddressableCodes:
    """Encoded values, read in place from a buffer such as a memory-mapped file."""

    def __init__(
        self, buffer: memoryview | bytes, widths: Sequence[int], counts: Sequence[int]
    ):
        self._levels: list[_Level] = []
        self._length, start = counts[0], 0
        for level_number, (width, count) in enumerate(
            zip(widths, counts, strict=True), 1
        ):
            self._levels.append(
                _Level(buffer, start, width, count, level_number == len(widths))
            )
            start = self._levels[-1].end

    def __len__(self) -> int:
        return self._length

    def take(self, positions: Sequence[int]) -> np.ndarray:
        """Return the values at arbitrary positions without decoding their neighbours."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"There are only {len(self)} values")
        return self._take(0, indices)

    def _take(self, depth: int, indices: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks(indices)
        if not level.is_last:
            has_next = level.continues(indices)
            values[has_next] |= (
                self._take(depth + 1, level.rank(indices[has_next])) << level.width
            )
        return values

    def between(self, start: int, end: int, depth: int = 0) -> np.ndarray:
        """Decode ``[start, end)``. It is contiguous in every level, so each needs a single rank."""
        level = self._levels[depth]
        values = level.chunks(np.arange(start, end))
        if not level.is_last and len(
            continued := np.flatnonzero(level.continues_between(start, end))
        ):
            (first,) = level.rank(start + continued[:1])
            values[continued] |= (
                self.between(first, first + len(continued), depth + 1) << level.width
            )
        return values
