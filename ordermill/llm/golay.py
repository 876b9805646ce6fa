"""Blocking keys from the (23, 12) Golay code: 64-bit hashes within Hamming distance 4 share a key.

The code is perfect, so every 23-bit segment is within distance 3 of exactly one codeword, its
nearest. Either that codeword alone or six in total lie within distance 4. Two segments at most two
bits apart have one of these in common: the nearest codeword of a midpoint between them.

Each hash is split into three segments. With at most four differing bits, there are only two cases.

* Some segment is equal. One of the other two then differs in at most two bits, so the hashes share
  a *pair key*: the equal segment itself and a codeword index of the other (33 bits or more).
* No segment is equal. Then two differ in one bit and the third in at most two, so the hashes share
  a *triple key* of one index per segment (36 bits). For a one-bit difference, either side's nearest
  codeword works, so triples in which no index is the nearest are never needed.

This yields about a hundred keys per hash, with no false negatives within the distance.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_INDEX_BITS, _CHECK_BITS = 12, 11

_SEGMENT_SHIFTS = np.array([0, 21, 42])
_SEGMENT_MASKS = 2 ** np.array([21, 21, 22]) - 1
_TRIPLE_SHIFTS = _INDEX_BITS * np.arange(3)
_EXACT, _FUZZY = np.array(list(permutations(range(3), 2))).T
_PAIR_TAGS = np.arange(1, 7) << 3 * _INDEX_BITS
_TRIPLES = np.array([choice for choice in product(range(6), repeat=3) if 0 in choice])


def _build_check_bits_table() -> np.ndarray:
    """Build a lookup from each codeword's index (upper 12 bits) to its check bits (lower 11)."""
    remainders = np.arange(2**_INDEX_BITS) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS)) * (_GENERATOR << shift)
    return remainders


_CHECK_BITS_TABLE = _build_check_bits_table()


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    return _CHECK_BITS_TABLE[segments >> _CHECK_BITS] ^ (
        segments & (2**_CHECK_BITS - 1)
    )


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index bits of its error patterns of up to four bits.

    Each row is sorted by ascending Hamming weight of the error and padded with -1.
    """
    bits = [1 << position for position in range(_INDEX_BITS + _CHECK_BITS)]
    errors = np.array(
        [sum(error) for weight in range(5) for error in combinations(bits, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((2**_CHECK_BITS, 6), -1)
    ranks = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
    table[syndromes, ranks] = errors >> _CHECK_BITS
    return table


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each segment.

    Each segment gets six entries, nearest first, padded with negative values.
    """
    return (
        _CORRECTION_TABLE[_compute_syndromes(segments)]
        ^ (segments >> _CHECK_BITS)[..., None]
    )


def _split_into_segments(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, None] >> _SEGMENT_SHIFTS) & _SEGMENT_MASKS


def keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all blocking keys and the 64-bit hash that each key belongs to."""
    segments = _split_into_segments(hashes)
    nearby = find_nearby_codewords(segments)
    pair_keys = (_PAIR_TAGS | segments[:, _EXACT] << _INDEX_BITS)[..., None] | nearby[
        :, _FUZZY
    ]
    triple_keys = np.bitwise_or.reduce(
        nearby[:, np.arange(3), _TRIPLES] << _TRIPLE_SHIFTS, axis=2
    )
    candidate_keys = np.hstack(
        [pair_keys.reshape(len(hashes), 6 * len(_PAIR_TAGS)), triple_keys]
    )
    is_valid = candidate_keys >= 0
    return candidate_keys[is_valid], np.repeat(hashes, is_valid.sum(axis=1))


def find_shared_blocking_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one shared key per hash pair within ``MAX_DISTANCE``, independent of argument order."""
    segments = _split_into_segments(np.minimum(left, right))
    errors = _split_into_segments(left ^ right)
    distances = np.bitwise_count(errors)
    rows = np.arange(len(left))

    bit_flips = errors & -errors
    fixed_segment = np.argmax(distances <= 1, axis=1)
    bit_flips[rows, fixed_segment] = 0
    midpoints = segments ^ bit_flips
    indices = _CORRECTION_TABLE[_compute_syndromes(midpoints), 0] ^ (
        midpoints >> _CHECK_BITS
    )

    is_pair_match = (distances[:, _EXACT] == 0) & (distances[:, _FUZZY] <= 2)
    pair_type = np.argmax(is_pair_match, axis=1)
    exact = segments[rows, _EXACT[pair_type]]
    fuzzy = indices[rows, _FUZZY[pair_type]]
    pair_keys = _PAIR_TAGS[pair_type] | exact << _INDEX_BITS | fuzzy
    return np.where(
        is_pair_match.any(axis=1), pair_keys, (indices << _TRIPLE_SHIFTS).sum(axis=1)
    )
