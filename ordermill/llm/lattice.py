"""Forward-backward sums over all segmentations of words into pieces of a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ordermill.llm.batches import (
    Texts,
    iter_segment_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sum_segments,
)

# Together, these byte limits on parts and pieces, the probability floor and the per-byte scale
# factor keep a part's sums within the range of a double, so log-space arithmetic is not needed.
PART_BYTES, LONGEST_PIECE = 40, 48
MIN_PROBABILITY = 1e-7
_BYTE_SCALE = 3000.0

# Long words are processed in blocks of about this size to bound the memory for transfer matrices.
_BLOCK_BYTES = 2**19


class Vocabulary:
    """UTF-8 subword pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*(bytes([value]) for value in range(256)), *pieces})
        self.longest = max(map(len, self.pieces))
        if self.longest > LONGEST_PIECE:
            raise ValueError(
                f"A piece may have {LONGEST_PIECE} bytes, not {self.longest}"
            )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Vocabulary:
        """Load and lowercase the regular pieces of a SentencePiece model, ignoring its scores."""
        model = SentencePieceProcessor(model_file=str(path))
        return cls(
            model.id_to_piece(piece_id).replace("▁", " ").lower().encode()
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        )

    def __len__(self) -> int:
        return len(self.pieces)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie as two arrays: each node's child per byte, and each node's piece id or -1.

        Node 0 is both the root and the sentinel for a missing child.
        """
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        piece_ids = np.full(len(nodes), -1, np.int32)
        piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(len(self))
        return children, piece_ids

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert piece probabilities (last axis) to length-scaled :class:`Lattice` weights."""
        lengths = np.fromiter(map(len, self.pieces), float)
        return probabilities * _BYTE_SCALE**lengths


def _carry(
    transfers: np.ndarray, parts: np.ndarray, end_parts: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate a vector along each chain of transfer matrices, from ``parts`` to ``end_parts``.

    Returns each part's incoming vector, normalized to sum to one, and the part's scale factor.
    """
    incoming = np.zeros(transfers.shape[:2])
    scale_factors = np.empty(len(transfers))
    incoming[parts, 0] = 1
    while len(parts):
        outgoing = np.einsum("pi,pij->pj", incoming[parts], transfers[parts])
        scale_factors[parts] = outgoing.sum(axis=1)
        is_active = parts != end_parts
        parts = parts[is_active] + step
        end_parts = end_parts[is_active]
        incoming[parts] = outgoing[is_active] / scale_factors[parts - step, None]
    return incoming, scale_factors


class _Chains:
    """Word lattices split into chains of parts, with a state per byte boundary and an edge per piece.

    A piece belongs to the part in which it starts. It may extend into the next, so a part has
    several exit states, which are the entry states of the next. Each part is reduced to a transfer
    matrix from entries to exits, vectorized over all parts. A word's sum over segmentations is the
    product of its matrices.
    """

    def __init__(self, words: Texts, vocabulary: Vocabulary):
        self._lengths = np.diff(words.offsets)
        self._chains = lengths_to_offsets(
            np.maximum(-(-self._lengths // PART_BYTES), 1)
        )
        word_ids = offsets_to_segment_ids(self._chains)
        part_starts = (
            words.offsets[word_ids]
            + (np.arange(len(word_ids)) - self._chains[word_ids]) * PART_BYTES
        )
        window_lengths = np.minimum(
            words.offsets[word_ids + 1] - part_starts,
            PART_BYTES + vocabulary.longest - 1,
        )
        state_offsets = lengths_to_offsets(window_lengths + 1)
        first_entries = state_offsets[:-1]
        window_ends = state_offsets[1:] - 1
        first_exits = np.minimum(first_entries + PART_BYTES, window_ends)

        data = np.append(words.data, np.uint8(0))[
            ranges(part_starts, window_lengths + 1)
        ]
        in_window = np.ones(len(data), bool)
        in_window[window_ends] = False
        self._edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        max_overlap = 0
        for offset, sources, length, piece_ids in _find_pieces(
            data, in_window, first_entries, vocabulary
        ):
            self._edges.append((sources, length, piece_ids))
            max_overlap = max(max_overlap, offset + length - PART_BYTES)

        # Entries and exits past the end of a word map to two padding states that have no edges.
        self._states = len(data) + 2
        entries, exits = (
            states[:, None] + np.arange(max_overlap + 1)
            for states in (first_entries, first_exits)
        )
        self._entries = np.where(entries <= window_ends[:, None], entries, -2)
        self._exits = np.where(exits <= window_ends[:, None], exits, -1)

    def _forward(self, weights: np.ndarray, incoming: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._states)
        sums[self._entries] = incoming
        for sources, length, piece_ids in self._edges:
            sums[length:][sources] += sums[sources] * weights[piece_ids]
        return sums

    def _transfers(self, weights: np.ndarray) -> np.ndarray:
        identity = np.eye(self._entries.shape[1])
        return np.stack(
            [self._forward(weights, one_hot)[self._exits] for one_hot in identity],
            axis=1,
        )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        _, scale_factors = _carry(
            self._transfers(weights), self._chains[:-1], self._chains[1:] - 1, 1
        )
        return sum_segments(
            np.log(scale_factors), self._chains, float
        ) - self._lengths * np.log(_BYTE_SCALE)

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        transfers = self._transfers(weights)
        first_parts = self._chains[:-1]
        last_parts = self._chains[1:] - 1
        alpha, _ = _carry(transfers, first_parts, last_parts, 1)
        beta, _ = _carry(transfers.mT, last_parts, first_parts, -1)
        forward = self._forward(weights, alpha)
        backward = np.zeros(self._states)
        totals = (forward[self._exits] * beta).sum(axis=1)
        backward[self._exits] = (
            beta * (word_counts[offsets_to_segment_ids(self._chains)] / totals)[:, None]
        )
        counts = np.zeros(len(weights))
        for sources, length, piece_ids in reversed(self._edges):
            weighted_backward = weights[piece_ids] * backward[length:][sources]
            backward[sources] += weighted_backward
            np.add.at(counts, piece_ids, forward[sources] * weighted_backward)
        return counts


def _find_pieces(
    data: np.ndarray, in_window: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """Yield all vocabulary matches as (offset in part, source states, length, piece ids).

    Matches are grouped by offset and length. Within a group no two edges share a state, and each
    group depends only on earlier ones.
    """
    children, node_piece_ids = vocabulary.trie
    for offset in range(PART_BYTES):
        starts = starts[in_window[starts]]
        sources = starts
        nodes = children[0, data[starts]]
        length = 1
        while len(sources):
            piece_ids = node_piece_ids[nodes]
            if (is_piece := piece_ids >= 0).any():
                yield offset, sources[is_piece], length, piece_ids[is_piece]
            nodes = children[nodes, data[sources + length]]
            is_active = (nodes > 0) & in_window[sources + length]
            sources = sources[is_active]
            nodes = nodes[is_active]
            length = length + 1
        starts = starts + 1


class Lattice:
    """Segmentation lattice for a batch of words of any length."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        words = words.cast(pa.large_binary()).view(pa.large_string())
        lengths = np.diff(Texts(words).offsets)
        # Single-part words need only one pass, so they are batched separately from longer words.
        short_rows = np.flatnonzero(lengths <= PART_BYTES)
        long_rows = np.flatnonzero(lengths > PART_BYTES)
        blocks = (
            long_rows[start:end]
            for start, end in iter_segment_batches(
                lengths_to_offsets(lengths[long_rows]), _BLOCK_BYTES
            )
        )
        self._size = len(words)
        self._blocks = [
            (rows, _Chains(Texts(words.take(rows)), vocabulary))
            for rows in (short_rows, *blocks)
        ]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        scores = np.empty(self._size)
        for rows, chains in self._blocks:
            scores[rows] = chains.log_likelihoods(weights)
        return scores

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its probability."""
        return sum(
            chains.expected_counts(weights, word_counts[rows])
            for rows, chains in self._blocks
        )
