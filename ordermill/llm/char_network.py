"""A small character-level CNN for binary classification of a string and its context.

Characters are embedded and convolved. The feature maps are max-pooled over the left context, the
string and the right context, and mean-pooled over the string, then fed through one hidden layer to
a single logit. A long string is split into several windows and takes their maximum logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermill.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from ordermill.llm.training import sigmoid

BEFORE, AFTER = 24, 12
_BODY_LENGTH = 48
_SYMBOLS = 129
_EMBEDDING = 8
_KERNEL = 4
_FILTERS = 24
_HIDDEN = 24
_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + _BODY_LENGTH),
    slice(BEFORE + _BODY_LENGTH, None),
)
_WINDOWS_PER_BATCH = 1024


class Snippet(NamedTuple):
    before: str
    value: str
    after: str


def encode_windows(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width symbol windows that cover each value, and each snippet's row offsets.

    Symbols are ASCII codes, with 0 for padding and 128 for any non-ASCII character.
    """
    rows, counts = [], []
    for before, value, after in snippets:
        left, right = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        last_start = max(len(value) - _BODY_LENGTH, 0)
        starts = [*range(0, last_start, _BODY_LENGTH), last_start]
        rows += (
            left + value[i : i + _BODY_LENGTH].ljust(_BODY_LENGTH, "\0") + right
            for i in starts
        )
        counts.append(len(starts))
    codes = np.frombuffer("".join(rows).encode("utf-32-le"), "<u4").clip(
        max=_SYMBOLS - 1
    )
    return codes.astype(np.uint8).reshape(
        -1, BEFORE + _BODY_LENGTH + AFTER
    ), lengths_to_offsets(counts)


@dataclass(frozen=True)
class CharNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNetwork:
        weights = {"embedding": rng.normal(0, 0.3, (_SYMBOLS, _EMBEDDING))}
        layer_shapes = {
            "filters": (_EMBEDDING * _KERNEL, _FILTERS),
            "hidden": ((len(_REGIONS) + 1) * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        for name, (fan_in, fan_out) in layer_shapes.items():
            weights[name] = rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out))
            weights[f"{name}_bias"] = np.zeros(fan_out)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.weights["embedding"][windows].reshape(len(windows), -1)
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        conv = np.maximum(self._layer("filters", patches), 0).reshape(
            len(windows), -1, _FILTERS
        )
        max_pooled = [conv[:, region].max(axis=1) for region in _REGIONS]
        pooled = np.hstack([*max_pooled, conv[:, _REGIONS[1]].mean(axis=1)])
        hidden = np.maximum(self._layer("hidden", pooled), 0)
        return patches, conv, pooled, hidden, self._layer("output", hidden)[:, 0]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, conv, pooled, hidden, logits = self._forward(windows)
        gradients = {}

        def backward(name: str, inputs: np.ndarray, grad: np.ndarray) -> np.ndarray:
            gradients[name], gradients[f"{name}_bias"] = inputs.T @ grad, grad.sum(
                axis=0
            )
            return grad @ self.weights[name].T

        grad = backward(
            "output", hidden, (sigmoid(logits) - labels)[:, None] / len(labels)
        )
        *max_grads, mean_grad = np.hsplit(
            backward("hidden", pooled, grad * (hidden > 0)), 4
        )
        grad = np.zeros_like(conv)
        for region, region_grad in zip(_REGIONS, max_grads, strict=True):
            max_indices = conv[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad[:, region], max_indices, region_grad[:, None], axis=1
            )
        grad[:, _REGIONS[1]] += mean_grad[:, None] / _BODY_LENGTH
        grad = backward("filters", patches, (grad * (conv > 0)).reshape(-1, _FILTERS))

        symbols = sliding_window_view(windows, _KERNEL, axis=1).ravel()
        sums = [
            np.bincount(symbols, column, _SYMBOLS)
            for column in grad.reshape(-1, _EMBEDDING).T
        ]
        return {**gradients, "embedding": np.column_stack(sums)}

    @classmethod
    def fit(
        cls,
        snippets: Sequence[Snippet],
        labels: Sequence[int],
        steps: int = 500,
        batch_size: int = 64,
        lr: float = 0.02,
    ) -> CharNetwork:
        """Train with Adam and a fixed seed, using class-balanced batch sampling."""
        rng = np.random.default_rng(0)
        windows, offsets = encode_windows(snippets)
        targets = np.asarray(labels, int)[offsets_to_segment_ids(offsets)]
        inverse_freq = 1 / np.bincount(targets)[targets]
        batches = rng.choice(
            len(windows), (steps, batch_size), p=inverse_freq / inverse_freq.sum()
        )

        network = cls.untrained(rng)
        moment1 = dict.fromkeys(network.weights, 0.0)
        moment2 = dict.fromkeys(network.weights, 0.0)
        for step, batch in enumerate(batches, 1):
            step_size = (
                lr
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = network.gradients(
                windows[batch], targets[batch].astype(np.float32)
            )
            for name, gradient in gradients.items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.99 * moment2[name] + 0.01 * gradient**2
                network.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return network

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        windows, offsets = encode_windows(snippets)
        logits = np.zeros(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = self._forward(windows[batch])[-1]
        return np.maximum.reduceat(logits, offsets[:-1])
