"""Size-limited sampling of training data and probability calibration of raw model scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import null_to_empty


def sample_texts(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows from ``ids``, which must be unique on ``doc_id``, and add ``text``.

    Sampling is based on a hash of the id, so it does not depend on partitioning. The row limit makes
    the ids safe to broadcast, so only sampled texts are shuffled. If ``docs`` has duplicate ids, the
    text that sorts first is used.
    """
    sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    joined = texts.join(F.broadcast(sampled_ids), "doc_id")
    return joined.groupBy(*ids.columns).agg(F.min("text").alias("text"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are excluded.
    """
    numeric_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    consistent_labels = (
        numeric_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return sample_texts(
        docs,
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        max_rows,
    )


def has_both_labels(df: DataFrame) -> bool:
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    return min_label != max_label


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic(margin: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(0.5 * margin)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: ``P(label = 1) = sigmoid(slope * score + intercept)``."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: ArrayLike, labels: ArrayLike, counts: ArrayLike = 1.0
    ) -> Calibration:
        """Fit to held-out scores weighted by ``counts``, or return the defaults if a class is missing.

        Targets are smoothed by class size, so the coefficients stay finite on separable data.
        """
        scores = np.asarray(scores, float)
        is_positive = np.asarray(labels, bool)
        counts = np.broadcast_to(np.asarray(counts, float), scores.shape)
        num_positive = counts[is_positive].sum()
        num_negative = counts[~is_positive].sum()
        if not num_positive or not num_negative:
            return cls()
        targets = np.where(
            is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        design_matrix = np.column_stack([scores, np.ones_like(scores)])

        def log_loss(coefs: np.ndarray) -> float:
            return counts @ (
                np.logaddexp(0, design_matrix @ coefs)
                - targets * (design_matrix @ coefs)
            )

        coefs = np.zeros(2)
        for _ in range(100):
            probs = sigmoid(design_matrix @ coefs)
            hessian = (design_matrix.T * (counts * probs * (1 - probs))) @ design_matrix
            step = np.linalg.pinv(hessian) @ (
                design_matrix.T @ (counts * (probs - targets))
            )
            while log_loss(coefs - step) > log_loss(coefs):
                step /= 2
            coefs -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*coefs.tolist())

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def probability(self, score: Column) -> Column:
        return logistic(self.slope * score + self.intercept)
