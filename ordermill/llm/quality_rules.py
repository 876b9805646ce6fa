"""Quality filtering with fixed thresholds on text statistics and on a predicted quality probability.

The probability comes from a logistic regression over hashed word and character n-grams. Each
feature is an n-gram's relative frequency among n-grams of the same type in the text, so scores do
not drift with length. Scoring takes one table lookup per n-gram and builds no feature vector.

A null or empty text has no words and fails the thresholds. Rows are evaluated independently, so
duplicate rows get identical results and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh32_intdigest

from ordermill.llm import text_statistics
from ordermill.llm.batches import (
    Texts,
    factorize,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    sum_segments,
)
from ordermill.llm.columns import with_struct_fields
from ordermill.llm.training import Calibration, has_both_labels, sample_labelled_texts

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_WORD_SIZES, _CHARACTER_SIZES = (1, 2), (2, 3)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


def _hash_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hash bucket of the n-gram at each symbol, and the text offsets.

    N-grams are zero-padded at the end of each text.
    """
    hashes = np.ones(len(symbols), np.uint32)
    last_positions = offsets[1:][np.diff(offsets) > 0] - 1
    for size in range(1, max(sizes) + 1):
        hashes = (hashes ^ (hashes >> 15) ^ symbols) * _GOLDEN_RATIO
        if size in sizes:
            yield hashes >> (32 - _BUCKET_BITS), offsets
        symbols = np.roll(symbols, -1)
        symbols[last_positions] = 0


class _Ngrams:
    """Hashed n-grams of a text batch. Yields the buckets and text offsets for each n-gram type."""

    def __init__(self, texts: Texts):
        words = texts.words()
        self.texts = texts
        self.word_offsets = words.text_offsets
        self.word_ids, self.vocabulary = factorize(words.values())

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh32_intdigest, distinct_words), np.uint32)
        yield from _hash_ngrams(
            word_hashes[self.word_ids], self.word_offsets, _WORD_SIZES
        )
        code_points = np.frombuffer(
            self.texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(self.texts.strings).to_numpy())
        yield from _hash_ngrams(code_points, offsets, _CHARACTER_SIZES)


def _extract_features(texts: Texts) -> pa.StructArray:
    """Return each text's relative n-gram frequencies by bucket, in MLlib's sparse vector layout."""
    flat_indices, frequencies = [], []
    for buckets, offsets in _Ngrams(texts):
        nonzero_indices, counts = np.unique(
            offsets_to_segment_ids(offsets) * _NUM_BUCKETS + buckets, return_counts=True
        )
        flat_indices.append(nonzero_indices)
        frequencies.append(counts / np.diff(offsets)[nonzero_indices // _NUM_BUCKETS])
    nonzero_indices, inverse = np.unique(
        np.concatenate(flat_indices), return_inverse=True
    )
    offsets = np.searchsorted(nonzero_indices, np.arange(len(texts) + 1) * _NUM_BUCKETS)
    indices = (nonzero_indices % _NUM_BUCKETS).astype(np.int32)
    values = np.bincount(inverse, np.concatenate(frequencies)).astype(float)
    vector_type = to_arrow_type(VectorUDT())
    fields = [
        np.zeros(len(texts), np.int8),
        np.full(len(texts), _NUM_BUCKETS, np.int32),
        pa.ListArray.from_arrays(offsets, indices, vector_type["indices"].type),
        pa.ListArray.from_arrays(offsets, values, vector_type["values"].type),
    ]
    return pa.StructArray.from_arrays(fields, type=vector_type)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in Texts(batch["text"]).slices(2**19):
            yield batch[rows].drop_columns("text").append_column(
                "features", _extract_features(texts)
            )


def _vectorize_sample(sample: DataFrame) -> DataFrame:
    """Convert the sample to MLlib feature vectors, holding out about a quarter for calibration.

    The split is by text hash, so duplicate texts always land on the same side.
    """
    is_holdout = (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates")
    texts_df = sample.select(
        "label", is_holdout, F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        _featurize_batches, texts_df.drop("text").schema.add("features", VectorUDT())
    )


@dataclass(frozen=True)
class NgramModel:
    """Calibrated logistic regression over hashed n-grams. Always predicts 0.5 when untrained."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(_NUM_BUCKETS, np.float32)
    )
    intercept: float = 0.0
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 4000,
        l2_penalty: float = 0.1,
    ) -> NgramModel:
        """Train on a sample of at most ``max_rows`` labelled documents, with L2 regularization.

        Returns an untrained model if the training split does not contain both classes.
        """
        features_df = _vectorize_sample(
            sample_labelled_texts(docs, labels, label_col, max_rows).repartition(8)
        ).persist()
        try:
            train_df = features_df.where("NOT calibrates")
            if not has_both_labels(train_df):
                return cls()
            lr_model = LogisticRegression(regParam=l2_penalty, maxIter=20).fit(train_df)
            margin = vector_to_array("rawPrediction")[1].alias("margin")
            holdout = (
                lr_model.transform(features_df.where("calibrates"))
                .select(margin, "label")
                .toArrow()
            )
        finally:
            features_df.unpersist()
        weights = lr_model.coefficients.toArray().astype(np.float32)
        return cls(
            weights,
            lr_model.intercept,
            Calibration.fit(holdout["margin"], holdout["label"]),
        )

    def probabilities(self, ngrams: _Ngrams) -> np.ndarray:
        mean_weights = (
            sum_segments(self.weights.take(buckets), offsets, float)
            / np.maximum(np.diff(offsets), 1)
            for buckets, offsets in ngrams
        )
        return self.calibration.probabilities(self.intercept + sum(mean_weights))


@dataclass(frozen=True)
class QualityRules:
    """Filters texts by word count, repeated-word percentage and predicted quality probability."""

    model: NgramModel
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def _judge(self, texts: Texts) -> dict[str, np.ndarray]:
        ngrams = _Ngrams(texts)
        counts = text_statistics.count(texts, ngrams.word_ids, ngrams.word_offsets)
        num_words = counts["n_words"]
        num_repeats = counts["n_repeat_words"]
        base_failed = (num_words < self.min_words) | (
            100 * num_repeats > self.max_repeat_percent * num_words
        )
        probability = self.model.probabilities(ngrams)
        passed = ~base_failed & (probability >= self.min_probability)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passed,
            "probability": probability,
        }

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the count columns, ``base_failed``, ``kept`` and ``probability``."""
        return with_struct_fields(
            docs, apply_text_udf("text", self._judge, _RESULT_SCHEMA)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules, with their columns unchanged."""
        return docs.where(apply_text_udf("text", self._judge, _RESULT_SCHEMA)["kept"])
