"""Language identification using unigram models marginalized over all segmentations.

Each language has a probability for every subword piece of one fixed vocabulary. The likelihood of
a lowercased text is the sum over all its segmentations. No piece spans whitespace, so that sum
factorizes over words, and each distinct word is scored once. The sum is exact for words of any
length, such as whole paragraphs of a script without spaces.

Training runs expectation-maximization (EM) over the word counts of all labelled documents. Rows
with no language or no words are ignored. A text that is null or has no letters is predicted as
``und`` with score 0, as is every text if the model is untrained. Ties go to the first language in
sort order. Rows are predicted independently, so duplicate rows get identical results and empty
input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import Texts, Words, factorize, apply_text_udf, sum_segments
from ordermill.llm.columns import with_struct_fields
from ordermill.llm.lattice import MIN_PROBABILITY, Lattice, Vocabulary
from ordermill.scratch import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 2**23


def _extract_words(texts: Texts) -> Words:
    return Texts(pc.utf8_lower(texts.strings)).words()


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in pc.unique(batch["language"]).to_pylist():
        yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _group_by_language(batch):
            for _, texts in Texts(rows["text"]).slices(_SLICE_BYTES):
                words, counts = pc.value_counts(
                    _extract_words(texts).values()
                ).flatten()
                columns = [
                    np.full(len(words), language),
                    words.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(columns, ["language", "word", "count"])


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary_bc: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language (the E-step), collecting only the totals."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(weights)
        for batch in batches:
            for language, rows in _group_by_language(batch):
                lattice = Lattice(rows["word"], vocabulary_bc.value)
                word_counts = rows["count"].to_numpy()
                counts[language] += lattice.expected_counts(
                    weights[language], word_counts
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [flat_indices, counts.flat[flat_indices]], ["cell", "count"]
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partition_counts, "cell long, count double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros_like(weights)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _smoothed_probabilities(
    counts: np.ndarray, pseudo_count: float = 0.01
) -> np.ndarray:
    probabilities = (counts + pseudo_count) / (counts + pseudo_count).sum(
        axis=1, keepdims=True
    )
    return MIN_PROBABILITY + probabilities * (1 - MIN_PROBABILITY * counts.shape[1])


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier with one prior and one row of piece probabilities per language."""

    vocabulary: Broadcast
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        iterations: int = 2,
        max_languages: int = 512,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of all rows.

        The model is broadcast, so more than ``max_languages`` distinct labels raise ``ValueError``.
        """
        labelled_df = docs.select(
            "lang", F.make_valid_utf8("text").alias("text")
        ).dropna()
        labelled_df = labelled_df.filter(F.col("text").rlike(r"\S"))
        doc_counts = dict(
            sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
        )
        if len(doc_counts) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages")
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
        probabilities = _smoothed_probabilities(
            np.zeros((len(doc_counts), len(vocabulary)))
        )

        language_index = (
            F.array_position(
                F.lit(list(doc_counts)).cast("array<string>"), F.col("lang")
            )
            - 1
        )
        partial_counts_df = labelled_df.select(
            language_index.alias("language"), "text"
        ).mapInArrow(_count_words, "language long, word binary, count long")
        word_counts_df = partial_counts_df.groupBy("language", "word").agg(
            F.sum("count").alias("count")
        )
        word_counts_df = materialize(
            word_counts_df.sortWithinPartitions("language"), "word-counts"
        )
        for _ in range(iterations):
            weights = vocabulary.scaled(probabilities)
            probabilities = _smoothed_probabilities(
                _compute_expected_counts(word_counts_df, vocabulary_bc, weights)
            )
        priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
        return cls(vocabulary_bc, list(doc_counts), priors, probabilities)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the columns ``lang_pred`` and ``score``, its posterior probability."""
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        vocabulary_bc = self.vocabulary
        weights = self.vocabulary.value.scaled(self.probabilities)
        languages = np.array(self.languages, object)
        log_priors = np.log(self.priors)

        def predict_batch(texts: Texts) -> dict[str, np.ndarray]:
            words = _extract_words(texts)
            word_indices, distinct_words = factorize(words.values())
            lattice = Lattice(distinct_words, vocabulary_bc.value)
            word_scores = (
                lattice.log_likelihoods(row)[word_indices] for row in weights
            )
            text_scores = [
                sum_segments(scores, words.text_offsets, float)
                for scores in word_scores
            ]
            log_joint = np.column_stack(text_scores) + log_priors
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = np.array(pc.match_substring_regex(texts.strings, r"\p{L}"))
            return {
                "lang_pred": np.where(
                    has_letter, languages[log_joint.argmax(axis=1)], UNDETERMINED
                ),
                "score": posterior * has_letter,
            }

        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs, apply_text_udf("text", predict_batch, schema, _SLICE_BYTES)
        )
