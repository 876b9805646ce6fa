"""Test the lattice against brute-force segmentation, and predictions on held-out documents."""

from __future__ import annotations

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.corpus import Corpus
from ordermill.llm.language_id import LanguageModel
from ordermill.llm.lattice import (
    MIN_PROBABILITY,
    LONGEST_PIECE,
    PART_BYTES,
    Lattice,
    Vocabulary,
)
from tests.llm.samples import (
    SCHEMAS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_rows, collect_column

SMALL_VOCABULARY = Vocabulary([b"ab", b"aba", b"ba", b" a", b"bbbb", "é".encode()])


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_log_likelihoods_and_expected_counts_match_brute_force():
    words = [b" ababa", b"a", b"b", b"abbbbba", " éa\0".encode()]
    word_counts = np.arange(1.0, 6.0)
    probs = np.random.default_rng(0).dirichlet(np.ones(len(SMALL_VOCABULARY)))
    likelihoods = []
    counts = np.zeros(len(SMALL_VOCABULARY))
    for word, word_count in zip(words, word_counts):
        likelihoods.append(
            sum(probs[piece_ids].prod() for piece_ids in segmentations(word))
        )
        for piece_ids in segmentations(word):
            np.add.at(
                counts,
                piece_ids,
                word_count * probs[piece_ids].prod() / likelihoods[-1],
            )

    lattice = Lattice(pa.array(words), SMALL_VOCABULARY)
    weights = SMALL_VOCABULARY.scaled(probs)
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(weights, word_counts) == pytest.approx(counts)


def reference_forward_backward(word, vocabulary, probs):
    """Return the log-likelihood and expected counts using forward-backward in log space."""
    edges = [
        (start, start + len(piece), piece_id)
        for start in range(len(word))
        for piece_id, piece in enumerate(vocabulary.pieces)
        if word.startswith(piece, start)
    ]
    log_probs = np.log(probs)
    counts = np.zeros(len(probs))
    forward, backward = np.full((2, len(word) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    for start, end, piece_id in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + log_probs[piece_id])
    for start, end, piece_id in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], log_probs[piece_id] + backward[end]
        )
        counts[piece_id] += np.exp(
            forward[start] + log_probs[piece_id] + backward[end] - forward[-1]
        )
    return forward[-1], counts


@pytest.mark.parametrize(
    "extreme", [False, True], ids=["even chances", "one likely piece"]
)
def test_long_words_match_reference_forward_backward(extreme, monkeypatch):
    monkeypatch.setattr("ordermill.llm.lattice._BLOCK_BYTES", 3000)
    rng = Random(0)
    longest_piece = b"-" * LONGEST_PIECE
    vocabulary = Vocabulary(
        [*SMALL_VOCABULARY.pieces, b"--", longest_piece, "漢".encode(), "字漢".encode()]
    )
    words = [
        bytes(rng.choices(b"ab", k=length)) for length in range(3 * PART_BYTES + 5)
    ]
    words += [b"b" * 1001, b"-" * 500, ("漢字" * 70).encode()]
    words += [
        b"a" * prefix_len + longest_piece + b"b" * suffix_len
        for prefix_len in (1, 32, 39, 40)
        for suffix_len in (0, 1, 50)
    ]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)))
    if extreme:
        probs = np.array(
            [1 if p == longest_piece else MIN_PROBABILITY for p in vocabulary.pieces]
        )
    log_likelihoods, counts = zip(
        *(reference_forward_backward(word, vocabulary, probs) for word in words)
    )

    lattice = Lattice(pa.array(words), vocabulary)
    word_counts = np.arange(len(words)) + 1.0
    weights = vocabulary.scaled(probs)
    assert lattice.log_likelihoods(weights) == pytest.approx(
        log_likelihoods, rel=1e-9, abs=1e-9
    )
    assert lattice.expected_counts(weights, word_counts) == pytest.approx(
        word_counts @ np.array(counts)
    )


@pytest.mark.parametrize("length", [PART_BYTES, 64, 100_000])
def test_min_probability_word_does_not_underflow(length):
    weights = SMALL_VOCABULARY.scaled(np.full(len(SMALL_VOCABULARY), MIN_PROBABILITY))
    (log_likelihood,) = Lattice(
        pa.array([b"z" * length]), SMALL_VOCABULARY
    ).log_likelihoods(weights)
    assert log_likelihood == pytest.approx(length * math.log(MIN_PROBABILITY))


def test_discriminative_piece_determines_language_at_any_offset_in_long_word(spark):
    probs = np.full((2, len(SMALL_VOCABULARY)), 1 / len(SMALL_VOCABULARY))
    probs[0, SMALL_VOCABULARY.pieces.index(b"ab")] = MIN_PROBABILITY
    model = LanguageModel(
        spark.sparkContext.broadcast(SMALL_VOCABULARY),
        ["x", "y"],
        np.ones(2) / 2,
        probs,
    )
    docs = documents(
        spark, [(offset, "z" * offset + "ab" + "z" * 9) for offset in range(1, 140)]
    )
    assert set(collect_column(model.predict(docs), "lang_pred")) == {"y"}


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions_df = queries.predicted_languages(spark, medium_dir).filter("held_out")
    labeled_df = predictions_df.join(Corpus(spark, medium_dir)["documents"], "doc_id")
    assert labeled_df.agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] > 0.98


def test_predictions_use_full_text_and_ignore_held_out_labels(spark, tmp_path):
    def make_label(doc_id, language):
        return "leaked" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else language

    alphabets = {"north": "aeinorstl", "south": "aouñkmpt"}
    rows = [
        (n, prose(n, 40, alphabets[language]))
        for n, language in enumerate([*alphabets] * 20, 100)
    ]
    rows = [(n, text, make_label(n, [*alphabets][n % 2])) for n, text in rows]
    mixed_language_text = (
        f"{prose(0, 3000)} {prose(1, 9000, alphabets['south']).upper()}"
    )
    rows += [
        *make_edge_case_documents(),
        (70, mixed_language_text),
        (71, "12 + 3 😀"),
        (72, "ñu" * 5000),
    ]

    report = queries.predicted_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    predictions = {row.doc_id: row.lang_pred for row in report}
    assert len(report) == len(rows) and all(0 <= row.score <= 1 for row in report)
    assert all(predictions[n] == [*alphabets][n % 2] for n in range(100, 140))
    assert [predictions[n] for n in (0, 1, 2, 71, 70, 72)] == ["und"] * 4 + [
        "south"
    ] * 2


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    rows = [(1, "ab", "y"), (2, "ab", "x"), (3, None, "w"), (4, " ", "v")]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMAS["documents"], rows), "score", "language"
    )
    for train_df, expected in (
        (docs, ("x", 0.5)),
        (docs.filter("doc_id > 2"), ("und", 0.0)),
    ):
        predictions_df = LanguageModel.fit(train_df, SMALL_VOCABULARY).predict(
            docs.filter("doc_id = 1")
        )
        assert collect_rows(predictions_df.select("lang_pred", "score")) == [expected]
