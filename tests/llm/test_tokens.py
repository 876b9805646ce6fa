"""Test encoding against the reference tokenizer, and token file round trips and random access."""

from __future__ import annotations

import json
import tracemalloc
import zlib
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ordermill.llm import addressable_codes, encoder, queries, token_files
from ordermill.llm.addressable_codes import AddressableCodes
from ordermill.llm.corpus import resolve_tokenizer_file
from ordermill.llm.encoder import Encoder
from ordermill.llm.queries import PACKING_TOKENIZER, STREAM_TOKENIZER
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    make_reference_tokenizer,
    prose,
    make_texts,
)
from tests.support import collect_multiset, create_df, collect_rows

# Inputs that can affect tokenization at a split boundary: whitespace, marks and contractions.
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [*WHITESPACE_CHARS, *"aZs1.<'éΣİ漢😀\u0301\u0338", "'ll", "  "]


@cache
def both_encoders(name):
    return Encoder(resolve_tokenizer_file(name)), make_reference_tokenizer(name)


def assert_same_encoding(fast_encoder, reference_tokenizer, texts):
    token_ids, offsets = fast_encoder.encode(make_texts(texts))
    encoded = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert encoded == [
        reference_token_ids(reference_tokenizer, text).tolist() for text in texts
    ]


@pytest.mark.parametrize("name", [STREAM_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@example(EDGE_CASE_TEXTS)
@example(["a\n\n", "b", "\n\n", "", "c"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert both_encoders(name)[0]._by_words
    assert_same_encoding(*both_encoders(name), texts)


def test_word_cache_evicts_entries_when_full(monkeypatch):
    monkeypatch.setattr(encoder, "_MOST_WORDS", 100)
    fast_encoder = Encoder(resolve_tokenizer_file(STREAM_TOKENIZER))
    reference_tokenizer = make_reference_tokenizer(STREAM_TOKENIZER)
    for seed in range(40):
        assert_same_encoding(fast_encoder, reference_tokenizer, [prose(seed, 20)])
    assert len(fast_encoder._slots) < 130


def test_word_cache_memory_per_entry_is_bounded():
    fast_encoder = Encoder(resolve_tokenizer_file(STREAM_TOKENIZER))
    fast_encoder.encode(make_texts(["first use"]))
    words = list(map("".join, product("abdeinorst", repeat=5)))
    texts = make_texts([" ".join(words)])
    tracemalloc.start()
    try:
        fast_encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(fast_encoder._slots) >= len(words) and retained_bytes < 60 * len(words)


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(encoder, "xxh3_64_intdigest", len)
    fast_encoder = Encoder(resolve_tokenizer_file(STREAM_TOKENIZER))
    reference_tokenizer = make_reference_tokenizer(STREAM_TOKENIZER)
    for seed in (0, 1, 0):
        assert_same_encoding(fast_encoder, reference_tokenizer, [prose(seed, 50)])


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        resolve_tokenizer_file(STREAM_TOKENIZER).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    assert_same_encoding(
        Encoder(path), make_reference_tokenizer(str(path)), EDGE_CASE_TEXTS
    )


@settings(deadline=None)
@given(
    st.integers(0, 3000),
    st.integers(1, 32),
    st.sampled_from([None, (1, 7, 3, 21), (32,)]),
)
@example(600_000, 16, None)
@example(512, 32, (8, 8, 8, 8))
def test_addressable_codes_support_random_access_and_range_reads(count, bits, widths):
    rng = np.random.default_rng(count)
    values = rng.integers(2 ** rng.integers(bits + 1, size=count)).astype("<u4")
    widths = widths or addressable_codes.find_optimal_widths(values)
    counts, encoded = addressable_codes.encode(values, widths)
    codes = AddressableCodes(encoded, widths, counts)
    positions = rng.permutation(count)
    start, end = sorted(rng.integers(count + 1, size=2))
    assert np.array_equal(codes.take(positions), values[positions])
    assert np.array_equal(codes.between(start, end), values[start:end])
    with pytest.raises(IndexError):
        codes.take([count])


def test_addressable_codes_compress_small_values_and_reject_overflow():
    values = np.array([3] * 9900 + [50_000] * 100, "<u4")
    assert addressable_codes.find_optimal_widths(values) == (2, 14)
    assert 8 * len(addressable_codes.encode(values, (2, 14))[1]) < 3.5 * len(values)
    with pytest.raises(ValueError, match="more than 15 bits"):
        addressable_codes.encode(values, (2, 13))


def test_report_handles_edge_case_documents(spark, tmp_path):
    rows = samples.make_edge_case_documents()
    reference_tokenizer = make_reference_tokenizer(STREAM_TOKENIZER)
    report = queries.stored_tokens(
        spark, samples.write_corpus(tmp_path, documents=rows)
    )
    doc_ids, starts, lengths, _ = zip(*collect_rows(report.sort("start")))
    expected = [
        (
            doc_id,
            len(token_ids := reference_token_ids(reference_tokenizer, text)),
            zlib.crc32(token_ids),
        )
        for doc_id, text in rows
    ]
    assert collect_multiset(report.drop("start")) == {
        row: expected.count(row) for row in expected
    }
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]


def test_token_stream_is_contiguous_across_shards_and_files(spark, tmp_path):
    rows = [(n * 7 % 300, prose(n, n)) for n in range(300)]
    output_dir = f"{tmp_path}/tokens"
    docs = samples.with_conflicting_columns(
        samples.documents(spark, rows), "shard", "tie"
    )
    token_files.write_tokens(
        docs, output_dir, Encoder(resolve_tokenizer_file(STREAM_TOKENIZER)), 9000, 3
    )
    reference_tokenizer = make_reference_tokenizer(STREAM_TOKENIZER)
    stream = np.concatenate(
        [reference_token_ids(reference_tokenizer, text) for _, text in sorted(rows)]
    )

    assert len(list(tmp_path.glob("tokens/*.tokens"))) > 9
    stored_rows = collect_rows(
        token_files.read_documents(spark, output_dir).sort("start").select("ids")
    )
    assert b"".join(token_ids for (token_ids,) in stored_rows) == stream.tobytes()
    valid_positions = [*range(0, len(stream), 37), len(stream) - 1]
    positions_df = create_df(
        spark, "position long", zip([*valid_positions, -1, len(stream), None])
    )
    assert dict(collect_rows(token_files.lookup_tokens(positions_df, output_dir))) == {
        n: stream[n] for n in valid_positions
    }
