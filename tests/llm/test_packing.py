"""Test bin completion against exhaustive search, and round trips of packed sequences."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import chain
from random import Random

from ordermill.llm import queries
from ordermill.llm.bin_completion import pack_best_fit, bin_count_lower_bound, pack
from ordermill.llm.corpus import resolve_tokenizer_file
from ordermill.llm.encoder import Encoder
from ordermill.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from ordermill.llm.queries import PACKING_TOKENIZER
from tests.llm import samples
from tests.llm.samples import reference_token_ids, make_reference_tokenizer, prose
from tests.support import collect_multiset, create_df, get_query_plan, collect_rows


def brute_force_min_bins(sizes, capacity):
    """Return the optimal bin count by minimizing (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        candidates = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in candidates
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(chain(*bins)) == Counter(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def get_packed_lengths(packed_df):
    lengths = defaultdict(int)
    assignments_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_rows(assignments_df)):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, improved_count = Random(0), 0
    for _ in range(1200):
        low, high = rng.choice([(1, 50), (8, 24), (10, 30), (12, 18)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = pack(sizes, 50, max_steps=10**6)
        assert_valid_packing(bins, sizes, 50)
        assert (
            bin_count_lower_bound(sizes, 50)
            <= len(bins)
            == brute_force_min_bins(sizes, 50)
        )
        improved_count += len(bins) < len(
            pack_best_fit(sorted(sizes, reverse=True), 50)
        )
    assert improved_count > 10


def test_search_returns_best_packing_found_within_step_limit():
    rng = Random(1)
    sizes = sorted((rng.randint(300, 1000) for _ in range(3000)), reverse=True)
    packings = [pack(sizes, 2048, max_steps) for max_steps in (0, 300, 3000)]
    for bins in packings:
        assert_valid_packing(bins, sizes, 2048)
    assert (
        len(pack_best_fit(sizes, 2048))
        == len(packings[0])
        >= len(packings[1])
        > len(packings[2])
    )
    assert pack([], 2048, 10) == []


def test_report_handles_edge_case_documents(spark, tmp_path):
    reference_tokenizer = make_reference_tokenizer(PACKING_TOKENIZER)
    rows = [*samples.make_edge_case_documents(), (60, "a " * 2047), (61, "a " * 2048)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = reference_token_ids(reference_tokenizer, text)
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1

    packed_df = queries.packed_pieces(
        spark, samples.write_corpus(tmp_path, documents=rows)
    )
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == expected
    lengths = get_packed_lengths(packed_df)
    assert max(lengths) == 2048 and len(lengths) == -(-sum(lengths) // 2048)


def test_bounded_groups_pack_near_optimally_with_duplicate_chunks(spark):
    rng = Random(2)
    sizes = [*(rng.randint(1, 1200) for _ in range(4000)), *[300] * 2000]
    chunks_df = samples.with_conflicting_columns(
        create_df(spark, "length long", zip(sizes)), "group", "offset"
    )
    lengths = get_packed_lengths(assign_chunks_to_sequences(chunks_df, group_size=1000))
    assert sum(lengths) == sum(sizes) and max(lengths) <= 2048
    assert len(lengths) <= bin_count_lower_bound(sizes, 2048) + 6


def test_sequences_contain_each_document_at_its_offset(spark):
    rows = [(n, prose(n, n)) for n in range(30)]
    reference_tokenizer = make_reference_tokenizer(PACKING_TOKENIZER)
    docs = samples.with_conflicting_columns(samples.documents(spark, rows), "piece")
    chunks_df = tokenize_and_chunk(
        docs, Encoder(resolve_tokenizer_file(PACKING_TOKENIZER)), 256
    )
    sequences = assemble_sequences(assign_chunks_to_sequences(chunks_df, 256)).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(30)
    )
    for row in sequences:
        chunks = [
            reference_token_ids(reference_tokenizer, rows[doc_id][1]).tobytes()
            for doc_id in row.doc_ids
        ]
        assert row.ids == b"".join(chunks)
        assert all(
            row.ids.startswith(chunk, 4 * offset)
            for chunk, offset in zip(chunks, row.offsets)
        )


def test_merges_partially_filled_sequences_across_groups(spark):
    rng = Random(3)
    sizes = [rng.randint(1, 200) for _ in range(4000)]
    lengths = get_packed_lengths(
        assign_chunks_to_sequences(
            create_df(spark, "length long", zip(sizes)), group_size=200
        )
    )
    assert sum(lengths) == sum(sizes) and max(lengths) <= 2048
    assert len(lengths) == bin_count_lower_bound(sizes, 2048)


def test_chunk_content_is_pruned_before_packing(spark):
    chunks_df = spark.range(1, 9).selectExpr(
        "id AS length", "repeat('x', id) AS content"
    )
    plan_nodes = get_query_plan(assign_chunks_to_sequences(chunks_df)).split("\n\n")
    (search_node,) = (node for node in plan_nodes if ") FlatMapGroupsInArrow" in node)
    (projection_node,) = (node for node in plan_nodes if " AS piece#" in node)
    assert "content" not in search_node + projection_node
