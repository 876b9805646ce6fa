"""Test SimHash fingerprints, blocking keys and near-duplicate groups against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermill.llm import golay, queries
from ordermill.llm.simhash import SimHash
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_multiset, create_df, collect_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_nearby_codewords_are_exactly_those_within_hamming_distance_four():
    codewords = np.arange(4096) << 11 | golay._CHECK_BITS_TABLE
    assert np.bitwise_count(codewords[1:]).min() == 7
    segments = np.random.default_rng(0).integers(2**23, size=500)
    for segment, neighbors in zip(segments, golay.find_nearby_codewords(segments)):
        distances = np.bitwise_count(codewords ^ segment)
        assert neighbors[0] == distances.argmin()
        assert sorted(neighbors[neighbors >= 0]) == list(np.flatnonzero(distances <= 4))


def test_fingerprints_within_hamming_distance_four_share_blocking_key():
    bits = [1 << position for position in range(64)]
    error_masks = [
        sum(flipped_bits)
        for weight in range(5)
        for flipped_bits in combinations(bits, weight)
    ]
    for mask_batch in np.array_split(
        np.array(error_masks, np.uint64).view(np.int64), 100
    ):
        originals = np.random.default_rng(len(mask_batch)).integers(
            -(2**63), 2**63, len(mask_batch)
        )
        shared_keys = golay.find_shared_blocking_keys(originals, originals ^ mask_batch)
        assert (
            shared_keys
            == golay.find_shared_blocking_keys(originals ^ mask_batch, originals)
        ).all()
        for fingerprints in (originals, originals ^ mask_batch):
            keys, key_fingerprints = golay.keys(fingerprints)
            row_indices = np.cumsum(
                np.append(False, key_fingerprints[1:] != key_fingerprints[:-1])
            )
            assert np.array_equal(
                row_indices[keys == shared_keys[row_indices]],
                np.arange(len(fingerprints)),
            )


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 16), (2, 1024)])
def test_links_preserve_connected_components_with_fewer_edges(
    spark, distance, tile_size
):
    rng = Random(1)
    dense_cluster = {
        -(2**62) ^ sum(rng.getrandbits(1) << 5 * n for n in range(11))
        for _ in range(900)
    }
    chain = [rng.getrandbits(62)]
    for _ in range(300):
        chain.append(
            chain[-1] ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5)))
        )
    fingerprints = sorted({*dense_cluster, *chain})

    simhash = SimHash(max_distance=distance, tile_size=tile_size)
    edges = collect_rows(
        simhash.links(create_df(spark, "fingerprint long", zip(fingerprints)))
    )
    pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(set(edges)) < len(pairs)


def test_skewed_key_is_split_into_small_cells(spark):
    skewed_df = spark.range(2000).toDF("fingerprint")
    cell_counts_df = (
        SimHash(tile_size=200)._cells(skewed_df).groupBy("key", "cell").count()
    )
    assert cell_counts_df.agg({"count": "max"}).first()[0] < 700


def test_report_matches_brute_force(spark, tmp_path):
    original = prose("original", 900)
    rows = [
        *make_edge_case_documents(),
        *((100 + n, f"{original} copy {n}") for n in range(9)),
    ]
    rows += [(200, original.upper()), (201, prose("unrelated", 900))]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def get_min_doc_id(fingerprint):
        doc_ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    report = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert collect_multiset(report) == {row: expected.count(row) for row in expected}
    assert [
        group_id for doc_id, _, group_id in expected if doc_id in (108, 200, 201)
    ] == [100, 100, 201]


def test_deduplicate_keeps_exactly_one_row_per_group(spark):
    a, b, c, d, e = (prose(seed, 900) for seed in "abcde")
    rows = [
        (3, a),
        (1, f"{a} more"),
        (None, a),
        (5, b),
        (5, b),
        (5, f"{b} more"),
        (5, c),
        (5, a),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, d), (None, d), (9, e)]), "fingerprint"
    )
    deduplicated_df = SimHash().deduplicate(docs)
    expected = [(1, f"{a} more"), (5, b), (5, c), (None, d), (9, e)]
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df) == {
        (*row, *["extra"] * 4): 1 for row in expected
    }


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="0 to 4"):
        SimHash(max_distance=5)
