"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

A fingerprint is the bitwise majority vote of the XXH64 hashes of a text's word shingles, after
ASCII lowercasing. Text shorter than the shingle size is treated as one shingle. Null or empty text
has fingerprint zero, which is matched like any other. Fingerprints within a small Hamming distance
are linked, and each connected component forms a near-duplicate group.

Text is read once and never shuffled. Fingerprints are deduplicated before key generation, skewed
keys are split into tiles, and each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermill.llm import golay
from ordermill.llm.batches import (
    Texts,
    iter_segment_batches,
    lengths_to_offsets,
    apply_text_udf,
    ranges,
)
from ordermill.llm.columns import unused_column_name
from ordermill.operators.graph import find_component_representatives
from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.operators.ranking import top_per_group
from ordermill.scratch import materialize
from ordermill.session import get_shuffle_partitions

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_PAIRS_PER_BATCH = 2**18

# Sample one in N fingerprints to detect skewed keys. This only affects how work is distributed.
_PROBE_SAMPLING_FACTOR = 32


def _generate_key_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _explode_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.mapInArrow(_generate_key_batches, "key long, fingerprint long")


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Align sorted batches to cell boundaries, yielding keys, fingerprints and cell end offsets."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        ends = np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        if len(ends):
            yield buffer[0, : ends[-1]], buffer[2, : ends[-1]], ends
            buffer = buffer[:, ends[-1] :]
    yield buffer[0], buffer[2], np.array([buffer.shape[1]])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing all paths to each set's smallest element."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints are within Hamming distance ``max_distance`` (at most 4).

    Blocking keys with more than ``tile_size`` fingerprints are split across multiple tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= golay.MAX_DISTANCE:
            raise ValueError(
                f"The keys cover distances from 0 to {golay.MAX_DISTANCE} bits"
            )

    def _fingerprints(self, texts: Texts) -> dict[str, np.ndarray]:
        words = Texts(pc.ascii_lower(texts.strings)).words()
        n_words = np.diff(words.text_offsets)
        width = np.clip(n_words, 1, self.shingle_words)
        n_shingles = n_words - width + 1
        first_words = ranges(words.text_offsets[:-1], n_shingles)
        starts = words.byte_offsets[first_words] + 1
        ends = words.byte_offsets[first_words + np.repeat(width, n_shingles)]

        data = words.data.tobytes()
        hashes = (
            xxh64_intdigest(data[a:b], _SEED) for a, b in zip(starts.data, ends.data)
        )
        hash_bytes = (
            np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )

        bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
        histograms = (
            np.bincount(bin_offsets + values, minlength=256 * len(texts))
            for values in hash_bytes.T
        )
        votes = np.hstack(
            [counts.reshape(-1, 256) @ _BITS_OF_BYTE for counts in histograms]
        )
        bits = np.packbits(2 * votes > n_shingles[:, None], bitorder="little")
        return {"fingerprint": bits.view("<i8")}

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the SimHash fingerprint of ``text`` as a signed 64-bit integer."""
        return apply_text_udf(text, self._fingerprints, "fingerprint long")[
            "fingerprint"
        ]

    def _cells(self, fingerprints: DataFrame) -> DataFrame:
        """Partition fingerprints by blocking key, with one cell per tile pair for skewed keys."""
        num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
        sample = fingerprints.filter(
            F.pmod(F.hash("fingerprint"), F.lit(_PROBE_SAMPLING_FACTOR)) == 0
        )
        estimated_tiles = F.ceil(
            (F.count("*") - 1) * _PROBE_SAMPLING_FACTOR / self.tile_size
        ).alias("tiles")
        skewed_keys = broadcast_if_small(
            _explode_blocking_keys(sample)
            .groupBy("key")
            .agg(estimated_tiles)
            .filter("tiles > 1")
        )

        num_tiles = F.coalesce("tiles", F.lit(1))
        keyed = _explode_blocking_keys(
            fingerprints.repartition(num_partitions, "fingerprint")
        ).join(skewed_keys, "key", "left")
        replicated = keyed.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles)
        cell_id = F.least(tile_id, "other") * num_tiles + F.greatest(tile_id, "other")
        cells = replicated.select("key", cell_id.alias("cell"), "fingerprint")
        return cells.repartition(num_partitions, "key", "cell").sortWithinPartitions(
            "key", "cell"
        )

    def _spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify the candidate pairs in each cell and yield spanning forest edges.

        A pair can share many blocking keys but is only counted under one of them.
        """
        for keys, fingerprints, ends in _rebatch_by_cell(batches):
            indices = np.arange(len(fingerprints))
            roots = indices.copy()
            n_pairs = np.repeat(ends, np.diff(ends, prepend=0)) - indices - 1
            for start, end in iter_segment_batches(
                lengths_to_offsets(n_pairs), _PAIRS_PER_BATCH
            ):
                left = np.repeat(indices[start:end], n_pairs[start:end])
                right = ranges(indices[start:end] + 1, n_pairs[start:end])
                diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                is_match = np.bitwise_count(diff_bits) <= self.max_distance
                left, right = left[is_match], right[is_match]
                is_canonical_key = (
                    golay.find_shared_blocking_keys(
                        fingerprints[left], fingerprints[right]
                    )
                    == keys[left]
                )
                _union_sets(roots, left[is_canonical_key], right[is_canonical_key])
            non_root = roots != indices
            yield pa.record_batch(
                [fingerprints[non_root], fingerprints[roots[non_root]]],
                ["first", "second"],
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges spanning the near-duplicate groups of distinct ``fingerprint`` values."""
        return self._cells(fingerprints).mapInArrow(
            self._spanning_links, "first long, second long"
        )

    def _labelled(self, docs: DataFrame) -> DataFrame:
        """Label each row with its fingerprint and connected component.

        ``leader`` is the component's representative fingerprint; ``component_id`` its minimum id.
        """
        fingerprints = docs.select(
            "doc_id", self.fingerprint("text").alias("fingerprint")
        )
        fingerprints = materialize(fingerprints, "fingerprints")
        distinct = materialize(
            fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
        )
        representatives = find_component_representatives(self.links(distinct)).toDF(
            "fingerprint", "leader"
        )
        members = lookup(
            fingerprints, broadcast_if_small(representatives), ["fingerprint"]
        )
        members = members.withColumn("leader", F.coalesce("leader", "fingerprint"))

        groups = members.groupBy("leader").agg(
            F.min("doc_id"), F.count("*").alias("size")
        )
        duplicate_groups = broadcast_if_small(
            groups.filter("size > 1").drop("size").toDF("leader", "lowest")
        )
        labelled = lookup(members, duplicate_groups, ["leader"])
        return labelled.withColumn("component_id", F.coalesce("lowest", "doc_id")).drop(
            "lowest"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (minimum id in group).

        Rows are matched on text only, so a duplicate id may appear in several groups. The minimum
        ignores nulls, so ``component_id`` is null only if every id in the group is null.
        """
        return self._labelled(docs).select("doc_id", "fingerprint", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per near-duplicate group, preserving all columns.

        The row with the minimum id is kept, with ties broken by ascending text.
        """
        is_min_id = F.equal_null("doc_id", "component_id")
        labelled = materialize(self._labelled(docs), "near-duplicates")
        id_stats = labelled.groupBy("doc_id").agg(
            F.count("*").alias("copies"), F.bool_or(is_min_id).alias("leads")
        )
        duplicate_ids = materialize(
            id_stats.filter("copies > 1 OR NOT leads"), "unsettled"
        )
        retained_docs = _filter_by_ids(docs, duplicate_ids, "left_anti")
        ambiguous_ids = duplicate_ids.filter("leads")
        if ambiguous_ids.isEmpty():
            return retained_docs

        # A non-unique id does not identify which row to keep, so re-read the text of those rows.
        left_key, right_key, group_col, rank_col = (
            unused_column_name(docs, n) for n in ("key", "other", "group", "rank")
        )
        candidates = _filter_by_ids(docs, ambiguous_ids, "left_semi")
        candidates = candidates.withColumn(
            left_key, F.struct("doc_id", self.fingerprint("text").alias("bits"))
        )
        representatives = labelled.filter(is_min_id).select(
            F.struct("doc_id", F.col("fingerprint").alias("bits")).alias(right_key),
            F.col("leader").alias(group_col),
        )
        matched = candidates.join(
            representatives.distinct(), F.equal_null(left_key, right_key)
        )
        resolved_docs = top_per_group(matched, [group_col], ["text"], 1, rank_col)
        return retained_docs.union(
            resolved_docs.drop(left_key, right_key, group_col, rank_col)
        )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = unused_column_name(docs, "listed")
    lookup_ids = broadcast_if_small(ids.select(F.col("doc_id").alias(join_key)))
    return docs.join(lookup_ids, F.equal_null("doc_id", join_key), how)
