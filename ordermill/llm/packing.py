"""Pack tokenized documents into as few fixed-length training sequences as a bounded search allows.

Only documents longer than a sequence are split into multiple chunks. Full-length chunks are already
complete sequences and need no shuffle. All other chunks are hash-partitioned into groups of bounded
size, so each group follows the corpus's length distribution, and each group is packed by bin
completion. The least-filled sequences of all groups are then repartitioned and repacked until they
fit in one group.

A null or empty text yields one chunk containing only the end id. Document ids do not affect
packing, so they may be null or duplicated: every row is packed, and duplicates are spread across
the groups. Empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import bin_completion
from ordermill.llm.batches import (
    Texts,
    binary_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
)
from ordermill.llm.columns import unused_column_name
from ordermill.llm.encoder import SLICE_BYTES, Encoder
from ordermill.operators.reshape import union_all
from ordermill.scratch import materialize
from ordermill.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Reads only ``doc_id`` and ``text``. Each chunk has a zero-based index ``piece``, its ``start`` in
    the document, its ``length`` and its ``ids`` (little-endian 32-bit integers, as binary).
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts(batch["text"]).slices(SLICE_BYTES):
                tokens, offsets = encoder_bc.value.encode(texts)
                first_chunks = lengths_to_offsets(-(-np.diff(offsets) // capacity))
                doc_indices = offsets_to_segment_ids(first_chunks)
                chunk_indices = np.arange(len(doc_indices)) - first_chunks[doc_indices]
                chunk_bounds = np.append(
                    offsets[doc_indices] + chunk_indices * capacity, len(tokens)
                )
                columns = {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_bounds),
                    "ids": binary_view(tokens, chunk_bounds).cast(pa.binary()),
                }
                release_memory()
                yield pa.record_batch(columns)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _repack_groups(
    chunks: DataFrame, num_groups: int, capacity: int, steps_per_chunk: int
) -> DataFrame:
    """Hash-partition whole sequences into groups, and repack each group if that saves a sequence.

    Returns each chunk (``piece``) with its placement, reusing the group's sequence ids. ``loose``
    flags chunks in underfilled sequences: the least-filled one, then the next ones up to a quarter
    of the group's chunks.
    """

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("length", *_PLACEMENT_COLUMNS)]
        )
        lengths = rows["length"].to_numpy()
        offsets = rows["offset"].to_numpy()
        sequence_ids, bin_indices = np.unique(
            rows["sequence_id"].to_numpy(), return_inverse=True
        )
        max_steps = max(len(rows), 4096) * steps_per_chunk
        bins = bin_completion.pack(lengths.tolist(), capacity, max_steps)
        if len(bins) < len(sequence_ids):
            sizes = np.fromiter(chain(*bins), np.int64)
            bin_offsets = lengths_to_offsets(list(map(len, bins)))
            starts = lengths_to_offsets(sizes)
            size_order = np.argsort(sizes, stable=True)
            bin_indices = offsets_to_segment_ids(bin_offsets)[size_order]
            offsets = starts[size_order] - starts[bin_offsets[bin_indices]]

        bin_loads = np.bincount(bin_indices, lengths)
        load_order = np.argsort(bin_loads, stable=True)
        least_filled = load_order[
            lengths_to_offsets(np.bincount(bin_indices)[load_order])[:-1]
            <= len(rows) // 4
        ]
        needs_repack = np.isin(
            bin_indices, least_filled[bin_loads[least_filled] < capacity]
        )
        placements = {"sequence_id": sequence_ids[bin_indices], "offset": offsets}
        return pa.table({**placements, "piece": rows["piece"], "loose": needs_repack})

    group_key = F.pmod(
        F.xxhash64("sequence_id", F.lit(num_groups)), F.lit(num_groups)
    ).alias("group")
    keyed_df = chunks.select(
        group_key, "length", *_PLACEMENT_COLUMNS, F.struct("*").alias("piece")
    )
    # The rows are small but the search is expensive, so fix the partition count to stop AQE coalescing.
    num_partitions = min(4 * num_groups, get_shuffle_partitions(chunks.sparkSession))
    schema = (
        keyed_df.drop("group", "length")
        .withColumn("loose", F.lit(None).cast("boolean"))
        .schema
    )
    return (
        keyed_df.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 16_384,
    steps_per_chunk: int = 1,
) -> DataFrame:
    """Add or overwrite each chunk's ``sequence_id`` and its ``offset`` within that sequence.

    A task holds only the lengths of a group of about ``group_size`` chunks, not their tokens. Its
    search stops when the packing is proven optimal, or after ``steps_per_chunk`` bin completions
    per chunk. Later passes merge the groups' least-filled sequences and never add a sequence.
    Chunks are assigned ids and materialized first, so task retries are deterministic.
    """
    initial_placement = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    indexed_df = materialize(chunks.withColumns(initial_placement), "pieces")
    is_short = F.col("length") < capacity
    pending_df = indexed_df.filter(is_short).select(
        F.col("sequence_id").alias("number"), "length", *_PLACEMENT_COLUMNS
    )
    finalized_dfs = []
    num_groups = math.ceil(pending_df.count() / group_size)
    while num_groups > 1:
        packed_df = materialize(
            _repack_groups(pending_df, num_groups, capacity, steps_per_chunk), "packed"
        )
        finalized_dfs.append(packed_df.filter("NOT loose"))
        pending_df = packed_df.filter("loose").select(
            "piece.number", "piece.length", *_PLACEMENT_COLUMNS
        )
        num_groups = min(
            math.ceil(pending_df.count() / group_size), math.ceil(num_groups / 2)
        )
    packed_df = union_all(
        [*finalized_dfs, _repack_groups(pending_df, 1, capacity, steps_per_chunk)]
    )

    placement_col = unused_column_name(indexed_df, "place")
    placements_df = packed_df.select(
        "piece.number", F.struct(*_PLACEMENT_COLUMNS)
    ).toDF("sequence_id", placement_col)
    assigned_df = indexed_df.filter(is_short).join(
        placements_df.hint("merge"), "sequence_id"
    )
    assigned_df = assigned_df.withColumns(
        {name: F.col(placement_col)[name] for name in _PLACEMENT_COLUMNS}
    ).drop(placement_col)
    return indexed_df.filter(~is_short).unionByName(assigned_df)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and list its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
