"""Store a corpus as a single stream of token ids, in compressed files that support random access.

Documents are sorted by ``doc_id``, nulls first, with the text hash as a tiebreaker. Every row is
written, and a null or empty text is encoded as just the end-of-document token. Other columns are
ignored, and an empty table produces a directory with no token files.

Documents never span files. Each file starts with the magic bytes ``TOKENDAC``, followed by 64-bit
little-endian integers: the document and level counts, each level's chunk width, each level's chunk
count, the number of leading documents with a null id, the document ids, and the document offsets.
The encoded levels from :mod:`~ordermill.llm.addressable_codes` come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import addressable_codes, shards
from ordermill.llm.batches import (
    Texts,
    binary_view,
    iter_segment_batches,
    factorize,
    lengths_to_offsets,
)
from ordermill.llm.columns import null_to_empty
from ordermill.llm.encoder import SLICE_BYTES, Encoder
from ordermill.scratch import materialize

_MAGIC = b"TOKENDAC"
_MANIFEST_SCHEMA = "shard int, file string, documents long, tokens long, bytes long"
_TOKENS_PER_BATCH = 2**18
_LOOKUP_BLOCK = 2**22


class TokenFile:
    """Reader that exposes a file's ``doc_ids``, ``offsets`` and ``tokens`` without decoding it all."""

    def __init__(self, path: str):
        with shards.open_file(path) as file:
            content = memoryview(file.read_buffer()).cast("B")
        if content[:8] != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        int64_view = np.frombuffer(content, "<i8", offset=8)
        num_docs, num_levels = int64_view[:2]
        section_ends = np.cumsum([2, num_levels, num_levels, 1, num_docs, num_docs + 1])
        _, widths, counts, null_id_count, ids, self.offsets, _ = np.split(
            int64_view, section_ends
        )
        self.doc_ids = pa.array(ids, mask=np.arange(num_docs) < null_id_count)
        encoded_levels = content[8 + 8 * section_ends[-1] :]
        self.tokens = addressable_codes.AddressableCodes(
            encoded_levels, widths.tolist(), counts.tolist()
        )


class _EncodedBatch(NamedTuple):
    """Consecutive encoded documents from one shard."""

    shard: int
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def _write_file(
    encoded_batches: list[_EncodedBatch], part: int, output: shards.Output
) -> dict:
    doc_ids = pa.concat_arrays([batch.doc_ids for batch in encoded_batches])
    offsets = lengths_to_offsets(
        np.concatenate([batch.lengths for batch in encoded_batches])
    )
    tokens = np.concatenate([batch.tokens for batch in encoded_batches])
    widths = addressable_codes.find_optimal_widths(tokens)
    counts, levels = addressable_codes.encode(tokens, widths)
    header = [len(doc_ids), len(widths), *widths, *counts, doc_ids.null_count]
    index = np.concatenate([header, doc_ids.fill_null(0), offsets], dtype="<i8")

    entry = {
        "shard": encoded_batches[0].shard,
        "file": f"{encoded_batches[0].shard:05d}-{part:05d}.tokens",
    }
    with output.create(entry["file"]) as stream:
        bytes_written = sum(map(stream.write, (_MAGIC, index.tobytes(), levels)))
    return {
        **entry,
        "documents": len(doc_ids),
        "tokens": len(tokens),
        "bytes": bytes_written,
    }


def _encode_into_file_groups(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, tokens_per_file: int
) -> Iterator[list[_EncodedBatch]]:
    """Encode a shard into per-file groups, each ending with the document that reaches ``tokens_per_file``."""
    file_batches = []
    remaining_tokens = tokens_per_file
    for batch in batches:
        for row_slice, texts in Texts(batch["text"]).slices(SLICE_BYTES):
            shard = batch["shard"][0].as_py()
            doc_ids = batch["doc_id"][row_slice]
            tokens, offsets = encoder.encode(texts)
            start = 0
            while start < len(texts):
                end = min(
                    np.searchsorted(offsets, offsets[start] + remaining_tokens),
                    len(texts),
                )
                chunk_tokens = tokens[offsets[start] : offsets[end]]
                copied_ids = pa.concat_arrays([doc_ids[start:end]])
                file_batches.append(
                    _EncodedBatch(
                        shard,
                        copied_ids,
                        np.diff(offsets[start : end + 1]),
                        chunk_tokens,
                    )
                )
                start = end
                remaining_tokens = remaining_tokens - len(chunk_tokens)
                if remaining_tokens <= 0:
                    yield file_batches
                    file_batches = []
                    remaining_tokens = tokens_per_file
    if file_batches:
        yield file_batches


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    encoder: Encoder,
    tokens_per_file: int = 2**22,
    shard_count: int | None = None,
) -> None:
    """Tokenize rows of ``doc_id`` and ``text`` and write them to the new directory ``output_dir``.

    Each task buffers one file at a time, so ``tokens_per_file`` bounds its memory usage.
    """
    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), text).withColumn(
        "tie", F.xxhash64("text")
    )
    sizes = keyed_docs.select(
        "doc_id", "tie", (F.octet_length("text").cast("long") + 16).alias("size")
    )
    sizes = materialize(sizes, "text-sizes")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def write_shard(
        batches: Iterator[pa.RecordBatch], output: shards.Output
    ) -> Iterator[dict]:
        for part, group in enumerate(
            _encode_into_file_groups(batches, broadcast_encoder.value, tokens_per_file)
        ):
            yield _write_file(group, part, output)

    sorted_docs = shards.sort_into_shards(
        keyed_docs, ["doc_id", "tie"], sizes, shard_count
    )
    shards.write_shards(sorted_docs, output_dir, write_shard, _MANIFEST_SCHEMA)


def read_token_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest and add each file's global token offset as ``start``.

    The unpartitioned window processes only one total per shard.
    """
    files = shards.read_manifest(spark, input_dir)
    shard_totals = files.groupBy("shard").agg(F.sum("tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    shard_window = Window.partitionBy("shard").orderBy("file")
    offset_in_shard = F.sum("tokens").over(shard_window) - F.col("tokens")
    joined = files.join(
        shard_totals.select("shard", shard_offset.alias("start")), "shard"
    )
    return joined.withColumn("start", F.col("start") + offset_in_shard)


def _read_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = TokenFile(entry["path"])
        for start, end in iter_segment_batches(file.offsets, _TOKENS_PER_BATCH):
            offsets = file.offsets[start : end + 1]
            token_ids = binary_view(
                file.tokens.between(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            columns = {
                "doc_id": file.doc_ids[start:end],
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": token_ids.cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed 32-bit little-endian) per document."""
    files = shards.repartition_by_shard(read_token_manifest(spark, input_dir))
    return files.mapInArrow(
        _read_document_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _lookup_token_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_path, file = None, None
    for batch in batches:
        path_ids, paths = factorize(batch["path"])
        local_offsets = batch["place"].to_numpy()
        tokens = np.zeros(len(batch), np.int64)
        for path_id, path in enumerate(paths.to_pylist()):
            if path != current_path:
                current_path, file = path, TokenFile(path)
            tokens[path_ids == path_id] = file.tokens.take(
                local_offsets[path_ids == path_id]
            )
        yield pa.record_batch({"position": batch["position"], "token": tokens})


def lookup_tokens(positions: DataFrame, input_dir: str) -> DataFrame:
    """Look up the ``token`` at each ``position`` in the stream, dropping out-of-range positions."""
    start = F.col("start")
    position = F.col("position").cast("long")
    last = start + F.col("tokens") - 1
    blocks = F.explode(
        F.sequence(F.floor(start / _LOOKUP_BLOCK), F.floor(last / _LOOKUP_BLOCK))
    )
    files = read_token_manifest(positions.sparkSession, input_dir).withColumn(
        "block", blocks
    )
    binned_positions = positions.select(
        position, F.floor(position / _LOOKUP_BLOCK).alias("block")
    )
    matched = binned_positions.join(files, "block").filter(
        position.between(start, last)
    )
    locations = matched.select("path", "position", (position - start).alias("place"))
    return locations.sortWithinPartitions("position").mapInArrow(
        _lookup_token_batches, "position long, token long"
    )
