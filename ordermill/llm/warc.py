"""Read and write web pages as sharded WARC 1.1 archives.

Records are sorted by ``page_id``, nulls first, and each is a separate gzip member. Headers, record
ids and digests are derived only from the input, so the output is byte-for-byte reproducible.
Payloads are deduplicated: the first occurrence is a ``response`` record, and later ones are
``revisit`` records that reference it and omit the payload.

Every row produces a record. Null html is written as an empty payload, and null ids and URLs
round-trip as null. Rows with the same id are ordered by a content digest, and only one of a set of
exact duplicates is a response. Other columns are ignored, and an empty table produces an archive
with no files.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from gzip import GzipFile
from itertools import chain, count, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm import shards
from ordermill.llm.columns import digest, null_to_empty
from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FALLBACK_URL = "about:blank"
_HEADER_BYTES = 512
_BATCH_BYTES = 2**22

_MANIFEST_SCHEMA = "shard int, file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)


def _sha1(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(row_hash: str, duplicate_index: int = 0) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{row_hash}/{duplicate_index}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=punctuation) if url else _FALLBACK_URL


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name: value.strip() for name, _, value in lines}


@dataclass(frozen=True)
class WarcWriter:
    """WARC writer that rolls over to a new file after ``file_bytes`` compressed bytes.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. ``date`` is the capture time
    of every record, since wall-clock time would make the output nondeterministic. By default,
    ``shards`` is derived from the data size.
    """

    file_bytes: int = 2**30
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    shards: int | None = None
    compression_level: int = 4

    def _record(self, row: dict, duplicate_index: int) -> bytes:
        """Serialize a row as a gzipped WARC record. ``duplicate_index`` distinguishes identical rows."""
        original = row["first"]
        is_revisit = original is not None and (
            duplicate_index > 0 or original["identity"] != row["identity"]
        )
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": row["length"],
        }
        block = _encode_headers("HTTP/1.1 200 OK", http_fields) + (
            b"" if is_revisit else row["payload"]
        )
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(row["identity"], duplicate_index),
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_uri(row["url"]),
            "WARC-Payload-Digest": f"sha1:{b32encode(row['sha1']).decode()}",
            "WARC-Block-Digest": f"sha1:{_sha1(block)}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
            "Page-ID": row["page_id"],
            "Page-URL": row["url"] and quote(row["url"], safe=":/?#&="),
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original["identity"]),
                "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original["page_id"],
            }
        record = _encode_headers("WARC/1.1", fields) + block + b"\r\n\r\n"
        return zlib.compress(record, self.compression_level, wbits=16 + zlib.MAX_WBITS)

    def _files(
        self, batches: Iterator[pa.RecordBatch], output: shards.Output
    ) -> Iterator[dict]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (
            (row["shard"], self._record(row, duplicate_index))
            for _, identical_rows in groupby(rows, itemgetter("identity"))
            for duplicate_index, row in enumerate(identical_rows)
        )
        for part, (shard, first_record) in zip(count(), records):
            filename = f"{shard:05d}-{part:05d}.warc.gz"
            checksum = hashlib.sha256()
            record_count = 0
            with output.create(filename) as stream:
                for _, record in chain([(shard, first_record)], records):
                    stream.write(record)
                    checksum.update(record)
                    record_count, bytes_written = record_count + 1, stream.tell()
                    if bytes_written >= self.file_bytes:
                        break
            entry = {
                "shard": shard,
                "file": filename,
                "records": record_count,
                "bytes": bytes_written,
            }
            yield {**entry, "sha256": checksum.hexdigest()}

    def write(self, pages: DataFrame, output_dir: str) -> None:
        """Archive rows of ``page_id``, ``url`` and ``html`` in the new directory ``output_dir``.

        Duplicates are detected from digests first, so each distinct payload is shuffled only once.
        """
        payload = null_to_empty("html").cast("binary")
        records = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.length(payload).alias("length"),
            digest(payload).alias("content"),
        )
        row_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
        records = records.withColumn("identity", row_hash)
        metadata = materialize(records.drop("payload"), "page-digests")

        original = F.min(F.struct("page_id", "identity", "url")).alias("first")
        payload_groups = metadata.where(
            F.col("length") >= self.min_revisit_bytes
        ).groupBy("content")
        duplicates = payload_groups.agg(original, F.count("*").alias("copies")).where(
            "copies > 1"
        )
        duplicates = broadcast_if_small(duplicates.drop("copies"))

        keep_payload = F.isnull("first") | (
            F.col("first.identity") == F.col("identity")
        )
        size = (
            F.when(keep_payload, F.col("length")).otherwise(0).cast("long")
            + _HEADER_BYTES
        )
        sizes = lookup(metadata, duplicates, ["content"]).withColumn("size", size)
        output_records = lookup(records, duplicates, ["content"]).withColumns(
            {
                "sha1": F.unhex(F.sha1("payload")),
                "payload": F.when(keep_payload, F.col("payload")),
            }
        )
        sort_keys = ["page_id", "identity"]
        sorted_records = shards.sort_into_shards(
            output_records.drop("content"), sort_keys, sizes, self.shards
        )
        shards.write_shards(sorted_records, output_dir, self._files, _MANIFEST_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse records from an uncompressed WARC stream, verifying the digests of each."""
    while header := stream.readline():
        while not header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            header += line
        fields = _parse_headers(header)
        block = stream.read(int(fields["Content-Length"]))
        http_header, _, payload = block.partition(b"\r\n\r\n")
        is_response = fields["WARC-Type"] == "response"
        expected_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if (
            stream.read(4) != b"\r\n\r\n"
            or fields["WARC-Block-Digest"] != f"sha1:{_sha1(block)}"
            or (is_response and expected_digest != _sha1(payload))
        ):
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not match its digests"
            )
        page_id, url, refers_to = map(
            fields.get, ("Page-ID", "Page-URL", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": url and unquote(url),
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(_parse_headers(http_header)["Content-Length"]),
            "payload_digest": expected_digest,
            "payload": payload if is_response else None,
        }


def _read_manifest_entry(entry: dict) -> Iterator[dict]:
    record_count = 0
    with shards.open_file(entry["path"]) as file, GzipFile(
        fileobj=file, mode="rb"
    ) as stream:
        for record_count, record in enumerate(_parse_records(stream), 1):
            yield {**record, "file": entry["file"]}
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['path']} has {record_count} of its {entry['records']} records"
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files listed in a directory's manifest, one row per record. Corrupt files fail the read.

    For revisit records, ``payload`` is null, while ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) describe the payload of the referenced page.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_manifest_entry, entries)):
            buffer.append(record)
            buffered_bytes += _HEADER_BYTES + record["payload_bytes"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return shards.repartition_by_shard(
        shards.read_manifest(spark, input_dir)
    ).mapInArrow(read_partition, _RECORD_SCHEMA)
