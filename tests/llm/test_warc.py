"""Test WARC round trips, byte-identical output across runs, and failure handling."""

from __future__ import annotations

import gzip
import hashlib
import re
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ordermill.llm import queries, shards
from ordermill.llm.warc import WarcWriter, read_warc
from tests.llm.samples import SCHEMAS, prose, with_conflicting_columns, write_corpus
from tests.support import collect_multiset, create_df, stopped_at

# Synthetic pages, each with its expected record type and referenced page ID.
EDGE_CASE_PAGES = [
    (7, "http://a.test/", "same", "revisit", 3),
    (3, "http://b.test/ü x%20\r\nWARC-Type: forged", "same", "response", None),
    (5, None, None, "revisit", 4),
    (4, "", "", "response", None),
    (8, "http://c.test/", "\r\n\r\nWARC/1.1\r\n€", "response", None),
    (8, "http://c.test/", "\r\n\r\nWARC/1.1\r\n€", "revisit", 8),
    (None, "http://d.test/", "x" * 3_000_000, "response", None),
    (0, "http://e.test/", "zero", "response", None),
    (1, "http://e.test/", "zero", "revisit", 0),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (n, f"http://{n}.test/", prose(n if n % 3 else "hot", 80)) for n in range(600)
    ]
    return create_df(spark, SCHEMAS["pages"], rows)


def archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_report_handles_edge_case_pages(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=[page[:3] for page in EDGE_CASE_PAGES])
    expected = Counter()
    for page_id, _, html, *record_fields in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *record_fields] += 1
    assert (
        collect_multiset(
            queries.archived_pages(spark, corpus_dir, f"{tmp_path}/the 100% crawl")
        )
        == expected
    )
    assert collect_multiset(
        read_warc(spark, f"{tmp_path}/the 100% crawl").select("url", "payload")
    ) == Counter(
        (url, html.encode() if record_type == "response" else None)
        for _, url, html, record_type, _ in EDGE_CASE_PAGES
    )


def test_files_are_sorted_rolled_deterministic_and_listed_in_manifest(
    spark, pages, tmp_path
):
    writer = WarcWriter(file_bytes=30_000, shards=4)
    writer.write(pages, f"{tmp_path}/one")
    writer.write(
        with_conflicting_columns(pages.repartition(5), "payload", "shard"),
        f"{tmp_path}/two",
    )
    files = archives(tmp_path / "one")
    assert files == archives(tmp_path / "two")

    assert len({name[:5] for name in files}) == 4 < len(files)
    assert max(map(len, files.values())) < 31_000
    manifest_df = shards.read_manifest(spark, f"{tmp_path}/one").select(
        "file", "bytes", "sha256"
    )
    assert collect_multiset(manifest_df) == {
        (name, len(data), hashlib.sha256(data).hexdigest()): 1
        for name, data in files.items()
    }

    content = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\nPage-ID: (\d+)", content) == [str(n) for n in range(600)]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", content)
    assert len(set(record_ids)) == 600
    assert Counter(re.findall(r"WARC-Refers-To: (\S+)", content)) == {
        record_ids[0]: 199
    }


def test_small_payloads_skip_deduplication_and_corruption_is_detected(
    spark, pages, tmp_path
):
    archive_dir = tmp_path / "archives"
    WarcWriter(min_revisit_bytes=10_000, shards=1).write(pages, str(archive_dir))
    assert collect_multiset(
        read_warc(spark, str(archive_dir)).select("record_type")
    ) == {("response",): 600}
    (path,) = archive_dir.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes())[:-6] + b"XX\r\n\r\n")
    )
    with pytest.raises(PythonException, match="digests"):
        read_warc(spark, str(archive_dir)).count()


def test_write_is_atomic_and_never_overwrites_existing_target(pages, tmp_path):
    with stopped_at("archives$"):
        WarcWriter().write(pages, f"{tmp_path}/archives")
    assert not (tmp_path / "archives").exists()
    with pytest.raises(FileExistsError):
        WarcWriter().write(pages, str(tmp_path))


def test_failed_attempt_leaves_no_output_and_retries_are_idempotent(tmp_path):
    for name in ("attempts", "output"):
        (tmp_path / name).mkdir()
    output = shards.Output(tmp_path.as_uri())
    with pytest.raises(ConnectionError), output.create("a") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not any((tmp_path / "output").iterdir())
    for _ in ("second attempt", "late twin"):
        with output.create("a") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in (tmp_path / "output").iterdir()] == [b"whole"]


def test_shards_are_balanced_by_size_rather_than_row_count(spark):
    df = spark.range(20_000).withColumn("size", F.expr("if(id < 2000, 900, 10)"))
    shard_sizes = (
        shards.sort_into_shards(df, ["id"], df, 8)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert (
        len(shard_sizes) == 8
        and max(size for _, size in shard_sizes) < 1.4 * 1_980_000 / 8
    )
