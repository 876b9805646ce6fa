"""Test that operators that number, group or write rows are deterministic after shuffle output loss."""

from __future__ import annotations

import pytest

from ordermill.llm.corpus import resolve_tokenizer_file
from ordermill.llm.encoder import Encoder
from ordermill.llm.packing import assign_chunks_to_sequences
from ordermill.llm.queries import STREAM_TOKENIZER
from ordermill.llm.shards import read_manifest
from ordermill.llm.simhash import SimHash
from ordermill.llm.token_files import write_tokens
from ordermill.llm.warc import WarcWriter
from tests.llm.samples import documents, make_edge_case_documents, prose
from tests.support import collect_multiset, losing_shuffle_output


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents of which about a third share one text and some are near-duplicates."""
    rows = [(n, prose(n if n % 3 else 0, 40 + n)) for n in range(100, 400)]
    rows += [(1000 + n, f"{text} postscript") for n, text in rows[-30:]]
    return documents(spark, [*rows, *make_edge_case_documents()])


def write_archives(docs, folder, shards):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://a.test/' AS url", "text AS html"
    )
    WarcWriter(file_bytes=4000, shards=shards).write(pages, folder)


def write_token_files(docs, folder, shards):
    write_tokens(
        docs, folder, Encoder(resolve_tokenizer_file(STREAM_TOKENIZER)), 4000, shards
    )


def near_duplicates(docs):
    return SimHash().components(docs)


def packed(docs):
    chunks_df = docs.selectExpr("doc_id", "pmod(xxhash64(text), 2048) + 1 AS length")
    return assign_chunks_to_sequences(chunks_df, group_size=8)


@pytest.mark.parametrize("write", [write_archives, write_token_files])
def test_files_are_byte_identical_after_shuffle_output_loss(
    spark, docs, tmp_path, write
):
    def write_and_read_files(name):
        write(docs, str(tmp_path / name), 3 * spark.sparkContext.defaultParallelism)
        return {file.name: file.read_bytes() for file in (tmp_path / name).glob("0*")}

    expected = write_and_read_files("undisturbed")
    with losing_shuffle_output(spark):
        assert write_and_read_files("recovered") == expected
    manifest_df = read_manifest(spark, str(tmp_path / "recovered")).select(
        "file", "bytes"
    )
    assert collect_multiset(manifest_df) == {
        (name, len(content)): 1 for name, content in expected.items()
    }


@pytest.mark.parametrize("operator", [near_duplicates, packed])
def test_rows_are_unchanged_after_shuffle_output_loss(spark, docs, operator):
    expected = collect_multiset(operator(docs))
    with losing_shuffle_output(spark):
        assert collect_multiset(operator(docs)) == expected
