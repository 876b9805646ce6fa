"""Test the pipeline end to end on a corpus with injected defects, and all queries on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.concurrency import run_concurrently
from ordermill.llm import queries
from ordermill.llm.__main__ import main
from ordermill.llm.corpus import Corpus
from ordermill.scratch import materialize
from tests.llm.samples import (
    SCHEMAS,
    junk,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_multiset, collect_rows, collect_column

QUERIES = [
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.archived_pages,
    queries.quality_scores,
    queries.secret_findings,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.stored_tokens,
    queries.predicted_languages,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    base_rows = [(n, (prose if n % 4 else junk)(n, 900)) for n in range(100, 300)]
    benchmark_text = prose("item", 15)
    injected_rows = [
        (300, prose(101, 900)),
        (301, f"{prose(102, 900)} postscript"),
        (302, f"{prose(302, 80)} {benchmark_text}"),
        # This password is fake.
        (303, f"{prose(303, 80)} password: hunter2hunter2"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*base_rows, *injected_rows, *make_edge_case_documents()],
        labels=[(n, int(n % 4 > 0)) for n in range(100, 260)],
        benchmark=[(1, benchmark_text)],
    )
    docs = Corpus(spark, corpus_dir)["documents"].withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = [
        with_conflicting_columns(
            docs, "kept", "fingerprint", "found", "spans", "length"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    (
        input_df,
        filtered_df,
        deduplicated_df,
        decontaminated_df,
        redacted_df,
        packed_df,
    ) = results

    def get_removed_ids(before_df, after_df):
        assert not collect_multiset(after_df) - collect_multiset(before_df)
        return sorted(
            row[0] or 0
            for row in (
                collect_multiset(before_df) - collect_multiset(after_df)
            ).elements()
        )

    assert all(df.dtypes == input_df.dtypes for df in results[:-1])
    assert get_removed_ids(input_df, filtered_df) == [
        0,
        *range(10),
        50,
        *range(100, 300, 4),
    ]
    assert get_removed_ids(filtered_df, deduplicated_df) == [50, 300, 301]
    assert get_removed_ids(deduplicated_df, decontaminated_df) == [302]
    redacted_text = f"{prose(303, 80)} password: [SECRET]"
    assert [
        row[:4]
        for row in collect_multiset(redacted_df) - collect_multiset(decontaminated_df)
    ] == [(303, redacted_text, None, len(redacted_text))]
    assert collect_multiset(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_multiset(decontaminated_df.select("doc_id"))
    assert max(collect_column(packed_df, "piece")) > 10
    assert packed_df.filter("length(ids) <> 4 * length").isEmpty()


@pytest.mark.parametrize("row_count", [0, 1], ids=["no rows", "only nulls"])
def test_all_queries_handle_empty_and_all_null_tables(spark, tmp_path, row_count):
    corpus_dir = write_corpus(
        tmp_path, **dict.fromkeys(SCHEMAS, [(None, None)] * row_count)
    )
    jobs = dict(enumerate(QUERIES))
    results = run_concurrently(
        spark, lambda _, query: collect_rows(query(spark, corpus_dir)), jobs
    )
    assert [len(rows) for rows in results.values()] == [row_count] * 10 + [0]


def test_cli_writes_archives_and_report(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=[(1, "http://a.test/", "<p>Hello</p>")])
    main(
        [
            "archived_pages",
            "--data",
            corpus_dir,
            "--output",
            f"{corpus_dir}/a",
            "--target",
            f"{corpus_dir}/b",
        ]
    )
    assert collect_column(spark.read.parquet(f"{corpus_dir}/a"), "payload_bytes") == [
        12
    ]
    assert (tmp_path / "b" / "00000-00000.warc.gz").exists()
