"""Test benchmark overlap against reference SQL, and decontamination against hand-computed cases."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.decontamination import Benchmark
from ordermill.llm.sql import BENCHMARK_OVERLAP
from tests.llm.samples import (
    SCHEMAS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    collect_multiset,
    create_df,
    get_query_plan,
    collect_rows,
    collect_column,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORDS),
    (9, TWELVE_WORDS.upper()),
    (9, TWELVE_WORDS),
    (2, "Ünder, the_sea"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]
TEXTS = [
    "Zero! One, TWO; three-four five six seven eight nine\nten. Rest",
    TWELVE_WORDS.replace("six", "sechs"),
    "...Ünder the sea, ünder the sea, Ünder THE sea",
    "with no id",
    None,
]


def assert_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = Counter(connection.execute(BENCHMARK_OVERLAP).fetchall())
    assert collect_multiset(queries.benchmark_overlap(spark, data_dir)) == expected
    assert any(row[-1] for row in expected)


def test_report_matches_sql(spark, small_dir, tmp_path):
    assert_matches_sql(spark, small_dir)
    rows = [
        *make_edge_case_documents(),
        *enumerate(TEXTS),
        (None, TWELVE_WORDS),
        (None, TWELVE_WORDS),
    ]
    assert_matches_sql(
        spark, write_corpus(tmp_path, documents=rows, benchmark=BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("max_broadcast", [0, 2**20], ids=["shuffled", "broadcast"])
def test_marks_and_removes_matches(spark, max_broadcast):
    benchmark = Benchmark(
        create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS),
        max_broadcast=max_broadcast,
    )
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(TEXTS))), "found", "words", "hit_words"
    )
    assert collect_rows(
        benchmark.mark(docs_df).sort("doc_id").select("hit_words", "item_ids")
    ) == [
        (tuple(range(1, 11)), (9, 10)),
        ((), ()),
        ((0, 1, 2, 6, 7, 8), (2,)),
        ((1, 2), ()),
        ((), ()),
    ]
    assert collect_multiset(benchmark.remove_documents(docs_df)) == collect_multiset(
        docs_df.where("doc_id IN (1, 4)")
    )
    cleaned_df = benchmark.remove_spans(docs_df).sort("doc_id")
    assert collect_column(cleaned_df, "text") == [
        "Zero! Rest",
        TEXTS[1],
        "...ünder the sea, ",
        "with ",
        None,
    ]
    assert cleaned_df.columns == docs_df.columns


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda window: F.size(window).cast("long"))
    benchmark = Benchmark(create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS))
    cleaned_df = benchmark.remove_documents(documents(spark, list(enumerate(TEXTS))))
    assert sorted(collect_column(cleaned_df, "doc_id")) == [1, 4]


@pytest.mark.parametrize(
    ("max_broadcast", "cuts"), [(0, 1), (2**20, 2)], ids=["plain", "anchored"]
)
def test_plan_slices_each_window_and_anchor_once(spark, max_broadcast, cuts):
    benchmark = Benchmark(
        create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS),
        max_broadcast=max_broadcast,
    )
    matches_df = benchmark._findings(documents(spark, list(enumerate(TEXTS))))
    assert get_query_plan(matches_df).count("slice(") == cuts


def test_only_windows_near_benchmark_words_are_hashed(spark):
    benchmark = Benchmark(create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS))
    words = ["filler"] * 1000 + TWELVE_WORDS.split() + ["filler"] * 1000
    texts_df = create_df(
        spark, "digest binary, words array<string>, width int", [(b"", words, 10)]
    )
    start_offsets = collect_column(benchmark._candidates(texts_df), "start")
    assert {1000, 1001, 1002} <= set(start_offsets) and len(start_offsets) <= 12


@pytest.mark.parametrize("window_words", [1, 7, 10])
def test_matches_items_of_any_length_at_any_offset(spark, window_words):
    items = {size: [f"w{size}x{n}" for n in range(size)] for size in range(1, 13)}
    cases = {}
    for (size, words), prefix_len, suffix_len, n_dropped in product(
        items.items(), range(8), range(2), range(2)
    ):
        text = " ".join(["a"] * prefix_len + words[n_dropped:] + ["z"] * suffix_len)
        is_match = size - n_dropped >= min(size, window_words)
        cases[text] = (
            (tuple(range(prefix_len, prefix_len + size - n_dropped)), (size,))
            if is_match
            else ((), ())
        )
    items_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        [(n, " ".join(words)) for n, words in items.items()],
    )
    marked_df = Benchmark(items_df, window_words).mark(
        documents(spark, list(enumerate(cases)))
    )
    expected = Counter((text, *matches) for text, matches in cases.items())
    assert (
        collect_multiset(marked_df.select("text", "hit_words", "item_ids")) == expected
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [
        *map(chr, range(0x180)),
        "\u0660",
        "\u2028",
        "\u3000",
        "\ufffd",
        "\U0001f600",
    ]
    separators = {char for char in chars if char.isascii() and not char.isalnum()}
    texts = {f"{char}no{char}id{char}": char for char in chars}
    docs_df = documents(spark, [(None, text) for text in (*texts, None, "")] * 2)
    benchmark = Benchmark(create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS))

    matched_texts = {text: char for text, char in texts.items() if char in separators}
    expected_rows = [
        (text, 2, (0, 1)) if text in matched_texts else (text, 1, ()) for text in texts
    ]
    expected_rows += [(None, 0, ()), ("", 0, ())]
    assert collect_multiset(
        benchmark.mark(docs_df).select("text", "n_words", "hit_words")
    ) == Counter(expected_rows * 2)
    expected_texts = [matched_texts.get(text, text) for text in (*texts, None, "")]
    assert Counter(collect_column(benchmark.remove_spans(docs_df), "text")) == Counter(
        expected_texts * 2
    )


def test_removes_all_matches_from_long_text_without_python_udfs(spark):
    clean_text = prose("filler", 100_000)
    docs_df = documents(
        spark, [(1, f"{TWELVE_WORDS} " * 5000 + f"{clean_text} {TWELVE_WORDS}")]
    ).repartition(1)
    benchmark = Benchmark(create_df(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS))
    assert collect_column(benchmark.remove_spans(docs_df), "text") == [f"{clean_text} "]
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian", get_query_plan(benchmark._findings(docs_df))
    )
