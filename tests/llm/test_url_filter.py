"""Test URL rules against hand-computed cases, and the language models against brute force."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from ordermill.llm import queries
from ordermill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlLanguageModel,
    UrlRule,
    apply_rules,
    classify_urls,
)
from tests.llm.samples import with_conflicting_columns, write_corpus
from tests.support import create_df, get_query_plan, collect_rows

CASES = {
    "http://A.Example.NET/en/X?q=/de/": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "://net/": ("net", "/", "net/", BLOCK),
    "http://a.net?x/y": ("a.net", "", None, None),
    "http://a.net:80/": ("a.net:80", "/", None, None),
    "http://internet/": ("internet", "/", None, None),
    "x#http://Ä.org/fr/\n://b#c": ("Ä.org", "/fr/\n://b", "org/fr/", ALLOW),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", BLOCK),
    "example.net/": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        create_df(spark, "url string", zip(CASES)), queries.URL_RULES
    )
    assert {url: tuple(rest) for url, *rest in collect_rows(result_df)} == CASES


def test_report_classifies_all_edge_case_urls(spark, tmp_path):
    urls = [*CASES, *CASES, "http://long.test/" + "é1/" * 50_000]
    corpus_dir = write_corpus(tmp_path, pages=[(None, url, None) for url in urls])
    report = queries.url_verdicts(spark, corpus_dir)
    verdicts = collect_rows(report.select("host", "path", "rule", "verdict"))
    assert len(verdicts) == len(urls) and {row[3] for row in verdicts} == {ALLOW, BLOCK}
    assert {row for row in verdicts if row[2]} == {
        row for row in CASES.values() if row[2]
    }
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_query_plan(report))


def reference_likelihood_ratios(examples, order=4, min_count=3):
    def iter_ngrams(normalized_url):
        padded = "S" * order + normalized_url + "E"
        for i in range(order, len(padded)):
            yield [padded[i - size : i] for size in range(order + 1)], padded[i]

    counts = {ALLOW: defaultdict(Counter), BLOCK: defaultdict(Counter)}
    for normalized_url, verdict in examples:
        for contexts, symbol in iter_ngrams(normalized_url):
            for context in contexts:
                counts[verdict][context][symbol] += 1

    def estimate_probability(verdict, contexts, symbol):
        prob = 1 / 61
        for context in contexts:
            symbol_counts = counts[verdict][context]
            if (
                symbol_counts
                and sum(model[context].total() for model in counts.values())
                >= min_count
            ):
                prob = (symbol_counts[symbol] + len(symbol_counts) * prob) / (
                    symbol_counts.total() + len(symbol_counts)
                )
        return prob

    def compute_log_ratio(normalized_url):
        log_ratios = [
            math.log(
                estimate_probability(BLOCK, *ngram)
                / estimate_probability(ALLOW, *ngram)
            )
            for ngram in iter_ngrams(normalized_url)
        ]
        return sum(log_ratios) / len(log_ratios)

    return compute_log_ratio


def test_models_generalize_rules_to_unseen_hosts(spark):
    rng = Random(0)
    topics = {
        ALLOW: "library recipe garden atlas notes",
        BLOCK: "jackpot bonus pills spin w0n",
    }
    rows = [
        (
            f"http://{host}/{'-'.join(rng.choices(topics[verdict].split(), k=4))}/7",
            verdict,
        )
        for verdict, rule_host in ((ALLOW, "a.test"), (BLOCK, "b.test"))
        for host in [rule_host] * 300 + ["new.test"] * 50
    ]
    pages = with_conflicting_columns(
        create_df(spark, "url string, truth string", rows), "scored", "verdict"
    )
    classified_rows = classify_urls(
        pages, [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "b.test")]
    ).collect()
    assert len(classified_rows) == len(rows) and all(
        row.verdict == row.truth for row in classified_rows
    )

    def normalize_url(row):
        return row.host + row.path.replace("7", "0")

    examples = {
        (normalize_url(row), row.verdict) for row in classified_rows if row.rule
    }
    compute_log_ratio = reference_likelihood_ratios(
        [pair for pair in examples if zlib.crc32(pair[0].encode()) % 5]
    )
    assert all(
        row.log_ratio == pytest.approx(compute_log_ratio(normalize_url(row)))
        for row in classified_rows
    )


def test_falls_back_to_rules_without_examples_of_both_classes(spark):
    pages = create_df(spark, "url string", [("http://a.test/",), ("http://b.test/",)])
    classified_df = classify_urls(pages, [UrlRule(BLOCK, "a.test")])
    assert collect_rows(classified_df.select("verdict", "log_ratio")) == [
        (BLOCK, None),
        (ALLOW, None),
    ]


def test_models_use_query_string_and_fragment(spark):
    rng = Random(1)
    topics = {ALLOW: "library recipe garden atlas", BLOCK: "jackpot bonus pills spin"}
    rows = [
        (
            f"http://a.test/go{separator}{'-'.join(rng.choices(words.split(), k=4))}",
            verdict,
        )
        for verdict, words in topics.items()
        for separator in ["?to=", "#", "?\n"] * 50
    ]
    pages = apply_rules(create_df(spark, "url string, truth string", rows), [])
    labeled_df = pages.withColumn("verdict", pages.truth)
    scored_rows = UrlLanguageModel.fit(labeled_df).score(labeled_df).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        (row.block_probability > 0.5) == (row.truth == BLOCK) for row in scored_rows
    )
