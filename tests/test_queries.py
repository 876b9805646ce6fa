"""Compare every exact query with its DuckDB reference SQL on typical, edge-case and empty data."""

from __future__ import annotations

import re
from importlib import import_module
from importlib.util import find_spec

import pytest
from ordermill.cli import discover_queries
from ordermill.concurrency import run_concurrently
from tests.support import assert_matches_sql, get_query_plan, collect_rows


def get_reference_sql(query):
    """Return the constant named after the query from its sibling ``sql`` module, or None."""
    module_name = query.__module__.replace(".queries", ".sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if get_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if not get_reference_sql(query)
]


def test_only_approximate_sampling_and_ml_queries_lack_reference_sql():
    for query in QUERIES_WITHOUT_SQL:
        assert re.search(
            r"approx_|_sample|\.learning\.", f"{query.__module__}.{query.__name__}"
        )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_result_matches_sql(spark, small_dir, odd_dir, empty_dir, query):
    def run_and_compare(_, data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_reference_sql(query))
        return result_df

    results = run_concurrently(
        spark, run_and_compare, {"small": small_dir, "odd": odd_dir, "empty": empty_dir}
    )
    assert not results["odd"].isEmpty()
    assert not re.search("Cartesian|NestedLoop|Python", get_query_plan(results["odd"]))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
