"""Compare distributed operators with brute-force results on groups that span many partitions."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.analytics import baskets
from ordermill.analytics import queries as analytics
from ordermill.analytics import sql as analytics_sql
from ordermill.operators.graph import connected_components
from ordermill.operators.joins import skew_join
from ordermill.operators.merge import merge
from ordermill.operators.ordered import sort_within_groups
from ordermill.operators.ranking import keep_first
from ordermill.quality import queries as quality
from ordermill.quality import sql as quality_sql
from tests.support import (
    NO_COALESCE_SETTINGS,
    SMALL_PARTITION_SETTINGS,
    assert_matches_sql,
    collect_multiset,
    create_df,
    collect_rows,
    settings,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 3 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 3 WHEN id % 4 = 1 THEN id % 7 END AS key"
    return spark.range(400, numPartitions=5).selectExpr(
        key_expr, "id", "id * 37 % 11 - 5 AS amount"
    )


@pytest.mark.parametrize("task_size", [{}, SMALL_PARTITION_SETTINGS])
@pytest.mark.parametrize("descending", [False, True])
def test_keep_first_marks_one_row_per_key_as_clean(spark, descending, task_size):
    rows = [(key, rank) for key in ("a", None) for rank in (None, 1, 2, 3)] * 50
    df = create_df(spark, "key string, rank int", rows).repartition(6)
    with settings(spark, task_size):
        labelled_df = keep_first(df, ["key"], ["rank"], descending=descending)
    expected_rank = 3 if descending else 1
    deduplicated_df = labelled_df.filter("outcome = 'clean'").drop("outcome")
    assert collect_multiset(deduplicated_df) == {
        ("a", expected_rank): 1,
        (None, expected_rank): 1,
    }
    assert collect_multiset(labelled_df.drop("outcome")) == Counter(rows)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sort_within_groups_matches_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_df = skewed.withColumns(
        {
            "previous": F.lag("amount").over(window),
            "place": F.row_number().over(window),
            "so_far": F.sum("amount").over(window),
        }
    )
    sorted_groups = sort_within_groups(skewed, keys, [F.desc("id")])
    assert sorted_groups.sliced.select("_slice").distinct().count() == 8
    sorted_groups = sorted_groups.with_previous("previous", ["amount"])
    actual_df = sorted_groups.with_running_sums(
        place=F.lit(1), so_far=F.col("amount")
    ).rows()
    assert collect_multiset(
        actual_df.withColumn("previous", F.col("previous.amount"))
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(
    ("queries", "sql", "name"),
    [
        (analytics, analytics_sql, "customer_value_ranking"),
        (quality, quality_sql, "order_status_history"),
        (quality, quality_sql, "double_submitted_orders"),
        (quality, quality_sql, "price_outliers"),
    ],
)
def test_ordered_queries_match_sql_across_partitions(
    spark, odd_dir, queries, sql, name
):
    result_df = getattr(queries, name)(spark, odd_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd_dir, getattr(sql, name.upper()))


def test_skew_join_matches_inner_join(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.filter("id % 4 = 0").selectExpr("key", "id AS b")
    assert collect_multiset(
        skew_join(left_df, right_df, ["key"], tile=8)
    ) == collect_multiset(left_df.join(right_df, "key"))


def test_merge_overwrites_with_nulls_and_reports_change_type(spark):
    target_df = create_df(
        spark, "id int, value string", [(1, "a"), (2, None), (3, "c"), (4, "d")]
    )
    changes_df = create_df(
        spark, "value string, id int", [(None, 1), (None, 2), ("C", 3), ("e", 5)]
    )
    assert sorted(collect_rows(merge(target_df, changes_df, ["id"]))) == [
        (1, None, "updated"),
        (2, None, "unchanged"),
        (3, "C", "updated"),
        (4, "d", "unchanged"),
        (5, "e", "inserted"),
    ]


def test_connected_components_handles_long_path_star_and_isolated_nodes(spark):
    path_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(1500, node) for node in range(1100, 1600)]
    edges_df = create_df(
        spark,
        "x bigint, y bigint",
        [*path_edges, *star_edges, *star_edges, (1700, None)],
    )
    expected = {node: (node, 1) for node in range(1800)}
    expected |= dict.fromkeys(range(1001), (0, 1001))
    expected |= dict.fromkeys(range(1100, 1600), (1100, 500))
    actual = collect_rows(connected_components(spark.range(1800), edges_df))
    assert sorted(actual) == [
        (node, *component) for node, component in expected.items()
    ]


def create_basket_items_df(spark, sku_lists):
    rows = [
        (order_id, sku) for order_id, basket in enumerate(sku_lists) for sku in basket
    ]
    return create_df(spark, "order_id bigint, sku string", rows)


def random_baskets(catalogue_size, basket_sizes):
    rng = Random(5)
    catalogue = [f"s{number}" for number in range(catalogue_size)]
    return [sorted(rng.sample(catalogue, size)) for size in basket_sizes]


@pytest.mark.parametrize("min_orders", [1, 3, 5])
def test_sku_pairs_are_exact_with_deferred_and_tiled_baskets(spark, min_orders):
    sku_lists = random_baskets(60, [60, 45, 30, 30, 12, 9, 9, 6, *[1, 2, 3, 4] * 15])
    counts = Counter(pair for basket in sku_lists for pair in combinations(basket, 2))
    expected = Counter(
        (*pair, count) for pair, count in counts.items() if count >= min_orders
    )
    pairs_df = baskets.find_frequent_sku_pairs(
        create_basket_items_df(spark, sku_lists), min_orders, tile_size=4
    )
    assert (
        collect_multiset(pairs_df.select("sku_a", "sku_b", "pair_orders")) == expected
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    """Generating all 20 billion pairs in the large basket would take hours."""
    skus_df = spark.range(200_000).selectExpr("id", "string(id) AS sku")
    large_and_singleton_df = skus_df.selectExpr(
        "explode(array(-1, -2 - id, 10 + id)) AS order_id", "sku"
    )
    items_df = create_basket_items_df(spark, [["1", "2"]] * 2).union(
        large_and_singleton_df
    )
    assert collect_rows(baskets.find_frequent_sku_pairs(items_df).drop("lift")) == [
        ("1", "2", 3, 5, 5)
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    sku_lists = random_baskets(10, [10, 9, 9, 8, 8, 7, *[1, 2, 3, 4, 5] * 6])
    counts = Counter(
        subset
        for basket in sku_lists
        for size in range(2, 11)
        for subset in combinations(basket, size)
    )
    expected = {
        (subset, len(subset), count) for subset, count in counts.items() if count >= 5
    }
    itemsets_df = baskets.find_frequent_sku_sets(
        create_basket_items_df(spark, sku_lists), 2, Fraction(1, 8)
    )
    assert max(size for _, size, _ in expected) >= 5
    assert collect_multiset(itemsets_df.drop("support")) == Counter(expected)


def test_frequent_itemsets_handle_basket_with_every_frequent_sku(spark):
    catalogue = [str(number) for number in range(600)]
    sku_lists = [catalogue, *[[sku] for sku in catalogue] * 5, *[["1", "2"]] * 4]
    itemsets_df = baskets.find_frequent_sku_sets(
        create_basket_items_df(spark, sku_lists)
    )
    assert collect_rows(itemsets_df.select("skus", "orders_count")) == [(("1", "2"), 5)]
