"""Market basket analysis. A basket is the set of distinct SKUs in one sold order.

Frequent pairs and frequent itemsets are both exact for baskets of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import is_sold
from ordermill.functions.numbers import ratio
from ordermill.operators.joins import broadcast_if_small, flag_matches, lookup
from ordermill.operators.ranking import top_per_group
from ordermill.operators.reshape import union_all
from ordermill.scratch import materialize, working_space
from ordermill.session import get_shuffle_partitions


def get_distinct_order_skus(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize and return the distinct (``order_id``, ``sku``) pairs of sold orders."""
    order_skus = items.select("order_id", "sku").distinct()
    return materialize(
        order_skus.join(orders.filter(is_sold()), "order_id", "left_semi"), "baskets"
    )


def _find_frequent_skus(order_skus: DataFrame, min_orders: int) -> DataFrame:
    counts = order_skus.groupBy("sku").agg(F.count("*").alias("orders"))
    return counts.filter(F.col("orders") >= min_orders)


def _select_deferred_baskets(large_order_skus: DataFrame, top_n: int) -> DataFrame:
    """Collect, for each SKU, the order IDs of its ``top_n`` large baskets by size."""
    largest = top_per_group(
        large_order_skus, ["sku"], [F.desc("size"), "order_id"], top_n, "place"
    )
    return largest.groupBy("sku").agg(F.collect_list("order_id").alias("deferred"))


def generate_sku_cooccurrences(order_skus: DataFrame, tile_size: int) -> DataFrame:
    """Return one (``sku_a``, ``sku_b``) row per basket in ``order_skus`` that contains both.

    Large baskets are hash-partitioned into tiles of about ``tile_size`` SKUs, with one row per
    pair of tiles, so array length and per-task work do not grow with basket size.
    """
    tile_count = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    tiles = order_skus.groupBy(
        "order_id", F.pmod(F.xxhash64("sku"), tile_count).alias("tile")
    ).agg(F.collect_list("sku").alias("skus"))
    left_tiles = tiles.select("order_id", "skus", F.col("tile").alias("own_tile"))
    replicated = left_tiles.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), "own_tile"))
    )
    tile_pairs = replicated.join(
        tiles.withColumnRenamed("skus", "others"), ["order_id", "tile"]
    )
    # Repartition explicitly: rows are small before the explode, so AQE would coalesce partitions.
    num_partitions = get_shuffle_partitions(order_skus.sparkSession)
    return (
        tile_pairs.repartition(num_partitions, "order_id", "own_tile", "tile")
        .withColumn("sku", F.explode("skus"))
        .withColumn("other", F.explode("others"))
        .filter((F.col("own_tile") != F.col("tile")) | (F.col("sku") < F.col("other")))
        .select(
            F.least("sku", "other").alias("sku_a"),
            F.greatest("sku", "other").alias("sku_b"),
        )
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, large_order_skus: DataFrame
) -> DataFrame:
    """Add co-occurrences from either SKU's deferred baskets to each pair's count."""

    def build_lookup_keys(order_ids: Column, sku_column: str) -> Column:
        sku = F.col(sku_column).alias("sku")
        return F.transform(
            order_ids, lambda order_id: F.struct(order_id.alias("order_id"), sku)
        )

    only_b = F.array_except("deferred_b", "deferred_a")
    pair_columns = ["sku_a", "sku_b", "pair_orders", "orders_a", "orders_b"]
    lookup_keys = F.concat(
        build_lookup_keys(F.col("deferred_a"), "sku_b"),
        build_lookup_keys(only_b, "sku_a"),
    )
    exploded = pairs.select(*pair_columns, F.inline_outer(lookup_keys))
    return (
        flag_matches(
            exploded, large_order_skus, ["order_id", "sku"], "found", unique=True
        )
        .groupBy(*pair_columns)
        .agg(F.count_if("found").alias("found"))
        .withColumn("pair_orders", F.col("pair_orders") + F.col("found"))
        .drop("found")
    )


def find_frequent_sku_pairs(
    order_skus: DataFrame, min_orders: int = 3, tile_size: int = 32
) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` baskets, with their lift.

    Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids generating every pair in large
    baskets. For each SKU, the top ``min_orders - 1`` large baskets by size are deferred. A frequent
    pair must still co-occur in a basket deferred for neither SKU: the smallest one they share.
    Only these candidate pairs are then looked up in the deferred baskets.
    """
    basket_sizes = order_skus.groupBy("order_id").agg(F.count("*").alias("size"))
    large_baskets = broadcast_if_small(basket_sizes.filter(F.col("size") > tile_size))
    large_order_skus = lookup(order_skus, large_baskets, ["order_id"], "inner")
    skus = _find_frequent_skus(order_skus, min_orders).join(
        _select_deferred_baskets(large_order_skus, min_orders - 1), "sku", "left"
    )
    skus = broadcast_if_small(
        skus.withColumn("deferred", F.coalesce("deferred", F.array()))
    )

    enriched = lookup(
        lookup(order_skus, skus, ["sku"], "inner"), large_baskets, ["order_id"]
    )
    non_deferred = enriched.filter(~F.array_contains("deferred", F.col("order_id")))
    cooccurrences = generate_sku_cooccurrences(non_deferred, tile_size)
    pairs = cooccurrences.groupBy("sku_a", "sku_b").agg(
        F.count("*").alias("pair_orders")
    )
    for side in "ab":
        suffixed_skus = skus.toDF(*(f"{name}_{side}" for name in skus.columns))
        pairs = lookup(pairs, suffixed_skus, [f"sku_{side}"], "inner")
    upper_bound = F.col("pair_orders") + F.size(
        F.array_union("deferred_a", "deferred_b")
    )
    pair_counts = _add_deferred_basket_counts(
        pairs.filter(upper_bound >= min_orders), large_order_skus
    )

    basket_count = basket_sizes.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("pair_orders")
        * basket_count
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return pair_counts.filter(F.col("pair_orders") >= min_orders).withColumn(
        "lift", lift
    )


def _merge_extendable_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates with at least two ``options`` and merge duplicates by summing ``baskets``."""
    grouped = candidates.filter(F.size("options") >= 2).groupBy("chosen", "options")
    return materialize(grouped.agg(F.sum("baskets").alias("baskets")), "sku-sets")


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one row per SKU in ``options``, appending it to ``chosen`` and keeping later options."""
    exploded = candidates.select("*", F.posexplode("options").alias("index", "sku"))
    remaining = F.slice("options", F.col("index") + 2, F.size("options")).alias(
        "options"
    )
    return exploded.select(
        F.array_append("chosen", F.col("sku")).alias("chosen"), remaining, "baskets"
    )


def _iter_frequent_itemsets(
    candidates: DataFrame, threshold: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing size, starting at two, until none can be extended.

    Apriori pruning (Agrawal and Srikant, 1994) keeps a SKU in ``options`` only if it is frequent
    together with the ``chosen`` prefix, so the candidates shrink quickly with each iteration.
    """
    while True:
        extended = _extend_itemsets(candidates)
        counts = (
            extended.withColumn("sku", F.explode("options"))
            .groupBy("chosen", "sku")
            .agg(F.sum("baskets").alias("orders_count"))
        )
        frequent_itemsets = materialize(
            counts.filter(F.col("orders_count") >= threshold), "sku-sets"
        )
        yield frequent_itemsets
        extensions = frequent_itemsets.groupBy("chosen").agg(
            F.collect_list("sku").alias("partners")
        )
        extendable = lookup(
            extended, extensions.filter(F.size("partners") >= 2), ["chosen"], "inner"
        )
        candidates = _merge_extendable_candidates(
            extendable.withColumn("options", F.array_intersect("options", "partners"))
        )
        if candidates.isEmpty():
            return


def find_frequent_sku_sets(
    order_skus: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two or more SKUs that meet both ``min_orders`` and ``min_support``.

    Infrequent SKUs are filtered out before baskets are aggregated. The number of frequent SKUs is
    at most the mean basket size divided by ``min_support``, which bounds every basket regardless
    of data volume. Itemsets are extended from their least frequent SKU, so a best seller is never
    a hot key.

    Spark's FP-growth is not used because it serialises its tree recursively, and a single basket
    with a few hundred frequent SKUs causes a stack overflow.
    """
    basket_count = order_skus.select("order_id").distinct().count()
    threshold = max(min_orders, math.ceil(basket_count * min_support))
    skus_by_frequency = F.sort_array(F.collect_list(F.struct("orders", "sku")))["sku"]
    baskets = (
        lookup(
            order_skus,
            broadcast_if_small(_find_frequent_skus(order_skus, threshold)),
            ["sku"],
            "inner",
        )
        .groupBy("order_id")
        .agg(skus_by_frequency.alias("options"))
        .withColumns({"chosen": F.array().cast("array<string>"), "baskets": F.lit(1)})
    )
    with working_space(order_skus.sparkSession) as persist_result:
        itemsets = persist_result(
            union_all(
                _iter_frequent_itemsets(
                    _merge_extendable_candidates(baskets), threshold
                )
            ),
            "sku-sets",
        )
    return itemsets.select(
        F.sort_array(F.array_append("chosen", F.col("sku"))).alias("skus"),
        (F.size("chosen") + 1).alias("set_size"),
        "orders_count",
        ratio(F.col("orders_count"), F.lit(basket_count)).alias("support"),
    )
