"""Next-purchase product recommendations for each customer.

The model assumes a customer picks a category by affinity and then a product by its popularity in
that category. Affinity is the customer's purchase count per category, smoothed towards the global
category distribution by a prior whose strength is fitted to the data. The product ranking within a
category is the same for all customers, so the exact top N can be found from the first few entries
of each ranking, without cross joining customers with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import sold_lines
from ordermill.learning.holdout import days_before_last
from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.operators.ordered import sort_within_groups
from ordermill.operators.ranking import top_per_group
from ordermill.scratch import materialize
from ordermill.session import get_shuffle_partitions

# Search grid, from weak smoothing (one purchase dominates) to strong (almost no personalization).
_PRIOR_STRENGTHS = tuple(2.0**power for power in range(-1, 13))

# A ranking's scope is one category or, where ``whole_shop`` is set, all products.
_RANKING_SCOPE_COLUMNS = ("whole_shop", "shelf_category")

_RANKS_PER_ROW = 4096


def purchases(
    orders: DataFrame, items: DataFrame, held_out_days: int = 60
) -> DataFrame:
    """Return each purchased (customer, sku) pair, flagged as ``training``, ``held_out`` or both.

    The category is hashed so that null is treated like any other category.
    """
    is_held_out = days_before_last(orders) < held_out_days
    pairs = (
        sold_lines(orders, items)
        .groupBy("customer_id", "sku")
        .agg(
            F.bool_or(~is_held_out).alias("training"),
            F.bool_or(is_held_out).alias("held_out"),
            F.max(F.when(~is_held_out, F.xxhash64("category"))).alias("category"),
        )
    )
    return materialize(pairs, "purchases")


def _compute_product_stats(training: DataFrame) -> DataFrame:
    """Return each sku's buyer count, most common category, and that category's purchase share."""
    top_category = F.max(F.struct("count", "category"))["category"].alias("category")
    counts = training.groupBy("sku", "category").count()
    products = materialize(
        counts.groupBy("sku").agg(F.sum("count").alias("buyers"), top_category), "skus"
    )
    total_purchases = products.agg(F.sum("buyers")).scalar()
    categories = products.groupBy("category").agg(F.sum("buyers").alias("purchases"))
    shares = categories.select(
        "category", (F.col("purchases") / total_purchases).alias("share")
    )
    return lookup(products, shares, ["category"])


def _compute_customer_affinities(training: DataFrame, products: DataFrame) -> DataFrame:
    """Count the products each customer has bought, per category and overall."""
    purchased = lookup(
        training.select("customer_id", "sku"), broadcast_if_small(products), ["sku"]
    )
    grouping_sets = [["customer_id", "category"], ["customer_id"]]
    affinities = purchased.groupingSets(grouping_sets, "customer_id", "category").agg(
        (F.grouping("category") == 1).alias("whole_shop"),
        F.count("*").alias("owned"),
        F.max("share").alias("share"),
    )
    return materialize(
        affinities.withColumnRenamed("category", "shelf_category"), "tastes"
    )


def _fit_prior_strength(affinities: DataFrame) -> float:
    """Return the prior strength that maximizes the leave-one-out category log-likelihood."""
    totals = affinities.filter("whole_shop").select(
        "customer_id", F.col("owned").alias("all_owned")
    )
    category_counts = affinities.filter(~F.col("whole_shop")).join(
        totals, "customer_id"
    )
    owned = F.col("owned")
    other_purchases = F.col("all_owned") - 1

    def log_likelihood(strength: float) -> Column:
        probability = (owned - 1 + strength * F.col("share")) / (
            other_purchases + strength
        )
        return F.zeroifnull(F.sum(owned * F.log(probability)))

    log_likelihoods = category_counts.agg(
        *map(log_likelihood, _PRIOR_STRENGTHS)
    ).first()
    return max(zip(log_likelihoods, _PRIOR_STRENGTHS))[1]


def _rank_products_by_popularity(products: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``), both within its category and globally."""
    scoped = products.withColumn(
        "whole_shop", F.explode(F.lit([False, True]))
    ).withColumn("shelf_category", F.when(~F.col("whole_shop"), F.col("category")))
    ranked = sort_within_groups(
        scoped, _RANKING_SCOPE_COLUMNS, [F.desc("buyers"), "sku"]
    )
    return ranked.with_running_sums(place=F.lit(1)).rows()


def _candidates(affinities: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return enough top products per customer and scope to include ``count`` unpurchased ones.

    Ranks past the end of a ranking have a null sku. They are kept and sorted last, because an inner
    join would let Spark broadcast the exploded ranks, whose row count its size estimate ignores.
    """
    max_rank = F.col("owned") + count
    chunk_end = F.least(max_rank, F.col("place") + _RANKS_PER_ROW - 1)
    ranks = (
        affinities.withColumn(
            "place", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition(
            get_shuffle_partitions(affinities.sparkSession), "customer_id", "place"
        )
        .withColumn("place", F.explode(F.sequence("place", chunk_end)))
        .select("customer_id", *_RANKING_SCOPE_COLUMNS, "place")
    )
    return lookup(
        ranks,
        broadcast_if_small(_rank_products_by_popularity(products)),
        [*_RANKING_SCOPE_COLUMNS, "place"],
    )


def recommend(training: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased skus for each customer in the ``training`` purchases."""
    products = _compute_product_stats(training)
    affinities = _compute_customer_affinities(training, products)
    prior_strength = _fit_prior_strength(affinities)

    category_counts = affinities.filter(~F.col("whole_shop")).select(
        "customer_id", F.col("shelf_category").alias("category"), "owned"
    )
    # Fall back to the global ranking only for categories in which the customer has no purchases.
    candidates = (
        _candidates(affinities, products, count)
        .join(category_counts, ["customer_id", "category"], "left")
        .filter(F.col("whole_shop") == F.isnull("owned"))
        .join(training, ["customer_id", "sku"], "left_anti")
    )
    score = F.col("buyers") * (F.zeroifnull("owned") / F.col("share") + prior_strength)
    ranked = top_per_group(
        candidates, ["customer_id"], [score.desc(), "sku"], count, "rec_rank"
    )
    return ranked.select("customer_id", "rec_rank", "sku").dropna()


def evaluate_recommendations(
    recommendations: DataFrame, purchased: DataFrame
) -> DataFrame:
    """Count the recommendations that appear in the held-out :func:`purchases`."""
    joined = recommendations.join(
        purchased.filter("held_out"), ["customer_id", "sku"], "left"
    )
    return joined.agg(
        F.count_if(F.col("rec_rank") == 1).alias("customers"),
        F.count("*").alias("recommendations"),
        F.count_if("held_out").alias("hits"),
    )
