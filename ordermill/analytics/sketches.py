"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.sales import get_sold_orders, sold_lines
from ordermill.functions.times import utc_month
from ordermill.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def build_monthly_buyer_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the exact sold line count and a HyperLogLog buyer sketch per category and month."""
    return (
        sold_lines(orders, items)
        .groupBy("category", utc_month(F.col("order_ts")).alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers_sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall (null ``order_month``)."""
    grouping_sets = [["category", "order_month"], ["category"]]
    return sketches.groupingSets(grouping_sets, "category", "order_month").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias(
            "buyers_estimate"
        ),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, items: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of sold order value. Each is an actual order's exact value.

    The sketch operates on doubles, so a second pass maps each estimate back to its decimal value.
    If several decimals cast to the same double, the one closest to the target rank is used.
    """
    month = utc_month(F.col("order_ts"))
    revenue_double = F.col("revenue").cast("double")
    order_values = get_sold_orders(orders, items).select(
        month.alias("order_month"), "revenue"
    )
    order_values = materialize(order_values, "order-values")
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_stats = order_values.groupBy("order_month").agg(
        F.lit(list(percentiles)).alias("pct"),
        F.count("*").alias("orders_count"),
        F.percentile_approx(revenue_double, probabilities, _QUANTILE_ACCURACY).alias(
            "estimate"
        ),
    )
    per_percentile = F.inline(F.arrays_zip("pct", "estimate"))
    # Safe to broadcast: there is only one row per month and percentile.
    estimates = F.broadcast(
        monthly_stats.select("order_month", "orders_count", per_percentile)
    )

    keys = ["order_month", "pct", "orders_count"]
    candidate = F.when(revenue_double == F.col("estimate"), F.col("revenue")).alias(
        "value"
    )
    up_to_estimate = order_values.join(estimates, "order_month").filter(
        revenue_double <= F.col("estimate")
    )
    rank = F.sum("count").over(
        Window.partitionBy(keys).orderBy(F.asc_nulls_first("value"))
    )
    ranked = up_to_estimate.groupBy(*keys, candidate).count().withColumn("rank", rank)
    qualifying_value = F.when(
        F.expr("100 * rank >= pct * orders_count"), F.col("value")
    )
    return ranked.groupBy(keys).agg(
        F.coalesce(F.min(qualifying_value), F.max("value")).alias("order_value")
    )
