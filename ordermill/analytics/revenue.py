"""Revenue reports by date, country and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.sales import (
    best_seller_sort_order,
    is_sold,
    line_value,
    get_sold_orders,
    sold_lines,
    total,
    units_and_revenue_aggs,
)
from ordermill.functions.numbers import average_money, ratio
from ordermill.functions.times import utc_date, utc_month
from ordermill.operators.ranking import top_per_group

DAILY_SCHEMA = "date date, orders_count bigint, total_revenue decimal(38,2), average_order_value decimal(38,2)"

_ROLLUP_LEVELS = ("order_month", "country_code", "category")


def aggregate_daily_metrics(partial_totals: DataFrame) -> DataFrame:
    """Sum ``orders_count`` and ``total_revenue`` by ``date`` and add the average order value."""
    daily_totals = partial_totals.groupBy("date").agg(
        F.sum("orders_count").alias("orders_count"),
        total("total_revenue").alias("total_revenue"),
    )
    average = average_money(F.col("total_revenue"), F.col("orders_count"))
    return daily_totals.withColumn("average_order_value", average)


def daily_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute sold order count, revenue and average order value per UTC date."""
    partial_totals = get_sold_orders(orders, items).select(
        utc_date(F.col("order_ts")).alias("date"),
        F.lit(1).alias("orders_count"),
        F.col("revenue").alias("total_revenue"),
    )
    return aggregate_daily_metrics(partial_totals)


def _compute_daily_deltas(
    orders: DataFrame, items: DataFrame, buyer_days: int
) -> DataFrame:
    """Compute order count, revenue and the net change in active buyers per date.

    Each purchase opens an active interval that ends after ``buyer_days`` or at the customer's next
    purchase, whichever comes first. A customer's intervals never overlap, so counting starts and
    ends gives exact distinct buyers without exploding each purchase across every day of the
    window. The window function's input is pre-aggregated to one row per customer and date.
    """
    daily_purchases = (
        get_sold_orders(orders, items)
        .groupBy("customer_id", utc_date(F.col("order_ts")).alias("date"))
        .agg(F.count("*").alias("orders"), total("revenue").alias("revenue"))
    )
    next_purchase_date = F.lead("date").over(
        Window.partitionBy("customer_id").orderBy("date")
    )
    intervals = daily_purchases.withColumn(
        "until", F.least(next_purchase_date, F.date_add("date", buyer_days))
    )
    boundaries = intervals.select(
        "orders",
        "revenue",
        F.posexplode(F.array("date", "until")).alias("edge", "date"),
    )
    is_start = F.col("edge") == 0
    return boundaries.groupBy("date").agg(
        F.sum(F.when(is_start, F.col("orders"))).alias("orders"),
        total(F.when(is_start, F.col("revenue"))).alias("total_revenue"),
        F.sum(F.when(is_start, 1).otherwise(-1)).alias("buyer_change"),
    )


def compute_rolling_daily_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute rolling and cumulative metrics for every date from the first sale to the last.

    The final windows process one row per calendar day, regardless of order volume.
    """
    daily_deltas = _compute_daily_deltas(orders, items, buyer_days=28)
    sale_date = F.when(F.col("orders") > 0, F.col("date"))
    metrics = F.struct("orders", "total_revenue", "buyer_change")
    series = daily_deltas.agg(
        F.min(sale_date).alias("first_date"),
        F.max(sale_date).alias("last_date"),
        F.map_from_entries(F.collect_list(F.struct("date", metrics))).alias("by_date"),
    )
    gap_filled = (
        series.withColumn("date", F.explode(F.sequence("first_date", "last_date")))
        .select(
            "first_date", "date", F.try_element_at("by_date", "date").alias("figures")
        )
        .select("first_date", "date", "figures.*")
        .fillna(0)
    )
    date_window = Window.partitionBy("first_date").orderBy("date")
    window_7d = date_window.rowsBetween(-6, 0)
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    return gap_filled.select(
        "date",
        "total_revenue",
        F.sum("orders").over(window_7d).alias("orders_7d"),
        F.sum("total_revenue").over(window_7d).alias("revenue_7d"),
        F.sum("buyer_change").over(cumulative_window).alias("buyers_28d"),
        F.sum("total_revenue").over(cumulative_window).alias("revenue_to_date"),
    )


def compute_revenue_rollup(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up orders, units and revenue by month, country and category.

    ``depth`` ranges from 0 (grand total) to 3 (all three dimensions). Line items are pre-aggregated
    per order and category, and per order. Each order has one month and one country, so counting
    those rows gives exact distinct order counts at every depth.
    """
    grouping_sets = [["order_id", "category"], ["order_id"]]
    per_order = items.groupingSets(grouping_sets, "order_id", "category").agg(
        (F.grouping("category") == 1).alias("whole_order"), *units_and_revenue_aggs()
    )
    orders_with_country = orders.filter(is_sold()).join(customers, "customer_id")
    aggs = [F.sum("units_sold").alias("units_sold"), total("revenue").alias("revenue")]
    base_totals = (
        per_order.join(orders_with_country, "order_id")
        .withColumn("order_month", utc_month(F.col("order_ts")))
        .groupBy(*_ROLLUP_LEVELS, "whole_order")
        .agg(F.count("*").alias("orders_count"), *aggs)
    )
    depths = F.when(F.col("whole_order"), F.lit([0, 1, 2])).otherwise(F.lit([3]))
    levels = (
        F.when(F.col("depth") >= depth, F.col(name)).alias(name)
        for depth, name in enumerate(_ROLLUP_LEVELS, start=1)
    )
    return (
        base_totals.withColumn("depth", F.explode(depths))
        .groupBy("depth", *levels)
        .agg(F.sum("orders_count").alias("orders_count"), *aggs)
    )


def get_top_skus_per_category(
    orders: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` SKUs by revenue in each category, with their share of its revenue.

    The category total is ranked together with the SKUs and sorted first, which avoids a second
    scan of the line items.
    """
    totals = (
        sold_lines(orders, items)
        .groupingSets([["category", "sku"], ["category"]], "category", "sku")
        .agg(F.grouping("sku").alias("is_total"), *units_and_revenue_aggs())
    )
    sort_order = [F.desc("is_total"), *best_seller_sort_order()]
    ranked = top_per_group(totals, ["category"], sort_order, top_n + 1, "place")
    category_revenue = F.min_by("revenue", "place").over(Window.partitionBy("category"))
    return ranked.select(
        "category",
        "sku",
        (F.col("place") - 1).alias("sku_rank"),
        "units_sold",
        "revenue",
        ratio(F.col("revenue"), category_revenue).alias("revenue_share"),
    ).filter(F.col("sku_rank") > 0)


def compute_sku_refund_rates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute retained, refunded and cancelled revenue and the refund rate per SKU."""
    status = F.col("status")
    conditions = {"kept": is_sold()} | {
        label: status == label for label in ("refunded", "cancelled")
    }
    aggs = (
        total(F.when(condition, line_value())).alias(f"{label}_revenue")
        for label, condition in conditions.items()
    )
    refunded = F.col("refunded_revenue")
    per_sku = items.join(orders, "order_id").groupBy("sku").agg(*aggs)
    return per_sku.withColumn(
        "refund_rate", ratio(refunded, F.col("kept_revenue") + refunded)
    )
