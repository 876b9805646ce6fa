"""Sales definitions and aggregations shared by all reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.model import SOLD_STATUSES, TOTAL


def line_value() -> Column:
    return F.col("quantity") * F.col("unit_price")


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or zero if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def is_sold() -> Column:
    return F.col("status").isin(*SOLD_STATUSES)


def best_seller_sort_order() -> list[Column]:
    return [F.desc("revenue"), F.desc("units_sold"), F.asc("sku")]


def units_and_revenue_aggs() -> list[Column]:
    """Return the ``units_sold`` and ``revenue`` aggregate expressions for line items."""
    return [F.sum("quantity").alias("units_sold"), total(line_value()).alias("revenue")]


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Pre-aggregate line items to ``line_count`` and ``revenue`` per order for use in joins."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), total(line_value()).alias("revenue")
    )


def with_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``revenue`` to every order, both zero if it has no line items."""
    joined = orders.join(compute_order_totals(items), "order_id", "left")
    return joined.fillna(0, ["line_count", "revenue"])


def get_sold_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return placed or shipped orders that have line items, with ``line_count`` and ``revenue``."""
    return orders.filter(is_sold()).join(compute_order_totals(items), "order_id")


def sold_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the line items of placed or shipped orders, joined with the order columns."""
    return items.join(orders.filter(is_sold()), "order_id")


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each sold order's revenue from its line items rather than its stated total."""
    revenue = F.col("revenue").alias("order_revenue")
    return get_sold_orders(orders, items).select("order_id", "customer_id", revenue)


def summarize_by_status(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute control totals per status across all tables: orders, customers, lines and revenue."""
    matched_orders = with_order_totals(orders, items).join(
        customers, "customer_id", "left_semi"
    )
    return matched_orders.groupBy("status").agg(
        F.count("*").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        F.max("order_ts").alias("last_order_ts"),
        F.sum("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
    )


def build_order_overview(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return all orders, regardless of status, with customer email, line count and revenue."""
    joined = with_order_totals(orders, items).join(customers, "customer_id", "left")
    return joined.select(
        "order_id", "customer_id", "status", "email", "line_count", "revenue"
    )
