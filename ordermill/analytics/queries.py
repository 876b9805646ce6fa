"""Entry points that run each report on the stored tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import baskets, customers, revenue, sales, sketches
from ordermill.scratch import make_scratch_path
from ordermill.sinks.split import write_report
from ordermill.sources.dataset import Dataset


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each placed or shipped order from its line items."""
    return sales.order_revenue(*Dataset(spark, data_dir).orders_and_items())


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sold order count, revenue and average order value per day."""
    return revenue.daily_metrics(*Dataset(spark, data_dir).orders_and_items())


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with 7-day sums, 28-day buyers and cumulative revenue."""
    return revenue.compute_rolling_daily_metrics(
        *Dataset(spark, data_dir).orders_and_items()
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, country and category, with subtotals and a grand total."""
    return revenue.compute_revenue_rollup(*Dataset(spark, data_dir).stored().values())


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by revenue in each category, with their share of its revenue."""
    return revenue.get_top_skus_per_category(
        *Dataset(spark, data_dir).orders_and_items()
    )


def sku_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retained, refunded and cancelled revenue and the refund rate per SKU."""
    return revenue.compute_sku_refund_rates(
        *Dataset(spark, data_dir).orders_and_items()
    )


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend to show revenue concentration."""
    return customers.rank_customers_by_spend(
        *Dataset(spark, data_dir).stored().values()
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers and revenue per monthly signup cohort, by months since signup."""
    return customers.compute_signup_cohorts(*Dataset(spark, data_dir).stored().values())


def sku_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs that co-occur in three or more orders, with their lift."""
    return baskets.find_frequent_sku_pairs(
        baskets.get_distinct_order_skus(*Dataset(spark, data_dir).orders_and_items())
    )


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two or more SKUs that are frequently ordered together."""
    order_skus = baskets.get_distinct_order_skus(
        *Dataset(spark, data_dir).orders_and_items()
    )
    return baskets.find_frequent_sku_sets(order_skus)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall, from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_buyer_sketches(
        *Dataset(spark, data_dir).orders_and_items()
    )
    return sketches.estimate_distinct_buyers(
        write_report(monthly_sketches, make_scratch_path(spark, "buyer-sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    return sketches.estimate_order_value_quantiles(
        *Dataset(spark, data_dir).orders_and_items()
    )
