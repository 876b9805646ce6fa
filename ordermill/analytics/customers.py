"""Customer lifetime value and signup cohort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import get_sold_orders, total
from ordermill.functions.numbers import ratio
from ordermill.functions.times import calendar_months_between, utc_month
from ordermill.operators.ordered import sort_within_groups


def compute_lifetime_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``lifetime_spend``, ``orders_count`` and ``last_order_ts`` per customer with sales."""
    return (
        get_sold_orders(orders, items)
        .groupBy("customer_id")
        .agg(
            total("revenue").alias("lifetime_spend"),
            F.count("*").alias("orders_count"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


def rank_customers_by_spend(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Rank all customers by lifetime spend and add the cumulative share of revenue."""
    spend = F.col("lifetime_spend")
    totals = (
        customers.select("customer_id")
        .join(compute_lifetime_totals(orders, items), "customer_id", "left")
        .fillna(0, ["lifetime_spend", "orders_count"])
    )
    sorted_totals = sort_within_groups(totals, [], [spend.desc(), "customer_id"])
    total_spend = sorted_totals.rows().agg(F.sum(spend)).scalar()
    ranked = sorted_totals.with_running_sums(
        spend_rank=F.lit(1), cumulative_share=spend
    ).rows()
    return ranked.withColumn(
        "cumulative_share", ratio(F.col("cumulative_share"), total_spend)
    )


def compute_signup_cohorts(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute buyers and revenue per monthly signup cohort, by calendar months since signup."""
    customer_cohorts = customers.select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_spend = (
        get_sold_orders(orders, items)
        .groupBy("customer_id", utc_month(F.col("order_ts")).alias("order_month"))
        .agg(total("revenue").alias("revenue"))
    )
    months_since = calendar_months_between(
        F.col("cohort_month"), F.col("order_month")
    ).alias("months_since")
    activity = (
        monthly_spend.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("buyers"), total("revenue").alias("revenue"))
    )
    buyer_share = ratio(F.col("buyers"), F.col("cohort_size")).alias("buyer_share")
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", "revenue", buyer_share
    )
