"""Order status history and checks for anomalies that table constraints cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import line_value, compute_order_totals, total
from ordermill.cleaning.feeds import normalize_orders
from ordermill.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    seconds_between,
)
from ordermill.model import DELIVERED_AT, RECORD_NO
from ordermill.operators.ordered import sort_within_groups
from ordermill.operators.outcomes import get_clean_rows
from ordermill.operators.rules import parse_instants


def find_unreconciled_totals(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find orders with no lines, no stated total, or a total that differs from their lines' sum."""
    stated_total = F.col("total_amount")
    lines_total = F.col("revenue")
    issue = (
        F.when(lines_total.isNull(), "no_lines")
        .when(stated_total.isNull(), "no_total")
        .when(stated_total != lines_total, "mismatch")
    )
    comparison_df = orders_df.join(
        compute_order_totals(items_df), "order_id", "left"
    ).select(
        "order_id",
        issue.alias("issue"),
        stated_total,
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        lines_total.alias("lines_total"),
        (stated_total - lines_total).alias("difference"),
    )
    return comparison_df.filter(F.isnotnull("issue"))


def find_implausible_timestamps(
    raw_orders_df: DataFrame, max_age_days: int = 730
) -> DataFrame:
    """Find order records timestamped after their delivery or over ``max_age_days`` before it.

    These timestamps parse and pass every constraint, but put revenue on dates like 1970 or 2099.
    """
    age = F.col("age_seconds")
    issue = F.when(age < 0, "after_delivery").when(
        age > max_age_days * SECONDS_PER_DAY, "too_old"
    )
    return (
        parse_instants(raw_orders_df, ["order_ts"])
        .withColumn(
            "age_seconds", seconds_between(F.col("order_ts"), F.col(DELIVERED_AT))
        )
        .select(
            RECORD_NO, "order_id", "order_ts", DELIVERED_AT, age, issue.alias("issue")
        )
        .filter(F.isnotnull("issue"))
        .distinct()
    )


def build_status_history(raw_orders_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history for each order from its records in feed order.

    A period runs from the delivery of its first record to the start of the next period; the last
    has a null ``valid_to``. Records without an id or a valid status are ignored, and duplicates
    count once.
    """
    records_df = (
        get_clean_rows(normalize_orders(raw_orders_df))
        .filter(F.isnotnull("order_id"))
        .select("order_id", RECORD_NO, "status", DELIVERED_AT)
        .distinct()
    )
    is_period_start = ~F.col("status").eqNullSafe(F.col("previous.status"))
    numbered_df = (
        sort_within_groups(records_df, ["order_id"], [RECORD_NO])
        .with_previous("previous", ["status"])
        .with_running_sums(own_period=is_period_start.cast("int"))
        .rows()
    )

    # Also emit each period's first record into the previous period to supply its valid_to.
    period = F.col("own_period").cast("int")
    min_period = F.when(is_period_start & (period > 1), period - 1).otherwise(period)
    exploded_df = numbered_df.withColumn(
        "period_no", F.explode(F.sequence(min_period, period))
    )
    is_in_period = F.col("period_no") == period
    return exploded_df.groupBy("order_id", "period_no").agg(
        F.max(F.when(is_in_period, F.col("status"))).alias("status"),
        F.count_if(is_in_period).alias("record_count"),
        F.max(F.when(is_in_period & is_period_start, F.col(DELIVERED_AT))).alias(
            "valid_from"
        ),
        F.max(F.when(~is_in_period, F.col(DELIVERED_AT))).alias("valid_to"),
    )


def find_duplicate_submissions(
    orders_df: DataFrame, items_df: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after the customer's last identical basket.

    Baskets are compared by their value and two sums of 64-bit line hashes. Sums ignore line order,
    account for duplicate lines and combine map-side, which avoids collecting each order's lines.
    """
    line_cols = ("sku", "quantity", "unit_price")
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *line_cols).cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    baskets_df = items_df.groupBy("order_id").agg(
        total(line_value()).alias("basket_value"),
        F.concat_ws(":", *hash_sums).alias("fingerprint"),
    )
    joined_df = orders_df.select("order_id", "customer_id", "order_ts").join(
        baskets_df, "order_id"
    )
    group_cols = ["customer_id", "basket_value", "fingerprint"]
    lagged_df = (
        sort_within_groups(joined_df, group_cols, ["order_ts", "order_id"])
        .with_previous("previous", ["order_id", "order_ts"])
        .rows()
    )
    timestamps = F.col("previous.order_ts"), F.col("order_ts")
    return lagged_df.filter(
        micros_between(*timestamps) <= within_seconds * MICROS_PER_SECOND
    ).select(
        "order_id",
        "customer_id",
        F.col("previous.order_id").alias("previous_order_id"),
        seconds_between(*timestamps).alias("gap_seconds"),
        "basket_value",
    )
