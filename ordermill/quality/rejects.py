"""Reports on rows rejected during cleaning: counts, daily rates, causes and revenue impact.

``cleaned_dfs`` maps table names to DataFrames labelled with outcomes, as returned by
:func:`ordermill.cleaning.bundle.clean_bundle`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.sales import line_value, total
from ordermill.cleaning.bundle import union_rejected_rows
from ordermill.functions.numbers import ratio
from ordermill.functions.times import utc_date
from ordermill.model import DELIVERED_AT, RECORD_NO
from ordermill.operators.joins import lookup
from ordermill.operators.outcomes import OUTCOME_COL, is_rejected, get_rejected_rows
from ordermill.operators.ranking import top_per_group
from ordermill.operators.reshape import union_with_source
from ordermill.scratch import materialize


def summarize_outcomes(cleaned_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and outcome, with each outcome's share of the table."""
    outcomes_df = union_with_source(
        {name: df.select(OUTCOME_COL) for name, df in cleaned_dfs.items()}
    )
    return (
        outcomes_df.groupBy("table_name", OUTCOME_COL)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "rows_processed", F.sum("row_count").over(Window.partitionBy("table_name"))
        )
        .withColumn("share", ratio(F.col("row_count"), F.col("rows_processed")))
    )


def compute_daily_reject_rates(cleaned_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each feed's reject rate per UTC delivery date and over the preceding seven days."""
    date = utc_date(F.col(DELIVERED_AT)).alias("delivery_date")
    daily_counts_df = (
        union_with_source(
            {name: df.select(date, OUTCOME_COL) for name, df in cleaned_dfs.items()}
        )
        .groupBy("table_name", "delivery_date")
        .agg(
            F.count("*").alias("rows_processed"),
            F.count_if(is_rejected()).alias("rows_rejected"),
        )
    )
    date_window = Window.partitionBy("table_name").orderBy(F.unix_date("delivery_date"))
    prior_week = date_window.rangeBetween(-7, -1)
    rejected = F.col("rows_rejected")
    processed = F.col("rows_processed")
    return daily_counts_df.withColumns(
        {
            "reject_rate": ratio(rejected, processed),
            "prior_week_rate": ratio(
                F.sum(rejected).over(prior_week), F.sum(processed).over(prior_week)
            ),
        }
    )


def sample_rejects(
    cleaned_dfs: Mapping[str, DataFrame], size: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct rejected records per table and reason.

    Records are ordered by a seeded hash, so the sample is independent of partitioning and row order.
    """
    strata_cols = ["table_name", "reject_reason"]
    rejected_df = materialize(
        union_rejected_rows(cleaned_dfs, RECORD_NO).distinct(), "rejects"
    )
    sizes_df = rejected_df.groupBy(*strata_cols).agg(F.count("*").alias("stratum_size"))
    sort_hash = F.xxhash64(F.lit(seed), *strata_cols, RECORD_NO)
    sample_df = top_per_group(
        rejected_df, strata_cols, [sort_hash, RECORD_NO], size, "draw_no"
    )
    return sample_df.join(sizes_df, strata_cols).select(
        *strata_cols, "draw_no", "stratum_size", RECORD_NO
    )


def _get_order_reject_reasons(
    customers_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return, for each order id, the reason its latest version would be rejected."""
    email_flags_df = (
        customers_df.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.bool_or(F.col(OUTCOME_COL) == "invalid_email").alias("bad_email"))
    )
    latest_df = (
        orders_df.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max_by("customer_id", RECORD_NO).alias("customer_id"),
            F.max_by(F.col(OUTCOME_COL) == "invalid_status", RECORD_NO).alias(
                "bad_status"
            ),
        )
    )
    cause = (
        F.when(F.col("bad_status"), "invalid_status")
        .when(F.isnull("bad_email"), "unknown_customer")
        .when(F.col("bad_email"), "invalid_email")
        .otherwise("superseded_customer")
    )
    return lookup(latest_df, email_flags_df, ["customer_id"]).select(
        "order_id", cause.alias("cause")
    )


def lost_revenue_by_cause(
    customers_df: DataFrame, orders_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Aggregate rejected item counts and revenue by root cause, tracing cascaded rejections."""
    has_invalid_quantity = F.col(OUTCOME_COL) == "invalid_quantity"
    value = F.when(~has_invalid_quantity, line_value()).alias("value")
    rejected_df = (
        get_rejected_rows(items_df)
        .select(RECORD_NO, "order_id", OUTCOME_COL, value)
        .distinct()
    )
    parent_cause = F.coalesce("cause", F.lit("unknown_order"))
    return (
        lookup(
            rejected_df,
            _get_order_reject_reasons(customers_df, orders_df),
            ["order_id"],
        )
        .groupBy(
            F.when(has_invalid_quantity, F.col(OUTCOME_COL))
            .otherwise(parent_cause)
            .alias("root_cause")
        )
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("orders_count"),
            total("value").alias("lost_revenue"),
        )
    )
