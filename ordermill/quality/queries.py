"""Run data quality audits on the feeds and stored tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ordermill.cleaning import feeds
from ordermill.cleaning.bundle import clean_bundle, role_of
from ordermill.concurrency import run_concurrently
from ordermill.model import DELIVERED_AT, MONEY, RECORD_NO, TABLES
from ordermill.operators import rules
from ordermill.operators.outcomes import OUTCOME_COL, get_clean_rows
from ordermill.operators.reshape import union_with_source, union_all
from ordermill.quality import checks, orders, products, rejects
from ordermill.scratch import materialize, make_scratch_path
from ordermill.sinks.split import write_report
from ordermill.sources.dataset import Dataset

# The skew-prone key column of each feed.
_KEY_COLUMNS = {"customers": "email", "orders": "customer_id", "order_items": "sku"}


def _label_feed_outcomes(data: Dataset) -> dict[str, DataFrame]:
    """Label each feed row with its cleaning outcome.

    Parent tables are materialized because both cascading rejection and the audit read them.
    """

    def materialize_if_parent(name: str, df: DataFrame) -> DataFrame:
        if name == "order_items":
            return df
        required_cols = {
            RECORD_NO,
            DELIVERED_AT,
            "customer_id",
            "order_id",
            OUTCOME_COL,
        }
        return materialize(
            df.select(sorted(required_cols.intersection(df.columns))), name
        )

    return clean_bundle(data.feeds(), materialize_if_parent)


def check_not_null(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count missing and unparseable values per required column; write failing rows to ``target``."""
    target = target or make_scratch_path(spark, "null-violations")

    def check_feed(name: str, df: DataFrame) -> DataFrame:
        violations_df = write_report(
            checks.null_violations(df, role_of(name)), f"{target}/{name}"
        )
        return checks.summarize_nulls(df, violations_df, role_of(name))

    return union_with_source(
        run_concurrently(spark, check_feed, Dataset(spark, data_dir).feeds())
    )


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that would violate a value rule if loaded without cleaning."""
    raw_dfs = Dataset(spark, data_dir).feeds()
    return union_with_source(
        {t.name: checks.find_rule_violations(raw_dfs[t.name], t) for t in TABLES}
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys and emails that are duplicated within the feeds or already stored."""
    data = Dataset(spark, data_dir)
    raw_dfs, stored_dfs = data.feeds(), data.stored()
    return union_all(
        checks.find_key_collisions(raw_dfs[t.name], stored_dfs[t.name], t)
        for t in TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the feeds with no match in the parent's feed or stored table."""
    data = Dataset(spark, data_dir)
    raw_dfs, stored_dfs = data.feeds(), data.stored()
    missing_key_dfs = {
        table.name: checks.find_missing_parent_keys(
            raw_dfs[table.name],
            *parent.key,
            raw_dfs[parent.name],
            stored_dfs[parent.name],
        )
        for table in TABLES
        if (parent := table.parent)
    }
    return union_with_source(missing_key_dfs)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's clean, superseded and rejected rows by reason."""
    return rejects.summarize_outcomes(_label_feed_outcomes(Dataset(spark, data_dir)))


def daily_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's reject rate per delivery date with its rate over the prior week."""
    return rejects.compute_daily_reject_rates(
        _label_feed_outcomes(Dataset(spark, data_dir))
    )


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 25 rejects per reason for manual review."""
    return rejects.sample_rejects(_label_feed_outcomes(Dataset(spark, data_dir)))


def rejected_revenue_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue excluded from reports by root cause of rejection."""
    return rejects.lost_revenue_by_cause(
        *_label_feed_outcomes(Dataset(spark, data_dir)).values()
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose stated total does not match the sum of their lines."""
    return orders.find_unreconciled_totals(*Dataset(spark, data_dir).orders_and_items())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history from its successive feed records."""
    return orders.build_status_history(Dataset(spark, data_dir)["raw_orders"])


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that duplicate a customer's basket within five minutes under a new id."""
    return orders.find_duplicate_submissions(
        *Dataset(spark, data_dir).orders_and_items()
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lines priced far from their product's median."""
    return products.price_outliers(Dataset(spark, data_dir)["stored_order_items"])


def category_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for stored lines where it is missing or inconsistent."""
    return products.suggest_category_repairs(
        Dataset(spark, data_dir)["stored_order_items"]
    )


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants of stored SKUs, with their misattributed revenue."""
    return products.find_sku_variants(Dataset(spark, data_dir)["stored_order_items"])


def implausible_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed orders dated after their delivery or more than two years before it."""
    return orders.find_implausible_timestamps(Dataset(spark, data_dir)["raw_orders"])
