"""Queries that run the cleaning jobs and individual rules on a dataset directory's feeds.

Jobs that split their output write to the new directory ``target``, or to scratch space by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.cleaning import bundle, feeds
from ordermill.concurrency import run_concurrently
from ordermill.functions.times import utc_date
from ordermill.model import (
    CUSTOMERS,
    DELIVERED_AT,
    RECORD_NO,
    STATUS_SYNONYMS,
    STATUSES,
)
from ordermill.operators import constraints, rules
from ordermill.operators.outcomes import Split, is_rejected, split
from ordermill.operators.reshape import union_with_source
from ordermill.scratch import make_scratch_path
from ordermill.sinks.split import write_split
from ordermill.sources.dataset import Dataset


def _delivered(df: DataFrame, target: str | None) -> DataFrame:
    target = target or make_scratch_path(df.sparkSession, "cleaned")
    return bundle.write_by_outcome(df, target).drop(DELIVERED_AT)


def clean_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Tag customers with an outcome: keep the earliest signup per email, reject invalid emails."""
    return _delivered(
        feeds.clean_customers(Dataset(spark, data_dir)["raw_customers"]), target
    )


def clean_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast orders and tag each with an outcome, requiring a valid status and a clean customer."""
    dataset = Dataset(spark, data_dir)
    customers = feeds.clean_customers(dataset["raw_customers"])
    return _delivered(feeds.clean_orders(dataset["raw_orders"], customers), target)


def clean_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast items and tag each with an outcome, requiring a positive quantity and a clean order."""
    cleaned = bundle.clean_bundle(Dataset(spark, data_dir).feeds())
    return _delivered(cleaned["order_items"], target)


def clean_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support tickets with normalized emails and UTC timestamps."""
    return feeds.clean_generic(Dataset(spark, data_dir)["support_tickets"])


def reject_cascade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean all feeds and the tickets, parent tables first, and return every rejected row."""
    dataset = Dataset(spark, data_dir)
    tables = {**dataset.feeds(), "tickets": dataset["support_tickets"]}
    cleaned = bundle.write_cleaned_bundle(
        tables, target or make_scratch_path(spark, "cleaned")
    )
    rejects = bundle.union_rejected_rows(cleaned, RECORD_NO, "customer_id", "order_id")
    return rejects.select(
        "table_name", RECORD_NO, "reject_reason", "customer_id", "order_id"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by email using only feed order, as for a source without signup dates."""
    customers = Dataset(spark, data_dir)["raw_customers"]
    return feeds.deduplicate_by_email(
        customers.select("email", RECORD_NO, "customer_id", "full_name")
    )


def timestamps_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw timestamp string with its parsed UTC timestamp and date."""
    orders = Dataset(spark, data_dir)["raw_orders"]
    raw_timestamps = orders.select(
        RECORD_NO, F.col("order_ts").alias("raw_text"), "order_ts"
    )
    parsed = rules.parse_instants(raw_timestamps, ["order_ts"])
    return parsed.withColumn("order_date", utc_date(F.col("order_ts")))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast item quantities to integers and prices to decimals; invalid values become null."""
    items = feeds.cast_measures(Dataset(spark, data_dir)["raw_order_items"])
    return items.select(RECORD_NO, "quantity", "unit_price")


def status_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize order statuses, defaulting unknown values to ``invalid``."""
    orders = Dataset(spark, data_dir)["raw_orders"]
    statuses = orders.select(
        RECORD_NO, "order_id", F.col("status").alias("raw_status"), "status"
    )
    return rules.default_unknown_terms(
        statuses, "status", STATUSES, "invalid", STATUS_SYNONYMS, flag="defaulted"
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the customer feed's string columns."""
    return rules.trim_text(Dataset(spark, data_dir)["raw_customers"]).drop(DELIVERED_AT)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the customer feed to the landing table schema and list each row's invalid columns."""
    customers = constraints.conform_to_schema(
        Dataset(spark, data_dir)["raw_customers"], CUSTOMERS
    )
    bad_columns = F.coalesce(
        F.map_keys(constraints.INVALID_VALUES_COL), F.array()
    ).alias("bad_columns")
    return customers.select(RECORD_NO, *CUSTOMERS.column_names, bad_columns)


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw email with the trimmed, lowercase form used for comparison."""
    customers = Dataset(spark, data_dir)["raw_customers"]
    emails = customers.select(RECORD_NO, F.col("email").alias("raw_email"), "email")
    return rules.normalize_email(emails)


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the email of every customer row, including rows that deduplication would drop."""
    customers = Dataset(spark, data_dir)["raw_customers"]
    return rules.reject_invalid_email(
        customers.select(RECORD_NO, "customer_id", "email")
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw signup date string with its parsed UTC date."""
    customers = Dataset(spark, data_dir)["raw_customers"]
    dates = customers.select(
        RECORD_NO, F.col("signup_date").alias("raw_text"), "signup_date"
    )
    return rules.parse_dates(dates, ["signup_date"])


def dedup_keep_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by normalized email, valid or not, keeping the earliest signup."""
    customers = feeds.normalize_customers(Dataset(spark, data_dir)["raw_customers"])
    return feeds.deduplicate_by_email(
        customers.drop(DELIVERED_AT), feeds.SIGNUP_SORT_COLUMNS
    )


def status_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize order statuses and reject unknown ones; rejected rows keep their raw status."""
    orders = Dataset(spark, data_dir)["raw_orders"].select(
        RECORD_NO, "order_id", "status"
    )
    return rules.reject_unknown_terms(orders, "status", STATUSES, STATUS_SYNONYMS)


def nonpositive_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strictest policy: reject items whose quantity or unit price is not positive."""
    items = rules.reject_nonpositive(cast_numeric(spark, data_dir), "quantity")
    return rules.reject_nonpositive(items, "unit_price")


def absolute_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the most lenient policy: take the absolute value of item quantity and unit price."""
    items = rules.repair_sign(cast_numeric(spark, data_dir), "quantity")
    return rules.repair_sign(items, "unit_price")


def _split_orphan_items(dataset: Dataset) -> Split:
    items = dataset["raw_order_items"].select(RECORD_NO, "order_id", "line_no")
    return split(
        rules.reject_orphans(
            items, dataset["raw_orders"], ["order_id"], "missing_order"
        )
    )


def referential_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose order ID exists in the raw orders, ignoring all other validation."""
    return _split_orphan_items(Dataset(spark, data_dir)).clean


def referential_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose order ID is null or missing from the raw orders."""
    return _split_orphan_items(Dataset(spark, data_dir)).rejected
