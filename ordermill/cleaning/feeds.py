"""Cleaning rules for each feed. Cleaning returns all input rows, labelled with an ``outcome``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampType

from ordermill.model import MONEY, RECORD_NO, STATUS_SYNONYMS, STATUSES, TableSpec
from ordermill.operators import rules
from ordermill.operators.outcomes import get_clean_rows, ensure_outcome_column
from ordermill.operators.ranking import first_by, keep_first

# Sort order that decides which account is kept when deduplicating by email.
SIGNUP_SORT_COLUMNS = ("signup_date", "customer_id", RECORD_NO)

AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def parse_datetime_columns(
    rows: DataFrame, table: TableSpec | None, formats: Sequence[str]
) -> DataFrame:
    """Parse date and timestamp columns before cleaning, with extra source-specific ``formats``."""
    if table is None:
        return rules.parse_instants(rows, AUDIT_TIMESTAMP_COLUMNS, formats)
    datetime_specs = (
        spec
        for spec in table.columns
        if isinstance(spec.data_type, DateType | TimestampType)
    )
    return rules.cast_columns(
        rows, {spec.name: spec.data_type for spec in datetime_specs}, formats
    )


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Normalise the email and parse the signup date."""
    return rules.parse_dates(rules.normalize_email(customers), ["signup_date"])


def clean_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate by email, keeping the earliest signup, then reject it if the email is invalid.

    Duplicates are labelled ``superseded``. Feed order is used if there is no signup date column.
    """
    customers = normalize_customers(customers)
    columns = customers.columns
    if "email" not in columns:
        return ensure_outcome_column(customers)
    preferred_columns = (
        SIGNUP_SORT_COLUMNS if "signup_date" in columns else (RECORD_NO,)
    )
    order_by = [name for name in preferred_columns if name in columns] or columns
    return rules.reject_invalid_email(keep_first(customers, ["email"], order_by))


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Parse timestamp and amount, and normalise the status or reject it as ``invalid_status``."""
    return (
        orders.transform(rules.parse_instants, ["order_ts"])
        .transform(rules.cast_columns, {"total_amount": MONEY})
        .transform(rules.reject_unknown_terms, "status", STATUSES, STATUS_SYNONYMS)
    )


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Normalise orders and reject those without a clean customer as ``missing_customer``.

    Orders of a superseded customer are also rejected, not reassigned to the surviving account.
    """
    orders = normalize_orders(orders)
    valid_customers = get_clean_rows(customers)
    return rules.reject_orphans(
        orders, valid_customers, ["customer_id"], "missing_customer"
    )


def cast_measures(items: DataFrame) -> DataFrame:
    """Cast ``quantity`` to long and ``unit_price`` to the ``MONEY`` type."""
    return rules.cast_columns(items, {"quantity": LongType(), "unit_price": MONEY})


def clean_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Reject ``invalid_quantity`` rows, fix negative prices, then reject ``missing_order`` rows."""
    return (
        cast_measures(items)
        .transform(rules.reject_nonpositive, "quantity")
        .transform(rules.repair_sign, "unit_price")
        .transform(
            rules.reject_orphans, get_clean_rows(orders), ["order_id"], "missing_order"
        )
    )


def clean_generic(rows: DataFrame) -> DataFrame:
    """Apply the fallback rules: normalise email and audit timestamps without rejecting rows."""
    return rules.parse_instants(rules.normalize_email(rows), AUDIT_TIMESTAMP_COLUMNS)


def deduplicate_by_email(
    rows: DataFrame, order_by: Sequence[str] = (RECORD_NO,)
) -> DataFrame:
    """Return the first row per normalised email (feed order by default), with ``dropped_rows``."""
    values = F.struct(*(name for name in rows.columns if name != "email"))
    return (
        rules.normalize_email(rows)
        .groupBy("email")
        .agg(
            first_by(values, order_by).alias("first"),
            (F.count("*") - 1).alias("dropped_rows"),
        )
        .select("email", "first.*", "dropped_rows")
    )
