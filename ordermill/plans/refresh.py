"""Incrementally refresh the daily revenue table with late-arriving order status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.revenue import DAILY_SCHEMA, daily_metrics
from ordermill.cleaning.feeds import normalize_orders
from ordermill.functions.times import utc_date
from ordermill.model import RECORD_NO
from ordermill.operators.outcomes import get_clean_rows
from ordermill.operators.ranking import get_latest_records
from ordermill.scratch import materialize
from ordermill.sinks.tables import BatchTable, TableStore

_APPLIED_SCHEMA = (
    f"order_id bigint, applied struct<{RECORD_NO}: bigint, status: string>"
)


def get_daily_metrics_table(store: TableStore) -> BatchTable:
    return store.table("daily_metrics", DAILY_SCHEMA)


def get_latest_statuses(order_feed: DataFrame) -> DataFrame:
    """Return each order's latest valid status and its record number as a ``delivered`` struct."""
    valid_orders = get_clean_rows(normalize_orders(order_feed)).filter(
        F.isnotnull("order_id")
    )
    latest = get_latest_records(valid_orders, ["order_id"], RECORD_NO)
    return latest.select("order_id", F.struct(RECORD_NO, "status").alias("delivered"))


def refresh_daily_table(
    table: BatchTable, orders: DataFrame, items: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Apply the feed's status changes to a daily table that was built from ``orders``.

    A state table tracks the last record applied to each order, so ``order_feed`` may be full or
    incremental, and an order may revert to an earlier status. Only dates with a new order record
    are recomputed, from their orders rather than by adjusting totals. State is saved after the
    table is replaced, so reruns are idempotent even after an interruption. Dates with no remaining
    sales are removed. Returns the refreshed table, with ``changed`` set on new and updated dates.
    """
    state_table = table.store.table(f"{table.name}_statuses", _APPLIED_SCHEMA)
    dated_orders = orders.withColumn("date", utc_date(F.col("order_ts")))
    is_newer = f"delivered <> applied AND delivered.{RECORD_NO} >= applied.{RECORD_NO}"
    needs_update = F.isnull("applied") | F.expr(is_newer)
    feed_with_state = get_latest_statuses(order_feed).join(
        state_table.read(), "order_id", "full"
    )
    statuses = feed_with_state.join(dated_orders, "order_id").select(
        "order_id",
        F.when(needs_update, F.col("delivered"))
        .otherwise(F.col("applied"))
        .alias("applied"),
        F.when(needs_update, F.col("date")).alias("date"),
    )
    statuses = materialize(statuses, "statuses")
    # Safe to broadcast: there is at most one row per calendar date.
    affected_dates = F.broadcast(statuses.select("date").distinct())

    affected_orders = dated_orders.join(affected_dates, "date", "left_semi")
    affected_items = items.join(affected_orders, "order_id", "left_semi")
    updated_orders = affected_orders.join(
        statuses.drop("date"), "order_id", "left"
    ).withColumn("status", F.coalesce("applied.status", "status"))
    previous_metrics = table.read()
    unaffected_metrics = previous_metrics.join(affected_dates, "date", "left_anti")
    table.replace(
        unaffected_metrics.unionByName(daily_metrics(updated_orders, affected_items))
    )
    state_table.replace(statuses)

    metrics = F.struct("orders_count", "total_revenue")
    comparison = table.read().join(
        previous_metrics.select("date", metrics.alias("before")), "date", "left"
    )
    return comparison.withColumn("changed", ~metrics.eqNullSafe(F.col("before"))).drop(
        "before"
    )
