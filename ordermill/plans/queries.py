"""Entry points that run warehouse jobs from a dataset directory into a new warehouse.

The warehouse is created at ``target``, or in scratch space by default. Jobs that need existing
data seed the warehouse with the dataset's stored tables.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.revenue import daily_metrics
from ordermill.analytics.sales import summarize_by_status
from ordermill.cleaning.bundle import (
    UNIQUE_COLUMNS_AFTER_CLEANING,
    clean_and_materialize_bundle,
)
from ordermill.functions.text import normalize_text
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, TableSpec
from ordermill.operators.reshape import union_with_source
from ordermill.plans import erasure, monthly, refresh, replay, strict, upsert
from ordermill.scratch import materialize, make_scratch_path
from ordermill.sinks.tables import TableStore
from ordermill.sinks.warehouse import Warehouse
from ordermill.sources.dataset import Dataset

_STORED = "stored"
_FEEDS = "feeds"


def setup_landing_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Set up and populate a warehouse, rerun the setup, and describe the landing schemas."""
    warehouse = Warehouse.temporary(spark, target).set_up()
    warehouse.append_trusted(Dataset(spark, data_dir).stored(), _STORED)
    return warehouse.set_up().describe()


def load_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run two all-or-nothing loads: the stored tables, then the cleaned feeds."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, target)
    stored_results = strict.load_strict(warehouse, dataset.stored(), _STORED)
    feed_results = strict.load_strict(
        warehouse, clean_and_materialize_bundle(dataset.feeds()), _FEEDS
    )
    attempts = {
        1: strict.load_results_to_df(spark, stored_results),
        2: strict.load_results_to_df(spark, feed_results),
    }
    return union_with_source(attempts, "attempt")


def incremental_monthly_loads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and load the feeds month by month, and return the load journal."""
    feeds = Dataset(spark, data_dir).feeds()
    return monthly.load_by_month(Warehouse.temporary(spark, target), feeds)


def erase_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Erase stored customers with an account support ticket and report before and after counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark, target)
    warehouse.append_trusted(dataset.stored(), _STORED)
    requests = dataset["support_tickets"].filter(
        normalize_text(F.col("topic")) == "account"
    )
    erasure.erase_customers(warehouse, requests)
    before = erasure.count_customer_records(*dataset.stored().values())
    after = erasure.count_customer_records(
        *(warehouse.landing(spec).read() for spec in TABLES)
    )
    return erasure.build_erasure_report(before, after)


def refresh_daily_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily metrics for stored orders, then apply the feed's late-arriving status changes."""
    dataset = Dataset(spark, data_dir)
    orders, items = dataset.orders_and_items()
    table = refresh.get_daily_metrics_table(
        TableStore(spark, target or make_scratch_path(spark, "marts"))
    )
    table.replace(daily_metrics(orders, items))
    return refresh.refresh_daily_table(table, orders, items, dataset["raw_orders"])
