"""Entry points that run the streaming jobs over the files currently in a dataset directory.

Given the ``target`` of an earlier run, a job resumes from that run's checkpoint. Without a
target, it starts from the beginning in a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.dataset import Dataset
from ordermill.streaming.customers import CustomerDedupJob
from ordermill.streaming.items import ItemViolationCountsJob, ItemOrderJoinJob, arrivals
from ordermill.streaming.orders import OrderUpsertJob, OrderIngestJob
from ordermill.streaming.revenue import DailyMetricsJob, WeeklyTopSkusJob


def stream_ingest_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse and clean streamed order JSON lines, and validate them against stored customers."""
    dataset = Dataset(spark, data_dir)
    job = OrderIngestJob(spark, target, dataset["stored_customers"])
    return job.catch_up(dataset.stream("order_json_lines"))


def stream_dedup_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the customer stream, keeping the earliest signup for each valid email."""
    dataset = Dataset(spark, data_dir)
    return CustomerDedupJob(spark, target).catch_up(dataset.stream("raw_customers"))


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each streamed order's latest valid version into a table seeded with stored orders."""
    dataset = Dataset(spark, data_dir)
    job = OrderUpsertJob(spark, target).begin_with(dataset["stored_orders"])
    return job.catch_up(dataset.stream("raw_orders"))


def stream_match_items_to_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Left join each streamed item to its order's records delivered within one day of it."""
    dataset = Dataset(spark, data_dir)
    combined_df = arrivals(
        dataset.stream("raw_order_items"), dataset.stream("raw_orders")
    )
    return ItemOrderJoinJob(spark, target).catch_up(combined_df)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily order count, revenue and average order value from a stream of order lines."""
    dataset = Dataset(spark, data_dir)
    job = DailyMetricsJob(spark, target, dataset["stored_orders"])
    return job.catch_up(dataset.stream("stored_order_items"))


def stream_top_skus(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each week's top ten SKUs by revenue from a stream of orders."""
    dataset = Dataset(spark, data_dir)
    job = WeeklyTopSkusJob(spark, target, dataset["stored_order_items"])
    return job.catch_up(dataset.stream("stored_orders"))


def stream_item_fault_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count item duplicates, missing keys, invalid quantities and negative prices.

    Counts are aggregated over one-day sliding windows.
    """
    dataset = Dataset(spark, data_dir)
    return ItemViolationCountsJob(spark, target).catch_up(
        dataset.stream("raw_order_items")
    )
