"""Streaming jobs that ingest orders and upsert the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from ordermill.cleaning.feeds import normalize_orders
from ordermill.functions.conditions import any_of
from ordermill.model import CUSTOMERS, DELIVERED_AT, ORDERS, RECORD_NO
from ordermill.operators.footprint import KeyRangeSummary
from ordermill.operators.outcomes import CLEAN, OUTCOME_COL, is_rejected, reject_where
from ordermill.operators.rules import reject_orphans
from ordermill.scratch import materialize
from ordermill.sinks.tables import KeyedTable
from ordermill.sources.json_lines import parse_json_lines
from ordermill.streaming.job import StreamJob


class OrderIngestJob(StreamJob):
    """Parses and cleans order JSON lines, and appends clean orders and rejects to separate tables.

    ``customers`` is a static table with one row per known customer.
    """

    def __init__(self, spark: SparkSession, target: str | None, customers: DataFrame):
        super().__init__(spark, target)
        self.customers = customers
        schema = f"file_id bigint, line_no int, {ORDERS.schema.toDDL()}"
        self.orders = self.store.table("orders", schema)
        self.rejects = self.store.table(
            "rejects", f"{schema}, outcome string, line_text string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = reject_where(
            parse_json_lines(stream_df), F.col("malformed"), "malformed"
        )
        return normalize_orders(parsed_df.drop("malformed"))

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        join_keys = CUSTOMERS.key
        batch_df = materialize(batch_df, "orders")
        customers_df = KeyRangeSummary(batch_df, join_keys, *join_keys).narrow(
            self.customers, *join_keys
        )
        cleaned_df = reject_orphans(
            batch_df, customers_df, join_keys, "missing_customer", unique=True
        )
        cleaned_df = cleaned_df.withColumn(
            "line_text", F.when(is_rejected(), F.col("line_text"))
        )
        self.store.route(
            cleaned_df, batch_name, {self.rejects: is_rejected()}, otherwise=self.orders
        )

    def read(self) -> DataFrame:
        """Return every line ingested so far, with its outcome."""
        clean_df = self.orders.read().withColumn(OUTCOME_COL, F.lit(CLEAN))
        return clean_df.unionByName(self.rejects.read().drop("line_text"))


class OrderUpsertJob(StreamJob):
    """Upserts orders versioned by ``record_no``, so a stale version never overwrites a newer one.

    Rows missing a valid status, order ID, customer ID or parseable timestamp are quarantined.
    """

    def __init__(self, spark: SparkSession, target: str | None):
        super().__init__(spark, target)
        versioned_schema = ORDERS.schema.add(RECORD_NO, LongType())
        self.orders = KeyedTable(
            self.store.table("orders", versioned_schema), ORDERS.key, RECORD_NO
        )
        feed_schema = ORDERS.schema.add(RECORD_NO, LongType()).add(
            DELIVERED_AT, TimestampType()
        )
        self.quarantine = self.store.table(
            "quarantine", feed_schema.add(OUTCOME_COL, StringType())
        )

    def begin_with(self, orders_df: DataFrame) -> OrderUpsertJob:
        """Seed the table once with existing orders. Any version from the feed supersedes them."""
        self.orders.begin_with(orders_df.withColumn(RECORD_NO, F.lit(None)))
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_incomplete = any_of(map(F.isnull, ORDERS.required))
        return reject_where(normalize_orders(stream_df), is_incomplete, "missing_value")

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        self.store.route(
            batch_df,
            batch_name,
            {self.quarantine: is_rejected()},
            otherwise=self.orders.log,
        )
        self.orders.merge_if_due()

    def read(self) -> DataFrame:
        return self.orders.read()
