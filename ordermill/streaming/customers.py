"""Streaming deduplication of customers by email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.cleaning.feeds import SIGNUP_SORT_COLUMNS, normalize_customers
from ordermill.functions.text import is_email
from ordermill.model import RECORD_NO
from ordermill.operators.ranking import first_by
from ordermill.sinks.tables import KeyedTable
from ordermill.streaming.job import StreamJob, is_replay

_SCHEMA = (
    "email string, record_no bigint, customer_id bigint, full_name string, signup_date date, "
    "rows_seen bigint"
)


class CustomerDedupJob(StreamJob):
    """Keeps the earliest signup for each valid email, regardless of arrival order.

    The state store holds one row per email. ``rows_seen`` increases with every update to an email,
    so it also serves as the output table's version column.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str | None):
        super().__init__(spark, target)
        self.customers = KeyedTable(
            self.store.table("customers", _SCHEMA), ["email"], "rows_seen"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        customer_struct = F.struct(RECORD_NO, "customer_id", "full_name", "signup_date")
        earliest_signup = first_by(customer_struct, SIGNUP_SORT_COLUMNS)
        return (
            normalize_customers(stream_df)
            .filter(is_email(F.col("email")))
            .groupBy("email")
            .agg(earliest_signup.alias("kept"), F.count("*").alias("rows_seen"))
            .select("email", "kept.*", "rows_seen")
        )

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        if not is_replay(batch_df, self.customers.log, batch_name):
            self.customers.log.append(batch_df, batch_name)
            self.customers.merge_if_due()

    def read(self) -> DataFrame:
        return self.customers.read()
