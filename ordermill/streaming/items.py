"""Streaming jobs for the item feed: windowed data quality counts and item-to-order joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.cleaning.feeds import cast_measures
from ordermill.functions.conditions import any_of
from ordermill.functions.times import micros_between, seconds_between
from ordermill.model import DELIVERED_AT, ORDER_ITEMS, RECORD_NO
from ordermill.operators.joins import flag_matches, skew_join
from ordermill.operators.reshape import union_with_source
from ordermill.scratch import materialize
from ordermill.streaming.history import HistoryLog
from ordermill.streaming.job import StreamJob

_VIOLATION_COLS = ("missing_keys", "invalid_quantities", "negative_prices")
_COUNT_COLS = ("row_count", "record_count", *_VIOLATION_COLS)


def _delivery_micros() -> Column:
    return F.unix_micros(DELIVERED_AT)


class ItemViolationCountsJob(StreamJob):
    """Counts rows, distinct records and rule violations in sliding windows of delivery time.

    Duplicates may arrive in any batch. They all count as rows, but a record and its violations
    are counted only in the first batch that logs it.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None,
        length: str = "1 day",
        slide: str = "6 hours",
    ):
        super().__init__(spark, target)
        self.length = length
        self.slide = slide
        flags_ddl = ", ".join(f"{name} boolean" for name in _VIOLATION_COLS)
        record_schema = (
            f"record_no bigint, delivered_at timestamp, copies bigint, {flags_ddl}"
        )
        self.history = HistoryLog(
            self.store, "records", record_schema, [RECORD_NO], _delivery_micros()
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLS)
        self.windows = self.store.table(
            "fault_counts", f"window_start timestamp, {counts_ddl}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cast_measures(stream_df).select(
            RECORD_NO,
            DELIVERED_AT,
            any_of(map(F.isnull, ORDER_ITEMS.key)).alias("missing_keys"),
            any_of([F.isnull("quantity"), F.col("quantity") <= 0]).alias(
                "invalid_quantities"
            ),
            any_of([F.col("unit_price") < 0]).alias("negative_prices"),
        )

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        row_count = F.count("*").alias("copies")
        logged_batch = self.history.add(
            batch_df.groupBy(batch_df.columns).agg(row_count), batch_name
        )
        is_new = ~F.col("seen")
        increments_df = flag_matches(
            logged_batch.rows, logged_batch.earlier, [RECORD_NO], "seen"
        ).select(
            F.window(DELIVERED_AT, self.length, self.slide)["start"].alias(
                "window_start"
            ),
            F.col("copies").alias("row_count"),
            is_new.cast("bigint").alias("record_count"),
            *(
                (is_new & F.col(name)).cast("bigint").alias(name)
                for name in _VIOLATION_COLS
            ),
        )
        by_window = (
            self.windows.read().unionByName(increments_df).groupBy("window_start")
        )
        self.windows.replace(
            by_window.agg(*(F.sum(name).alias(name) for name in _COUNT_COLS)),
            batch_name,
        )

    def read(self) -> DataFrame:
        return self.windows.read()


def arrivals(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Union the item and order feeds into the input stream for :class:`ItemOrderJoinJob`."""
    columns = (RECORD_NO, "order_id", DELIVERED_AT)
    return union_with_source(
        {"item": items_df.select(*columns), "order": orders_df.select(*columns)}, "feed"
    )


class ItemOrderJoinJob(StreamJob):
    """Joins items to their order's records when delivery times are at most ``tolerance`` apart.

    Either side may arrive first, and the other may be arbitrarily late. An item with no match is
    therefore written as unmatched immediately, and is reported as such until a match is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str | None,
        tolerance: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, target)
        self.tolerance_micros = tolerance // timedelta(microseconds=1)
        record_schema = (
            "feed string, record_no bigint, order_id bigint, delivered_at timestamp"
        )
        self.history = HistoryLog(
            self.store, "arrivals", record_schema, ["order_id"], _delivery_micros()
        )
        pair_schema = "item_record_no bigint, order_record_no bigint, order_id bigint, wait_seconds bigint"
        self.matched = self.store.table("matched", pair_schema)
        self.unmatched = self.store.table("unmatched_on_arrival", pair_schema)

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        logged_batch = self.history.add(
            batch_df.distinct(), batch_name, margin=self.tolerance_micros
        )
        combined_df = union_with_source(
            {"now": logged_batch.rows, "earlier": logged_batch.earlier}, "arrival"
        )
        is_new = F.bool_and(F.col("arrival") == "now").alias("is_new")
        records_df = materialize(
            combined_df.groupBy(*batch_df.columns).agg(is_new), "arrivals"
        )
        items_df = records_df.filter("feed = 'item'").withColumnRenamed(
            RECORD_NO, "item_record_no"
        )
        orders_df = records_df.filter("feed = 'order'").withColumnRenamed(
            RECORD_NO, "order_record_no"
        )

        self.matched.append(self._new_pairs(items_df, orders_df), batch_name)
        matched_keys_df = (
            self.matched.read(batch_name).select("item_record_no").distinct()
        )
        unmatched_df = items_df.filter("is_new").join(
            matched_keys_df, "item_record_no", "left_anti"
        )
        null_order_cols = dict.fromkeys(
            ("order_record_no", "wait_seconds"), F.lit(None)
        )
        self.unmatched.append(unmatched_df.withColumns(null_order_cols), batch_name)

    def read(self) -> DataFrame:
        """Return all matched pairs, plus one row with no order record for each unmatched item."""
        matched_df = self.matched.read()
        matched_keys_df = matched_df.select("item_record_no").distinct()
        unmatched_df = self.unmatched.read().join(
            matched_keys_df, "item_record_no", "left_anti"
        )
        return matched_df.unionByName(unmatched_df)

    def _new_pairs(self, items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        """Join on order ID and time bucket, so hot keys only compare records that are close in time.

        Earlier records on both sides were already joined, so earlier orders join only to new items.
        """
        bucket_width = self.tolerance_micros
        bucket = _delivery_micros() - F.pmod(_delivery_micros(), F.lit(bucket_width))
        items_df = items_df.select(
            "order_id",
            bucket.alias("slot"),
            "is_new",
            "item_record_no",
            F.col(DELIVERED_AT).alias("item_at"),
        )
        orders_df = orders_df.select(
            "order_id",
            F.explode(
                F.array(bucket - bucket_width, bucket, bucket + bucket_width)
            ).alias("slot"),
            F.explode(F.expr("if(is_new, array(true, false), array(true))")).alias(
                "is_new"
            ),
            "order_record_no",
            F.col(DELIVERED_AT).alias("order_at"),
        )
        timestamps = F.col("item_at"), F.col("order_at")
        candidates_df = skew_join(items_df, orders_df, ["order_id", "slot", "is_new"])
        matched_df = candidates_df.filter(
            F.abs(micros_between(*timestamps)) <= bucket_width
        )
        return matched_df.withColumn("wait_seconds", seconds_between(*timestamps))
