"""Revenue reports updated incrementally from streams of orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.revenue import DAILY_SCHEMA, aggregate_daily_metrics
from ordermill.analytics.sales import (
    best_seller_sort_order,
    is_sold,
    compute_order_totals,
    units_and_revenue_aggs,
)
from ordermill.functions.times import utc_date, utc_week
from ordermill.operators.footprint import KeyRangeSummary
from ordermill.operators.joins import flag_matches
from ordermill.operators.ranking import get_latest_records, top_per_group
from ordermill.scratch import materialize
from ordermill.sinks.tables import KeyedTable
from ordermill.streaming.history import HistoryLog
from ordermill.streaming.job import StreamJob

_PARTIAL_REVENUE_SCHEMA = "order_id bigint, revenue decimal(38,2)"
_WEEK_AND_SKU = ("week_start", "sku")
_TOTALS_SCHEMA = (
    "week_start date, day int, sku string, units_sold bigint, revenue decimal(38,2)"
)
_RANKING_SCHEMA = "week_start date, sku_rank int, sku string, units_sold bigint, revenue decimal(38,2)"


class DailyMetricsJob(StreamJob):
    """Updates daily metrics from a stream of order lines joined to the static ``orders`` table.

    An order's lines may span multiple batches. Each batch's per-order subtotals are logged, and
    an order increments the daily order count only in the first batch that logs it.
    """

    def __init__(self, spark: SparkSession, target: str | None, orders: DataFrame):
        super().__init__(spark, target)
        self.orders = orders
        key = "order_id"
        self.history = HistoryLog(
            self.store, "order_parts", _PARTIAL_REVENUE_SCHEMA, [key], F.col(key)
        )
        self.daily = self.store.table("daily_metrics", DAILY_SCHEMA)

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        logged_batch = self.history.add(compute_order_totals(batch_df), batch_name)
        orders_df = logged_batch.footprint.narrow(
            self.orders.filter(is_sold()), "order_id"
        )
        flagged_df = flag_matches(
            logged_batch.rows, logged_batch.earlier, ["order_id"], "counted"
        )
        increments_df = flagged_df.join(orders_df, "order_id").select(
            utc_date(F.col("order_ts")).alias("date"),
            (~F.col("counted")).cast("bigint").alias("orders_count"),
            F.col("revenue").alias("total_revenue"),
        )
        previous_df = self.daily.read().select(increments_df.columns)
        self.daily.replace(
            aggregate_daily_metrics(previous_df.unionByName(increments_df)), batch_name
        )

    def read(self) -> DataFrame:
        return self.daily.read()


class WeeklyTopSkusJob(StreamJob):
    """Maintains each week's top SKUs from a stream of orders joined to the static ``items`` table.

    Each batch reads only its own orders' lines and logs updated totals for the affected weeks and
    SKUs. Totals only increase, so only the previous top SKUs and the updated totals need reranking.
    """

    def __init__(
        self, spark: SparkSession, target: str | None, items: DataFrame, count: int = 10
    ):
        super().__init__(spark, target)
        self.items = items
        self.count = count
        totals_log = self.store.table("weekly_sku_totals", _TOTALS_SCHEMA)
        self.totals = KeyedTable(
            totals_log, _WEEK_AND_SKU, "units_sold", min_batches=16
        )
        self.ranking = self.store.table("weekly_top_skus", _RANKING_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        week = utc_week(F.col("order_ts"))
        sold_df = stream_df.filter(is_sold())
        return sold_df.select(
            "order_id", week.alias("week_start"), F.unix_date(week).alias("day")
        )

    def write(self, batch_df: DataFrame, batch_name: str) -> None:
        if not self.totals.log.has(batch_name):
            self.totals.log.append(
                self._new_totals(materialize(batch_df, "orders")), batch_name
            )
        combined_df = self.ranking.read().unionByName(
            self.totals.log.read(batch_name), True
        )
        candidates_df = get_latest_records(combined_df, _WEEK_AND_SKU, "units_sold")
        sort_order = best_seller_sort_order()
        top_skus_df = top_per_group(
            candidates_df, ["week_start"], sort_order, self.count, "sku_rank"
        )
        self.ranking.replace(top_skus_df, batch_name)
        self.totals.merge_if_due()

    def read(self) -> DataFrame:
        return self.ranking.read()

    def _new_totals(self, orders_df: DataFrame) -> DataFrame:
        items_df = KeyRangeSummary(orders_df, ["order_id"], "order_id").narrow(
            self.items, "order_id"
        )
        keys = [*_WEEK_AND_SKU, "day"]
        measures = ("units_sold", "revenue")
        increments_df = (
            orders_df.join(items_df, "order_id")
            .groupBy(keys)
            .agg(*units_and_revenue_aggs())
        )
        if not self.totals.log.batches():
            return increments_df
        increments_df = materialize(increments_df, "sold")
        logged_df = KeyRangeSummary(increments_df, _WEEK_AND_SKU, "day").narrow(
            self.totals.log.read(), "day"
        )
        previous_df = logged_df.groupBy(keys).agg(
            *(F.max(name).alias(name) for name in measures)
        )
        by_week_and_sku = increments_df.unionByName(previous_df).groupBy(keys)
        return by_week_and_sku.agg(*(F.sum(name).alias(name) for name in measures))
