"""Queries that train models on a dataset directory. Scoring queries also write and log metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.learning import forecast, loss_risk, recommendations, segments
from ordermill.operators.reshape import union_all
from ordermill.scratch import make_scratch_path
from ordermill.sinks.split import write_report
from ordermill.sources.dataset import Dataset


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with purchases into five recency, frequency and monetary (RFM) segments."""
    return segments.segment_customers(*Dataset(spark, data_dir).orders_and_items())


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's daily revenue forecast against actuals for the last four weeks."""
    return forecast.backtest_forecast(*Dataset(spark, data_dir).orders_and_items())
