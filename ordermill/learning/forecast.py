"""Forecast daily revenue per category for the coming weeks.

Daily revenue is modeled as shop-wide day-of-week seasonality times a per-category linear trend.
Both are fitted on the full history using exponentially weighted sums, with outliers capped.
Days are indexed from the start of the holdout period, so training days are negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import line_value, sold_lines, total
from ordermill.functions.times import utc_date
from ordermill.learning.holdout import last_date
from ordermill.scratch import materialize

_HALF_LIFE_DAYS = 90

# Cap daily training revenue at this multiple of the category's median over days with sales.
_OUTLIER_FACTOR = 4

# Shrinks a category's slope toward zero unless its history is much longer than this many days.
_TREND_DAMPING_DAYS = 14


def _build_training_series(daily_revenue: DataFrame) -> DataFrame:
    """Return a capped ``value`` and ``weight`` per training day since each category's first sale."""
    revenue = F.col("revenue").cast("double")
    category_stats = (
        daily_revenue.filter(F.col("day") < 0)
        .groupBy("category")
        .agg(
            F.min("day").alias("first_day"),
            (_OUTLIER_FACTOR * F.median(revenue)).alias("cap"),
        )
    )
    date_spine = category_stats.withColumn(
        "day", F.explode(F.sequence("first_day", F.lit(-1)))
    )
    return date_spine.join(daily_revenue, ["category", "day"], "left").select(
        "category",
        "day",
        F.least(F.zeroifnull(revenue), F.col("cap")).alias("value"),
        F.pow(2.0, F.col("day") / _HALF_LIFE_DAYS).alias("weight"),
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return each ``day``'s seasonal factor relative to the weekly mean, across all categories."""
    weekday = F.pmod("day", F.lit(7))
    weighted_mean = F.try_divide(
        F.sum(F.col("weight") * F.col("value")), F.sum("weight")
    )
    means = dict(history.groupBy(weekday).agg(F.zeroifnull(weighted_mean)).collect())
    average = sum(means.values()) / max(len(means), 1)
    factors = [
        means.get(index, average) / average if average else 1.0 for index in range(7)
    ]
    return F.lit(factors)[weekday]


def _fit_trends(history: DataFrame, seasonality: Column) -> DataFrame:
    """Fit a weighted least-squares linear trend to each category's deseasonalized revenue."""
    day = F.col("day")
    exposure = F.col("weight") * seasonality
    weighted_value = F.col("weight") * F.col("value")

    def weighted_mean(term: Column) -> Column:
        return F.try_divide(F.sum(term), F.sum(exposure))

    mean_day = weighted_mean(exposure * day)
    level = weighted_mean(weighted_value)
    variance = weighted_mean(exposure * day * day) - mean_day * mean_day
    slope = (weighted_mean(weighted_value * day) - level * mean_day) / (
        variance + _TREND_DAMPING_DAYS**2
    )
    return history.groupBy("category").agg(
        mean_day.alias("centre"), level.alias("level"), slope.alias("slope")
    )


def backtest_forecast(
    orders: DataFrame, items: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier data and return forecasts with actuals."""
    holdout_start = F.date_sub(last_date(orders), horizon_days - 1)
    day = F.datediff(utc_date(F.col("order_ts")), holdout_start).alias("day")
    lines = sold_lines(orders, items).filter(F.isnotnull("category"))
    revenue = total(line_value()).alias("revenue")
    daily_revenue = materialize(lines.groupBy("category", day).agg(revenue), "daily")

    history = _build_training_series(daily_revenue)
    seasonality = _weekday_factor(history)
    future = _fit_trends(history, seasonality).withColumn(
        "day", F.explode(F.lit(list(range(horizon_days))))
    )
    forecast = seasonality * (
        F.col("level") + F.col("slope") * (F.col("day") - F.col("centre"))
    )
    return (
        future.join(daily_revenue, ["category", "day"], "left")
        .fillna(0, ["revenue"])
        .select(
            "category",
            F.date_add(holdout_start, "day").alias("date"),
            F.col("revenue").alias("actual_revenue"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )
