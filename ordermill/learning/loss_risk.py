"""Predict the risk that a recent order is cancelled or refunded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import line_value
from ordermill.learning.classifier import (
    area_under_roc,
    positive_share,
    train_classifier,
)
from ordermill.learning.holdout import days_before_last
from ordermill.model import LOST_STATUSES
from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.scratch import materialize

_FEATURES = (
    "category_odds",
    "customer_odds",
    "log_value",
    "log_lines",
    "no_lines",
    "inactive",
)

# Number of pseudo-observations used to smooth each loss rate toward the overall rate.
_PRIOR_WEIGHT = 8


def _smoothed_loss_rate(
    loss_count: Column, total_count: Column, base_rate: float
) -> Column:
    weight = F.zeroifnull(total_count) + _PRIOR_WEIGHT
    return (F.zeroifnull(loss_count) + _PRIOR_WEIGHT * base_rate) / weight


def _log_odds(rate: Column) -> Column:
    return F.log((rate + 1e-6) / (1 + 1e-6 - rate))


def _build_basket_features(
    items: DataFrame, train_orders: DataFrame, base_rate: float
) -> DataFrame:
    """Compute each order's line count, value and mean training loss rate of its line categories."""
    category_stats = (
        items.join(train_orders, "order_id")
        .groupBy("category")
        .agg(F.count_if("lost").alias("losses"), F.count("*").alias("observed"))
    )
    category_rate = _smoothed_loss_rate(F.col("losses"), F.col("observed"), base_rate)
    return (
        lookup(items, broadcast_if_small(category_stats), ["category"])
        .groupBy("order_id")
        .agg(
            F.avg(category_rate).alias("category_rate"),
            F.count("*").alias("lines"),
            F.sum(line_value()).alias("value"),
        )
    )


def _build_features(
    customers: DataFrame, labeled_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build order features. Rates use training orders only; customer rates are leave-one-out."""
    train_orders = labeled_orders.filter(~F.col("held_out"))
    base_rate = positive_share(train_orders, "lost")
    customer_stats = train_orders.groupBy("customer_id").agg(
        F.count_if("lost").alias("losses"), F.count("*").alias("observed")
    )
    customer_features = customers.select("customer_id", "is_active").join(
        customer_stats, "customer_id", "left"
    )

    is_train = (~F.col("held_out")).cast("int")
    is_train_loss = is_train * F.col("lost").cast("int")
    customer_rate = _smoothed_loss_rate(
        F.col("losses") - is_train_loss, F.col("observed") - is_train, base_rate
    )
    joined = lookup(labeled_orders, customer_features, ["customer_id"])
    return joined.join(
        _build_basket_features(items, train_orders, base_rate), "order_id", "left"
    ).select(
        "order_id",
        "lost",
        "held_out",
        _log_odds(F.coalesce("category_rate", F.lit(base_rate))).alias("category_odds"),
        _log_odds(customer_rate).alias("customer_odds"),
        F.zeroifnull(F.log1p("value")).alias("log_value"),
        F.zeroifnull(F.log1p("lines")).alias("log_lines"),
        F.isnull("lines").alias("no_lines"),
        F.col("is_active").eqNullSafe(False).alias("inactive"),
    )


def score_recent_orders(
    customers: DataFrame, orders: DataFrame, items: DataFrame, recent_days: int = 60
) -> DataFrame:
    """Predict ``risk`` for orders in the last ``recent_days``, training on the earlier orders."""
    labeled_orders = orders.select(
        "order_id",
        "customer_id",
        F.col("status").isin(*LOST_STATUSES).alias("lost"),
        (days_before_last(orders) < recent_days).alias("held_out"),
    )
    features = materialize(
        _build_features(customers, labeled_orders, items), "risk-features"
    )
    score = train_classifier(
        features.filter(~F.col("held_out")), _FEATURES, "lost", "risk"
    )
    return score(features.filter("held_out")).select("order_id", "lost", "risk")


def evaluate_risk_scores(predictions: DataFrame) -> DataFrame:
    """Evaluate risk scores by ROC AUC and by mean predicted risk against the actual loss rate."""
    return predictions.agg(
        F.count("*").alias("scored_orders"),
        F.avg(F.col("lost").cast("double")).alias("lost_share"),
        F.avg("risk").alias("mean_risk"),
        F.lit(area_under_roc(predictions, "lost", "risk")).alias("area_under_roc"),
    )
