"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.customers import compute_lifetime_totals
from ordermill.learning.holdout import days_before_last
from ordermill.scratch import materialize

_RFM_COLUMNS = ("recency_days", "orders_count", "lifetime_spend")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def _standardize_features(rfm: DataFrame) -> list[Column]:
    """Return z-scores of the non-constant features, log-transformed so outliers don't dominate."""
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    stats = rfm.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]


def segment_customers(
    orders: DataFrame, items: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's recency, order count, spend and k-means cluster (``segment``)."""
    totals = materialize(compute_lifetime_totals(orders, items), "buyers")
    recency = days_before_last(totals, "last_order_ts")
    rfm = totals.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )
    features = _standardize_features(rfm)
    if not features:
        return rfm.withColumn("segment", F.lit(0))
    vectorized = rfm.withColumn("features", array_to_vector(F.array(features)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(vectorized).transform(vectorized).drop("features")
