"""Detect price outliers, inconsistent categories and SKU variants in order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.sales import line_value, total
from ordermill.functions.numbers import ratio
from ordermill.functions.text import normalize_text
from ordermill.operators.joins import broadcast_if_small, lookup
from ordermill.operators.ordered import sort_within_groups
from ordermill.scratch import materialize


def compute_median_prices(items_df: DataFrame) -> DataFrame:
    """Compute the exact lower median of each SKU's positive prices from its price histogram."""
    histogram_df = (
        items_df.filter(F.col("unit_price") > 0)
        .groupBy("sku", "unit_price")
        .agg(F.count("*").alias("lines"))
    )
    sorted_groups = sort_within_groups(histogram_df, ["sku"], ["unit_price"])
    line_counts_df = (
        sorted_groups.rows().groupBy("sku").agg(F.sum("lines").alias("all_lines"))
    )
    cumulative_df = sorted_groups.with_running_sums(lines_so_far=F.col("lines")).rows()
    return (
        lookup(cumulative_df, line_counts_df, ["sku"], "inner")
        .filter(2 * F.col("lines_so_far") >= F.col("all_lines"))
        .groupBy("sku")
        .agg(F.min("unit_price").alias("median_price"))
    )


def price_outliers(items_df: DataFrame, factor: int = 5) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their SKU's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup(
            items_df,
            broadcast_if_small(compute_median_prices(items_df)),
            ["sku"],
            "inner",
        )
        .select(
            "order_id", "line_no", "sku", price, median, direction.alias("direction")
        )
        .filter(F.isnotnull("direction"))
    )


def get_most_frequent_categories(items_df: DataFrame) -> DataFrame:
    """Return each SKU's most frequent category (lowest on ties) and its share of categorized lines."""
    counts_df = (
        items_df.filter(F.isnotnull("category")).groupBy("sku", "category").count()
    )
    return counts_df.groupBy("sku").agg(
        F.min(F.struct(-F.col("count"), "category"))["category"].alias(
            "usual_category"
        ),
        ratio(F.max("count"), F.sum("count")).alias("agreement"),
    )


def suggest_category_repairs(items_df: DataFrame) -> DataFrame:
    """Suggest the SKU's most frequent category for lines with a missing or different category."""
    category = F.col("category")
    return (
        lookup(
            items_df,
            broadcast_if_small(get_most_frequent_categories(items_df)),
            ["sku"],
        )
        .filter(category.isNull() | (category != F.col("usual_category")))
        .select("order_id", "line_no", "sku", "category", "usual_category", "agreement")
    )


def find_sku_variants(items_df: DataFrame) -> DataFrame:
    """Find case or whitespace variants of each SKU's most frequent spelling, with their revenue.

    Reports match SKUs exactly, so they do not attribute this revenue to ``usual_sku``.
    """
    variants_df = (
        items_df.groupBy("sku")
        .agg(F.count("*").alias("line_count"), total(line_value()).alias("revenue"))
        .withColumn("product", normalize_text(F.col("sku")))
    )
    variants_df = materialize(variants_df, "spellings")
    canonical_sku = F.min(F.struct(-F.col("line_count"), "sku"))["sku"].alias(
        "usual_sku"
    )
    return (
        lookup(
            variants_df, variants_df.groupBy("product").agg(canonical_sku), ["product"]
        )
        .filter(F.col("sku") != F.col("usual_sku"))
        .select("sku", "usual_sku", "line_count", "revenue")
    )
