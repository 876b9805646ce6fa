"""Tests for revenue reports, using a synthetic shop dataset and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermill.analytics import queries
from tests.support import assert_rows_equal, write_partial_dataset, collect_column

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
FIRST = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 31, 23, 59)
MIDNIGHT = datetime(2025, 2, 1)
ORDER_COLUMNS = "order_id customer_id order_ts status"
ITEM_COLUMNS = "order_id sku category quantity unit_price"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Write a dataset whose sales are orders 1-3 (revenue 30, 10 and 0). Order 6 has no items."""
    return write_partial_dataset(
        tmp_path_factory.mktemp("shop"),
        stored_customers=[
            "customer_id signup_date country_code",
            (1, date(2025, 1, 31), "DE"),
            (2, date(2025, 2, 9), None),
            (3, date(2025, 1, 5), "DE"),
        ],
        stored_orders=[
            ORDER_COLUMNS,
            (1, 1, FIRST, "placed"),
            (2, 2, LATE, "shipped"),
            (3, 1, MIDNIGHT, "placed"),
            (4, 3, FIRST, "refunded"),
            (5, 3, FIRST, "cancelled"),
            (6, 3, datetime(2025, 3, 1), "placed"),
        ],
        stored_order_items=[
            ITEM_COLUMNS,
            (1, "A", "x", 2, 10),
            (1, "B", "x", 1, 10),
            (2, "C", "x", 5, 2),
            (3, "G", None, 1, 0),
            (4, "A", "x", 1, 5),
            (5, "G", "x", 1, 7),
        ],
    )


def test_order_revenue(spark, shop):
    assert_rows_equal(
        queries.order_revenue(spark, shop), (1, 1, 30), (2, 2, 10), (3, 1, 0)
    )


def test_rolling_windows_cover_7_days_of_revenue_and_28_days_of_customers(spark, shop):
    rolling_df = queries.rolling_daily_metrics(spark, shop)
    assert rolling_df.count() == 32
    assert_rows_equal(
        rolling_df.filter("day(date) IN (1, 7, 8, 28, 29)"),
        (JANUARY, 30, 1, 30, 1, 30),
        (date(2025, 1, 7), 0, 1, 30, 1, 30),
        (date(2025, 1, 8), 0, 0, 0, 1, 30),
        (date(2025, 1, 28), 0, 0, 0, 1, 30),
        (date(2025, 1, 29), 0, 0, 0, 0, 30),
        (FEBRUARY, 0, 2, 10, 2, 40),
    )


def test_rollup_distinguishes_null_groups_from_subtotals(spark, shop):
    assert_rows_equal(
        queries.revenue_rollup(spark, shop),
        (3, JANUARY, "DE", "x", 1, 3, 30),
        (3, JANUARY, None, "x", 1, 5, 10),
        (3, FEBRUARY, "DE", None, 1, 1, 0),
        (2, JANUARY, "DE", None, 1, 3, 30),
        (2, JANUARY, None, None, 1, 5, 10),
        (2, FEBRUARY, "DE", None, 1, 1, 0),
        (1, JANUARY, None, None, 2, 8, 40),
        (1, FEBRUARY, None, None, 1, 1, 0),
        (0, None, None, None, 3, 9, 40),
    )


def test_top_skus_break_revenue_ties_by_units_sold(spark, shop):
    assert_rows_equal(
        queries.top_skus_per_category(spark, shop),
        ("x", "A", 1, 2, 20, 0.5),
        ("x", "C", 2, 5, 10, 0.25),
        ("x", "B", 3, 1, 10, 0.25),
        (None, "G", 1, 1, 0, None),
    )


def test_refund_rate_excludes_cancellations(spark, shop):
    assert_rows_equal(
        queries.sku_refund_rates(spark, shop),
        ("A", 20, 5, 0, 0.2),
        ("B", 10, 0, 0, 0),
        ("C", 10, 0, 0, 0),
        ("G", 0, 0, 7, None),
    )


def test_customers_without_sales_rank_last(spark, shop):
    assert_rows_equal(
        queries.customer_value_ranking(spark, shop),
        (1, 30, 2, MIDNIGHT, 1, 0.75),
        (2, 10, 1, LATE, 2, 1),
        (3, 0, 0, None, 3, 1),
    )


def test_cohort_offsets_use_calendar_months(spark, shop):
    assert_rows_equal(
        queries.signup_cohorts(spark, shop),
        (JANUARY, 0, 2, 1, 30, 0.5),
        (JANUARY, 1, 2, 1, 0, 0.5),
        (FEBRUARY, -1, 1, 1, 10, 1),
    )


def test_quantiles_distinguish_decimals_beyond_double_precision(spark, tmp_path):
    cents = range(1, 11)
    high_value_items = [(n, "A", None, 10**6, Decimal("9000000000")) for n in cents]
    data_dir = write_partial_dataset(
        tmp_path,
        stored_orders=[ORDER_COLUMNS, *((n, 1, FIRST, "placed") for n in cents)],
        stored_order_items=[
            ITEM_COLUMNS,
            *high_value_items,
            *((n, "B", None, n, Decimal("0.01")) for n in cents),
        ],
    )
    quantiles_df = queries.approx_order_value_quantiles(spark, data_dir).sort("pct")
    assert collect_column(quantiles_df, "order_value") == [
        9 * 10**15 + Decimal(n) / 100 for n in (5, 9, 10)
    ]
