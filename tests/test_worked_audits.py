"""Edge-case tests for data quality audits, using synthetic tables and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from ordermill.quality import queries
from tests.support import assert_rows_equal, write_partial_dataset

NOON = datetime(2026, 1, 1, 12)


def test_not_null_check_counts_missing_and_unparseable_values(spark, tmp_path):
    data_dir = write_partial_dataset(
        tmp_path,
        raw_customers=[
            "customer_id email signup_date",
            (1, "", " "),
            (None, " ", "2026-02-30"),
        ],
        raw_orders=["order_id order_ts status", (1, "2026/01/01", "?"), (1, "", None)],
        raw_order_items=[
            "order_id line_no sku quantity unit_price",
            (1, 1, "A", "2.5", "1e2"),
        ],
    )
    assert_rows_equal(
        queries.check_not_null(spark, data_dir, f"{tmp_path}/violations"),
        ("customers", "customer_id", 2, 1, 0),
        ("customers", "email", 2, 1, 0),
        ("customers", "signup_date", 2, 0, 2),
        ("orders", "order_id", 2, 0, 0),
        ("orders", "customer_id", 2, 2, 0),
        ("orders", "order_ts", 2, 1, 0),
        ("orders", "status", 2, 1, 0),
        ("order_items", "order_id", 1, 0, 0),
        ("order_items", "line_no", 1, 0, 0),
        ("order_items", "sku", 1, 0, 0),
        ("order_items", "quantity", 1, 0, 1),
        ("order_items", "unit_price", 1, 0, 0),
    )
    assert (tmp_path / "violations" / "orders" / "_SUCCESS").exists()


def test_reports_predicate_violations(spark, tmp_path):
    data_dir = write_partial_dataset(
        tmp_path,
        raw_customers=["record_no email", (1, "Ä@x"), (2, " ä@x"), (3, None)],
        raw_orders=[
            "record_no status",
            (1, "placed"),
            (2, "placed "),
            (3, ""),
            (4, "complete"),
        ],
        raw_order_items=[
            "record_no quantity unit_price",
            (1, "0", "-0.005"),
            (2, "-.5", "-0.004"),
        ],
    )
    assert_rows_equal(
        queries.check_predicates(spark, data_dir),
        ("customers", 1, "email_lowercase", "Ä@x"),
        ("orders", 2, "status_allowed", "placed "),
        ("orders", 4, "status_allowed", "complete"),
        ("order_items", 1, "quantity_positive", "0"),
        ("order_items", 1, "price_not_negative", "-0.005"),
    )


def test_reports_unique_and_foreign_key_violations(spark, tmp_path):
    data_dir = write_partial_dataset(
        tmp_path,
        raw_customers=[
            "record_no customer_id email",
            (1, 5, ""),
            (1, 5, ""),
            (2, None, "a@x"),
        ],
        stored_customers=["customer_id email", (6, "a@x")],
        raw_orders=[
            "record_no order_id customer_id",
            (1, 1, 5),
            (2, 2, 6),
            (4, 3, 7),
            (3, 3, 7),
        ],
        stored_orders=["order_id", (2,), (8,)],
        raw_order_items=[
            "record_no order_id line_no",
            (1, 8, 1),
            (2, 9, None),
            (3, None, 1),
        ],
        stored_order_items=["order_id line_no", (8, 1)],
    )
    assert_rows_equal(
        queries.check_unique(spark, data_dir),
        ("customers_key", "5", 2, 1, False),
        ("customers_email", "a@x", 1, 1, True),
        ("orders_key", "2", 1, 1, True),
        ("orders_key", "3", 2, 2, False),
        ("order_items_key", "8:1", 1, 1, True),
    )
    missing_parents_df = queries.check_foreign_keys(spark, data_dir)
    assert_rows_equal(missing_parents_df, ("orders", 7, 2, 3), ("order_items", 9, 1, 2))


def test_prior_week_window_covers_seven_calendar_days(spark, tmp_path):
    deliveries = [
        (1, "broken"),
        (1, "a@x.io"),
        (8, "A@x.io"),
        (9, "also broken"),
        (17, "b@x.io"),
    ]
    rows = [
        (n, email, NOON.replace(day=day)) for n, (day, email) in enumerate(deliveries)
    ]
    data_dir = write_partial_dataset(
        tmp_path, raw_customers=["record_no email delivered_at", *rows]
    )
    assert_rows_equal(
        queries.daily_delivery_quality(spark, data_dir),
        ("customers", date(2026, 1, 1), 2, 1, 0.5, None),
        ("customers", date(2026, 1, 8), 1, 0, 0, 0.5),
        ("customers", date(2026, 1, 9), 1, 1, 1, 0),
        ("customers", date(2026, 1, 17), 1, 0, 0, None),
    )


def test_reverted_status_starts_new_history_period(spark, tmp_path):
    statuses = ["placed", "lost", " Complete", "cancelled", "placed"]
    rows = [
        (n, 7, status, NOON.replace(hour=n)) for n, status in enumerate(statuses)
    ] * 2
    data_dir = write_partial_dataset(
        tmp_path, raw_orders=["record_no order_id status delivered_at", *rows]
    )
    assert_rows_equal(
        queries.order_status_history(spark, data_dir),
        (7, 1, "placed", 2, NOON.replace(hour=0), NOON.replace(hour=3)),
        (7, 2, "cancelled", 1, NOON.replace(hour=3), NOON.replace(hour=4)),
        (7, 3, "placed", 1, NOON.replace(hour=4), None),
    )


def test_flags_order_timestamps_after_delivery_or_over_730_days_before(spark, tmp_path):
    timestamps = [
        "2026-01-01 12:00",
        "2026-01-01 12:00:01",
        "2024-01-02 12:00",
        "2024-01-02 11:59:59",
    ]
    rows = [(n, n, order_ts, NOON) for n, order_ts in enumerate([*timestamps, "soon"])]
    data_dir = write_partial_dataset(
        tmp_path, raw_orders=["record_no order_id order_ts delivered_at", *rows]
    )
    assert_rows_equal(
        queries.implausible_order_times(spark, data_dir),
        (1, 1, datetime(2026, 1, 1, 12, 0, 1), NOON, -1, "after_delivery"),
        (3, 3, datetime(2024, 1, 2, 11, 59, 59), NOON, 63_072_001, "too_old"),
    )


def test_reconciliation_flags_one_cent_mismatch(spark, tmp_path):
    data_dir = write_partial_dataset(
        tmp_path,
        stored_orders=[
            "order_id total_amount",
            (1, 6),
            (2, Decimal("5.99")),
            (3, None),
            (4, None),
        ],
        stored_order_items=[
            "order_id quantity unit_price",
            (1, 2, 3),
            (2, 2, 3),
            (3, 1, 0),
        ],
    )
    assert_rows_equal(
        queries.order_total_reconciliation(spark, data_dir),
        (2, "mismatch", Decimal("5.99"), 1, 6, Decimal("-0.01")),
        (3, "no_total", None, 1, 0, None),
        (4, "no_lines", None, 0, None, None),
    )


def test_duplicate_submission_window_includes_exactly_300_seconds(spark, tmp_path):
    offset_seconds = {1: 0, 2: 300, 3: 600.000001, 4: 601, 5: 659.9}
    orders = [
        (n, 1, NOON + timedelta(seconds=offset)) for n, offset in offset_seconds.items()
    ]
    data_dir = write_partial_dataset(
        tmp_path,
        stored_orders=["order_id customer_id order_ts", *orders, (6, 2, NOON)],
        stored_order_items=[
            "order_id sku quantity unit_price",
            *((n, "A", 1, 4) for n in (1, 2, 3, 5, 6) * 2),
            (4, "A", 2, 4),
        ],
    )
    assert_rows_equal(
        queries.double_submitted_orders(spark, data_dir),
        (2, 1, 1, 300, 8),
        (5, 1, 3, 59, 8),
    )


def test_price_at_exactly_five_times_median_is_not_an_outlier(spark, tmp_path):
    prices = map(Decimal, ["0", "1.99", "2", "10", "20", "50", "50.01"])
    items = [*((1, n, "A", price) for n, price in enumerate(prices)), (2, 1, "free", 0)]
    data_dir = write_partial_dataset(
        tmp_path, stored_order_items=["order_id line_no sku unit_price", *items]
    )
    assert_rows_equal(
        queries.price_outliers(spark, data_dir),
        (1, 0, "A", 0, 10, "low"),
        (1, 1, "A", Decimal("1.99"), 10, "low"),
        (1, 6, "A", Decimal("50.01"), 10, "high"),
    )


def test_suggests_most_frequent_category_and_sku_spelling(spark, tmp_path):
    products = [
        ("a", "tools"),
        ("a", "Tools"),
        ("a", None),
        ("A ", None),
        ("b", "x"),
        ("B", "x"),
    ]
    items = [(1, n, sku, category, 2, 3) for n, (sku, category) in enumerate(products)]
    columns = "order_id line_no sku category quantity unit_price"
    data_dir = write_partial_dataset(tmp_path, stored_order_items=[columns, *items])
    assert_rows_equal(
        queries.category_repairs(spark, data_dir),
        (1, 0, "a", "tools", "Tools", 0.5),
        (1, 2, "a", None, "Tools", 0.5),
        (1, 3, "A ", None, None, None),
    )
    assert_rows_equal(
        queries.sku_spelling_variants(spark, data_dir),
        ("A ", "a", 1, 6),
        ("b", "B", 1, 6),
    )
