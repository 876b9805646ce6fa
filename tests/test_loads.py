"""Tests for constraint enforcement, idempotency and failure recovery in the load plans."""

from __future__ import annotations
from datetime import date, datetime
from decimal import Decimal

import pytest
from ordermill.analytics.revenue import daily_metrics
from ordermill.cleaning.bundle import clean_bundle
from ordermill.model import CUSTOMERS, ORDERS, TABLES
from ordermill.plans import monthly, queries, refresh, strict, upsert
from ordermill.plans.sql import INCREMENTAL_MONTHLY_LOADS
from ordermill.sinks.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    create_df,
    collect_rows,
    stopped_at,
)

OUTPUTS = ("landing", "quarantine", "rejects", "skipped")


def snapshot_outputs(warehouse, outputs=OUTPUTS):
    return {
        (output, table.name): collect_multiset(getattr(warehouse, output)(table).read())
        for output in outputs
        for table in TABLES
    }


def reopen_warehouse(warehouse):
    """Reopen the warehouse directory under a new prefix to simulate an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.prefix}again_")


def assert_constraints_hold(warehouse):
    for table in TABLES:
        df = warehouse.spark.table(warehouse.landing(table).catalog_name)
        assert df.schema == table.schema
        assert not any(None in row for row in collect_rows(df.select(table.required)))
        for columns in table.identities.values():
            assert set(collect_multiset(df.select(*columns)).values()) == {1}
        if table.parent:
            parent_df = warehouse.landing(table.parent).read()
            assert df.join(parent_df, list(table.parent.key), "left_anti").isEmpty()


def test_strict_load_stops_at_first_invalid_table(spark, odd, warehouse):
    batch = odd.stored()
    noon = datetime(2025, 1, 1, 12)
    invalid_rows = [
        (1, 1, noon, "placed", None, None),
        (500, 999, noon, "lost", None, "EURO"),
    ]
    invalid_rows += [(None, None, noon, "placed", None, None)] * 2
    batch["orders"] = batch["orders"].union(
        create_df(spark, ORDERS.schema, invalid_rows)
    )
    customers, orders, items = results = strict.load_strict(warehouse, batch, "first")

    assert [result.appended for result in results] == [True, False, False]
    assert (customers.rows_after, orders.audit.bad_rows, items.audit.bad_rows) == (
        30,
        5,
        0,
    )
    assert orders.audit.failures == {
        "duplicate_key": 2,
        "missing_parent": 1,
        "broken_rule: status_allowed": 1,
        "bad_type: currency": 1,
        "missing_value: order_id": 2,
        "missing_value: customer_id": 2,
    }
    assert warehouse.landing(ORDERS).batches() == []
    with pytest.raises(strict.ConstraintViolationError, match="status_allowed"):
        strict.raise_on_violations(results)

    retry_results = strict.load_strict(warehouse, odd.stored(), "first")
    assert [result.table_name for result in retry_results if result.appended] == [
        "orders",
        "order_items",
    ]
    assert_constraints_hold(warehouse)


def test_upsert_allows_email_reuse_only_in_later_batch(spark, warehouse):
    # Synthetic customer accounts.
    def make_customer_batch(emails):
        rows = [
            (n, email, None, date(2025, 1, 1), None, None)
            for n, email in emails.items()
        ]
        return {"customers": create_df(spark, CUSTOMERS.schema, rows)}

    warehouse.append_trusted(make_customer_batch({1: "old@x.test"}))
    updates = {1: "new@x.test", 2: "old@x.test"}
    for batch, expected in (
        ("first", {1: "new@x.test"}),
        ("second", updates),
        ("third", updates),
    ):
        upsert.upsert(warehouse, make_customer_batch(updates), batch)
        landing_df = warehouse.landing(CUSTOMERS).read()
        assert dict(collect_rows(landing_df.select("customer_id", "email"))) == expected


def test_monthly_loads_resume_and_skip_finished_months(odd, odd_dir, warehouse):
    with stopped_at("landing/order_items/.*month-2026-02"):
        monthly.load_by_month(warehouse, odd.feeds())
    assert monthly.get_journal_table(warehouse).batches() == ["month-2026-01"]
    for _ in range(2):
        journal_df = monthly.load_by_month(warehouse, odd.feeds())
        assert_matches_sql(journal_df, odd_dir, INCREMENTAL_MONTHLY_LOADS)
    assert_constraints_hold(warehouse)


def test_refresh_inserts_updates_and_deletes_dates(spark, warehouse):
    statuses = {1: "placed", 2: "placed", 3: "cancelled", 4: "placed", 12: "shipped"}
    order_rows = [
        (n, datetime(2025, 1, n % 10), status) for n, status in statuses.items()
    ]
    orders_df = create_df(
        spark, "order_id bigint, order_ts timestamp, status string", order_rows
    )
    items_df = orders_df.selectExpr("order_id", "1 AS quantity", "10.00 AS unit_price")
    late_updates = [
        (1, 1, "refunded"),
        (2, 2, "cancelled"),
        (3, 3, "Complete"),
        (4, 3, "?"),
    ]
    feed_df = create_df(
        spark, "record_no bigint, order_id bigint, status string", late_updates
    )
    table = refresh.get_daily_metrics_table(warehouse)
    table.replace(daily_metrics(orders_df, items_df))

    days = [(date(2025, 1, day), 1, Decimal(10), Decimal(10)) for day in (2, 3, 4)]
    for changed in ([True, True, False], [False] * 3):
        refreshed_df = refresh.refresh_daily_table(table, orders_df, items_df, feed_df)
        assert sorted(collect_rows(refreshed_df)) == [
            (*day, flag) for day, flag in zip(days, changed)
        ]


@pytest.mark.parametrize("whole_feed", [True, False])
def test_refresh_restores_deleted_date_when_status_reverts(
    spark, warehouse, whole_feed
):
    order_rows = [
        (n, datetime(2025, 1, day), "placed") for n, day in enumerate((1, 1, 1, 2))
    ]
    orders_df = create_df(
        spark, "order_id bigint, order_ts timestamp, status string", order_rows
    )
    items_df = orders_df.selectExpr("order_id", "1 AS quantity", "5.00 AS unit_price")
    table = refresh.get_daily_metrics_table(warehouse)
    table.replace(daily_metrics(orders_df, items_df))

    def run_refresh(*records):
        feed_df = create_df(
            spark, "record_no bigint, order_id bigint, status string", records
        )
        return sorted(
            collect_rows(
                refresh.refresh_daily_table(table, orders_df, items_df, feed_df)
            )
        )

    cancellations = [(n, n, "cancelled") for n in (1, 2, 3)]
    assert run_refresh(*cancellations) == [(date(2025, 1, 1), 1, 5, 5, True)]
    restored_rows = run_refresh(
        *cancellations * whole_feed,
        (4, 1, "placed"),
        (5, 3, "placed"),
        (0, 2, "placed"),
    )
    assert restored_rows == [
        (date(2025, 1, 1), 2, 10, 5, True),
        (date(2025, 1, 2), 1, 5, 5, True),
    ]


def test_set_up_rejects_prefix_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.set_up()
    with pytest.raises(ValueError, match="already stands for"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.prefix).set_up()
