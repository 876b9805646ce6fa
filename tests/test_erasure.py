"""Tests that erasure never leaves orphaned rows and removes every copy the library may delete."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill import cli
from ordermill.model import TABLES
from ordermill.plans.erasure import erase_customers
from tests.support import collect_multiset, create_df, stopped_at

EMAIL, CUSTOMER = "user7@shop.test", 1


@pytest.fixture
def requests(spark):
    return create_df(
        spark,
        "email string",
        zip([EMAIL, f" {EMAIL.upper()}\t", None, " ", "no@one.io"]),
    )


def assert_only_requested_customers_erased(warehouse, original_tables):
    orders = original_tables["orders"].filter(f"customer_id <> {CUSTOMER}")
    expected = (
        original_tables["customers"].filter(f"customer_id <> {CUSTOMER}"),
        orders,
        original_tables["order_items"].join(orders, "order_id", "left_semi"),
    )
    for table, df in zip(TABLES, expected):
        assert (
            collect_multiset(warehouse.landing(table).read())
            == collect_multiset(df)
            != collect_multiset(original_tables[table.name])
        )


def test_interrupted_erasure_completes_on_rerun_and_reports_stale_directories(
    odd, warehouse, requests, tmp_path, capsys
):
    warehouse.append_trusted(odd.stored(), "first")
    with stopped_at("landing/orders/"):
        erase_customers(warehouse, requests)
    _, orders, items = (warehouse.landing(table).read() for table in TABLES)
    assert items.join(orders, "order_id", "left_anti").isEmpty()

    (requests_path := tmp_path / "requests.csv").write_text(f"Email\n{EMAIL}\n")
    warehouse_args = ["--target", warehouse.root, "--prefix", warehouse.prefix]
    assert cli.main(["erase", *warehouse_args, "--requests", str(requests_path)]) == 0
    assert_only_requested_customers_erased(warehouse, odd.stored())
    stale_dirs = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [(path.name, path.exists()) for path in stale_dirs] == [("first", True)] * 3
