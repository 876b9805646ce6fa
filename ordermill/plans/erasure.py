"""Process erasure requests by deleting customers along with their orders and order items.

Child rows are deleted before their parents, so landing tables never contain orphans and a rerun
can still find, through the customer, any rows left by an interrupted run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import normalize_text
from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TableSpec
from ordermill.operators.joins import broadcast_if_small
from ordermill.operators.reshape import union_all
from ordermill.sinks.tables import BatchTable
from ordermill.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def _get_tables_to_erase(warehouse: Warehouse, spec: TableSpec) -> list[BatchTable]:
    """Return all tables that store rows for ``spec``, with the landing table last."""
    table_getters = (
        warehouse.rejects,
        warehouse.quarantine,
        warehouse.skipped,
        warehouse.recovered,
        warehouse.changes,
    )
    return [
        *(table for get_table in table_getters if (table := get_table(spec)).batches()),
        warehouse.landing(spec),
    ]


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete customers whose normalized email matches an ``email`` in ``requests``.

    Rows are deleted from both landing and auxiliary tables (rejects, quarantine, etc.). Null,
    blank, unmatched and duplicate requests are ignored.

    Earlier table versions still contain the rows. Versions written by this ``warehouse`` instance
    are deleted. The library never deletes another run's output, so those paths are logged and
    returned. The erasure is complete only once the caller has deleted them.
    """
    email = normalize_text(F.col("email"))
    requested_emails = (
        requests.select(email.alias("erased")).filter("erased <> ''").distinct()
    )
    erasure_keys = {CUSTOMERS: (email, broadcast_if_small(requested_emails))}

    def join_erasure_keys(df: DataFrame, spec: TableSpec, how: str) -> DataFrame:
        key, keys_df = erasure_keys[spec]
        return df.join(keys_df, key == F.col("erased"), how)

    # An auxiliary row may share its id with another customer's landing row, which takes precedence.
    for child in (ORDERS, ORDER_ITEMS):
        *auxiliary_dfs, landing_df = (
            table.read()
            for table in _get_tables_to_erase(warehouse.set_up(), child.parent)
        )
        (key,) = child.parent.key
        parent_dfs = [
            landing_df,
            *(df.join(landing_df, key, "left_anti") for df in auxiliary_dfs),
        ]
        parent_ids = union_all(
            join_erasure_keys(df, child.parent, "left_semi").select(key)
            for df in parent_dfs
        )
        erasure_keys[child] = F.col(key), broadcast_if_small(
            parent_ids.distinct().toDF("erased")
        )

    remaining_paths = []
    for spec in (ORDER_ITEMS, ORDERS, CUSTOMERS):
        for table in _get_tables_to_erase(warehouse, spec):
            if not join_erasure_keys(table.read(), spec, "left_semi").isEmpty():
                table.replace(join_erasure_keys(table.read(), spec, "left_anti"))
            remaining_paths += table.drop_earlier_versions()
    if remaining_paths:
        log.warning(
            "Delete these folders of earlier runs to complete the erasure: %s",
            remaining_paths,
        )
    return remaining_paths


def count_customer_records(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the ``orders`` and order ``items`` for each ``customer_id``."""
    item_counts = items.groupBy("order_id").agg(F.count("*").alias("items"))
    counts = orders.join(item_counts, "order_id", "left").groupBy("customer_id")
    counts = counts.agg(F.count("*").alias("orders"), F.sum("items").alias("items"))
    return customers.select("customer_id").join(counts, "customer_id", "left").fillna(0)


def build_erasure_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`count_customer_records` results and flag the erased customers."""
    before = before.toDF("customer_id", "orders_before", "items_before")
    after = after.toDF("customer_id", "orders_after", "items_after")
    is_erased = F.isnull("orders_after").alias("erased")
    comparison = before.join(after, "customer_id", "left")
    return comparison.select("customer_id", is_erased, *comparison.columns[1:]).fillna(
        0
    )
