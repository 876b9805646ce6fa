"""Reprocess rejected orders and their items once the missing customer record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.model import ORDER_ITEMS, ORDERS, RECORD_NO, TableSpec
from ordermill.operators.joins import flag_matches, lookup
from ordermill.operators.outcomes import CLEAN, OUTCOME_COL
from ordermill.sinks.warehouse import Warehouse


def _retry_rejects(
    warehouse: Warehouse, spec: TableSpec, reason: str, parents: DataFrame, batch: str
) -> DataFrame:
    """Recover and return the rows rejected for ``reason`` whose parent now exists.

    Rows are appended to the recovered table before being removed from the rejects table, so an
    interruption between the two writes loses no data.
    """
    rejects = warehouse.rejects(spec)
    recovered = warehouse.recovered(spec)
    flagged = flag_matches(rejects.read(), parents, spec.parent.key, "_has_parent")
    is_recoverable = (F.col(OUTCOME_COL) == reason) & F.col("_has_parent")
    recovered.append(
        flagged.filter(is_recoverable).withColumn(OUTCOME_COL, F.lit(CLEAN)), batch
    )
    rejects.replace(flagged.filter(~is_recoverable), batch)
    return recovered.read(batch)


def replay_rejects(
    warehouse: Warehouse, customers: DataFrame, batch: str
) -> dict[str, DataFrame]:
    """Recover orphaned orders that now match ``customers``, along with their orphaned items.

    All other rows remain rejected. The result is keyed by table name and can be passed to any load.
    """
    orders = _retry_rejects(warehouse, ORDERS, "missing_customer", customers, batch)
    items = _retry_rejects(warehouse, ORDER_ITEMS, "missing_order", orders, batch)
    return {ORDERS.name: orders, ORDER_ITEMS.name: items}


def build_replay_report(warehouse: Warehouse, batch: str) -> DataFrame:
    """Report the recovery status and recovered item count per order record in the latest replay."""
    record_cols = (RECORD_NO, "order_id", "customer_id")
    still_rejected = (
        warehouse.rejects(ORDERS)
        .read()
        .filter(F.col(OUTCOME_COL) == "missing_customer")
    )
    retried = warehouse.recovered(ORDERS).read(batch).unionByName(still_rejected)
    records = retried.select(
        *record_cols, (F.col(OUTCOME_COL) == CLEAN).alias("recovered")
    ).distinct()
    item_counts = (
        warehouse.recovered(ORDER_ITEMS)
        .read(batch)
        .groupBy("order_id")
        .agg(F.count_distinct(RECORD_NO).alias("items"))
    )
    recovered_items = F.zeroifnull(F.when(F.col("recovered"), F.col("items"))).alias(
        "recovered_items"
    )
    return lookup(records, item_counts, ["order_id"]).select(
        *record_cols, "recovered", recovered_items
    )
