"""Upsert batches into the landing tables, keeping the latest record for each key."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermill.model import TableSpec
from ordermill.operators.joins import lookup
from ordermill.operators.merge import MERGE_RESULT_COL, merge
from ordermill.operators.outcomes import reject_where
from ordermill.operators.ranking import keep_first
from ordermill.plans import load
from ordermill.sinks.tables import BatchTable
from ordermill.sinks.warehouse import Warehouse


def _reject_unique_conflicts(
    df: DataFrame, table: TableSpec, target_df: DataFrame
) -> DataFrame:
    """Reject rows whose unique value belongs to another key in the target.

    This applies even if the same batch changes the existing row's value; a later batch can reuse it.
    """
    key = F.struct(*table.key)
    for name in table.unique:
        joined_df = lookup(
            df, target_df.select(name, key.alias("_owner")).dropna(), [name]
        )
        df = reject_where(joined_df, F.col("_owner") != key, f"{name}_exists").drop(
            "_owner"
        )
    return df


def upsert_table(
    warehouse: Warehouse,
    table: TableSpec,
    df: DataFrame,
    batch: str,
    known_unique: Collection[str] = (),
    parents_checked: bool = False,
    keys: DataFrame | None = None,
) -> BatchTable:
    """Merge the latest valid row for each key into a table and return its changes table.

    Invalid rows, orphan rows and rows that conflict with another key's unique value are
    quarantined. The merged table is written as a new version, so a failed merge leaves the
    previous version intact and can be resumed by rerunning with the same batch name.
    """
    landing = warehouse.landing(table)
    changes = warehouse.changes(table)
    target_df = landing.read()
    if not changes.has(batch):
        parents = None if parents_checked else load.landed_parents(df, warehouse, table)
        df = load.check_rows(df, table, parents)
        order_by = load.feed_order(df, table)
        df = keep_first(
            df, table.key, order_by, load.OUTDATED, descending=True, same_keys=keys
        )
        df = _reject_unique_conflicts(df, table, target_df)
        df = load.reject_repeats(df, table, {"key", *known_unique})
        load.deliver(df, warehouse, table, batch, changes)
    landing.rewrite(merge(target_df, changes.read(batch), table.key), batch)
    return changes


def upsert(warehouse: Warehouse, dfs: Mapping[str, DataFrame], batch: str) -> None:
    """Update or insert each table's rows, parents first. No row is ever deleted."""
    for table, df in warehouse.set_up().in_load_order(dfs).items():
        upsert_table(warehouse, table, df, batch)


def read_merged_table(warehouse: Warehouse, table: TableSpec, batch: str) -> DataFrame:
    """Read the table version written by upserting ``batch``, with each row's ``merge_result``."""
    return warehouse.landing(table).read(
        batch, table.schema.add(MERGE_RESULT_COL, StringType())
    )
