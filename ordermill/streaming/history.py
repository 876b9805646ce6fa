"""Stream history stored in tables instead of executor state.

Without a watermark, Spark would keep every record in its state store indefinitely. A Parquet log is
far cheaper. An index tracks each batch's position ranges, so a new batch reads only overlapping
batches and shuffles only the rows with matching keys. A batch whose positions are spread across
the entire history still requires a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.footprint import KeyRangeSummary
from ordermill.operators.reshape import create_single_row_df
from ordermill.sinks.tables import TableStore

_POSITION_COL = "position"


class LoggedBatch(NamedTuple):
    """A batch's logged rows, the matching rows from earlier batches, and its key range summary."""

    rows: DataFrame
    earlier: DataFrame
    footprint: KeyRangeSummary


class HistoryLog:
    """An append-only log, queried by ``keys`` and an integer ``position`` such as epoch time."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        keys: Sequence[str],
        position: Column,
    ):
        self.store = store
        self.keys = keys
        self.position = position
        self.log = store.table(name, f"{schema}, {_POSITION_COL} bigint")
        self.index = store.table(
            f"{name}_index", "batch string, low bigint, high bigint"
        )

    def add(self, batch_df: DataFrame, batch_name: str, margin: int = 0) -> LoggedBatch:
        """Log a batch idempotently and look up earlier rows by key within ``margin`` of its positions."""
        positioned_df = batch_df.withColumn(_POSITION_COL, self.position)
        self.log.append(positioned_df.sortWithinPartitions(_POSITION_COL), batch_name)
        logged_df = self.log.read(batch_name)
        key_summary = KeyRangeSummary(logged_df, self.keys, _POSITION_COL)

        index_df = self.index.read().filter(F.col("batch") != batch_name)
        ranges = F.lit(list(map(list, key_summary.ranges))).cast("array<array<bigint>>")
        entries_df = create_single_row_df(
            self.store.spark, batch=batch_name
        ).withColumn("ends", F.explode(ranges))
        entries_df = entries_df.selectExpr("batch", "ends[0]", "ends[1]")
        self.index.replace(index_df.union(entries_df).coalesce(1), batch_name)

        overlapping_entries = index_df.filter(
            key_summary.overlaps("low", "high", margin)
        ).collect()
        location = self.log.location()
        batch_paths = sorted(
            {f"{location}/{entry.batch}" for entry in overlapping_entries}
        )
        history_df = self.store.scan(batch_paths, self.log.schema)
        earlier_df = (
            key_summary.narrow(history_df, _POSITION_COL, margin)
            if batch_paths
            else history_df
        )
        return LoggedBatch(logged_df, earlier_df, key_summary)
