"""Load feeds incrementally by delivery month, tracking completed months in a journal table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.concurrency import run_concurrently
from ordermill.functions.times import utc_month
from ordermill.model import DELIVERED_AT
from ordermill.operators.reshape import union_with_source
from ordermill.plans.load import clean_and_load
from ordermill.scratch import make_scratch_path, working_space
from ordermill.sinks.tables import BatchTable
from ordermill.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_MONTH_COL = "delivery_month"
_JOURNAL_SCHEMA = (
    "delivery_month date, table_name string, rows_delivered bigint, rows_inserted bigint, "
    "rows_after bigint"
)


def get_journal_table(warehouse: Warehouse) -> BatchTable:
    """Return the journal of delivered, inserted and total rows per table, one batch per month."""
    return warehouse.table("journal/monthly_loads", _JOURNAL_SCHEMA)


def _partition_by_month(df: DataFrame, path: str) -> DataFrame:
    """Stage ``df`` partitioned by UTC month, so each monthly load scans only its own partition."""
    with_month = df.withColumn(_MONTH_COL, utc_month(F.col(DELIVERED_AT)))
    with_month.write.partitionBy(_MONTH_COL).parquet(path)
    return df.sparkSession.read.schema(with_month.schema).parquet(path)


def _count_monthly_rows(feeds: Mapping[str, DataFrame]) -> dict[date, dict[str, int]]:
    """Count rows per UTC month and table."""
    months = union_with_source(
        {name: df.select(_MONTH_COL) for name, df in feeds.items()}
    )
    monthly_counts: dict[date, dict[str, int]] = {}
    for month, name, count in (
        months.groupBy(_MONTH_COL, "table_name").count().collect()
    ):
        if month is None:
            raise ValueError(f"{count} rows of {name} have no {DELIVERED_AT}")
        monthly_counts.setdefault(month, dict.fromkeys(feeds, 0))[name] = count
    return monthly_counts


def _get_load_counts(
    warehouse: Warehouse, delivered_counts: Mapping[str, int], batch: str
) -> DataFrame:
    """Return load counts from the committed files' footers, so they are correct after a restart."""
    counts = {}
    for spec in (spec for spec in warehouse.tables if spec.name in delivered_counts):
        landing = warehouse.landing(spec)
        df = union_with_source(
            {"batch": landing.read(batch), "table": landing.read()}, "scope"
        )
        counts[spec.name] = df.selectExpr(
            f"{delivered_counts[spec.name]} AS rows_delivered",
            "count_if(scope = 'batch') AS rows_inserted",
            "count_if(scope = 'table') AS rows_after",
        )
    return union_with_source(counts)


def load_by_month(warehouse: Warehouse, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Clean and load each month not yet in the journal, in order, and return the journal.

    Child rows may reference any parent loaded so far. Rows whose key or email is already loaded are
    skipped, and rejects are written but not retried. Completed months are never reprocessed, so
    only pass months whose data has fully arrived.
    """
    journal = get_journal_table(warehouse.set_up())
    staging_paths = {
        name: make_scratch_path(warehouse.spark, "months") for name in feeds
    }
    feeds = run_concurrently(
        warehouse.spark,
        lambda name, df: _partition_by_month(df, staging_paths[name]),
        feeds,
    )
    for month, delivered_counts in sorted(_count_monthly_rows(feeds).items()):
        batch = f"month-{month:%Y-%m}"
        if journal.has(batch):
            log.info("%s is finished already", batch)
            continue
        # Read the partition path directly so planning uses the month's size, not the whole feed's.
        monthly_feeds = {}
        for name, df in feeds.items():
            partition_paths = (
                [f"{staging_paths[name]}/{_MONTH_COL}={month}"]
                if delivered_counts[name]
                else []
            )
            monthly_feeds[name] = warehouse.scan(
                partition_paths, df.drop(_MONTH_COL).schema
            )
        with working_space(warehouse.spark):
            clean_and_load(warehouse, monthly_feeds, batch, incremental=True)
        counts = _get_load_counts(warehouse, delivered_counts, batch)
        journal.append(counts.withColumn(_MONTH_COL, F.lit(month)), batch)
    return journal.read()
